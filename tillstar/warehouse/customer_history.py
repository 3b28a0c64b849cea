"""Slowly changing dimension (SCD) Type 2 history of customer email addresses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by

from tillstar.events import CHECKOUT, latest_non_null, filter_by_type
from tillstar.functions.text import has_content, normalize
from tillstar.functions.times import END_OF_TIME
from tillstar.operators.as_of import join_as_of
from tillstar.operators.history import apply_snapshot, build_change_history
from tillstar.operators.lookup import join_lookups
from tillstar.sources.table import Table
from tillstar.warehouse.facts import SALES_SOURCE, add_audit_columns
from tillstar.warehouse.sales import LINE_KEY


def snapshot_buyers(history: Table, events: DataFrame, taken_at: datetime) -> None:
    """Snapshot each buyer's latest non-null checkout email into ``history``, without normalizing it."""
    buyers = (
        filter_by_type(events, CHECKOUT)
        .filter("user_id_db IS NOT NULL")
        .groupBy(col("user_id_db").alias("customer_id"))
        .agg(latest_non_null("email_address").alias("email_address"))
    )
    apply_snapshot(
        history,
        add_audit_columns(buyers, SALES_SOURCE),
        "customer_id",
        ["email_address"],
        taken_at,
    )


def build_email_history(events: DataFrame) -> DataFrame:
    """Build an event-time SCD Type 2 history of each customer's normalized email, with no gaps or overlaps.

    Unlike a snapshot, this captures changes between runs and orders late-arriving events correctly.
    """
    observations = (
        events.filter(
            expr("time_stamp IS NOT NULL AND user_id_db <> ''")
            & has_content("email_address")
        )
        .groupBy(col("user_id_db").alias("customer_id"), "time_stamp")
        .agg(normalize(max_by("email_address", "event_id")).alias("email_address"))
    )
    return build_change_history(
        observations, "customer_id", "time_stamp", "email_address"
    ).selectExpr(
        "customer_id",
        "version_no",
        "email_address",
        "timestamp_seconds(valid_from) AS valid_from",
        f"timestamp_seconds(coalesce(valid_to, {END_OF_TIME})) AS valid_to",
        "valid_to IS NULL AS is_current",
    )


def join_emails_as_of_order(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Return sales lines of known customers with their email as of the order time and their current email."""
    lines = sales.filter("customer_id <> ''").selectExpr(
        *LINE_KEY,
        "customer_id",
        "unix_seconds(order_datetime_utc) AS second",
        "sales_amount_usd",
    )
    versions = history.selectExpr(
        "customer_id",
        "unix_seconds(valid_from) AS second",
        "unix_seconds(valid_to) AS expires",
        "version_no",
        "email_address",
    )
    current_emails = history.filter("is_current").selectExpr(
        "customer_id", "email_address AS current_email"
    )
    enriched_lines = join_lookups(
        lines, (current_emails, ["customer_id"]), spread_by="event_id"
    )
    return join_as_of(
        enriched_lines, versions, ["customer_id"], "second", "version"
    ).selectExpr(
        *LINE_KEY,
        "customer_id",
        "if(second < version.expires, version.version_no, NULL) AS version_no",
        "if(second < version.expires, version.email_address, NULL) AS email_at_order",
        "current_email",
        "sales_amount_usd",
    )
