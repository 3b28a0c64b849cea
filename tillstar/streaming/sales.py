"""Update sales incrementally from the event stream. IP locations and exchange rates are static lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_seconds

from tillstar.functions.times import HOUR, time_bucket
from tillstar.operators.lookup import join_lookups
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table
from tillstar.streaming.runner import append_new_events, run_foreach_batch
from tillstar.warehouse.sales import (
    LINE_KEY,
    checkout_totals,
    dollar_sales,
    deduplicate_ip_locations,
    select_sales_events,
)

LINE_COLUMNS = (
    *LINE_KEY,
    "order_id",
    "customer_id",
    "store_id",
    "product_id",
    "country_name",
    "currency_code",
    "order_qty",
    "sales_amount",
    "sales_amount_usd",
    "order_datetime_utc",
)

_HOUR_KEY = ("store_id", "hour_start")


def upsert_sales_lines(
    events: DataFrame,
    ip_locations: DataFrame,
    monthly_rates: DataFrame,
    target: Table,
    every: str | None = None,
) -> Table:
    """Upsert each micro-batch's sales lines by key. A duplicate in a later batch just overwrites the original.

    IP locations are deduplicated to one row per address once, when the stream starts.
    """
    countries = materialize(
        deduplicate_ip_locations(ip_locations).select("ip_address", "country_name"),
        "countries",
    )

    def process_batch(checkouts: DataFrame, batch_id: int) -> None:
        lines = join_lookups(
            dollar_sales(checkouts, monthly_rates),
            (countries, ["ip_address"]),
            spread_by="event_id",
        )
        target.upsert(
            lines.selectExpr(*LINE_COLUMNS),
            LINE_KEY,
            dated_by="order_datetime_utc",
            batch=batch_id,
        )

    return run_foreach_batch(target, select_sales_events(events), process_batch, every)


def upsert_hourly_revenue(
    events: DataFrame, monthly_rates: DataFrame, target: Table, every: str | None = None
) -> Table:
    """Incrementally aggregate checkouts, units and revenue per store and UTC hour of event time."""
    processed_checkouts = Table(target.spark, f"{target.path}/counted_checkouts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals = checkout_totals(
            batch, monthly_rates, "export_date", "store_id", "time_stamp"
        ).filter("lines > 0")
        hour_start = timestamp_seconds(time_bucket("time_stamp", HOUR) * HOUR)
        new_df = append_new_events(
            processed_checkouts, totals.withColumn("hour_start", hour_start), batch_id
        )
        subtotals = new_df.selectExpr(
            *_HOUR_KEY, "1L AS checkouts", "units", "revenue_usd"
        )
        if target.exists():
            affected_keys = new_df.selectExpr(
                "store_id AS store", "hour_start AS hour"
            ).distinct()
            existing = target.read().join(
                affected_keys,
                expr("store_id <=> store AND hour_start = hour"),
                "left_semi",
            )
            subtotals = subtotals.unionByName(existing)
        sums = (
            F.sum(name).alias(name) for name in ("checkouts", "units", "revenue_usd")
        )
        target.upsert(
            subtotals.groupBy(*_HOUR_KEY).agg(*sums),
            _HOUR_KEY,
            dated_by="hour_start",
            batch=batch_id,
        )

    return run_foreach_batch(
        target,
        select_sales_events(events).filter("time_stamp IS NOT NULL"),
        process_batch,
        every,
    )
