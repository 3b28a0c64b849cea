"""Shared event types and helpers for filtering, ordering and deduplicating tracked events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by

from tillstar.operators.sizing import repartition_by_key

CHECKOUT = "checkout_success"
PRODUCT_VIEW = "view_product_detail"
OPTION_CHOICE = "select_product_option"
QUALITY_CHOICE = "select_product_option_quality"
ADD_TO_CART = "add_to_cart_action"
RECOMMENDATION_SHOWN = "product_detail_recommendation_visible"
RECOMMENDATION_NOTICED = "product_detail_recommendation_noticed"
RECOMMENDATION_CLICKED = "product_view_all_recommend_clicked"

# Predicate for events that can be grouped by device and ordered by time.
HAS_DEVICE_AND_TIMESTAMP = "time_stamp IS NOT NULL AND device_id <> ''"

# A session ends after more than this many seconds of inactivity.
SESSION_TIMEOUT_SECONDS = 1_800


def filter_by_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events whose type exactly matches one of ``event_types``."""
    return events.filter(col("collection").isin(*event_types))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``. Redelivered files contain exact duplicates, so any row can be kept.

    Duplicates are dropped after the shuffle, in tasks of bounded size. Map-side aggregation would sort each
    entire decompressed file split to remove only a few duplicates. Spark shuffles only the columns used downstream.
    """
    return repartition_by_key(events, "event_id").dropDuplicates(["event_id"])


def latest(column: Column | str) -> Column:
    """Aggregate to the latest event's value, even if null. Null timestamps rank oldest; the highest ID breaks ties."""
    return max_by(column, expr("struct(time_stamp, event_id)"))


def latest_non_null(column: str) -> Column:
    """Aggregate to the latest non-null value of ``column``."""
    return expr(
        f"max_by({column}, if({column} IS NULL, NULL, struct(time_stamp, event_id)))"
    )
