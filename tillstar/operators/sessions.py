"""Sessionization over time spans, so the work per key is bounded by the time range rather than event volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, xxhash64

from tillstar.functions.times import time_bucket
from tillstar.operators.lookup import find_hot_keys


def build_activity_spans(
    events: DataFrame,
    key: str,
    time_col: str,
    max_gap: int,
    *aggregations: Column,
    distinct: bool = False
) -> DataFrame:
    """Aggregate events into one span (``started``, ``ended``, aggregates) per key and ``max_gap``-second bucket.

    A key's events in one bucket always share a session, so even a bot yields at most one row per bucket.

    With ``distinct``, duplicate rows count once. Duplicates fall in the same bucket, so one shuffle serves both
    deduplication and aggregation. An initial pass over keys and timestamps detects buckets too large for one
    task. These hot buckets are distributed across all tasks instead and partially aggregated in each.
    """
    bucketed_df = events.withColumn("_slot", time_bucket(time_col, max_gap))
    bucket_keys = [key, "_slot"]
    bounds = F.min(time_col).alias("started"), F.max(time_col).alias("ended")

    def aggregate_spans(df: DataFrame) -> DataFrame:
        return df.groupBy(*bucket_keys).agg(*bounds, *aggregations).drop("_slot")

    if not distinct:
        return aggregate_spans(bucketed_df)
    is_hot = xxhash64(*bucket_keys).isin(find_hot_keys(bucketed_df, bucket_keys)[0])
    regular_df = bucketed_df.filter(~is_hot).repartition(*bucket_keys)
    hot_df = bucketed_df.filter(is_hot)
    return aggregate_spans(_deduplicate_by_sort(regular_df, bucket_keys)).union(
        aggregate_spans(_deduplicate_by_sort(hot_df, bucket_keys))
    )


def _deduplicate_by_sort(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows without a hash table, using a sort that an aggregation by ``group_cols`` can reuse."""
    other_cols = [column for column in df.columns if column not in group_cols]
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, *other_cols).orderBy(*group_cols)
    )
    return df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")


def assign_session_numbers(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Add ``session_no``, incremented when a span starts more than ``max_gap`` after all earlier spans ended."""
    window = Window.partitionBy(key).orderBy("started", "ended")
    idle_time = col("started") - F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_opens", coalesce(idle_time > max_gap, lit(True)))
        .withColumn("session_no", count_if("_opens").over(window).cast("int"))
        .drop("_opens")
    )


def sessionize_spans(
    spans: DataFrame, key: str, max_gap: int, *aggregations: Column
) -> DataFrame:
    """Return one row per session with the key, ``session_no``, ``started``, ``ended`` and span aggregates."""
    bounds = F.min("started").alias("started"), F.max("ended").alias("ended")
    return (
        assign_session_numbers(spans, key, max_gap)
        .groupBy(key, "session_no")
        .agg(*bounds, *aggregations)
    )
