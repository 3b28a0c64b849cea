"""Update device state and sessions incrementally from the event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillstar.events import CHECKOUT, HAS_DEVICE_AND_TIMESTAMP, SESSION_TIMEOUT_SECONDS
from tillstar.functions.times import END_OF_TIME
from tillstar.operators.sessions import build_activity_spans, sessionize_spans
from tillstar.sources.table import TOMBSTONE_COLUMN, Table
from tillstar.streaming.runner import (
    append_new_events,
    run_foreach_batch,
    build_device_filter,
)
from tillstar.warehouse.dimensions import devices


def keep_device_state(
    events: DataFrame, target: Table, every: str | None = None
) -> Table:
    """Compute the device dimension as a streaming aggregation and upsert each micro-batch's changed devices.

    Spark's state store holds one row per device. Duplicates and late events need no special handling,
    because the aggregation uses only minima and maxima.
    """

    def process_batch(updated_devices: DataFrame, batch_id: int) -> None:
        target.upsert(updated_devices, ["device_id"], batch=batch_id)

    return run_foreach_batch(
        target, devices(events), process_batch, every, output_mode="update"
    )


def keep_sessions(
    events: DataFrame,
    target: Table,
    every: str | None = None,
    max_gap: int = SESSION_TIMEOUT_SECONDS,
) -> Table:
    """Maintain one row per session, merging new events into adjacent sessions without reprocessing old events.

    A late event may extend a session or bridge the gap between two. Superseded sessions are deleted.
    """
    processed_events = Table(target.spark, f"{target.path}/counted_events")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = append_new_events(processed_events, batch.distinct(), batch_id)
        aggs = expr("count(*) AS events"), expr("max(is_checkout) AS has_checkout")
        spans = build_activity_spans(
            new_df, "device_id", "time_stamp", max_gap, *aggs
        ).withColumn("is_stored", lit(False))
        if target.exists():
            spans = spans.unionByName(
                _find_adjacent_visits(
                    target.read(build_device_filter(new_df)), new_df, max_gap
                )
            )
        target.upsert(
            _merge_visits(spans, max_gap),
            ["device_id", "started_at"],
            dated_by="started_at",
            batch=batch_id,
        )

    device_events = events.filter(HAS_DEVICE_AND_TIMESTAMP).selectExpr(
        "event_id",
        "export_date",
        "device_id",
        "time_stamp",
        f"collection <=> '{CHECKOUT}' AS is_checkout",
    )
    return run_foreach_batch(target, device_events, process_batch, every)


def _find_adjacent_visits(
    sessions: DataFrame, new_events: DataFrame, max_gap: int
) -> DataFrame:
    """Return, as spans, the existing sessions within ``max_gap`` of the time range of their device's new events."""
    time_bounds = new_events.groupBy(col("device_id").alias("device")).agg(
        expr(f"min(time_stamp) - {max_gap} AS since"),
        expr(f"max(time_stamp) + {max_gap} AS until"),
    )
    min_timestamp = new_events.selectExpr(
        f"coalesce(min(time_stamp), {END_OF_TIME})"
    ).first()[0]
    recent_sessions = sessions.filter(
        f"ended_at >= timestamp_seconds({min_timestamp - max_gap})"
    )
    return recent_sessions.selectExpr(
        "device_id",
        "unix_seconds(started_at) AS started",
        "unix_seconds(ended_at) AS ended",
        "events",
        "has_checkout",
        "true AS is_stored",
    ).join(
        time_bounds,
        expr("device_id = device AND ended >= since AND started <= until"),
        "left_semi",
    )


def _merge_visits(spans: DataFrame, max_gap: int) -> DataFrame:
    """Merge spans into sessions, emitting a tombstone for each existing session whose start time is superseded."""
    aggs = (
        "sum(events) AS events",
        "max(has_checkout) AS has_checkout",
        "collect_list(if(is_stored, started, NULL)) AS stored_starts",
    )
    return (
        sessionize_spans(spans, "device_id", max_gap, *map(expr, aggs))
        .selectExpr("*", "explode(array_union(array(started), stored_starts)) AS start")
        .selectExpr(
            "device_id",
            "timestamp_seconds(start) AS started_at",
            "timestamp_seconds(ended) AS ended_at",
            "events",
            "has_checkout",
            f"start <> started AS {TOMBSTONE_COLUMN}",
        )
    )
