"""SCD Type 2 histories, maintained incrementally from snapshots or rebuilt in event time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lag, lead, row_number, struct

from tillstar.functions.times import DAY, time_bucket
from tillstar.operators.sizing import with_join_hint
from tillstar.sources.scratch import checkpoint
from tillstar.sources.table import Table


def apply_snapshot(
    history: Table,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    taken_at: datetime,
) -> None:
    """Merge a snapshot with one row per ``key`` into an SCD Type 2 history table.

    A new key inserts a version. A change in a tracked column, including to or from null, closes the current
    version and inserts a new one. Unchanged and missing keys are left as they are, and only changed versions
    are written. Applying a snapshot that is not newer than the last one is a no-op.
    """
    snapshot_micros = round(taken_at.timestamp() * 1_000_000)
    if history.exists() and snapshot_micros <= history.progress()["taken_at"]:
        return
    snapshot_ts = f"timestamp_micros({snapshot_micros})"
    if history.exists():
        versions = _compute_version_changes(
            history.read().filter("valid_to IS NULL"),
            snapshot,
            key,
            tracked_cols,
            snapshot_ts,
        )
    else:
        versions = snapshot.selectExpr(
            "*", f"{snapshot_ts} AS valid_from", "timestamp(NULL) AS valid_to"
        )
    version_id = f"md5(concat({key}, '|', unix_micros(valid_from))) AS version_id"
    history.upsert(
        versions.selectExpr("*", version_id, f"{snapshot_ts} AS updated_at"),
        ["version_id"],
        taken_at=snapshot_micros,
    )


def _compute_version_changes(
    current: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    snapshot_ts: str,
) -> DataFrame:
    open_versions = current.select(
        key, struct(*snapshot.columns, "valid_from").alias("_open")
    )
    is_unchanged = " AND ".join(
        [
            "_open IS NOT NULL",
            *(f"{column} <=> _open.{column}" for column in tracked_cols),
        ]
    )
    new_version = f"struct({', '.join(snapshot.columns)}, {snapshot_ts} AS valid_from, timestamp(NULL) AS valid_to)"
    closed_version = (
        f"if(_open IS NULL, NULL, struct(_open.*, {snapshot_ts} AS valid_to))"
    )
    changed = snapshot.join(with_join_hint(open_versions), key, "left").filter(
        f"NOT ({is_unchanged})"
    )
    return changed.selectExpr(
        f"inline(array_compact(array({new_version}, {closed_version})))"
    )


def build_change_history(
    observations: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive equal values into versions: key, value, ``version_no``, ``valid_from`` and ``valid_to``.

    ``observations`` must have one non-null value per key and epoch second. ``valid_to`` is null for the latest
    version. Runs are detected within each key and day, then merged across days using one summary row
    per key and day, which limits each window partition of observations to one row per second of a day.
    """
    intraday_window = Window.partitionBy(key, "_day").orderBy("valid_from")
    runs = checkpoint(
        observations.select(
            key,
            value_col,
            col(time_col).alias("valid_from"),
            time_bucket(time_col, DAY).alias("_day"),
        )
        .withColumn("_previous", lag(value_col).over(intraday_window))
        .filter(f"NOT ({value_col} <=> _previous)")
        .withColumns(
            {
                "_run": row_number().over(intraday_window),
                "_next_run": lead("valid_from").over(intraday_window),
            }
        )
        .drop("_previous")
    )
    daily_window = Window.partitionBy(key).orderBy("_day")
    later_days_window = (
        Window.partitionBy(key)
        .orderBy(desc("_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_summary = (
        runs.groupBy(key, "_day")
        .agg(
            expr("count(*) AS _runs"),
            expr(f"min_by({value_col}, _run) AS _first_value"),
            expr(f"max_by({value_col}, _run) AS _last_value"),
            expr("min(valid_from) AS _first_run"),
            expr("min(_next_run) AS _second_run"),
        )
        .withColumn(
            "_carried",
            col("_first_value")
            .eqNullSafe(lag("_last_value").over(daily_window))
            .cast("int"),
        )
        .select(
            key,
            "_day",
            "_carried",
            (expr("sum(_runs - _carried)").over(daily_window) - col("_runs")).alias(
                "_shift"
            ),
            expr("min(if(_carried = 1, _second_run, _first_run))")
            .over(later_days_window)
            .alias("_next_change"),
        )
    )
    return (
        runs.join(daily_summary, [key, "_day"])
        .filter("_run > _carried")
        .selectExpr(
            key,
            value_col,
            "int(_run + _shift) AS version_no",
            "valid_from",
            "coalesce(_next_run, _next_change) AS valid_to",
        )
    )
