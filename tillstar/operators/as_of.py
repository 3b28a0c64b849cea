"""As-of join: match the nearest earlier or later row with the same key, without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_first, desc, lit, struct

from tillstar.functions.times import HOUR, time_bucket
from tillstar.sources.scratch import checkpoint


def join_as_of(
    df: DataFrame,
    candidates: DataFrame,
    on: Sequence[str],
    time_col: str,
    output_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add the struct ``output_col``, holding the latest candidate with the same key at or before each row's time.

    Both sides need the ``on`` join keys and ``time_col``, in epoch seconds. The struct holds the candidate's
    time followed by its other columns, whose largest values break ties. With ``forward``, it holds the
    earliest candidate at or after the row's time, and the smallest values break ties. Unmatched rows get null.

    Both sides are unioned and sorted within each key and hour, so a hot key is split into one window
    partition per hour. Matches carried over from other hours are computed on one summary row per key and hour.
    """
    nearest, direction = (F.min, desc) if forward else (F.max, asc)
    has_key_and_time = " AND ".join(
        f"{column} IS NOT NULL" for column in (*on, time_col)
    )
    value_cols = [
        column for column in candidates.columns if column not in (*on, time_col)
    ]
    deduped = (
        candidates.filter(has_key_and_time)
        .groupBy(*on, time_col)
        .agg(nearest(struct(time_col, *value_cols)).alias(output_col))
    )
    combined = df.withColumn("_asks", lit(True)).unionByName(
        deduped, allowMissingColumns=True
    )
    combined = checkpoint(combined).withColumn("_hour", time_bucket(time_col, HOUR))
    timeline = combined.filter(has_key_and_time)

    preceding_hours_window = (
        Window.partitionBy(*on)
        .orderBy(direction("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        timeline.groupBy(*on, "_hour")
        .agg(nearest(output_col).alias(output_col), F.max("_asks").alias("_wanted"))
        .withColumn(output_col, nearest(output_col).over(preceding_hours_window))
        .filter(f"_wanted AND {output_col} IS NOT NULL")
        .selectExpr(*on, "_hour", output_col, f"{output_col}.{time_col} AS {time_col}")
    )
    running_window = (
        Window.partitionBy(*on, "_hour")
        .orderBy(direction(time_col), asc_nulls_first("_asks"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.unionByName(carryover, allowMissingColumns=True).withColumn(
        output_col, nearest(output_col).over(running_window)
    )
    return (
        filled.filter("_asks")
        .unionByName(combined.filter(f"NOT ({has_key_and_time})"))
        .drop("_asks", "_hour")
    )
