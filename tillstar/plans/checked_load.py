"""Load newly landed files and run data quality checks on the resulting raw tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.quality import queries as checks
from tillstar.quality.audits import DUPLICATE_CHECKS
from tillstar.sources.inputs import read_events
from tillstar.sources.table import Table
from tillstar.streaming.raw_layer import load_arrivals

_ONE_ROW_CHECKS = (
    checks.profile_raw_event,
    checks.profile_raw_ip_location,
    checks.profile_raw_product,
    checks.ip_match_rate,
)
_NESTED_FIELDS = ("option", "cart_products")


def load_and_check(
    spark: SparkSession, landing_dir: str, raw_dir: str, day: date | None = None
) -> DataFrame:
    """Append newly landed files, then write and return the results of ``check_raw_layer``."""
    load_arrivals(spark, landing_dir, raw_dir, day=day)
    return (
        Table(spark, f"{raw_dir}/check_results")
        .replace(check_raw_layer(spark, raw_dir))
        .read()
    )


def check_raw_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report profiles, IP match rate, duplicate keys, late events and array sizes as ``(check_name, metric, value)``."""
    summaries = {check.__name__: check(spark, raw_dir) for check in _ONE_ROW_CHECKS}
    summaries["dq_duplicate_keys"] = checks.dq_duplicate_keys(
        spark, raw_dir
    ).selectExpr(
        *(f"count_if(check_name = '{key}') AS {key}" for key in DUPLICATE_CHECKS)
    )
    summaries["nested_fields"] = read_events(spark, raw_dir).selectExpr(
        *(
            f"coalesce(sum(array_size({field})), 0) AS {field}"
            for field in _NESTED_FIELDS
        )
    )
    metrics = {
        name: df.unpivot([], None, "metric", "value") for name, df in summaries.items()
    }
    late_event_counts = (
        checks.event_type_counts(spark, raw_dir)
        .groupBy("collection")
        .sum("late_events")
    )
    metrics["event_type_counts"] = late_event_counts.toDF("metric", "value")
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' AS check_name", "*") for name, df in metrics.items()),
    )
