"""Queries that run each streaming job until all available events in a data directory are processed."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.inputs import input_path, read_input, read_monthly_rates
from tillstar.sources.table import create_scratch_table
from tillstar.streaming import carts, devices, raw_layer, sales
from tillstar.streaming.runner import read_event_stream


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated event table."""
    deduped = raw_layer.stream_deduplicated_events(
        _read_raw_event_stream(spark, data_dir),
        create_scratch_table(spark, "clean_events"),
    ).read()
    return deduped.selectExpr(
        "event_id",
        "collection",
        "time_stamp",
        "device_id",
        "store_id",
        "order_id",
        "export_date",
    )


def stream_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sales lines enriched with country and USD amount."""
    ip_locations = read_input(spark, data_dir, "raw_ip_location")
    rates = read_monthly_rates(spark, data_dir)
    return sales.upsert_sales_lines(
        _read_raw_event_stream(spark, data_dir),
        ip_locations,
        rates,
        create_scratch_table(spark, "live_sales"),
    ).read()


def stream_hourly_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts, units and USD revenue per store and UTC hour."""
    target = create_scratch_table(spark, "hourly_revenue")
    return sales.upsert_hourly_revenue(
        _read_raw_event_stream(spark, data_dir),
        read_monthly_rates(spark, data_dir),
        target,
    ).read()


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest browser and screen resolution, and its first-seen and last-seen times."""
    return devices.keep_device_state(
        _read_raw_event_stream(spark, data_dir),
        create_scratch_table(spark, "device_state"),
    ).read()


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions, merging those bridged by late events."""
    return devices.keep_sessions(
        _read_raw_event_stream(spark, data_dir),
        create_scratch_table(spark, "live_sessions"),
    ).read()


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart addition, either matched to a purchase within a day or marked as abandoned."""
    outcomes = carts.keep_cart_outcomes(
        _read_raw_event_stream(spark, data_dir),
        create_scratch_table(spark, "cart_outcomes"),
    )
    return outcomes.read().drop("added_at")


def _read_raw_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_stream(spark, input_path(data_dir, "raw_event"))
