"""Data quality checks, profiles and audits over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.warehouse import Warehouse
from tillstar.quality import audits, profiles
from tillstar.quality.star_schema import find_failures_before_dedup
from tillstar.sources.inputs import (
    RawLayer,
    input_path,
    read_events,
    read_input,
    read_monthly_rates,
    find_stored_input,
)
from tillstar.sources.scratch import new_scratch_path
from tillstar.warehouse.sales import read_sales

RAW_TABLES = ("raw_event", "raw_ip_location", "raw_product")

_EVENT_ID_COLUMNS = "event_id collection time_stamp ip user_id_db device_id store_id product_id order_id".split()


def dq_declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fresh star schema and return the failure count of each declared check."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.build_star_schema(RawLayer.read(spark, data_dir))
    return warehouse.run_tests().results


def dq_fact_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales lines that violate the grain or have a null key or negative amount, before deduplication."""
    events_df = read_events(spark, data_dir)
    ip_locations_df = read_input(spark, data_dir, "raw_ip_location")
    return find_failures_before_dedup(
        events_df, ip_locations_df, read_monthly_rates(spark, data_dir)
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw layer, distinguishing exact duplicates from conflicting rows."""
    return audits.find_duplicate_keys(
        *(read_input(spark, data_dir, name) for name in RAW_TABLES)
    )


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses, products and currency-month pairs in events that are missing from the lookup tables."""
    return audits.find_orphan_keys(RawLayer.read(spark, data_dir))


def ip_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many event rows match an IP address in the location table."""
    return audits.compute_ip_match_rate(
        read_events(spark, data_dir), read_input(spark, data_dir, "raw_ip_location")
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkouts whose lines would fan out in a naive join, and by how much."""
    return audits.find_join_fanout(
        read_events(spark, data_dir), read_input(spark, data_dir, "raw_ip_location")
    )


def price_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cart lines whose displayed price is lost or parsed incorrectly in staging."""
    return audits.find_price_issues(read_events(spark, data_dir))


def currency_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency code for each displayed label and whether it can be converted to USD."""
    return audits.profile_currency_labels(
        read_events(spark, data_dir), read_monthly_rates(spark, data_dir)
    )


def order_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late orders arrive in the raw layer, to show what a given lookback window would cover."""
    return audits.compute_arrival_delays(read_sales(spark, data_dir))


def profile_raw_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts for the event table's main columns."""
    distinct_columns = (
        "event_id",
        "collection",
        "ip",
        "user_id_db",
        "product_id",
        "order_id",
    )
    return profiles.profile_table(
        read_events(spark, data_dir), _EVENT_ID_COLUMNS, distinct_columns
    )


def profile_raw_ip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts for every column of the location table."""
    locations_df = read_input(spark, data_dir, "raw_ip_location")
    return profiles.profile_table(
        locations_df, locations_df.columns, locations_df.columns
    )


def profile_raw_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and exact distinct counts for the product table's main columns."""
    return profiles.profile_table(
        read_input(spark, data_dir, "raw_product"),
        ("product_id", "product_name", "url", "status_code", "status"),
        ("product_id", "product_name", "status_code", "status"),
    )


def approx_profile_raw_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event table in a single pass, with approximate distinct counts."""
    return profiles.profile_table_approx(
        read_events(spark, data_dir), [*_EVENT_ID_COLUMNS, "current_url"]
    )


def raw_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw tables' columns and types from their merged file schemas rather than their declared schemas."""

    def read_with_stored_schema(name: str) -> DataFrame:
        stored_table = find_stored_input(spark, data_dir, name)
        return (
            stored_table.read()
            if stored_table
            else spark.read.parquet(input_path(data_dir, name), mergeSchema=True)
        )

    return profiles.describe_schemas(
        spark, {name: read_with_stored_schema(name) for name in RAW_TABLES}
    )


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct events and late events per export date and event type."""
    return profiles.count_loaded_events(read_events(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the raw payloads, per event type."""
    return profiles.profile_payload_fields(read_events(spark, data_dir))
