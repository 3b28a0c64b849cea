"""Warehouse models, each built independently from a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources import schemas
from tillstar.sources.inputs import read_events, read_input, read_monthly_rates
from tillstar.sources.rate_lists import read_rates_csv, write_rates_csv
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.table import create_scratch_table, materialize_as_table
from tillstar.warehouse import (
    customer_history,
    dimensions,
    facts,
    incremental,
    keys,
    staging,
)
from tillstar.warehouse.sales import LINE_KEY, dollar_sales, read_sales

# Default run dates for replaying the incremental jobs.
RUN_DAYS = (date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1))


def stg_checkout_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage successful checkouts with warehouse column names and typed UTC and local timestamps."""
    return staging.stage_checkouts(read_events(spark, data_dir))


def stg_cart_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten checkout carts into lines with a numeric price and a currency code."""
    return staging.stage_cart_lines(read_events(spark, data_dir))


def event_options_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product option selected in an event."""
    return staging.stage_options(read_events(spark, data_dir))


def stg_ip_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage IP geolocation records with warehouse column names."""
    return staging.stage_ip_locations(read_input(spark, data_dir, "raw_ip_location"))


def stg_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage crawled products with warehouse column names."""
    return staging.stage_products(read_input(spark, data_dir, "raw_product"))


def stg_exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the flat exchange rates through CSV and materialize them, preserving all nine decimal places."""
    csv_path = write_rates_csv(
        read_input(spark, data_dir, "exchange_rate"),
        new_scratch_path(spark, "flat_rate_list"),
    )
    return materialize_as_table(
        read_rates_csv(spark, csv_path, schemas.FLAT_RATE_SCHEMA), "exchange_rate"
    )


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw event table, including duplicates."""
    return staging.count_rows(read_events(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with dense surrogate keys and current email addresses."""
    return _materialize_dimension(
        keys.CUSTOMER, dimensions.customers(read_events(spark, data_dir))
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from products in events or carts, enriched with crawled details."""
    crawled = read_input(spark, data_dir, "raw_product")
    return _materialize_dimension(
        keys.PRODUCT, dimensions.products(read_events(spark, data_dir), crawled)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with calendar attributes for each date in events or monthly rates."""
    event_dates = dimensions.count_events_per_day(read_events(spark, data_dir))
    return _materialize_model(
        dimensions.build_date_dimension(
            event_dates, read_monthly_rates(spark, data_dir)
        ),
        "dim_date",
        facts.DATES_SOURCE,
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension from the distinct locations in IP geolocation records."""
    return _materialize_dimension(
        keys.LOCATION,
        dimensions.locations(read_input(spark, data_dir, "raw_ip_location")),
    )


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension with the latest user agent and resolution, and first and last seen timestamps."""
    return _materialize_dimension(
        keys.DEVICE, dimensions.devices(read_events(spark, data_dir))
    )


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension with each store's latest domain and the name derived from it."""
    return _materialize_dimension(
        keys.STORE, dimensions.stores(read_events(spark, data_dir))
    )


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension from checkout carts and monthly rates, with names and symbols."""
    members = dimensions.build_currency_dimension(
        read_events(spark, data_dir), read_monthly_rates(spark, data_dir)
    )
    return _materialize_dimension(keys.CURRENCY, members)


def dim_device_stable_keys(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Return device surrogate keys that are stable across runs, with the run that assigned each key."""
    events = read_events(spark, data_dir)
    registry = keys.SurrogateKeyRegistry(
        spark, new_scratch_path(spark, "dimension_keys")
    )
    for run in incremental.build_run_schedule(run_days):
        registry.register(
            keys.build_member_ids({keys.DEVICE: run.new(events)}), run.number
        )
    return registry.entries(keys.DEVICE).selectExpr(
        "member_id AS device_id", "member_key AS device_key", "first_run"
    )


def fact_exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly USD rate fact with foreign keys to the currency and date dimensions."""
    rates = read_monthly_rates(spark, data_dir)
    currency_keys = keys.CURRENCY.numbered(
        dimensions.extract_currency_codes(
            read_events(spark, data_dir), rates
        ).distinct()
    )
    return _materialize_model(
        facts.build_exchange_rate_fact(rates, currency_keys),
        "fact_exchange_rate",
        facts.RATES_SOURCE,
    )


def fact_sales_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: one row per cart line of a successful checkout, with dimension keys and USD amounts."""
    return _replay_sales_loads(spark, data_dir, RUN_DAYS[-1:], timedelta()).selectExpr(
        *facts.SALES_FACT_COLUMNS
    )


def fact_sales_incremental(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Build the sales fact incrementally, loading only orders newer than the watermark on each run."""
    return _replay_sales_loads(spark, data_dir, run_days, timedelta()).selectExpr(
        *LINE_KEY,
        "first_run AS load_run",
        "order_id",
        "product_id",
        "currency_code",
        "order_qty",
        "sales_amount",
        "sales_amount_usd",
        "order_datetime_utc",
    )


def fact_sales_upsert_lookback(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Build the sales fact incrementally, upserting a seven-day lookback window to capture late-arriving orders."""
    return _replay_sales_loads(spark, data_dir, run_days, timedelta(days=7)).selectExpr(
        *LINE_KEY,
        "first_run",
        "last_run",
        "order_id",
        "order_qty",
        "sales_amount_usd",
        "order_datetime_utc",
    )


def fact_rate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines after backfilling missing exchange rates from prior months or flat rates."""
    rates = read_monthly_rates(spark, data_dir)
    table = create_scratch_table(spark, "sales_lines").replace(
        dollar_sales(read_events(spark, data_dir), rates)
    )
    incremental.backfill_rates(
        table, rates, read_input(spark, data_dir, "exchange_rate")
    )
    return table.read().select(
        *LINE_KEY,
        "currency_code",
        "rate_source",
        "exchange_rate_to_usd",
        "sales_amount_usd",
    )


def customer_snapshot(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Build the SCD Type 2 history of buyer emails from successive snapshot runs."""
    events = read_events(spark, data_dir)
    history = create_scratch_table(spark, "customer_snapshot")
    for run in incremental.build_run_schedule(run_days):
        customer_history.snapshot_buyers(history, run.visible(events), run.at)
    return history.read().selectExpr(
        "customer_id", "valid_from", "valid_to", "email_address"
    )


def customer_email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of customer emails in event time."""
    return materialize_as_table(
        customer_history.build_email_history(read_events(spark, data_dir)),
        "customer_email_history",
    )


def sales_with_email_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with the customer's email as of the order time and their current email."""
    sales = read_sales(spark, data_dir)
    return customer_history.join_emails_as_of_order(
        sales, customer_email_history(spark, data_dir)
    )


def _replay_sales_loads(
    spark: SparkSession, data_dir: str, run_days: Sequence[date], lookback: timedelta
) -> DataFrame:
    inputs = (
        read_input(spark, data_dir, name)
        for name in ("raw_event", "raw_ip_location", "exchange_rate_monthly")
    )
    output_dir = new_scratch_path(spark, "sales_fact")
    return incremental.replay_sales_loads(
        *inputs, output_dir, incremental.build_run_schedule(run_days), lookback
    ).read()


def _materialize_dimension(dimension: keys.Dimension, members: DataFrame) -> DataFrame:
    return _materialize_model(
        dimension.numbered(members), dimension.table, dimension.record_source
    )


def _materialize_model(df: DataFrame, table_name: str, record_source: str) -> DataFrame:
    return materialize_as_table(
        facts.add_audit_columns(df, record_source), table_name
    ).drop("loaded_at", "record_source")
