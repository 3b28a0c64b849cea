"""Dashboard reports computed directly from a data directory, without a materialized warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.reports import bestsellers, revenue
from tillstar.sources.inputs import read_events, read_input, read_monthly_rates
from tillstar.sources.scratch import materialize_if_large
from tillstar.sources.table import materialize_as_table
from tillstar.warehouse.dimensions import stores
from tillstar.warehouse.sales import (
    checkout_totals,
    read_sales,
    sales_lines,
    with_usd_amounts,
    with_locations,
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs: revenue, orders, customers and products sold."""
    return revenue.revenue_kpis(read_sales(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD revenue and orders per calendar month."""
    return revenue.by_month(read_sales(spark, data_dir))


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD revenue, units and orders per store."""
    return revenue.by_store(
        read_sales(spark, data_dir), stores(read_events(spark, data_dir))
    )


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD revenue and orders per buyer country."""
    return revenue.by_country(_read_sales_with_locations(spark, data_dir, "order_id"))


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD revenue and orders per country and region."""
    return revenue.revenue_per_region(
        _read_sales_with_locations(spark, data_dir, "order_id")
    )


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct purchasing customers per country."""
    return revenue.customers_by_country(
        _read_lines_with_locations(spark, data_dir, "customer_id")
    )


def revenue_by_option(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per product option selected on sales lines."""
    lines_df = sales_lines(read_events(spark, data_dir), with_options=True)
    return revenue.revenue_per_option(
        with_usd_amounts(lines_df, read_monthly_rates(spark, data_dir))
    )


def orders_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checkouts and revenue per store, local weekday and local hour."""
    return revenue.revenue_per_local_hour(read_sales(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize totals for every combination of the dashboard's month, store and country filters."""
    sales_df = _read_sales_with_locations(
        spark, data_dir, "store_id", "order_id", "customer_id"
    )
    return materialize_as_table(revenue.cube(sales_df), "revenue_cube")


def store_daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per store, with a 7-day rolling sum and a running total."""
    return revenue.daily_store_trend(read_sales(spark, data_dir))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, deduplicating checkout events caused by page reloads."""
    events_df = read_events(spark, data_dir)
    rates_df = read_monthly_rates(spark, data_dir)
    return revenue.orders(
        checkout_totals(events_df, rates_df, "order_id", "store_id", "time_stamp")
    )


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of checkout value per store."""
    return revenue.checkout_value_percentiles(read_sales(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by USD revenue."""
    raw_products_df = read_input(spark, data_dir, "raw_product")
    return bestsellers.top_products(
        read_sales(spark, data_dir), raw_products_df, "revenue_usd"
    )


def top_products_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by quantity sold."""
    raw_products_df = read_input(spark, data_dir, "raw_product")
    return bestsellers.top_products(
        read_sales(spark, data_dir), raw_products_df, "units"
    )


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top three products by revenue and their share of the country's total."""
    return bestsellers.top_products_per_country(
        _read_sales_with_locations(spark, data_dir, "product_id")
    )


def _read_sales_with_locations(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    lines_df = _read_lines_with_locations(
        spark,
        data_dir,
        "order_date",
        "currency_code",
        "unit_price",
        "sales_amount",
        *columns
    )
    return with_usd_amounts(lines_df, read_monthly_rates(spark, data_dir))


def _read_lines_with_locations(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    lines_df = sales_lines(read_events(spark, data_dir)).select(
        "event_id", "ip_address", *columns
    )
    return with_locations(
        materialize_if_large(lines_df, "sales_lines"),
        read_input(spark, data_dir, "raw_ip_location"),
    )
