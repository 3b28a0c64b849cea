"""Visitor behavior queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.behavior import customers, products, visits
from tillstar.sources.inputs import read_events, read_monthly_rates
from tillstar.sources.table import materialize_as_table
from tillstar.warehouse.sales import read_sales


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events with a 30-minute inactivity timeout and materialize the result."""
    return materialize_as_table(
        visits.sessionize(read_events(spark, data_dir)), "device_sessions"
    )


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices per store that view a product, add to cart and check out, in that order."""
    return visits.compute_conversion_funnel(read_events(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute checkouts and revenue to the device's last campaign touch within a seven-day lookback window."""
    return visits.compute_last_touch_attribution(
        read_events(spark, data_dir), read_monthly_rates(spark, data_dir)
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active devices per store from materialized daily sketches."""
    sketches_df = materialize_as_table(
        visits.daily_device_sketches(read_events(spark, data_dir)),
        "daily_device_sketches",
    )
    return visits.estimate_active_devices(sketches_df)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly purchase retention for cohorts defined by first-purchase week."""
    return customers.compute_cohort_retention(read_events(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_metrics(read_sales(spark, data_dir))
    )


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer accounts and devices to person IDs and materialize the mapping."""
    return materialize_as_table(
        customers.persons(read_events(spark, data_dir)), "persons"
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate browsing and sales metrics per product."""
    return products.compute_product_performance(
        read_events(spark, data_dir), read_sales(spark, data_dir)
    )


def recommendation_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each product page's recommendations are shown, noticed and clicked."""
    return products.compute_recommendation_rates(read_events(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that were bought together at least twice, with their lift."""
    return products.find_copurchased_pairs(read_events(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over transitions between product pages."""
    return products.compute_navigation_rank(read_events(spark, data_dir))
