"""Entry points that run each multi-stage job once, reading a data directory and writing to a new scratch directory."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.governance.views import ADMIN, VIEWER, visible_values
from tillstar.plans.daily_revenue import run_daily_revenue_pipeline
from tillstar.plans.lookup_refresh import refresh_lookups
from tillstar.plans.product_names import ProductEnrichment
from tillstar.plans.warehouse import Warehouse
from tillstar.sources.inputs import read_events, read_input
from tillstar.sources.rate_lists import RATE_TABLES, write_rates_csv
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.table import create_scratch_table
from tillstar.warehouse.incremental import build_run_schedule
from tillstar.warehouse.queries import RUN_DAYS


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging views, dimensions, facts and snapshot, run the tests, and return row counts per model."""
    return _build_warehouse(spark, data_dir, RUN_DAYS[-1:]).row_counts()


def serve_warehouse_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reopen a built warehouse in a new session and list the values each SQL view exposes to admins and viewers."""
    session = spark.newSession()
    warehouse = Warehouse(
        session, _build_warehouse(spark, data_dir, RUN_DAYS[-1:]).folder
    )
    role_dfs = [
        visible_values(
            {name: session.table(name) for name in warehouse.register_views(role)}, role
        )
        for role in (ADMIN, VIEWER)
    ]
    return (
        create_scratch_table(spark, "visible_values")
        .replace(reduce(DataFrame.union, role_dfs))
        .read()
    )


def warehouse_test_history(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Build a warehouse incrementally and return the test suite and sales fact test results for every run."""
    return _build_warehouse(spark, data_dir, run_days).table("test_history").read()


def publish_dashboard_sales(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Build a warehouse incrementally and publish its sales lines with attributes from all seven dimensions."""
    return _build_warehouse(spark, data_dir, run_days).publish_dashboard_sales()


def enrich_products_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run product events through extract, merge, crawl, retry and publish, and return each product's status."""
    enrichment = ProductEnrichment(spark, new_scratch_path(spark, "enrichment"))
    enrichment.run(
        read_events(spark, data_dir), read_input(spark, data_dir, "page_fetches")
    )
    return enrichment.status()


def documents_to_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily USD revenue from the source documents via landing, the raw layer and the star schema."""
    table_names = (
        "source_docs",
        "raw_ip_location",
        "raw_product",
        "exchange_rate_monthly",
    )
    inputs = [read_input(spark, data_dir, name) for name in table_names]
    return run_daily_revenue_pipeline(
        *inputs, new_scratch_path(spark, "documents_to_revenue")
    )


def refresh_lookups_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, export, load and model both lookups, then return sales by location and product."""
    table_names = ("raw_event", "ip_ranges", "page_fetches", "exchange_rate_monthly")
    inputs = [read_input(spark, data_dir, name) for name in table_names]
    return refresh_lookups(*inputs, new_scratch_path(spark, "lookup_refresh"))


def _build_warehouse(
    spark: SparkSession, data_dir: str, run_days: Sequence[date]
) -> Warehouse:
    """Create a warehouse and run one build per day in ``run_days``, using the events exported as of that day."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    events, *lookups = (
        read_input(spark, data_dir, name)
        for name in ("raw_event", "raw_ip_location", "raw_product")
    )
    rate_paths = [
        write_rates_csv(
            read_input(spark, data_dir, name), f"{warehouse.folder}/rate_lists/{name}"
        )
        for name in RATE_TABLES
    ]
    for run in build_run_schedule(run_days):
        warehouse.build(run.visible(events), *lookups, *rate_paths, run=run.number)
    return warehouse
