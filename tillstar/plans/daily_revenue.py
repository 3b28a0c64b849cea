"""End-to-end pipeline from source documents through landing, raw layer and star schema to daily revenue."""

from pyspark.sql import DataFrame

from tillstar.ingest.export import export_events
from tillstar.ingest.landing import EVENT_ROUTE
from tillstar.ingest.load import load_tables, require_loaded
from tillstar.plans.stages import run_stages
from tillstar.plans.warehouse import Warehouse
from tillstar.quality.star_schema import SALES_FACT_TABLE
from tillstar.reports.revenue import revenue_per_day
from tillstar.sources.inputs import RawLayer, read_events


def run_daily_revenue_pipeline(
    documents: DataFrame,
    ip_locations: DataFrame,
    products: DataFrame,
    monthly_rates: DataFrame,
    base_dir: str,
) -> DataFrame:
    """Export, load and model the documents under ``base_dir``, then return daily revenue from the sales fact table.

    Raises if a stage fails. Rerunning with the same directory resumes from that stage.
    """
    spark = documents.sparkSession
    landing_dir = f"{base_dir}/landing"
    raw_dir = f"{base_dir}/raw"
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")

    def load_raw_events() -> None:
        require_loaded(load_tables(spark, landing_dir, raw_dir, [EVENT_ROUTE]))

    def build_models() -> None:
        events = read_events(spark, raw_dir).filter("event_id IS NOT NULL")
        warehouse.build_star_schema(
            RawLayer(events, ip_locations, products, monthly_rates), rebuild=True
        )

    run_stages(
        spark,
        base_dir,
        {
            "export": lambda: export_events(documents, landing_dir),
            "load": load_raw_events,
            "model": build_models,
        },
    )
    return revenue_per_day(warehouse.table(SALES_FACT_TABLE).read())
