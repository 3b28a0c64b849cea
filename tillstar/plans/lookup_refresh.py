"""End-to-end refresh of the IP location and product lookups: geolocate, enrich, export, load, model and report."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame

from tillstar.enrichment.addresses import get_location_tables, write_locations
from tillstar.ingest.export import export_lookups, read_lookup_lines
from tillstar.ingest.landing import IP_LOCATION_ROUTE, PRODUCT_ROUTE
from tillstar.ingest.load import load_tables, require_loaded
from tillstar.plans.product_names import ProductEnrichment
from tillstar.plans.stages import run_stages
from tillstar.plans.warehouse import Warehouse
from tillstar.quality.star_schema import SALES_FACT_TABLE
from tillstar.reports.revenue import summarize
from tillstar.sources.inputs import RawLayer, read_input
from tillstar.warehouse.dimensions import LOCATION_COLUMNS

_MEASURES = ("lines", "units", "revenue_usd")


def refresh_lookups(
    events: DataFrame,
    ip_ranges: DataFrame,
    fetches: DataFrame,
    monthly_rates: DataFrame,
    base_dir: str,
) -> DataFrame:
    """Rebuild IP locations and product names under ``base_dir``, then return sales by location and product.

    Each stage reads the previous stage's stored output. A failed stage raises, and rerunning with the same
    directory resumes from it. Each lookup version has its own landing directory, so it overwrites the previous
    version in the raw tables instead of being appended.
    """
    spark = events.sparkSession
    raw_dir = f"{base_dir}/raw"
    locations, processed_ips = get_location_tables(spark, f"{base_dir}/places")
    enrichment = ProductEnrichment(spark, f"{base_dir}/names")
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")

    def get_landing_dir() -> str:
        version_hash = sha256(
            " ".join(locations.folders() + enrichment.published.folders()).encode()
        )
        return f"{base_dir}/landing/{version_hash.hexdigest()[:16]}"

    def export_to_landing() -> None:
        lines = read_lookup_lines(locations, IP_LOCATION_ROUTE).union(
            read_lookup_lines(enrichment.published, PRODUCT_ROUTE)
        )
        if rejected_files := export_lookups(lines, get_landing_dir()).rejected_files:
            raise RuntimeError(f"{rejected_files} lookup files have bad lines")

    def build_models() -> None:
        lookups = (
            read_input(spark, raw_dir, route.table)
            for route in (IP_LOCATION_ROUTE, PRODUCT_ROUTE)
        )
        warehouse.build_star_schema(
            RawLayer(events, *lookups, monthly_rates), rebuild=True
        )

    stages = {
        "locate": lambda: write_locations(events, ip_ranges, locations, processed_ips),
        "enrich": lambda: enrichment.run(events, fetches),
        "export": export_to_landing,
        "load": lambda: require_loaded(
            load_tables(
                spark, get_landing_dir(), raw_dir, [IP_LOCATION_ROUTE, PRODUCT_ROUTE]
            )
        ),
        "model": build_models,
    }
    run_stages(spark, base_dir, stages)
    return sales_by_place_and_product(warehouse)


def sales_by_place_and_product(warehouse: Warehouse) -> DataFrame:
    """Return lines, units and revenue by location and product, aggregating before the dimension joins."""
    totals = summarize(
        warehouse.table(SALES_FACT_TABLE).read(),
        ["location_key", "product_key"],
        _MEASURES,
    )
    attributes = {
        "location": LOCATION_COLUMNS,
        "product": ("product_id", "product_name"),
    }
    enriched_df = warehouse.with_attributes(
        totals, attributes, spread_by="location_key, product_key"
    )
    return enriched_df.select(
        "location_key", "product_id", *LOCATION_COLUMNS, "product_name", *_MEASURES
    )
