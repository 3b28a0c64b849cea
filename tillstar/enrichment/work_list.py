"""Build the crawler's work list, one URL per product, from product events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, min_by

from tillstar import events as event_types
from tillstar.events import filter_by_type
from tillstar.functions.text import strip
from tillstar.sources.table import Table

log = logging.getLogger(__name__)

# Product event types in priority order, by how reliably their URL points to the product's own page.
PRODUCT_EVENTS = (
    event_types.PRODUCT_VIEW,
    event_types.OPTION_CHOICE,
    event_types.QUALITY_CHOICE,
    event_types.ADD_TO_CART,
    event_types.RECOMMENDATION_SHOWN,
    event_types.RECOMMENDATION_NOTICED,
    event_types.RECOMMENDATION_CLICKED,
)


def get_extracts_table(spark: SparkSession, folder: str) -> Table:
    """Return the JSON Lines extracts table under ``folder``, partitioned by event type."""
    return Table(spark, f"{folder}/extracts", "json", partition_by="source_event")


def get_work_list_table(spark: SparkSession, folder: str) -> Table:
    """Return the JSON Lines work list table under ``folder``."""
    return Table(spark, f"{folder}/work_list", "json")


def extract_product_urls(events: DataFrame) -> DataFrame:
    """Extract the product ID and URL from each product event. Recommendation clicks use the referrer URL."""
    is_recommendation_click = f"collection = '{event_types.RECOMMENDATION_CLICKED}'"
    return filter_by_type(events, *PRODUCT_EVENTS).selectExpr(
        "event_id",
        "collection AS source_event",
        f"if(NOT {is_recommendation_click} AND product_id <> '', product_id, viewing_product_id) AS product_id",
        f"if({is_recommendation_click}, referrer_url, current_url) AS url",
    )


def write_extracts(events: DataFrame, extracts: Table) -> dict[str, int]:
    """Overwrite all extracts with deduplicated rows in one pass and return the row count per event type."""
    observation = Observation()
    metrics = (
        expr(f"count_if(source_event = '{event_type}') AS {event_type}")
        for event_type in PRODUCT_EVENTS
    )
    extracts.replace(
        extract_product_urls(events).distinct().observe(observation, *metrics)
    )
    log.info("extracted product events: %s", observation.get)
    return observation.get


def select_preferred_urls(product_urls: DataFrame) -> DataFrame:
    """Select each product's URL from its highest-priority event type, breaking ties by lowest event ID."""
    priority_cases = " ".join(
        f"WHEN '{event_type}' THEN {rank}"
        for rank, event_type in enumerate(PRODUCT_EVENTS)
    )
    preferred_event = f"min(struct(CASE source_event {priority_cases} END AS trust, event_id, url, source_event)) AS first"
    return (
        product_urls.filter("product_id <> '' AND url <> ''")
        .groupBy("product_id")
        .agg(expr(preferred_event))
        .selectExpr("product_id", "first.url", "first.source_event")
    )


def write_work_list(extracts: Table, work_list: Table) -> dict[str, int]:
    """Rebuild the work list from the available extracts. A malformed line fails the job."""
    input_observation = Observation()
    output_observation = Observation()
    product_urls = extracts.read().observe(
        input_observation, expr("count(*) AS rows_read")
    )
    work_list.replace(
        select_preferred_urls(product_urls).observe(
            output_observation, expr("count(*) AS products")
        )
    )
    counts = {**input_observation.get, **output_observation.get}
    log.info("merged product extracts: %s", counts)
    return counts


def get_backlog(
    work_list: DataFrame, crawled: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return work list products, matched on trimmed ID, with no earlier successful crawl and no recorded fetch."""
    candidates = (
        work_list.select(
            strip("product_id").alias("product_id"),
            col("product_id").alias("listed_id"),
            "url",
        )
        .filter("product_id <> ''")
        .groupBy("product_id")
        .agg(min_by("url", "listed_id").alias("url"))
    )
    processed_ids = (
        crawled.filter("status = 'success'")
        .select("product_id")
        .union(fetches.select("product_id"))
    )
    return candidates.join(processed_ids.distinct(), "product_id", "left_anti")
