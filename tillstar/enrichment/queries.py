"""Standalone queries that run each enrichment step against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.enrichment import addresses, crawl, work_list
from tillstar.functions.html_titles import page_title
from tillstar.functions.urls import slug_name
from tillstar.operators.sizing import repartition_if_small
from tillstar.sources.inputs import read_events, read_input
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.table import Table


def extract_product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product event's product ID and URL, partitioned by event type, and return the written rows."""
    extracts = work_list.get_extracts_table(
        spark, new_scratch_path(spark, "enrichment")
    )
    work_list.write_extracts(read_events(spark, data_dir), extracts)
    return extracts.read()


def merge_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawler's work list by deduplicating the extracts to one URL per product."""
    folder = new_scratch_path(spark, "enrichment")
    extracts = work_list.get_extracts_table(spark, folder)
    products = work_list.get_work_list_table(spark, folder)
    work_list.write_extracts(read_events(spark, data_dir), extracts)
    work_list.write_work_list(extracts, products)
    return products.read()


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that a new or restarted crawl still has to request."""
    products = work_list.select_preferred_urls(
        work_list.extract_product_urls(read_events(spark, data_dir))
    )
    crawled = read_input(spark, data_dir, "raw_product")
    fetches = read_input(spark, data_dir, "page_fetches")
    return work_list.get_backlog(products, crawled, fetches)


def crawl_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product name or failure reason from each product's first request."""
    results = crawl.get_results_table(
        spark, new_scratch_path(spark, "enrichment"), "crawl"
    )
    crawl.crawl(read_input(spark, data_dir, "page_fetches"), results)
    return results.read().selectExpr("product_id", *crawl.RESULT_COLUMNS)


def retry_failed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of up to three retries for each product that failed the first crawl."""
    _, retries = _crawl_and_retry(spark, data_dir)
    return retries.selectExpr("product_id", "attempt", *crawl.RESULT_COLUMNS)


def crawl_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final crawl outcomes by stage, status, naming method and failure cause."""
    return crawl.count_outcomes(
        crawl.merge_crawl_results(*_crawl_and_retry(spark, data_dir))
    )


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product title of every stored page and which of the seven extraction rules matched."""
    pages = repartition_if_small(read_input(spark, data_dir, "page_fetches"))
    return pages.select("fetch_id", page_title("html").alias("found")).selectExpr(
        "fetch_id", "found.*"
    )


def url_slug_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a readable fallback name from the slug of each distinct visited URL."""
    urls = (
        read_events(spark, data_dir)
        .selectExpr("current_url AS url")
        .filter("url IS NOT NULL")
        .distinct()
    )
    return urls.withColumn("slug_name", slug_name("url"))


def export_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct visitor IPs as sorted JSON Lines and return the written rows."""
    export_table = Table(spark, new_scratch_path(spark, "addresses"), "json")
    addresses.export_addresses(read_events(spark, data_dir), export_table)
    return export_table.read()


def map_ip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct visitor IP to a country, region and city, writing both JSON Lines and CSV."""
    events = read_events(spark, data_dir)
    ip_ranges = read_input(spark, data_dir, "ip_ranges")
    results_table, located_table = addresses.get_location_tables(
        spark, new_scratch_path(spark, "locations")
    )
    addresses.write_locations(events, ip_ranges, results_table, located_table)
    return results_table.read()


def ip_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored IPs whose location differs in the current version of the IP ranges."""
    stored_locations = read_input(spark, data_dir, "raw_ip_location")
    ip_ranges = read_input(spark, data_dir, "ip_ranges")
    return addresses.find_location_changes(stored_locations, ip_ranges)


def _crawl_and_retry(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    folder = new_scratch_path(spark, "enrichment")
    fetches = read_input(spark, data_dir, "page_fetches")
    first_crawl = crawl.get_results_table(spark, folder, "crawl")
    retries = crawl.get_results_table(spark, folder, "retry")
    crawl.crawl(fetches, first_crawl)
    crawl.retry(fetches, first_crawl, retries)
    return first_crawl.read(), retries.read()
