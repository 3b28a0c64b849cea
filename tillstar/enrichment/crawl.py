"""Extract product names from a crawler's stored HTTP responses.

Parsing HTML is by far the most expensive step, so one response per product is first selected using
only metadata columns, and only that page is parsed.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, percentile_approx, to_json

from tillstar.functions.html_titles import page_title
from tillstar.functions.text import strip
from tillstar.functions.urls import slug_name
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table

log = logging.getLogger(__name__)

# HTTP status codes for successful responses and for transient failures worth retrying.
SUCCESS_STATUS_CODES = (200, 201)
RETRYABLE_STATUS_CODES = (403, 429, 500, 502, 503, 504)

MAX_RETRIES = 3

# Number of batches in which a stage commits its results, regardless of data size.
NUM_BATCHES = 4

RESULT_COLUMNS = ("status", "product_name", "url", "final_url", "status_code", "reason")


def get_results_table(spark: SparkSession, folder: str, stage: str) -> Table:
    """Return the JSON Lines results table for the ``crawl`` or ``retry`` stage.

    Results are partitioned into ``status=success`` and ``status=failed``; the retry stage's failures
    are the dead-letter records. One commit covers both partitions and also serves as the progress
    checkpoint, so the outputs stay consistent and never duplicate a product.
    """
    return Table(spark, f"{folder}/{stage}", "json", partition_by="status")


def crawl(
    fetches: DataFrame,
    results: Table,
    work_list: DataFrame | None = None,
    batches: int = NUM_BATCHES,
) -> Counter:
    """Process each product's first request, optionally limited to ``work_list``, and return outcome counts.

    Results are committed in ``batches``, each as soon as it completes. Products already in ``results``
    are skipped, so an interrupted run loses only its in-flight batches.
    """
    selected_fetches = (
        fetches.filter("attempt = 0")
        .groupBy("product_id")
        .agg(F.min("fetch_id").alias("fetch_id"))
    )
    if work_list is not None:
        selected_fetches = selected_fetches.join(
            work_list.select(strip("product_id").alias("product_id")),
            "product_id",
            "left_semi",
        )
    return _process_fetch_batches(
        fetches, selected_fetches, results, batches, name_all_failures=False
    )


def retry(
    fetches: DataFrame, first_crawl: Table, results: Table, batches: int = NUM_BATCHES
) -> Counter:
    """Reprocess failed products using their first non-retryable response, falling back to the last attempt."""
    failures = first_crawl.read().filter("status = 'failed'")
    # Non-retryable responses rank first, by attempt. Retryable ones follow, latest attempt first.
    precedence = f"if(status_code NOT IN {RETRYABLE_STATUS_CODES}, attempt, {2 * MAX_RETRIES + 1} - attempt)"
    selected_fetches = (
        fetches.filter(f"attempt BETWEEN 1 AND {MAX_RETRIES}")
        .groupBy("product_id", "attempt")
        .agg(
            expr("min(fetch_id) AS fetch_id"),
            expr("min_by(status_code, fetch_id) AS status_code"),
        )
        .join(failures, "product_id", "left_semi")
        .groupBy("product_id")
        .agg(expr(f"min_by(fetch_id, {precedence}) AS fetch_id"))
    )
    return _process_fetch_batches(
        fetches, selected_fetches, results, batches, name_all_failures=True
    )


def parse_responses(responses: DataFrame, name_all_failures: bool = False) -> DataFrame:
    """Parse responses into results. ``method`` records whether the name came from the title or the URL slug.

    A successful HTTP response counts as a success if it yields either. A request with no response fails
    but gets a fallback name from its URL, as does every failure when ``name_all_failures`` is set.
    """
    is_http_success = f"(status_code IN {SUCCESS_STATUS_CODES}) IS TRUE"
    use_fallback_name = "true" if name_all_failures else "status_code IS NULL"
    with_titles = responses.withColumn(
        "title", page_title(expr(f"if({is_http_success}, html, NULL)")).title
    )
    page_url = expr(f"if({is_http_success}, if(final_url <> '', final_url, url), NULL)")
    requested_url = expr(f"if({use_fallback_name}, url, NULL)")
    return (
        with_titles.withColumn("found", coalesce("title", slug_name(page_url)))
        .withColumn("product_name", coalesce("found", slug_name(requested_url)))
        .selectExpr(
            "product_id",
            "attempt",
            "if(found IS NULL, 'failed', 'success') AS status",
            "product_name",
            "url",
            "final_url",
            "status_code",
            f"""CASE WHEN found IS NOT NULL THEN NULL
                     WHEN {is_http_success} THEN 'title_not_found'
                     WHEN status_code IS NULL THEN error
                     ELSE 'status_' || status_code END AS reason""",
            "CASE WHEN title IS NOT NULL THEN 'title' WHEN product_name IS NOT NULL THEN 'slug' END AS method",
        )
    )


def _process_fetch_batches(
    fetches: DataFrame,
    selected_fetches: DataFrame,
    results: Table,
    batches: int,
    name_all_failures: bool,
) -> Counter:
    """Parse and commit batches concurrently. Spark queues the jobs, so cores do not idle on straggler tasks."""
    if results.exists():
        selected_fetches = selected_fetches.join(
            results.read(), "product_id", "left_anti"
        )
    metrics = (
        "count(*) AS total",
        "count_if(status = 'success') AS success",
        "count_if(status = 'failed') AS error",
    )
    selected_fetches, batch_filters = _split_into_id_ranges(selected_fetches, batches)
    totals, commit_lock = Counter(), Lock()

    def process_batch(batch_filter: Column) -> None:
        observation = Observation()
        responses = fetches.filter(batch_filter).join(
            selected_fetches.filter(batch_filter), "fetch_id", "left_semi"
        )
        batch_results = parse_responses(responses, name_all_failures).observe(
            observation, *map(expr, metrics)
        )
        staged_folder = results.stage(batch_results)
        with commit_lock:
            results.commit([staged_folder], batch_results.schema, append=True)
            totals.update(observation.get)

    run_concurrently(
        results.spark,
        [partial(process_batch, batch_filter) for batch_filter in batch_filters],
    )
    log.info("settled products in %s: %s", results.path, dict(totals))
    return totals


def _split_into_id_ranges(
    selected_fetches: DataFrame, batches: int
) -> tuple[DataFrame, list[Column]]:
    """Materialize the selected fetches and build ``fetch_id`` range filters, so each batch scans only its pages."""
    observation = Observation()
    quantiles = [batch / batches for batch in range(batches)]
    boundaries = to_json(percentile_approx("fetch_id", quantiles)).alias("cuts")
    selected_fetches = materialize(
        selected_fetches.observe(observation, boundaries), "chosen_fetches"
    )
    starts = [
        -(2**63),
        *sorted(set(json.loads(observation.get["cuts"] or "[]")))[1:],
        2**63,
    ]
    return selected_fetches, [
        col("fetch_id").between(start, end - 1)
        for start, end in zip(starts, starts[1:])
    ]


def merge_crawl_results(first_crawl: DataFrame, retries: DataFrame) -> DataFrame:
    """Return each product's final result and its ``stage``. Retry results override the first crawl."""
    not_retried = first_crawl.join(retries, "product_id", "left_anti")
    return not_retried.withColumn("stage", lit("crawl")).unionByName(
        retries.withColumn("stage", lit("retry"))
    )


def count_outcomes(results: DataFrame) -> DataFrame:
    """Count products by stage, status, naming method and failure cause. Requests with no response share one cause."""
    cause = expr("if(status_code IS NULL, 'no_answer', reason) AS cause")
    return results.groupBy("stage", "status", "method", cause).agg(
        expr("count(*) AS products")
    )
