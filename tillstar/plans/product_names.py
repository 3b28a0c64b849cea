"""End-to-end product enrichment: extract, merge, crawl, retry and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.enrichment import crawl, work_list
from tillstar.functions.text import strip
from tillstar.plans.stages import run_stages
from tillstar.sources.schemas import PRODUCT_SCHEMA
from tillstar.sources.table import Table


class ProductEnrichment:
    """Enrichment pipeline with stage outputs under one directory. ``published`` uses the raw product schema."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self.extracts = work_list.get_extracts_table(spark, base_dir)
        self.work_list = work_list.get_work_list_table(spark, base_dir)
        self.first_crawl = crawl.get_results_table(spark, base_dir, "crawl")
        self.retries = crawl.get_results_table(spark, base_dir, "retry")
        self.published = Table(spark, f"{base_dir}/published", "json")

    def run(
        self,
        events: DataFrame,
        fetches: DataFrame,
        num_batches: int = crawl.NUM_BATCHES,
    ) -> list[str]:
        """Run the pipeline, resuming an interrupted run if there is one, and return the executed stage names."""
        stages = {
            "extract": lambda: work_list.write_extracts(events, self.extracts),
            "merge": lambda: work_list.write_work_list(self.extracts, self.work_list),
            "crawl": lambda: crawl.crawl(
                fetches, self.first_crawl, self.work_list.read(), num_batches
            ),
            "retry": lambda: crawl.retry(
                fetches, self.first_crawl, self.retries, num_batches
            ),
            "publish": lambda: self.published.replace(
                self._outcomes().filter("status = 'success'").to(PRODUCT_SCHEMA)
            ),
        }
        return run_stages(self._spark, self._folder, stages)

    def status(self) -> DataFrame:
        """Return each work list product with its status (``pending`` if never fetched) and the stage that set it."""
        return self._outcomes().selectExpr(
            "product_id",
            "listed_url AS url",
            "stage",
            "nvl(status, 'pending') AS status",
            "product_name",
            "reason",
        )

    def _outcomes(self) -> DataFrame:
        """Join the final crawl results, keyed by trimmed product ID, back to the original IDs used in events."""
        work_list_df = self.work_list.read().withColumnRenamed("url", "listed_url")
        results = crawl.merge_crawl_results(
            self.first_crawl.read(), self.retries.read()
        )
        results = results.withColumnRenamed("product_id", "crawled_id")
        return work_list_df.withColumn("crawled_id", strip("product_id")).join(
            results, "crawled_id", "left"
        )
