"""Read the text tables in a data directory with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from Parquet."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))
