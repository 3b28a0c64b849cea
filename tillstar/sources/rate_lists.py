"""Manually maintained exchange rate tables, stored as CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.sources.schemas import record
from tillstar.sources.table import FORMAT_OPTIONS

RATE_TABLES = ("exchange_rate", "exchange_rate_monthly")

# An explicit null marker distinguishes an empty currency code from a null one.
_CSV_OPTIONS = {**FORMAT_OPTIONS["csv"], "nullValue": r"\N"}


def write_rates_csv(rates_df: DataFrame, path: str) -> str:
    """Write an exchange rate table as editable CSV and return the path."""
    rates_df.write.options(**_CSV_OPTIONS).csv(path)
    return path


def read_rates_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exchange rate CSV. The header must match ``schema``; values that cannot be cast become null."""
    raw_df = (
        spark.read.schema(record(*schema.names))
        .options(**_CSV_OPTIONS, enforceSchema="false")
        .csv(path)
    )
    return raw_df.select(
        *(
            raw_df[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )
