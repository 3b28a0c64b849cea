"""Read input tables from a data directory by name.

A name resolves to a loaded table at ``<table>``, an exchange rate file ``<table>.csv``, or ``<table>.parquet``.
This lets every batch query also run on the raw layer maintained by the loaders.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.sources import schemas
from tillstar.sources.files import FileSystem
from tillstar.sources.rate_lists import RATE_TABLES, read_rates_csv
from tillstar.sources.table import Table


def input_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if stored_table := find_stored_input(spark, data_dir, table_name):
        return stored_table.read()
    if table_name in RATE_TABLES and FileSystem(spark, data_dir).exists(
        f"{data_dir}/{table_name}.csv"
    ):
        return read_rates_csv(
            spark, f"{data_dir}/{table_name}.csv", schemas.SCHEMAS_BY_TABLE[table_name]
        )
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def find_stored_input(
    spark: SparkSession, data_dir: str, table_name: str
) -> Table | None:
    """Return the named table if a loader has written it to the data directory, otherwise ``None``."""
    stored_table = Table(spark, f"{data_dir}/{table_name}")
    return stored_table if stored_table.exists() else None


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event table, including duplicates."""
    return read_input(spark, data_dir, "raw_event")


def read_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the USD exchange rates per currency and month."""
    return read_input(spark, data_dir, "exchange_rate_monthly")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a run report. Uses Arrow so no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@dataclass(frozen=True)
class RawLayer:
    """Source tables for the star schema."""

    events: DataFrame
    ip_locations: DataFrame
    products: DataFrame
    monthly_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawLayer:
        """Read the four source tables from a data directory."""
        table_names = (
            "raw_event",
            "raw_ip_location",
            "raw_product",
            "exchange_rate_monthly",
        )
        return cls(*(read_input(spark, data_dir, name) for name in table_names))
