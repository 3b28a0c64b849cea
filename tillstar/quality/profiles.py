"""Data profiling for newly loaded tables: row, null and distinct counts, schemas and payload fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit

from tillstar.functions.json_values import with_json_value
from tillstar.functions.literals import map_lookup
from tillstar.functions.times import utc_date
from tillstar.operators.sizing import repartition_if_small
from tillstar.session import run_concurrently
from tillstar.sources.files import FileSystem
from tillstar.sources.inputs import create_literal_df

# Maps VARIANT type name prefixes to JSON types. Any other prefix is a number.
_JSON_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "OB": "object",
    "AR": "array",
    "": "invalid",
}

_FOOTER_BATCH_SIZE = 64


def profile_table(
    df: DataFrame, null_columns: Sequence[str], distinct_columns: Sequence[str]
) -> DataFrame:
    """Return one row with ``total_rows`` and exact ``null_<column>`` and ``distinct_<column>`` counts."""
    totals_df = df.selectExpr(
        "count(*) AS total_rows",
        *(f"count_if({c} IS NULL) AS null_{c}" for c in null_columns),
    )
    # Unpivot so that only two narrow columns are shuffled. Multiple distinct aggregates would shuffle
    # a field for every column and every null counter along with each value.
    stack_args = ", ".join(
        f"{index}, string({column})" for index, column in enumerate(distinct_columns)
    )
    values_df = df.selectExpr(
        f"stack({len(distinct_columns)}, {stack_args}) AS (number, value)"
    ).filter("value IS NOT NULL")
    return totals_df.unionByName(
        values_df.distinct().drop("value"), allowMissingColumns=True
    ).selectExpr(
        *(f"max({column}) AS {column}" for column in totals_df.columns),
        *(
            f"count_if(number = {index}) AS distinct_{column}"
            for index, column in enumerate(distinct_columns)
        ),
    )


def profile_table_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count (about 1% error) per column.

    Only small HyperLogLog sketches are shuffled. Values are hashed first because the sketch ignores empty strings.
    """
    measure_exprs = [
        f"struct(count_if({column} IS NULL) AS null_rows, hll_sketch_estimate("
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), 14)) AS distinct_estimate) AS {column}"
        for column in columns
    ]
    return (
        df.selectExpr("count(*) AS total_rows", *measure_exprs)
        .unpivot("total_rows", list(columns), "column_name", "measures")
        .selectExpr("column_name", "total_rows", "measures.*")
    )


def describe_schemas(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, full data type and stored nullability of each Parquet table's top-level columns.

    A column is nullable unless every file marks it required. Footer reads stop once all columns are known to be nullable.
    """
    rows = []
    for table_name, df in tables.items():
        files = df.inputFiles()
        required_columns = set(df.columns if files else ())
        while required_columns and files:
            footer_readers = [
                partial(FileSystem(spark, file).required_columns, file)
                for file in files[-_FOOTER_BATCH_SIZE:]
            ]
            required_columns, files = (
                required_columns.intersection(*run_concurrently(spark, footer_readers)),
                files[:-_FOOTER_BATCH_SIZE],
            )
        for position, field in enumerate(df.schema, start=1):
            rows.append(
                (
                    table_name,
                    field.name,
                    position,
                    field.dataType.simpleString(),
                    field.name not in required_columns,
                )
            )
    ddl = "table_name string, column_name string, ordinal_position int, data_type string, is_nullable boolean"
    return create_literal_df(spark, rows, ddl)


def count_loaded_events(events_df: DataFrame) -> DataFrame:
    """Count rows, distinct events and late events (exported after their UTC date) per export date and event type.

    Rows with a null event ID are included in the row count only.
    """
    is_late = (utc_date("time_stamp") < col("export_date")) & isnotnull("event_id")
    agg_exprs = (
        "sum(rows) AS total_rows",
        "count(event_id) AS events",
        "count_if(late) AS late_events",
    )
    return (
        events_df.groupBy("export_date", "collection", "event_id")
        .agg(count("*").alias("rows"), F.max(is_late).alias("late"))
        .groupBy("export_date", "collection")
        .agg(*map(expr, agg_exprs))
    )


def profile_payload_fields(events_df: DataFrame) -> DataFrame:
    """Count events by event type, top-level payload field and JSON type to detect schema drift.

    Payloads are reduced to their schema before aggregation, and fields are exploded once per distinct schema.
    """
    parsed_df = with_json_value(
        repartition_if_small(events_df).select(
            "event_id", "collection", "payload_json"
        ),
        "payload_json",
        "payload",
    )
    field_values = "try_cast(payload AS map<string,variant>)"
    field_types = f"transform_values({field_values}, (name, value) -> left(schema_of_variant(value), 2))"
    schemas_df = parsed_df.selectExpr(
        "event_id", "collection", f"to_json({field_types}) AS shape"
    ).distinct()
    field_entries = "map_entries(from_json(shape, 'map<string,string>'))"
    non_object_fallback = "array(struct(string(NULL) AS key, '' AS value))"
    json_type = coalesce(map_lookup("letters", _JSON_TYPES), lit("number"))
    return (
        schemas_df.groupBy("collection", "shape")
        .count()
        .selectExpr(
            "collection",
            f"inline(coalesce({field_entries}, {non_object_fallback})) AS (field_name, letters)",
            "count",
        )
        .groupBy("collection", "field_name", json_type.alias("json_type"))
        .agg(F.sum("count").alias("events"))
    )
