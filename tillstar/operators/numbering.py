"""Consecutive, globally ordered row numbers without a single-partition window."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    try_element_at,
)

from tillstar.functions.literals import typed_literal
from tillstar.sources.scratch import checkpoint


class NumberingResult(NamedTuple):
    """The numbered rows and the highest row number in each series."""

    rows: DataFrame
    last: dict[str, int]


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Prepend ``output_col`` with row numbers 1 to N, ordered by ``order_by`` ascending with nulls first."""
    return number_series(
        df.withColumn("_series", lit("")), "_series", order_by, output_col
    ).rows.drop("_series")


def number_series(
    df: DataFrame,
    series_col: str,
    order_by: Sequence[str],
    output_col: str,
    after: Mapping[str, int] | None = None,
) -> NumberingResult:
    """Number several series in one sort, each starting at 1 or continuing from its offset in ``after``.

    ``series_col`` is a low-cardinality string column. The rows are range-partitioned, sorted and
    checkpointed, so their positions stay stable if an executor is lost. Only one count per partition
    and series is collected; the cumulative counts convert partition-local positions to global ones.
    """
    position_cols = {
        "_partition": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(series_col, *order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_partition", series_col)
        .agg(F.min("_position"), count("*"))
        .collect()
    )

    last_numbers = Counter(after or {})
    partition_offsets = {}
    series_offsets = {}
    cumulative_count = 0
    for partition, series, first_position, row_count in sorted(
        partition_stats, key=lambda row: row[2]
    ):
        partition_offsets.setdefault(partition, cumulative_count - first_position)
        series_offsets.setdefault(series, last_numbers[series] + 1 - cumulative_count)
        last_numbers[series] += row_count
        cumulative_count += row_count

    offsets = [
        partition_offsets.get(partition, 0)
        for partition in range(max(partition_offsets, default=0) + 1)
    ]
    row_number = (
        col("_position")
        + get(typed_literal(offsets, "array<bigint>"), "_partition")
        + try_element_at(
            typed_literal(series_offsets, "map<string,bigint>"), series_col
        )
    )
    return NumberingResult(
        sorted_df.select(row_number.alias(output_col), *df.columns), dict(last_numbers)
    )


def explode_sequence(
    df: DataFrame, stop_expr: str, output_col: str, chunk_size: int = 1_000
) -> DataFrame:
    """Repeat each row, with ``output_col`` running from 1 to the positive SQL expression ``stop_expr``.

    The sequence is split into chunks and rebalanced first, so one task does not generate all of a row's copies.
    """
    chunks_df = df.selectExpr(
        "*", f"explode(sequence(1L, {stop_expr}, {chunk_size})) AS _first"
    ).hint("rebalance")
    numbers = expr(
        f"explode(sequence(_first, least(_first + {chunk_size - 1}, {stop_expr})))"
    )
    return chunks_df.withColumn(output_col, numbers).drop("_first")
