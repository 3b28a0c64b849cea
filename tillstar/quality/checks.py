"""Declarative data quality checks. A suite of any size scans each model once and shuffles twice."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.sources.inputs import create_literal_df


@dataclass(frozen=True)
class Check:
    """A data quality check. ``evidence`` is a SQL expression for the string to check per row; nulls are skipped.

    A uniqueness check counts one failure per duplicated value. Any other check counts one failure per row
    with non-null ``evidence``, unless the value exists in ``parent``, an optional (model, column) pair.
    """

    model: str
    column_name: str
    test: str
    evidence: str
    counts_repeats: bool = False
    parent: tuple[str, str] | None = None


def expression_is_true(
    model: str, column: str, test_name: str, condition: str
) -> Check:
    """Check that the SQL ``condition`` holds for each row. Rows where it evaluates to null pass."""
    return Check(model, column, test_name, f"if(NOT ({condition}), '', NULL)")


def not_null(model: str, column: str) -> Check:
    """Check that the column contains no nulls."""
    return expression_is_true(model, column, "not_null", f"{column} IS NOT NULL")


def in_set(
    model: str, column: str, accepted_values: Sequence[str | int | bool]
) -> Check:
    """Check that every non-null value in the column is one of ``accepted_values``."""
    return expression_is_true(
        model,
        column,
        "in_set",
        f"{column} IN ({', '.join(map(repr, accepted_values))})",
    )


def between(model: str, column: str, low: float, high: float | None = None) -> Check:
    """Check that every non-null value in the column is within the inclusive bounds."""
    return expression_is_true(
        model,
        column,
        "between",
        f"{column} >= {low}" + ("" if high is None else f" AND {column} <= {high}"),
    )


def unique(model: str, *columns: str) -> Check:
    """Check that a single or composite key is unique. Each duplicated key fails once; keys with a null are ignored."""
    if len(columns) == 1:
        return Check(
            model, columns[0], "unique", f"string({columns[0]})", counts_repeats=True
        )
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    composite_key = f"if({all_not_null}, to_json(struct({', '.join(columns)})), NULL)"
    return Check(
        model, ",".join(columns), "compound_unique", composite_key, counts_repeats=True
    )


def relationships(
    model: str, column: str, parent_model: str, parent_column: str | None = None
) -> Check:
    """Check referential integrity: every non-null value in the column must exist in the parent model."""
    return Check(
        model,
        column,
        "relationships",
        f"string({column})",
        parent=(parent_model, parent_column or column),
    )


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with ``failures`` and ``passed``. A failing check does not stop the others."""
    stack_rows_by_model = defaultdict(list)
    for check_id, check in enumerate(checks):
        stack_rows_by_model[check.model].append(f"{check_id}, {check.evidence}, false")
        if check.parent:
            stack_rows_by_model[check.parent[0]].append(
                f"{check_id}, string({check.parent[1]}), true"
            )
    values_df = reduce(
        DataFrame.union,
        (
            models[model].selectExpr(
                f"stack({len(rows)}, {', '.join(rows)}) AS (number, value, from_parent)"
            )
            for model, rows in stack_rows_by_model.items()
        ),
    )
    failure_counts_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy("number", "value")
        .agg(expr("count(*) AS rows"), expr("max(from_parent) AS has_parent"))
        .groupBy("number")
        .agg(
            expr("count_if(rows > 1) AS repeats"),
            expr("sum(if(has_parent, 0, rows)) AS offenders"),
        )
    )
    checks_df = create_literal_df(
        values_df.sparkSession,
        [
            (check_id, c.model, c.column_name, c.test, c.counts_repeats)
            for check_id, c in enumerate(checks)
        ],
        "number int, model string, column_name string, test string, counts_repeats boolean",
    )
    failures_expr = "coalesce(if(counts_repeats, repeats, offenders), 0)"
    return checks_df.join(failure_counts_df, "number", "left").selectExpr(
        "model",
        "column_name",
        "test",
        f"{failures_expr} AS failures",
        f"{failures_expr} = 0 AS passed",
    )
