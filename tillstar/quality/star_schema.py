"""Data quality checks for the star schema. Add a check to ``CHECK_SUITE`` to run it with every build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tillstar.operators.lookup import join_lookups
from tillstar.operators.numbering import explode_sequence
from tillstar.quality.checks import (
    Check,
    between,
    in_set,
    not_null,
    relationships,
    unique,
)
from tillstar.sources.scratch import materialize_if_large
from tillstar.warehouse.dimensions import LOCATION_COLUMNS, normalize_ip_locations
from tillstar.warehouse.sales import LINE_KEY, delivered_lines, with_usd_amounts

SALES_FACT_TABLE = "fact_sales_order_detail"
RATES_FACT_TABLE = "fact_exchange_rate"


def _build_unique_key_checks(model: str, *columns: str) -> list[Check]:
    return [
        build_check(model, column)
        for column in columns
        for build_check in (unique, not_null)
    ]


def _build_foreign_key_checks(model: str, *dimensions: str) -> list[Check]:
    return [
        check
        for name in dimensions
        for check in (
            not_null(model, f"{name}_key"),
            relationships(model, f"{name}_key", f"dim_{name}"),
        )
    ]


def _build_not_null_checks(model: str, *columns: str) -> list[Check]:
    return [not_null(model, column) for column in columns]


CHECK_SUITE = (
    *_build_unique_key_checks("dim_customer", "customer_key"),
    *_build_not_null_checks(
        "dim_customer", "customer_id", "valid_from", "valid_to", "is_current"
    ),
    in_set("dim_customer", "is_current", [True, False]),
    *_build_unique_key_checks("dim_product", "product_key", "product_id"),
    *_build_unique_key_checks("dim_date", "date_key", "full_date"),
    between("dim_date", "month_number", 1, 12),
    between("dim_date", "quarter_number", 1, 4),
    *_build_unique_key_checks("dim_location", "location_key"),
    *_build_unique_key_checks("dim_device", "device_key", "device_id"),
    *_build_unique_key_checks("dim_store", "store_key", "store_id"),
    *_build_unique_key_checks("dim_currency", "currency_key", "currency_code"),
    *_build_unique_key_checks(RATES_FACT_TABLE, "exchange_rate_key"),
    *_build_foreign_key_checks(RATES_FACT_TABLE, "currency", "date"),
    unique(RATES_FACT_TABLE, "currency_key", "date_key"),
    not_null(RATES_FACT_TABLE, "exchange_rate_to_usd"),
    between(RATES_FACT_TABLE, "exchange_rate_to_usd", 0),
    *_build_unique_key_checks(SALES_FACT_TABLE, "sales_order_detail_key"),
    *_build_foreign_key_checks(
        SALES_FACT_TABLE,
        "customer",
        "product",
        "date",
        "location",
        "device",
        "store",
        "currency",
    ),
    *_build_not_null_checks(
        SALES_FACT_TABLE, "order_id", "event_id", "order_qty", "sales_amount_usd"
    ),
    between(SALES_FACT_TABLE, "order_qty", 0),
    between(SALES_FACT_TABLE, "sales_amount_usd", 0),
)

DUPLICATE_LINE_CHECK = "duplicate_sales_order_detail_key"

# Row-level failure conditions for sales lines, keyed by check name.
LINE_FAILURE_CONDITIONS = {
    **{
        f"null_{name}_key": f"{name}_key IS NULL"
        for name in ("customer", "date", "location", "device", "store", "currency")
    },
    "negative_sales_amount": "sales_amount < 0",
    "negative_sales_amount_usd": "sales_amount_usd < 0",
}


def faulty_sales_lines(fact_df: DataFrame) -> DataFrame:
    """Find fact rows that are duplicated or have a null dimension key or negative amount. Empty if all checks pass."""
    failure_counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in LINE_FAILURE_CONDITIONS.items()
    )
    return _explode_failures(
        fact_df.groupBy(*LINE_KEY).agg(expr("count(*) AS copies"), *failure_counts)
    )


def find_failures_before_dedup(
    events_df: DataFrame, ip_locations_df: DataFrame, monthly_rates_df: DataFrame
) -> DataFrame:
    """Return what ``faulty_sales_lines`` would report before deduplication, without building the fact table.

    A surrogate key is null exactly when its natural key is, so natural keys are checked and no surrogate keys are
    generated. An unmatched IP address has a null key only if there is no all-null location to fall back to.
    """
    columns = "customer_id order_date ip_address device_id store_id currency_code unit_price sales_amount copies"
    lines_df = materialize_if_large(
        delivered_lines(events_df).select(*LINE_KEY, *columns.split()),
        "delivered_lines",
    )
    locations_df = normalize_ip_locations(ip_locations_df)
    if locations_df.filter(coalesce(*LOCATION_COLUMNS).isNull()).isEmpty():
        known_ips_df = locations_df.selectExpr(
            "ip_address", "true AS location_key"
        ).distinct()
        lines_df = join_lookups(
            lines_df, (known_ips_df, ["ip_address"]), spread_by="event_id"
        )
    else:
        lines_df = lines_df.withColumn("location_key", lit(True))
    natural_keys = {
        f"{name}_key": col(f"{name}_id") for name in ("customer", "device", "store")
    }
    natural_keys |= {
        "date_key": col("order_date"),
        "currency_key": col("currency_code"),
    }
    failure_counts = (
        f"if({condition}, copies, 0) AS {name}"
        for name, condition in LINE_FAILURE_CONDITIONS.items()
    )
    return _explode_failures(
        with_usd_amounts(lines_df, monthly_rates_df)
        .withColumns(natural_keys)
        .selectExpr(*LINE_KEY, "copies", *failure_counts)
    )


def summarize_fact_tests(failures_df: DataFrame) -> DataFrame:
    """Return one row per fact check, including passing checks, with the same columns as ``run_checks``."""
    failure_counts = (
        f"count_if(test_name = '{name}') AS {name}"
        for name in (DUPLICATE_LINE_CHECK, *LINE_FAILURE_CONDITIONS)
    )
    results_df = failures_df.selectExpr(*failure_counts).unpivot(
        [], None, "test", "failures"
    )
    return results_df.selectExpr(
        f"'{SALES_FACT_TABLE}' AS model",
        "'' AS column_name",
        "*",
        "failures = 0 AS passed",
    )


def _explode_failures(line_counts_df: DataFrame) -> DataFrame:
    """Explode per-line ``copies`` and failure counts into one row per duplicated line and one per row-level failure."""
    stack_rows = [
        f"'{DUPLICATE_LINE_CHECK}', copies, bigint(copies > 1)",
        *(f"'{name}', 1L, {name}" for name in LINE_FAILURE_CONDITIONS),
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (test_name, total_rows, times)"
    failures_df = line_counts_df.selectExpr(*LINE_KEY, stack_expr).filter("times > 0")
    return explode_sequence(failures_df, "times", "occurrence").selectExpr(
        "test_name", *LINE_KEY, "total_rows"
    )
