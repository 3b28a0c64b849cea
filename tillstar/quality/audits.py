"""Audits for raw data issues that would cause revenue to be dropped, misparsed or double-counted.

Tables are aggregated by key before being compared, so a hot key contributes only one row to each side of a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, struct, to_json, unhex, when

from tillstar.events import CHECKOUT, filter_by_type
from tillstar.functions.currency import currency_code
from tillstar.functions.money import DECIMAL_COMMA_PATTERN, parse_decimal_comma_price
from tillstar.functions.text import has_content
from tillstar.operators.lookup import join_lookups
from tillstar.reports.revenue import summarize
from tillstar.sources.inputs import RawLayer
from tillstar.warehouse.sales import LINE_KEY, build_sales_lines, sales_lines

DUPLICATE_CHECKS = ("event_id", "ip", "product_id", "order_id")


def compute_ip_match_rate(events: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Count the matched and unmatched rows of a left join from events to locations, without materializing it."""
    matched = "coalesce(sum(uses * ip_rows), 0)"
    unmatched = "coalesce(sum(uses) FILTER (WHERE ip_rows IS NULL), 0)"
    return (
        _count_rows_per_ip(events, "uses")
        .join(_count_rows_per_ip(ip_locations, "ip_rows"), "ip", "left")
        .selectExpr(
            f"{matched} + {unmatched} AS total_event_rows_with_ip",
            f"{unmatched} AS unmatched_ip_rows",
            f"{matched} AS matched_ip_rows",
        )
    )


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys with their total row count and distinct row count (``versions``).

    Rows are compared by a SHA-256 digest of all their columns, so wide rows are read but never shuffled.
    """
    row_hash = unhex(sha2(to_json(struct("*")), 256))
    return (
        rows.filter(f"{key} IS NOT NULL")
        .select(key, row_hash.alias("version"))
        .groupBy(key, "version")
        .count()
        .groupBy(key)
        .agg(expr("sum(count) AS total_rows"), expr("count(*) AS versions"))
        .filter("total_rows > 1")
        .selectExpr(
            f"'{key}' AS check_name", f"{key} AS key_value", "total_rows", "versions"
        )
    )


def find_duplicate_keys(
    events: DataFrame, ip_locations: DataFrame, products: DataFrame
) -> DataFrame:
    """Find duplicate event IDs, IP addresses, product IDs and order IDs. ``versions = 1`` means exact duplicates."""
    tables = events, ip_locations, products, filter_by_type(events, CHECKOUT)
    return reduce(DataFrame.union, map(repeated_keys, tables, DUPLICATE_CHECKS))


def find_orphan_keys(raw: RawLayer) -> DataFrame:
    """Find IP addresses, sold products and currency-month pairs missing from the lookups, with reference counts."""

    def find_missing_keys(
        check_name: str, keys_df: DataFrame, lookup_df: DataFrame, value_expr: str
    ) -> DataFrame:
        return (
            keys_df.dropna()
            .groupBy(*keys_df.columns)
            .count()
            .join(
                lookup_df.selectExpr(*keys_df.columns).distinct(),
                keys_df.columns,
                "left_anti",
            )
            .selectExpr(
                f"'{check_name}' AS check_name",
                f"{value_expr} AS missing_value",
                "count AS uses",
            )
        )

    lines = sales_lines(raw.events)
    event_ips = raw.events.select("event_id", "ip").distinct().drop("event_id")
    rate_keys = lines.selectExpr(
        "currency_code", "trunc(order_date, 'month') AS rate_month"
    )
    orphan_dfs = (
        find_missing_keys("ip", event_ips, raw.ip_locations, "ip"),
        find_missing_keys(
            "product", lines.select("product_id"), raw.products, "product_id"
        ),
        find_missing_keys(
            "rate",
            rate_keys,
            raw.monthly_rates,
            "currency_code || '|' || left(string(rate_month), 7)",
        ),
    )
    return reduce(DataFrame.union, orphan_dfs)


def find_join_fanout(events: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Find checkouts whose lines would fan out if events and IP locations were joined without deduplication."""
    line_count = expr(
        "bigint(size(array_compact(coalesce(cart_products.product_id, array())))) AS lines"
    )
    checkouts = (
        filter_by_type(events, CHECKOUT)
        .groupBy("event_id", "ip", line_count)
        .agg(expr("count(*) AS copies"))
    )
    return (
        join_lookups(
            checkouts,
            (_count_rows_per_ip(ip_locations, "ip_rows"), ["ip"]),
            spread_by="event_id",
        )
        .selectExpr("event_id", "copies", "lines", "coalesce(ip_rows, 0) AS ip_rows")
        .selectExpr(
            "*", "copies * copies * lines * greatest(ip_rows, 1) AS joined_rows"
        )
        .filter("joined_rows > lines")
    )


def find_price_issues(events: DataFrame) -> DataFrame:
    """Find cart lines whose raw price is lost or misparsed in staging, with a corrected price for decimal commas."""
    price = col("member.price")
    issue = (
        when(price.isNull() | ~has_content(price), "missing")
        .when(price.rlike(DECIMAL_COMMA_PATTERN), "decimal_comma")
        .when(col("unit_price").isNull(), "unreadable")
        .when(price.contains("-"), "sign_lost")
    )
    return (
        build_sales_lines(events)
        .select(*LINE_KEY, price, "unit_price", issue.alias("issue"))
        .filter("issue IS NOT NULL")
        .withColumn(
            "repaired_price",
            when(col("issue") == "decimal_comma", parse_decimal_comma_price("price")),
        )
    )


def profile_currency_labels(events: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Return each raw currency label with its code, line and store counts, and whether it has any monthly rate."""
    currencies_with_rates = monthly_rates.selectExpr(
        "currency_code", "true AS has_rate"
    ).distinct()
    return (
        build_sales_lines(events)
        .groupBy(col("member.currency").alias("label"))
        .agg(expr("count(*) AS lines"), expr("count(DISTINCT store_id) AS stores"))
        .withColumn("currency_code", currency_code("label"))
        .join(currencies_with_rates, "currency_code", "left")
        .selectExpr(
            "label",
            "currency_code",
            "lines",
            "stores",
            "has_rate IS NOT NULL AS has_rate",
        )
    )


def compute_arrival_delays(sales: DataFrame) -> DataFrame:
    """Aggregate monthly sales by days from order to export, to help size the lookback window for incremental loads.

    ``share_within`` is the cumulative share of the month's checkouts that arrived at most ``days_late`` days late.
    """
    group_exprs = [
        "trunc(order_date, 'month') AS order_month",
        "greatest(datediff(export_date, order_date), 0) AS days_late",
    ]
    delays = summarize(
        sales.filter("order_date IS NOT NULL"),
        group_exprs,
        ["checkouts", "lines", "revenue_usd"],
    )
    month_window = Window.partitionBy("order_month")
    checkout_sum = F.sum("checkouts")
    return delays.withColumn(
        "share_within",
        checkout_sum.over(month_window.orderBy("days_late"))
        / checkout_sum.over(month_window),
    )


def _count_rows_per_ip(rows: DataFrame, count_col: str) -> DataFrame:
    return rows.filter("ip IS NOT NULL").groupBy("ip").agg(count("*").alias(count_col))
