"""Revenue reports.

``sales_df`` is either ``Warehouse.sales()``, the stored fact table joined to its dimensions, or
``dollar_sales`` computed directly from events. Sums are exact, ignore nulls and are null if there are no non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, trunc

from tillstar.functions.money import USD_TYPE

# Define each measure once to keep all reports consistent.
MEASURES = {
    "revenue_usd": "sum(sales_amount_usd)",
    "units": "sum(order_qty)",
    "lines": "count(*)",
    "unconverted_lines": "count_if(sales_amount_usd IS NULL)",
    "orders": "count(DISTINCT order_id)",
    "checkouts": "count(DISTINCT event_id)",
    "customers": "count(DISTINCT customer_id)",
}


def summarize(
    sales_df: DataFrame, group_by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate the named ``MEASURES`` per group. ``group_by`` takes column names or aliased SQL expressions."""
    return sales_df.groupBy(*map(F.expr, group_by)).agg(
        *(F.expr(f"{MEASURES[name]} AS {name}") for name in measures)
    )


def revenue_kpis(sales_df: DataFrame) -> DataFrame:
    """Return one row with total revenue, orders, customers and products sold."""
    totals_df = summarize(sales_df, [], ["revenue_usd", "orders", "customers", "units"])
    return totals_df.toDF(
        "total_revenue_usd", "total_orders", "total_customers", "total_products_sold"
    )


def revenue_per_day(sales_df: DataFrame) -> DataFrame:
    """Aggregate lines, orders, units and revenue by UTC date."""
    return summarize(
        sales_df, ["order_date"], ["lines", "orders", "units", "revenue_usd"]
    )


def by_month(sales_df: DataFrame) -> DataFrame:
    """Aggregate revenue by calendar month and count the lines excluded due to a missing exchange rate or price."""
    month_exprs = [
        "year(order_date) AS year_number",
        "month(order_date) AS month_number",
    ]
    return summarize(
        sales_df, month_exprs, ["revenue_usd", "orders", "lines", "unconverted_lines"]
    )


def by_store(sales_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Aggregate revenue, units and orders by store. Store names are joined after aggregation, not to every line."""
    measures = ["revenue_usd", "units", "orders"]
    totals_df = summarize(sales_df, ["store_id"], measures)
    return totals_df.join(stores_df, "store_id", "left").selectExpr(
        "store_id", "store_name", *measures
    )


def by_country(sales_df: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by buyer country."""
    return summarize(
        sales_df, ["country_code", "country_name"], ["revenue_usd", "orders"]
    )


def revenue_per_region(sales_df: DataFrame) -> DataFrame:
    """Aggregate revenue and orders by country and region."""
    return summarize(
        sales_df, ["country_name", "region_name"], ["revenue_usd", "orders"]
    )


def customers_by_country(sales_df: DataFrame) -> DataFrame:
    """Count distinct purchasing customers per country, excluding guests."""
    return summarize(sales_df, ["country_name"], ["customers"])


def revenue_per_local_hour(sales_df: DataFrame) -> DataFrame:
    """Aggregate checkouts and revenue by store, weekday (1 is Monday) and hour in the buyer's local time."""
    local_time_exprs = [
        "weekday(order_datetime_local) + 1 AS local_weekday",
        "hour(order_datetime_local) AS local_hour",
    ]
    return summarize(
        sales_df, ["store_id", *local_time_exprs], ["checkouts", "revenue_usd"]
    )


def revenue_per_option(sales_df: DataFrame) -> DataFrame:
    """Aggregate lines, units and revenue by option, deduplicated within each line. Requires lines read ``with_options``."""
    options_expr = "inline(array_distinct(arrays_zip(member.option.option_label, member.option.value_label)))"
    options_df = sales_df.selectExpr(
        "order_qty",
        "sales_amount_usd",
        f"{options_expr} AS (option_label, value_label)",
    )
    return summarize(
        options_df, ["option_label", "value_label"], ["lines", "units", "revenue_usd"]
    )


def cube(sales_df: DataFrame) -> DataFrame:
    """Compute totals for every combination of month, store and country, with exact distinct counts at each level.

    Lines are pre-aggregated to orders because the cube replicates each input row for every grouping set.
    """
    dimensions = {
        "by_month": "order_month",
        "by_store": "store_id",
        "by_country": "country_name",
    }
    with_month_df = sales_df.withColumn("order_month", trunc("order_date", "month"))
    orders_df = summarize(
        with_month_df,
        [*dimensions.values(), "order_id", "customer_id"],
        ["lines", "revenue_usd"],
    )
    agg_exprs = {
        **{flag: f"grouping({column}) = 0" for flag, column in dimensions.items()},
        "lines": "sum(lines)",
        "orders": MEASURES["orders"],
        "customers": MEASURES["customers"],
        "revenue_usd": "sum(revenue_usd)",
    }
    cube_df = orders_df.cube(*dimensions.values()).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    return cube_df.selectExpr(
        *dimensions, *dimensions.values(), "lines", "orders", "customers", "revenue_usd"
    )


def daily_store_trend(sales_df: DataFrame) -> DataFrame:
    """Return each store's gap-filled daily revenue from first to last sale, with a 7-day rolling sum and running total."""
    store_window = Window.partitionBy("store_id").orderBy("order_date")
    valid_sales_df = sales_df.filter("store_id IS NOT NULL AND order_date IS NOT NULL")
    day_offsets = "sequence(0, coalesce(datediff(next_sale, order_date) - 1, 0))"
    revenue_sum = F.sum("revenue_usd")
    return (
        summarize(valid_sales_df, ["store_id", "order_date"], ["revenue_usd"])
        .withColumn("next_sale", lead("order_date").over(store_window))
        .selectExpr("*", f"explode({day_offsets}) AS days_later")
        .selectExpr(
            "store_id",
            "date_add(order_date, days_later) AS order_date",
            f"cast(coalesce(if(days_later = 0, revenue_usd, NULL), 0) AS {USD_TYPE}) AS revenue_usd",
        )
        .withColumns(
            {
                "revenue_7d_usd": revenue_sum.over(store_window.rowsBetween(-6, 0)),
                "running_revenue_usd": revenue_sum.over(store_window),
            }
        )
    )


def orders(checkouts_df: DataFrame) -> DataFrame:
    """Deduplicate ``checkout_totals`` to the earliest event per order, as thank-you page reloads create duplicates."""
    earliest_checkout = "min(struct(time_stamp IS NULL AS undated, time_stamp, event_id, store_id, lines, units, revenue_usd))"
    return (
        checkouts_df.filter("order_id <> ''")
        .groupBy("order_id")
        .agg(
            F.expr(f"{earliest_checkout} AS first"),
            F.expr("count(*) AS checkout_events"),
        )
        .selectExpr(
            "order_id",
            "first.event_id",
            "first.store_id",
            "timestamp_seconds(first.time_stamp) AS ordered_at",
            "checkout_events",
            "first.lines",
            "first.units",
            "first.revenue_usd",
        )
    )


def checkout_value_percentiles(sales_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of checkout value per store, with at most 0.1% rank error."""
    checkouts_df = summarize(
        sales_df, ["event_id", "store_id"], ["revenue_usd"]
    ).filter("revenue_usd IS NOT NULL")
    percentiles = F.expr(
        "percentile_approx(double(revenue_usd), array(0.5, 0.9, 0.99), 1000) AS at"
    )
    return (
        checkouts_df.groupBy("store_id")
        .agg(F.expr("count(*) AS checkouts"), percentiles)
        .selectExpr(
            "store_id",
            "checkouts",
            "at[0] AS p50_usd",
            "at[1] AS p90_usd",
            "at[2] AS p99_usd",
        )
    )
