"""Sales lines with natural keys: the sales fact before surrogate keys are joined.

Reports, audits and streaming jobs build on these rows, so they stay consistent with the fact table
without having to assign surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, trunc

from tillstar.events import CHECKOUT, filter_by_type, deduplicate_events
from tillstar.functions.money import convert_to_usd, line_amount
from tillstar.operators.lookup import join_lookups
from tillstar.sources.inputs import read_events, read_monthly_rates
from tillstar.warehouse.dimensions import LOCATION_COLUMNS, normalize_ip_locations
from tillstar.warehouse.staging import (
    explode_carts,
    prune_cart_fields,
    with_checkout_columns,
)

LINE_KEY = ("event_id", "cart_product_index")

_SALES_INPUT_COLUMNS = (
    "event_id",
    "collection",
    "time_stamp",
    "local_time",
    "ip",
    "user_id_db",
    "device_id",
    "store_id",
    "order_id",
    "cart_products",
    "export_date",
)


def select_sales_events(events: DataFrame, with_options: bool = False) -> DataFrame:
    """Select checkout events with only the columns needed for sales lines. Supports streaming input."""
    checkouts = filter_by_type(events, CHECKOUT).selectExpr(
        *(column for column in events.columns if column in _SALES_INPUT_COLUMNS)
    )
    return (
        prune_cart_fields(checkouts, "option")
        if with_options
        else prune_cart_fields(checkouts)
    )


def build_sales_lines(
    events: DataFrame, *, keep_empty: bool = False, with_options: bool = False
) -> DataFrame:
    """Deduplicate checkouts and return one row per cart item, with the checkout columns and sales amount.

    Carts are exploded in place. Joining checkouts to their lines would multiply duplicates quadratically.
    """
    return _flatten_checkouts(
        deduplicate_events(select_sales_events(events, with_options)), keep_empty
    )


def delivered_lines(events: DataFrame) -> DataFrame:
    """Return ``sales_lines`` with a ``copies`` column counting how many times each event was delivered."""
    checkouts = select_sales_events(events).drop("export_date")
    checkout_counts = checkouts.groupBy(*checkouts.columns).agg(
        count("*").alias("copies")
    )
    return _flatten_checkouts(checkout_counts, keep_empty=False).filter(
        "product_id IS NOT NULL"
    )


def _flatten_checkouts(checkouts: DataFrame, keep_empty: bool) -> DataFrame:
    return explode_carts(with_checkout_columns(checkouts), keep_empty).withColumns(
        {
            "order_datetime_utc": col("event_timestamp"),
            "sales_amount": line_amount("order_qty", "unit_price"),
        }
    )


def sales_lines(events: DataFrame, *, with_options: bool = False) -> DataFrame:
    """Return sales lines with a non-null ``product_id``, in the transaction currency."""
    return build_sales_lines(events, with_options=with_options).filter(
        "product_id IS NOT NULL"
    )


def with_usd_amounts(lines: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Join exchange rates on currency and UTC month, and add each line's USD price and amount."""
    lines_with_month = lines.withColumn("rate_month", trunc("order_date", "month"))
    return join_lookups(
        lines_with_month,
        (monthly_rates, ["currency_code", "rate_month"]),
        spread_by="event_id",
    ).withColumns(
        {
            "rate_source": expr("if(exchange_rate_to_usd IS NULL, 'none', 'monthly')"),
            **build_usd_columns(),
        }
    )


def build_usd_columns() -> dict[str, Column]:
    """Build the USD price and amount columns derived from ``exchange_rate_to_usd``."""
    return {
        "unit_price_usd": convert_to_usd("unit_price", "exchange_rate_to_usd"),
        "sales_amount_usd": convert_to_usd("sales_amount", "exchange_rate_to_usd"),
    }


def dollar_sales(events: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Return sales lines with USD amounts, built from deduplicated events."""
    return with_usd_amounts(sales_lines(events), monthly_rates)


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events and monthly rates from ``data_dir`` and return their ``dollar_sales``."""
    return dollar_sales(
        read_events(spark, data_dir), read_monthly_rates(spark, data_dir)
    )


def deduplicate_ip_locations(ip_locations: DataFrame) -> DataFrame:
    """Keep the last location in sort order for each IP address, so duplicates cannot fan out the sales join."""
    agg_exprs = (
        expr(f"max(struct({', '.join(LOCATION_COLUMNS)})).{column} AS {column}")
        for column in LOCATION_COLUMNS
    )
    return normalize_ip_locations(ip_locations).groupBy("ip_address").agg(*agg_exprs)


def with_locations(lines: DataFrame, ip_locations: DataFrame) -> DataFrame:
    """Add the buyer's country, region and city, or nulls if the IP address has no geolocation record."""
    return join_lookups(
        lines,
        (deduplicate_ip_locations(ip_locations), ["ip_address"]),
        spread_by="event_id",
    )


def checkout_totals(
    events: DataFrame, monthly_rates: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate ``lines``, ``units`` and ``revenue_usd`` by checkout event and ``group_columns``, keeping empty carts."""
    lines = with_usd_amounts(build_sales_lines(events, keep_empty=True), monthly_rates)
    return lines.groupBy("event_id", *group_columns).agg(
        expr("count(product_id) AS lines"),
        expr("sum(order_qty) FILTER (WHERE product_id IS NOT NULL) AS units"),
        expr(
            "sum(sales_amount_usd) FILTER (WHERE product_id IS NOT NULL) AS revenue_usd"
        ),
    )
