"""Staging models that rename and cast raw columns for the warehouse. Events are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, timestamp_seconds

from tillstar.events import CHECKOUT, filter_by_type
from tillstar.functions.currency import currency_code
from tillstar.functions.money import parse_price
from tillstar.functions.times import parse_local_datetime, time_of_day, utc_date

CART_LINE_FIELDS = ("product_id", "amount", "price", "currency")

_CHECKOUT_INPUT_COLUMNS = (
    "event_id collection order_id user_id_db store_id device_id ip time_stamp local_time current_url referrer_url "
    "email_address user_agent resolution cart_products"
).split()


def select_raw_checkouts(events: DataFrame) -> DataFrame:
    """Select successful checkouts with the raw columns needed for staging, sales and the customer snapshot."""
    return filter_by_type(events, CHECKOUT).selectExpr(*_CHECKOUT_INPUT_COLUMNS)


def stage_checkouts(events: DataFrame) -> DataFrame:
    """Stage successful checkouts with typed UTC and local timestamps."""
    return with_checkout_columns(filter_by_type(events, CHECKOUT)).selectExpr(
        "event_id",
        "order_id",
        "customer_id",
        "store_id",
        "device_id",
        "ip_address",
        "time_stamp",
        "event_timestamp",
        "order_date",
        "order_datetime_local",
        "order_time_local",
        "current_url",
        "referrer_url",
        "email_address",
        "user_agent",
        "resolution",
        "cart_products",
    )


def with_checkout_columns(checkouts: DataFrame) -> DataFrame:
    """Rename raw checkout columns to their warehouse names and add typed date and time columns."""
    local_datetime = parse_local_datetime("local_time")
    return checkouts.withColumnsRenamed(
        {"user_id_db": "customer_id", "ip": "ip_address"}
    ).withColumns(
        {
            "event_timestamp": timestamp_seconds("time_stamp"),
            "order_date": utc_date("time_stamp"),
            "order_datetime_local": local_datetime,
            "order_time_local": time_of_day(local_datetime),
        }
    )


def prune_cart_fields(events: DataFrame, *extra_fields: str) -> DataFrame:
    """Keep only the cart fields that lines need, so that the scan can skip the nested options."""
    fields = ", ".join(
        f"cart_products.{field}" for field in (*CART_LINE_FIELDS, *extra_fields)
    )
    return events.withColumn("cart_products", expr(f"arrays_zip({fields})"))


def explode_carts(checkouts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode carts into one row per item, with its ``member`` struct, index, quantity, price and currency code.

    With ``keep_empty``, a checkout without cart items produces one row with a null index.
    """
    explode_func = "posexplode_outer" if keep_empty else "posexplode"
    cart_items = checkouts.selectExpr(
        "* EXCEPT (cart_products)",
        f"{explode_func}(cart_products) AS (cart_product_index, member)",
    )
    return cart_items.withColumns(
        {
            "product_id": col("member.product_id"),
            "order_qty": col("member.amount"),
            "unit_price": parse_price("member.price"),
            "currency_code": currency_code("member.currency"),
        }
    )


def stage_cart_lines(events: DataFrame) -> DataFrame:
    """Flatten checkout carts into lines with a numeric price and a standard currency code."""
    return explode_carts(
        prune_cart_fields(filter_by_type(events, CHECKOUT))
    ).selectExpr(
        "event_id",
        "order_id",
        "cart_product_index",
        "product_id",
        "order_qty",
        "unit_price",
        "currency_code",
    )


def stage_options(events: DataFrame) -> DataFrame:
    """Return one row per product option selected in an event of any type, excluding options nested in carts."""
    return events.selectExpr(
        "event_id", "posexplode(option) AS (option_index, chosen)"
    ).selectExpr("event_id", "option_index", "chosen.*")


def stage_ip_locations(ip_locations: DataFrame) -> DataFrame:
    """Stage geolocation records with a non-null IP address."""
    return ip_locations.filter("ip IS NOT NULL").selectExpr(
        "ip AS ip_address",
        "country_code",
        "country_name",
        "region AS region_name",
        "city AS city_name",
    )


def stage_products(products: DataFrame) -> DataFrame:
    """Stage crawl results with a non-null ``product_id``, regardless of crawl status."""
    return products.filter("product_id IS NOT NULL").selectExpr(
        "product_id", "product_name", "url AS product_url", "final_url"
    )


def count_rows(events: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows``, as a cheap check that data was loaded."""
    return events.selectExpr("count(*) AS total_rows")
