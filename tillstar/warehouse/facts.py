"""The sales and exchange rate fact tables, and the audit columns shared by all persisted models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, lit

from tillstar.functions.times import date_key
from tillstar.operators.numbering import number_rows
from tillstar.sources.scratch import materialize_if_large
from tillstar.warehouse.keys import SurrogateKeyRegistry
from tillstar.warehouse.sales import with_usd_amounts, with_locations

SALES_SOURCE = "raw_event"
RATES_SOURCE = "exchange_rate_monthly"
DATES_SOURCE = "raw_event, exchange_rate_monthly"

SALES_FACT_COLUMNS = (
    "sales_order_detail_key",
    "event_id",
    "cart_product_index",
    "customer_key",
    "product_key",
    "date_key",
    "location_key",
    "device_key",
    "store_key",
    "currency_key",
    "order_id",
    "ip_address",
    "currency_code",
    "order_qty",
    "unit_price",
    "sales_amount",
    "exchange_rate_to_usd",
    "unit_price_usd",
    "sales_amount_usd",
    "order_date",
    "order_datetime_utc",
    "order_datetime_local",
    "order_time_local",
)

# 63 bits of an MD5 hash, reproducible in any SQL engine. Upserts match on event_id and cart_product_index,
# so a hash collision cannot drop a line; the uniqueness test would report it.
_LINE_HASH_EXPR = f"bigint(conv(substr(md5(event_id || '|' || cart_product_index), 1, 16), 16, -10)) & {2**63 - 1}"


def add_audit_columns(df: DataFrame, record_source: str) -> DataFrame:
    """Add the ``loaded_at`` and ``record_source`` audit columns."""
    return df.withColumns(
        {"loaded_at": current_timestamp(), "record_source": lit(record_source)}
    )


def sales_fact(
    lines: DataFrame,
    ip_locations: DataFrame,
    monthly_rates: DataFrame,
    registry: SurrogateKeyRegistry,
) -> DataFrame:
    """Build fact rows from sales lines, with trailing ``product_id``, ``rate_source`` and ``order_month`` columns.

    A line with an unknown IP address gets the key of the all-null location, which exists only if an IP lookup
    has failed. ``lines`` must be safe to re-read, because each join to a large lookup first scans it for hot keys.
    """
    lines = materialize_if_large(
        lines.drop("member", "collection", "local_time", "event_timestamp"),
        "sales_lines",
    )
    keyed_lines = registry.keyed_lines(
        with_locations(with_usd_amounts(lines, monthly_rates), ip_locations)
    )
    derived_keys = {
        "sales_order_detail_key": expr(_LINE_HASH_EXPR),
        "date_key": date_key("order_date"),
    }
    return keyed_lines.withColumns(derived_keys).selectExpr(
        *SALES_FACT_COLUMNS, "product_id", "rate_source", "rate_month AS order_month"
    )


def build_exchange_rate_fact(
    monthly_rates: DataFrame, currency_keys: DataFrame
) -> DataFrame:
    """Build the monthly USD rate fact, numbered by currency and month, with currency and date foreign keys."""
    return (
        number_rows(monthly_rates, ["currency_code", "rate_month"], "exchange_rate_key")
        .join(currency_keys, "currency_code", "left")
        .withColumn("date_key", date_key("rate_month"))
        .selectExpr(
            "exchange_rate_key",
            "currency_key",
            "date_key",
            "currency_code",
            "rate_month",
            "exchange_rate_to_usd",
        )
    )
