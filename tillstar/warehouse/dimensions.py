"""Builders for the seven dimensions: one row per member, before surrogate keys are assigned.

Each is a single aggregation with a map-side combine, so a skewed key, such as a device or store
with a third of the traffic, costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit, struct, when

from tillstar.events import CHECKOUT, latest, latest_non_null, filter_by_type
from tillstar.functions.currency import currency_code, currency_name, currency_symbol
from tillstar.functions.text import normalize
from tillstar.functions.times import END_OF_TIME, date_key, utc_date
from tillstar.functions.urls import extract_host
from tillstar.operators.sizing import with_join_hint
from tillstar.warehouse.staging import stage_ip_locations, stage_products

LOCATION_COLUMNS = ("country_code", "country_name", "region_name", "city_name")

PRODUCT_IDS_EXPR = "concat(array(product_id, viewing_product_id), coalesce(cart_products.product_id, array()))"

_FIRST_SEEN_EXPR = "timestamp_seconds(min(time_stamp))"
_FIRST_LAST_SEEN_EXPRS = (
    f"{_FIRST_SEEN_EXPR} AS first_seen_at",
    "timestamp_seconds(max(time_stamp)) AS last_seen_at",
)


@dataclass(frozen=True)
class StoreNaming:
    """Store naming rules: the brand followed by the market of the first pattern found in the store's domain."""

    brand: str
    markets: Sequence[tuple[str, str]]


# Domain patterns and their markets. Order matters: the first match is used.
DEFAULT_STORE_NAMING = StoreNaming(
    "Quorvella",
    (
        ("quorvella.co.uk", "UK"),
        ("quorvella.fr", "France"),
        ("quorvella.de", "Germany"),
        ("quorvella.it", "Italy"),
        ("quorvella.es", "Spain"),
        ("quorvella.nl", "Netherlands"),
        ("quorvella.se", "Sweden"),
        ("quorvella.com", "Global"),
    ),
)


def customers(events: DataFrame) -> DataFrame:
    """Return one row per customer with the latest non-null email, valid from the customer's first event."""
    return (
        events.filter("user_id_db IS NOT NULL")
        .groupBy(col("user_id_db").alias("customer_id"))
        .agg(
            normalize(latest_non_null("email_address")).alias("email_address"),
            expr(f"{_FIRST_SEEN_EXPR} AS valid_from"),
        )
        .selectExpr(
            "*", f"timestamp_seconds({END_OF_TIME}) AS valid_to", "true AS is_current"
        )
    )


def devices(events: DataFrame) -> DataFrame:
    """Return one row per device with its latest user agent and screen resolution. Supports streaming input."""
    return (
        events.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            latest(struct("user_agent", "resolution")).alias("latest"),
            *map(expr, _FIRST_LAST_SEEN_EXPRS),
        )
        .selectExpr(
            "device_id",
            "latest.user_agent",
            "latest.resolution AS screen_resolution",
            "first_seen_at",
            "last_seen_at",
        )
    )


def stores(events: DataFrame, naming: StoreNaming = DEFAULT_STORE_NAMING) -> DataFrame:
    """Return one row per store with its latest non-null domain and a name derived from that domain."""
    domain = col("store_domain")
    market_exprs = [
        when(domain.contains(pattern), market) for pattern, market in naming.markets
    ]
    store_name = concat(
        lit(f"{naming.brand} "), coalesce(*market_exprs, expr("'Store ' || store_id"))
    )
    return (
        events.filter("store_id IS NOT NULL")
        .withColumn("store_domain", extract_host("current_url"))
        .groupBy("store_id")
        .agg(
            latest_non_null("store_domain").alias("store_domain"),
            *map(expr, _FIRST_LAST_SEEN_EXPRS),
        )
        .select(
            "store_id",
            store_name.alias("store_name"),
            domain,
            "first_seen_at",
            "last_seen_at",
        )
    )


def extract_referenced_product_ids(events: DataFrame) -> DataFrame:
    """Extract product IDs from each event's ``product_id``, ``viewing_product_id`` and cart in a single scan."""
    return events.selectExpr(f"explode({PRODUCT_IDS_EXPR}) AS product_id").filter(
        "product_id IS NOT NULL"
    )


def with_product_details(df: DataFrame, crawled: DataFrame) -> DataFrame:
    """Add the product name and URLs to a DataFrame that is unique on ``product_id``.

    Duplicate crawl results are resolved with a per-column max, which prefers non-empty strings.
    """
    columns = ("product_name", "product_url", "final_url")
    details = (
        stage_products(crawled)
        .groupBy("product_id")
        .agg(*(F.max(column).alias(column) for column in columns))
    )
    product_name = expr("coalesce(product_name, 'Unknown Product ' || product_id)")
    return df.join(with_join_hint(details), "product_id", "left").withColumn(
        "product_name", product_name
    )


def products(events: DataFrame, crawled: DataFrame) -> DataFrame:
    """Return the distinct products referenced by events, enriched with crawled details."""
    return with_product_details(
        extract_referenced_product_ids(events).distinct(), crawled
    )


def count_events_per_day(events: DataFrame) -> DataFrame:
    """Count events per UTC date. Events without a timestamp are counted under a null ``full_date``."""
    return events.groupBy(utc_date("time_stamp").alias("full_date")).agg(
        count("*").alias("events")
    )


def build_date_dimension(event_dates: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Build the date dimension from ``count_events_per_day`` dates and rate months, keyed as yyyymmdd."""
    dates = event_dates.select("full_date").union(monthly_rates.select("rate_month"))
    return (
        dates.distinct()
        .filter("full_date IS NOT NULL")
        .withColumn("date_key", date_key("full_date"))
        .selectExpr(
            "date_key",
            "full_date",
            "year(full_date) AS year_number",
            "quarter(full_date) AS quarter_number",
            "month(full_date) AS month_number",
            "date_format(full_date, 'MMMM') AS month_name",
            "day(full_date) AS day_number",
            "date_format(full_date, 'EEEE') AS weekday_name",
            "weekday(full_date) >= 5 AS is_weekend",
        )
    )


def normalize_ip_locations(ip_locations: DataFrame) -> DataFrame:
    """Stage IP geolocation records and convert empty location fields to null."""
    return stage_ip_locations(ip_locations).selectExpr(
        "ip_address",
        *(f"nullif({column}, '') AS {column}" for column in LOCATION_COLUMNS),
    )


def locations(ip_locations: DataFrame) -> DataFrame:
    """Every place that a lookup gave. A failed lookup gives the place of four nulls."""
    return normalize_ip_locations(ip_locations).drop("ip_address").distinct()


def extract_currency_codes(events: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Extract the ``currency_code`` of every checkout cart item and monthly rate."""
    labels = filter_by_type(events, CHECKOUT).selectExpr(
        "explode(cart_products.currency) AS label"
    )
    return labels.select(currency_code("label").alias("currency_code")).union(
        monthly_rates.select("currency_code")
    )


def build_currency_dimension(events: DataFrame, monthly_rates: DataFrame) -> DataFrame:
    """Return the distinct currencies in checkouts and monthly rates, with their names and symbols."""
    attributes = {
        "currency_name": currency_name("currency_code"),
        "currency_symbol": currency_symbol("currency_code"),
    }
    return (
        extract_currency_codes(events, monthly_rates).distinct().withColumns(attributes)
    )
