"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(*fields: str | tuple[str, DataType] | StructField) -> StructType:
    """Build a schema from field specs. A name without a type becomes a string column."""

    def to_field(spec):
        if isinstance(spec, str):
            return StructField(spec, StringType())
        return StructField(*spec) if isinstance(spec, tuple) else spec

    return StructType([to_field(spec) for spec in fields])


RATE_TYPE = DecimalType(15, 9)

OPTIONS_TYPE = ArrayType(record("option_label", "option_id", "value_label", "value_id"))

CART_TYPE = ArrayType(
    record(
        "product_id",
        ("amount", LongType()),
        "price",
        "currency",
        ("option", OPTIONS_TYPE),
    )
)

EVENT_SCHEMA = record(
    "event_id",
    "collection",
    ("time_stamp", LongType()),
    "local_time",
    "ip",
    "user_agent",
    "resolution",
    "user_id_db",
    "device_id",
    "api_version",
    "store_id",
    "show_recommendation",
    "current_url",
    "referrer_url",
    "email_address",
    "recommendation",
    "utm_source",
    "utm_medium",
    "product_id",
    "viewing_product_id",
    "order_id",
    ("option", OPTIONS_TYPE),
    ("cart_products", CART_TYPE),
    "payload_json",
)

DATED_EVENT_SCHEMA = record(*EVENT_SCHEMA, ("export_date", DateType()))

EXPORTED_EVENT_SCHEMA = record(("doc_no", LongType()), *EVENT_SCHEMA)

IP_LOCATION_SCHEMA = record("ip", "country_code", "country_name", "region", "city")

PRODUCT_SCHEMA = record(
    "product_id",
    "product_name",
    "url",
    "final_url",
    ("status_code", LongType()),
    "status",
    "method",
    "reason",
)

FLAT_RATE_SCHEMA = record("currency_code", ("exchange_rate_to_usd", RATE_TYPE))

MONTHLY_RATE_SCHEMA = record(
    "currency_code", ("rate_month", DateType()), ("exchange_rate_to_usd", RATE_TYPE)
)

IP_RANGE_SCHEMA = record(
    ("range_id", LongType()),
    ("start_num", LongType()),
    ("end_num", LongType()),
    "country_code",
    "country_name",
    "region",
    "city",
)

PAGE_FETCH_SCHEMA = record(
    ("fetch_id", LongType()),
    "product_id",
    "url",
    ("attempt", IntegerType()),
    ("fetched_at", TimestampType()),
    ("status_code", IntegerType()),
    "final_url",
    "html",
    "error",
)

SCHEMAS_BY_TABLE = {
    "raw_event": DATED_EVENT_SCHEMA,
    "watched_event": DATED_EVENT_SCHEMA,
    "device_labels": record(
        ("review_id", LongType()), "device_id", "label", ("reviewed_on", DateType())
    ),
    "raw_ip_location": IP_LOCATION_SCHEMA,
    "raw_product": PRODUCT_SCHEMA,
    "exchange_rate": FLAT_RATE_SCHEMA,
    "exchange_rate_monthly": MONTHLY_RATE_SCHEMA,
    "ip_ranges": IP_RANGE_SCHEMA,
    "page_fetches": PAGE_FETCH_SCHEMA,
    "source_docs": record(("doc_no", LongType()), "doc"),
    "landing_lines": record("file_name", ("line_no", LongType()), "line"),
}
