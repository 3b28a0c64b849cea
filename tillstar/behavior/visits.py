"""Device activity analytics. Events are bucketed by time first, so bot traffic cannot skew a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from tillstar.events import (
    ADD_TO_CART,
    CHECKOUT,
    PRODUCT_VIEW,
    HAS_DEVICE_AND_TIMESTAMP,
    SESSION_TIMEOUT_SECONDS,
    filter_by_type,
)
from tillstar.functions.text import empty_to_null, has_content, normalize
from tillstar.functions.times import DAY, HOUR, time_bucket, utc_date
from tillstar.operators.as_of import join_as_of
from tillstar.operators.sessions import build_activity_spans, sessionize_spans
from tillstar.warehouse.sales import checkout_totals

ATTRIBUTION_WINDOW = 7 * DAY

# Sketches of 2^14 registers have a standard error of 0.8%.
_HLL_PRECISION = 14


def sessionize(events: DataFrame, max_gap: int = SESSION_TIMEOUT_SECONDS) -> DataFrame:
    """Return each device's sessions with counts and entry URL, splitting on gaps over ``max_gap`` seconds."""
    device_events = events.filter(HAS_DEVICE_AND_TIMESTAMP).selectExpr(
        "device_id",
        "time_stamp",
        "event_id",
        "current_url",
        f"collection = '{PRODUCT_VIEW}' AS is_view",
        f"collection = '{CHECKOUT}' AS is_checkout",
    )
    count_exprs = {
        "events": "count(*)",
        "product_views": "count_if(is_view)",
        "checkouts": "count_if(is_checkout)",
    }
    span_aggs = [f"{expr} AS {name}" for name, expr in count_exprs.items()]
    span_aggs.append("min_by(current_url, struct(time_stamp, event_id)) AS entry_url")
    session_aggs = [
        *(f"sum({name}) AS {name}" for name in count_exprs),
        "min_by(entry_url, started) AS entry_url",
    ]
    spans = build_activity_spans(
        device_events,
        "device_id",
        "time_stamp",
        max_gap,
        *map(F.expr, span_aggs),
        distinct=True,
    )
    return sessionize_spans(
        spans, "device_id", max_gap, *map(F.expr, session_aggs)
    ).selectExpr(
        "device_id",
        "session_no",
        "timestamp_seconds(started) AS started_at",
        "timestamp_seconds(ended) AS ended_at",
        *count_exprs,
        "entry_url",
    )


def compute_conversion_funnel(events: DataFrame) -> DataFrame:
    """Count the devices per store that view a product, then add to the cart, then check out.

    Events are pre-aggregated per device and hour. Of an hour's up to 3,600 add-to-cart timestamps, only
    two are needed: the earliest, and the earliest at or after that hour's first view.
    """
    funnel_events = filter_by_type(events, PRODUCT_VIEW, ADD_TO_CART, CHECKOUT).filter(
        f"{HAS_DEVICE_AND_TIMESTAMP} AND store_id IS NOT NULL"
    )
    hourly_activity = funnel_events.groupBy(
        "store_id", "device_id", time_bucket("time_stamp", HOUR)
    ).agg(
        F.expr(
            f"min(if(collection = '{PRODUCT_VIEW}', time_stamp, NULL)) AS first_view"
        ),
        F.expr(
            f"collect_set(if(collection = '{ADD_TO_CART}', time_stamp, NULL)) AS additions"
        ),
        F.expr(
            f"max(if(collection = '{CHECKOUT}', time_stamp, NULL)) AS last_checkout"
        ),
    )
    first_add_after_view = "array_min(filter(additions, added -> added >= first_view))"
    return (
        hourly_activity.withColumn(
            "additions", F.expr(f"array(array_min(additions), {first_add_after_view})")
        )
        .withColumn(
            "first_view",
            F.min("first_view").over(Window.partitionBy("store_id", "device_id")),
        )
        .filter("first_view IS NOT NULL")
        .groupBy("store_id", "device_id")
        .agg(
            F.expr(f"min({first_add_after_view}) AS carted_at"),
            F.expr("max(last_checkout) AS last_checkout"),
        )
        .groupBy("store_id")
        .agg(
            F.expr("count(*) AS viewed"),
            F.expr("count(carted_at) AS carted"),
            F.expr("count_if(last_checkout >= carted_at) AS purchased"),
        )
        .selectExpr("*", "purchased / viewed AS conversion_rate")
    )


def compute_last_touch_attribution(
    events: DataFrame,
    monthly_rates: DataFrame,
    lookback_seconds: int = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Aggregate checkouts and revenue by the device's last campaign touch within ``lookback_seconds``."""
    utm_columns = ("utm_source", "utm_medium")
    touches = events.filter(
        F.expr(f"{HAS_DEVICE_AND_TIMESTAMP} AND utm_source IS NOT NULL")
        & has_content("utm_source")
    ).select(
        "device_id",
        "time_stamp",
        "event_id",
        *(empty_to_null(normalize(column)).alias(column) for column in utm_columns),
    )
    checkouts = checkout_totals(events, monthly_rates, "device_id", "time_stamp")
    attributed = join_as_of(
        checkouts.select("device_id", "time_stamp", "revenue_usd"),
        touches,
        ["device_id"],
        "time_stamp",
        "touch",
    )
    return attributed.groupBy(
        *(
            F.expr(
                f"if(time_stamp - touch.time_stamp <= {lookback_seconds}, touch.{column}, NULL) AS {column}"
            )
            for column in utm_columns
        )
    ).agg(F.expr("count(*) AS checkouts"), F.expr("sum(revenue_usd) AS revenue_usd"))


def daily_device_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``devices`` per store and UTC day, mergeable over any date range."""
    return (
        events.filter(f"{HAS_DEVICE_AND_TIMESTAMP} AND store_id IS NOT NULL")
        .groupBy("store_id", utc_date("time_stamp").alias("activity_date"))
        .agg(hll_sketch_agg("device_id", _HLL_PRECISION).alias("devices"))
    )


def estimate_active_devices(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct devices per store and day over rolling windows that end on that day."""
    date_window = Window.partitionBy("store_id").orderBy(unix_date("activity_date"))
    rolling_sketches = {
        days: hll_union_agg("devices").over(date_window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(f"devices_{days}d")
        for days, sketch in rolling_sketches.items()
    )
    return sketches.select("store_id", "activity_date", *estimates)
