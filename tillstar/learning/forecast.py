"""Forecast daily checkouts per store as a recent level multiplied by day-of-week seasonality.

Small stores are too noisy to estimate their own seasonality. Each store's estimate is therefore
shrunk toward the seasonality pooled across all stores, with less shrinkage as its own counts grow,
as in a Poisson model with a gamma prior.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillstar.events import CHECKOUT, filter_by_type
from tillstar.functions.times import utc_date
from tillstar.sources.scratch import checkpoint

# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 28

# Prior strength: this many checkouts for a store and weekday carry the same weight as the pooled seasonality.
PRIOR_CHECKOUTS = 50


def count_daily_checkouts(events: DataFrame) -> DataFrame:
    """Count distinct ``checkouts`` per ``store_id`` and UTC ``day``, omitting days with none."""
    return (
        filter_by_type(events, CHECKOUT)
        .filter("time_stamp IS NOT NULL AND store_id IS NOT NULL")
        .groupBy("store_id", utc_date("time_stamp").alias("day"))
        .agg(expr("count(DISTINCT event_id) AS checkouts"))
    )


def estimate_weekday_rates(daily_checkouts: DataFrame, start: date) -> DataFrame:
    """Estimate expected checkouts per store and ``offset``, the weekday relative to that of ``start``.

    Only days before ``start`` are used. Days without checkouts since a store's first checkout count as 0;
    the daily weights form a geometric series, so missing dates do not need to be filled in.
    """
    decay = f"{0.5 ** (1 / HALF_LIFE_DAYS)}D"
    history = daily_checkouts.selectExpr(
        "*", f"datediff(DATE'{start}', day) AS age"
    ).filter("age > 0")
    weighted_sums = ", ".join(
        f"sum(if(pmod(-age, 7) = {day}, checkouts * pow({decay}, age), 0))"
        for day in range(7)
    )
    num_weeks = "(history + offset) div 7"
    exposure = f"pow({decay}, 7 - offset) * (1 - pow({decay}, 7 * ({num_weeks}))) / (1 - pow({decay}, 7))"
    weekday_stats = (
        history.groupBy("store_id")
        .agg(expr("max(age) AS history"), expr(f"array({weighted_sums}) AS weekdays"))
        .selectExpr("store_id", "history", "posexplode(weekdays) AS (offset, observed)")
        .selectExpr("store_id", "offset", "observed", f"{exposure} AS exposure")
    )
    seasonality = weekday_stats.groupBy("offset").agg(
        expr("(sum(observed) + 1) / (sum(exposure) + 1) AS shared")
    )
    store_window = Window.partitionBy("store_id")
    level = F.sum("observed").over(store_window) / expr("sum(exposure * shared)").over(
        store_window
    )
    posterior = f"prior * (observed + {PRIOR_CHECKOUTS}) / (prior * exposure + {PRIOR_CHECKOUTS})"
    return (
        weekday_stats.join(seasonality, "offset")
        .withColumn("prior", level * col("shared"))
        .selectExpr("store_id", "offset", f"{posterior} AS forecast")
    )


def forecast_checkouts(
    events: DataFrame, start: date, horizon_days: int = 14
) -> DataFrame:
    """Return each known store's daily ``forecast`` and ``actual`` checkouts for ``horizon_days`` from ``start``."""
    daily_checkouts = checkpoint(count_daily_checkouts(events))
    return (
        estimate_weekday_rates(daily_checkouts, start)
        .filter(f"offset < {horizon_days}")
        .selectExpr(
            "store_id",
            "forecast",
            f"explode(sequence(offset, {horizon_days - 1}, 7)) AS ahead",
        )
        .selectExpr("store_id", "forecast", f"date_add(DATE'{start}', ahead) AS day")
        .join(daily_checkouts, ["store_id", "day"], "left")
        .selectExpr(
            "store_id",
            "day AS forecast_date",
            "forecast",
            "coalesce(checkouts, 0) AS actual",
        )
    )
