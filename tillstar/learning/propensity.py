"""Predict the probability that a device checks out in the coming weeks.

To avoid target leakage, training uses only data from before the cutoff: features are computed as of
``HORIZON_DAYS`` before the cutoff, and the label is whether the device purchased between then and the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillstar.events import (
    ADD_TO_CART,
    CHECKOUT,
    PRODUCT_VIEW,
    HAS_DEVICE_AND_TIMESTAMP,
)
from tillstar.functions.times import utc_date
from tillstar.sources.scratch import checkpoint

HORIZON_DAYS = 21

# Aggregations per device and day. Each is summed over the device's history to produce a feature.
_DAILY_COUNTS = {
    "events": "count(*)",
    "active": "1",
    "views": "count_if(is_view)",
    "additions": "count_if(is_addition)",
    "checkouts": "count_if(is_checkout)",
    "signed_in": "count_if(is_signed_in)",
}


def build_device_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per device seen before ``cutoff``, with features as of the cutoff and one horizon earlier."""
    label_start = cutoff - timedelta(days=HORIZON_DAYS)
    daily_counts = (
        events.filter(HAS_DEVICE_AND_TIMESTAMP)
        .withColumn("day", utc_date("time_stamp"))
        .selectExpr(
            "event_id",
            "device_id",
            "day",
            f"collection = '{PRODUCT_VIEW}' AS is_view",
            f"collection = '{ADD_TO_CART}' AS is_addition",
            f"collection = '{CHECKOUT}' AS is_checkout",
            "user_id_db <> '' AS is_signed_in",
        )
        .distinct()
        .groupBy("device_id", "day")
        .agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in _DAILY_COUNTS.items()))
    )
    device_features = daily_counts.groupBy("device_id").agg(
        expr(f"sum(if(day < DATE'{cutoff}', events, 0)) AS past_events"),
        expr(f"{_features(cutoff)} AS features"),
        expr(f"max(checkouts > 0 AND day >= DATE'{cutoff}') AS purchased"),
        expr(f"min(day) < DATE'{label_start}' AS known_earlier"),
        expr(f"{_features(label_start)} AS earlier_features"),
        expr(
            f"max(checkouts > 0 AND day >= DATE'{label_start}' AND day < DATE'{cutoff}') AS bought_since"
        ),
    )
    return checkpoint(device_features.filter("past_events > 0"))


def train(device_features: DataFrame, model_path: str) -> None:
    """Fit a logistic regression and save it to ``model_path``, which must not already exist.

    One all-zero example per class acts as a prior, so training succeeds even for a shop with no history.
    """
    examples = device_features.filter("known_earlier").selectExpr(
        "earlier_features AS features", "double(bought_since) AS label"
    )
    placeholder_features = f"array_repeat(0D, {len(_DAILY_COUNTS) + 1})"
    prior = device_features.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        placeholder_features, "double(id)"
    )
    training_data = examples.union(prior).withColumn(
        "features", array_to_vector("features")
    )
    LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training_data).save(
        model_path
    )


def score(device_features: DataFrame, model_path: str) -> DataFrame:
    """Score every device with a saved model. ``purchased`` is the ground truth, for evaluation only."""
    model = LogisticRegressionModel.load(model_path)
    scored = model.transform(
        device_features.withColumn("features", array_to_vector("features"))
    )
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored.select(
        "device_id", "past_events", probability.alias("score"), "purchased"
    )


def _features(as_of: date) -> str:
    """Build SQL for the feature array: log1p of each count before ``as_of`` and of the days since last activity."""
    age = f"datediff(DATE'{as_of}', day)"
    totals = [f"sum(if({age} > 0, {name}, 0))" for name in _DAILY_COUNTS]
    recency_days = f"min(if({age} > 0, {age}, NULL))"
    return (
        "array("
        + ", ".join(f"log1p({feature})" for feature in [*totals, recency_days])
        + ")"
    )
