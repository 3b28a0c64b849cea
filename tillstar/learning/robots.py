"""Detect devices that are robots or test probes.

``detect_robots`` is unsupervised and assumes that nearly all devices are human. It estimates baselines from
quantiles, which are robust to a few robots however active they are. High-traffic robots are detected by volume,
and low-traffic ones by overly regular timing or by checking out without browsing. Where manual labels are
available, ``train_robot_classifier`` fits a classifier on the same metrics.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    col,
    element_at,
    expr,
    lag,
    max_by,
    when,
)

from tillstar.events import CHECKOUT, PRODUCT_VIEW, SESSION_TIMEOUT_SECONDS
from tillstar.functions.times import HOUR, time_bucket
from tillstar.operators.lookup import join_lookups
from tillstar.sources.scratch import materialize

# A high checkout count alone is not a signal, since top customers also have one.
VOLUME_SIGNALS = ("events", "active_hours", "stores", "peak_rate")
TIMING_SIGNALS = ("pace", "returns")
SIGNALS = (*VOLUME_SIGNALS, *TIMING_SIGNALS, "blind_orders")

# A volume is an outlier beyond this many spreads above the median, where spread is p90 - median on a log scale.
OUTLIER_THRESHOLD = 3.5

# Behavior is flagged as too regular if the probability of a human showing it is below this level.
SIGNIFICANCE_LEVEL = 1e-6

# Counts such as the number of stores are identical for most people, so floor the spread at a factor of two.
_MIN_SPREAD = math.log(2)

# Timestamps have one-second resolution, so relative gap variation below this adds no further evidence.
_MIN_VARIATION = 0.01

# User agent keywords that well-behaved robots use to identify themselves.
_ROBOT_USER_AGENT_PATTERN = (
    r"(?i)bot[/;)]|\bbot\b|crawler|spider|probe|monitor|headless"
)

_FEATURES = (
    *VOLUME_SIGNALS,
    *(
        f"{signal}.{stat}"
        for signal in TIMING_SIGNALS
        for stat in ("gaps", "level", "variation")
    ),
    *(
        f"{count} / events"
        for count in (
            "checkouts",
            "views",
            "referred",
            "products",
            "addresses",
            "stores",
        )
    ),
    "checkouts",
    "event_types",
    "blind_orders",
    "int(self_declared)",
)


def device_activity(events: DataFrame) -> DataFrame:
    """Compute each device's ``SIGNALS``, additional counts, and whether most of its events have a robot user agent."""
    deduplicated = (
        events.filter("device_id <> ''")
        .select(
            *(
                "event_id",
                "device_id",
                "time_stamp",
                "collection",
                "store_id",
                "product_id",
                "ip",
            ),
            expr("referrer_url <> '' AS is_referred"),
            col("user_agent").rlike(_ROBOT_USER_AGENT_PATTERN).alias("is_declared"),
        )
        .distinct()
    )
    deduplicated = materialize(deduplicated, "device_events")
    cardinality_cols = {
        "stores": "store_id",
        "products": "product_id",
        "addresses": "ip",
        "event_types": "collection",
    }
    counts = deduplicated.groupBy("device_id").agg(
        expr("count(*) AS events"),
        expr(f"count_if(collection = '{CHECKOUT}') AS checkouts"),
        expr(f"count_if(collection = '{PRODUCT_VIEW}') AS views"),
        expr("count_if(is_referred) AS referred"),
        *(
            approx_count_distinct(column).alias(name)
            for name, column in cardinality_cols.items()
        ),
        expr("2 * count_if(is_declared) > count(*) AS self_declared"),
    )
    activity = counts.join(
        _compute_timing_features(deduplicated.filter("time_stamp IS NOT NULL")),
        "device_id",
        "left",
    )
    return materialize(activity.fillna(0), "device_activity")


def _compute_timing_features(events: DataFrame) -> DataFrame:
    """Compute per-device timing features, pre-aggregating events by device and time bucket.

    ``pace`` summarizes the gaps within sessions and ``returns`` the gaps between session starts. Each holds the
    gap count and the mean and standard deviation of the log gaps. ``peak_rate`` is in events per minute, and
    ``blind_orders`` counts sessions whose first bucket contains only checkouts.
    """
    device_window = Window.partitionBy("device_id").orderBy("slot")
    bucket_gap = col("seconds")[0] - lag(element_at("seconds", -1)).over(device_window)
    prev_session_start = F.max("start").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    event_gaps = "transform(slice(seconds, 2, size(seconds)), (second, before) -> second - seconds[before])"
    buckets = (
        events.groupBy(
            "device_id",
            time_bucket("time_stamp", SESSION_TIMEOUT_SECONDS).alias("slot"),
        )
        .agg(
            expr("count(*) AS events"),
            expr(f"every(collection <=> '{CHECKOUT}') AS only_checkouts"),
            expr("sort_array(collect_set(time_stamp)) AS seconds"),
        )
        .withColumn("pause", when(bucket_gap <= SESSION_TIMEOUT_SECONDS, bucket_gap))
        .withColumn("start", expr("if(pause IS NULL, seconds[0], NULL)"))
        .withColumn("pace", expr(f"array_compact(array_append({event_gaps}, pause))"))
        .withColumn("returns", array_compact(array(col("start") - prev_session_start)))
    )
    return buckets.groupBy("device_id").agg(
        expr(f"count(DISTINCT floor(seconds[0] / {HOUR})) AS active_hours"),
        expr(
            "max(60 * events / greatest(element_at(seconds, -1) - seconds[0], 60)) AS peak_rate"
        ),
        expr("count(start) AS visits"),
        expr("count_if(start IS NOT NULL AND only_checkouts) AS blind_orders"),
        *(expr(f"{_gap_stats_sql(signal)} AS {signal}") for signal in TIMING_SIGNALS),
    )


def _gap_stats_sql(gaps_col: str) -> str:
    count = f"sum(size({gaps_col}))"
    mean, mean_square = (
        f"try_divide(sum(aggregate({gaps_col}, 0D, (total, gap) -> total + pow(ln(gap), {power}))), {count})"
        for power in (1, 2)
    )
    stddev = f"if({count} > 1, round(sqrt(greatest({mean_square} - pow({mean}, 2), 0)), 5), NULL)"
    return f"struct({count} AS gaps, round({mean}, 5) AS level, {stddev} AS variation)"


def detect_robots(events: DataFrame) -> DataFrame:
    """Score every device and flag robots.

    ``anomaly_score`` is the most anomalous signal relative to its threshold. ``reason`` names that signal
    when the threshold is exceeded.
    """
    activity = device_activity(events)
    baseline = activity.selectExpr(
        *(
            f"percentile_approx(log1p({name}), array(0.5, 0.9)) AS {name}"
            for name in VOLUME_SIGNALS
        ),
        *(
            f"percentile_approx(if({name}.gaps >= 4, {name}.variation, NULL), 0.5) AS {name}"
            for name in TIMING_SIGNALS
        ),
        "(count_if(blind_orders > 0) + 1) / (count(*) + 2) AS blind_orders",
    ).first()

    scores = {}
    threshold = -math.log(SIGNIFICANCE_LEVEL)
    for name in VOLUME_SIGNALS:
        median, p90 = baseline[name] or (0.0, 0.0)
        scores[name] = (
            f"(log1p({name}) - {median}D) / {OUTLIER_THRESHOLD * max(p90 - median, _MIN_SPREAD)}D"
        )
    for name in TIMING_SIGNALS:
        # Chernoff bound on the probability that this many gaps vary this little, given the baseline variation.
        ratio = f"least(greatest({name}.variation, {_MIN_VARIATION}D) / {max(baseline[name] or 0, _MIN_SPREAD)}D, 1)"
        scores[name] = (
            f"greatest({name}.gaps - 1, 0) * ((pow({ratio}, 2) - 1) / 2 - ln({ratio})) / {threshold}D"
        )
    # Chernoff bound on the probability that this many of the device's sessions start with only checkouts.
    expected = f"visits * {baseline['blind_orders']}D"
    scores["blind_orders"] = (
        f"blind_orders * (ln(try_divide(blind_orders, {expected})) - 1) / {threshold}D"
    )

    score_structs = ", ".join(
        f"struct({score} AS score, '{name}' AS name)" for name, score in scores.items()
    )
    return activity.selectExpr("*", f"greatest({score_structs}) AS worst").selectExpr(
        "device_id",
        *VOLUME_SIGNALS,
        "checkouts",
        *(f"{name}.variation AS {name}_variation" for name in TIMING_SIGNALS),
        "blind_orders",
        "self_declared",
        "greatest(worst.score, 0) AS anomaly_score",
        "self_declared OR worst.score > 1 AS is_robot",
        "CASE WHEN worst.score > 1 THEN worst.name WHEN self_declared THEN 'user_agent' END AS reason",
    )


def exclude_robots(df: DataFrame, detections: DataFrame) -> DataFrame:
    """Filter out events or sales lines from devices flagged as robots."""
    robots = materialize(
        detections.filter("is_robot").select("device_id", "is_robot"), "robots"
    )
    flagged = join_lookups(df, (robots, ["device_id"]), spread_by="event_id")
    return flagged.filter("is_robot IS NULL").selectExpr(*df.columns)


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return each device's latest review ``label``, ignoring labels other than ``robot`` and ``person``."""
    valid_reviews = reviews.filter("label IN ('robot', 'person')")
    return valid_reviews.groupBy("device_id").agg(
        max_by("label", "review_id").alias("label")
    )


def train_robot_classifier(activity: DataFrame, model_path: str) -> None:
    """Fit a random forest on ``device_activity`` rows that have a ``label`` and save it to a new path.

    One placeholder example per class acts as a prior, so training succeeds even before the first review.
    """
    examples = activity.filter("label IS NOT NULL").selectExpr(
        _features(), "double(label = 'robot') AS label"
    )
    placeholder_features = f"array_repeat(-1D, {len(_FEATURES)})"
    prior = activity.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        placeholder_features, "double(id)"
    )
    training_data = examples.union(prior).withColumn(
        "features", array_to_vector("features")
    )
    classifier = RandomForestClassifier(
        numTrees=60, maxDepth=8, maxBins=64, minInstancesPerNode=2, seed=1
    )
    classifier.fit(training_data).save(model_path)


def with_robot_probability(activity: DataFrame, model_path: str) -> DataFrame:
    """Score ``device_activity`` rows with a saved model, adding the predicted probability as ``robot_chance``."""
    model = RandomForestClassificationModel.load(model_path)
    scored = model.transform(
        activity.withColumn("features", array_to_vector(expr(_features())))
    )
    return scored.select(
        *activity.columns,
        F.round(vector_to_array("probability")[1], 6).alias("robot_chance"),
    )


def _features() -> str:
    return f"array({', '.join(f'coalesce(double({feature}), -1D)' for feature in _FEATURES)}) AS features"
