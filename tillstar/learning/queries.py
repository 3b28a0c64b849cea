"""Queries that train and apply models on a data directory. Models never see data from their cutoff onward."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.behavior.customers import compute_rfm_metrics
from tillstar.learning import forecast, propensity, recommendations, robots, segments
from tillstar.reports.revenue import revenue_kpis
from tillstar.sources.inputs import read_events, read_input
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.table import materialize_as_table
from tillstar.warehouse.sales import read_sales

TRAINING_CUTOFF = date(2024, 2, 1)
FORECAST_START = date(2024, 2, 16)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cut: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model, then score each known device's probability of checking out after the cutoff."""
    device_features = propensity.build_device_features(
        read_events(spark, data_dir), cut
    )
    model_path = new_scratch_path(spark, "propensity_model")
    propensity.train(device_features, model_path)
    return propensity.score(device_features, model_path)


def product_recommendations(
    spark: SparkSession, data_dir: str, cut: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per customer and materialize the result as a table."""
    return materialize_as_table(
        recommendations.recommend(read_events(spark, data_dir), cut),
        "product_recommendations",
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(compute_rfm_metrics(read_sales(spark, data_dir)))


def store_order_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return two weeks of forecast and actual daily checkouts for each store."""
    return forecast.forecast_checkouts(read_events(spark, data_dir), start)


def robot_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity metrics, an anomaly score and a robot flag for every device."""
    return robots.detect_robots(read_events(spark, data_dir))


def kpi_summary_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs, excluding test orders from detected robots."""
    return revenue_kpis(
        robots.exclude_robots(
            read_sales(spark, data_dir), robot_traffic_detection(spark, data_dir)
        )
    )


def watched_device_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each watched device's robot probability, training on review labels with 25% of devices held out."""
    activity = robots.device_activity(read_input(spark, data_dir, "watched_event"))
    dataset = activity.join(
        robots.get_latest_review_labels(read_input(spark, data_dir, "device_labels")),
        "device_id",
        "left",
    )
    dataset = dataset.selectExpr("*", "crc32(device_id) % 4 = 0 AS held_out")
    model_path = new_scratch_path(spark, "robot_model")
    robots.train_robot_classifier(dataset.filter("NOT held_out"), model_path)
    scored = robots.with_robot_probability(dataset, model_path)
    return scored.select("device_id", "events", "label", "held_out", "robot_chance")
