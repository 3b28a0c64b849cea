"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, get, lit

from tillstar.functions.literals import typed_literal

# Log-transform the features so that a few high-spend outliers do not form their own clusters.
_FEATURE_EXPRESSIONS = (
    "log1p(recency_days)",
    "log1p(checkouts)",
    "log1p(greatest(double(revenue_usd), 0))",
)


def segment_customers(
    rfm: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` to the output of ``compute_rfm_metrics``, numbered from 0 by ascending centroid spend."""
    stat_exprs = (
        f"struct(avg({feature}), stddev_pop({feature}))"
        for feature in _FEATURE_EXPRESSIONS
    )
    num_customers, *feature_stats = rfm.selectExpr("count(*)", *stat_exprs).first()
    if not num_customers:
        return rfm.withColumn("segment", lit(0))
    standardized = (
        (expr(feature) - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, feature_stats)
    )
    features = rfm.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=num_segments, seed=seed, tol=0.01).fit(features)
    centers = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster][-1]
    )
    segment_ids = typed_literal(
        [clusters_by_spend.index(cluster) for cluster in range(len(centers))],
        "array<int>",
    )
    return model.transform(features).select(
        *rfm.columns, get(segment_ids, "prediction").alias("segment")
    )
