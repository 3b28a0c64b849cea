"""Product analytics: performance, recommendation rates, market basket analysis and navigation PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, lead

from tillstar import events as event_types
from tillstar.events import (
    ADD_TO_CART,
    CHECKOUT,
    PRODUCT_VIEW,
    HAS_DEVICE_AND_TIMESTAMP,
    SESSION_TIMEOUT_SECONDS,
    filter_by_type,
)
from tillstar.functions.times import time_bucket
from tillstar.operators.co_occurrence import find_frequent_pairs
from tillstar.operators.graphs import page_rank

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


def compute_product_performance(events_df: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Aggregate views, distinct viewers, cart additions, units and revenue for each product with any such activity."""
    browsing_df = (
        filter_by_type(events_df, PRODUCT_VIEW, ADD_TO_CART)
        .selectExpr(
            "event_id",
            "product_id",
            "device_id",
            f"collection = '{PRODUCT_VIEW}' AS is_view",
        )
        .distinct()
        .selectExpr(
            "product_id",
            "is_view",
            "if(is_view AND device_id <> '', device_id, NULL) AS viewer",
        )
    )
    return (
        browsing_df.unionByName(
            sales_df.select("product_id", "order_qty", "sales_amount_usd"),
            allowMissingColumns=True,
        )
        .filter("product_id <> ''")
        .groupBy("product_id")
        .agg(
            expr("count_if(is_view) AS views"),
            expr("count(DISTINCT viewer) AS viewers"),
            expr("count_if(NOT is_view) AS cart_adds"),
            expr("sum(order_qty) AS units"),
            expr("sum(sales_amount_usd) AS revenue_usd"),
        )
    )


def compute_recommendation_rates(events_df: DataFrame) -> DataFrame:
    """Count recommendations shown, noticed and clicked per product page, with notice and click-through rates."""
    stages = {
        "shown": event_types.RECOMMENDATION_SHOWN,
        "noticed": event_types.RECOMMENDATION_NOTICED,
        "clicked": event_types.RECOMMENDATION_CLICKED,
    }
    return (
        filter_by_type(events_df, *stages.values())
        .filter("viewing_product_id <> ''")
        .select("event_id", "collection", "viewing_product_id")
        .distinct()
        .groupBy("viewing_product_id")
        .agg(
            *(
                expr(f"count_if(collection = '{event_type}') AS {name}")
                for name, event_type in stages.items()
            )
        )
        .selectExpr(
            "*",
            "try_divide(noticed, shown) AS notice_rate",
            "try_divide(clicked, shown) AS click_rate",
        )
    )


def find_copurchased_pairs(events_df: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two checkouts, with their lift. Large carts are not truncated."""
    items_expr = (
        "array_distinct(filter(cart_products.product_id, id -> id <> '')) AS items"
    )
    baskets_df = (
        filter_by_type(events_df, CHECKOUT)
        .selectExpr("event_id AS basket", items_expr)
        .distinct()
    )
    return find_frequent_pairs(baskets_df).toDF(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b", "lift"
    )


def count_page_transitions(
    events_df: DataFrame, max_gap_seconds: int = SESSION_TIMEOUT_SECONDS
) -> DataFrame:
    """Count direct transitions between different product pages as (``source``, ``target``, ``weight``) edges.

    Views are ordered per device within time buckets of ``max_gap_seconds``. The first view in a bucket can only
    follow the last view in the previous bucket, so only those two are paired across each bucket boundary.
    """
    bucket_window = Window.partitionBy("device_id", "slot").orderBy(
        "time_stamp", "event_id"
    )
    views_df = (
        filter_by_type(events_df, PRODUCT_VIEW)
        .filter(f"{HAS_DEVICE_AND_TIMESTAMP} AND product_id <> ''")
        .select("device_id", "time_stamp", "event_id", "product_id")
        .distinct()
        .withColumn("slot", time_bucket("time_stamp", max_gap_seconds))
        .withColumns(
            {
                "before": lag("product_id").over(bucket_window),
                "after": lead("product_id").over(bucket_window),
            }
        )
    )
    boundary_expr = "stack(2, slot, true, before IS NULL, slot + 1, false, after IS NULL) AS (border, opens, touches)"
    cross_bucket_df = (
        views_df.selectExpr(
            "device_id", "struct(time_stamp, product_id) AS view", boundary_expr
        )
        .filter("touches")
        .groupBy("device_id", "border")
        .agg(
            expr("max(if(opens, NULL, view)) AS earlier"),
            expr("max(if(opens, view, NULL)) AS later"),
        )
        .filter(f"later.time_stamp - earlier.time_stamp <= {max_gap_seconds}")
        .selectExpr("earlier.product_id", "later.product_id")
    )
    transitions_df = views_df.selectExpr(
        "before AS source", "product_id AS target"
    ).union(cross_bucket_df)
    return (
        transitions_df.filter("source <> target")
        .groupBy("source", "target")
        .agg(expr("count(*) AS weight"))
    )


def compute_navigation_rank(events_df: DataFrame) -> DataFrame:
    """Compute product PageRank over the page transition graph. Scores sum to 1."""
    return page_rank(
        count_page_transitions(events_df), PAGERANK_ITERATIONS, PAGERANK_DAMPING
    ).toDF("product_id", "score", "moves_in")
