"""Customer analytics: cohort retention, RFM scoring and identity resolution across accounts and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, trunc

from tillstar.events import CHECKOUT, filter_by_type
from tillstar.functions.money import USD_TYPE
from tillstar.functions.times import utc_date
from tillstar.operators.graphs import connected_components
from tillstar.operators.lookup import join_lookups
from tillstar.operators.numbering import number_series
from tillstar.sources.scratch import checkpoint, materialize

SCORE_LEVELS = 5


def compute_cohort_retention(events_df: DataFrame) -> DataFrame:
    """Compute weekly purchase retention for cohorts defined by first-purchase week (starting Monday, UTC)."""
    purchases_df = filter_by_type(events_df, CHECKOUT).filter(
        "time_stamp IS NOT NULL AND user_id_db <> ''"
    )
    weeks_df = purchases_df.groupBy("user_id_db").agg(
        collect_set(trunc(utc_date("time_stamp"), "week")).alias("weeks")
    )
    return (
        weeks_df.selectExpr("array_min(weeks) AS cohort_week", "weeks")
        .selectExpr("cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(expr("count(*) AS customers"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_week"))
        )
        .selectExpr("*", "customers / cohort_size AS retention")
    )


def compute_rfm_metrics(sales_df: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``checkouts`` and ``revenue_usd`` for each identified customer.

    Recency is relative to the latest order date across these customers.
    """
    totals_df = checkpoint(
        sales_df.filter("order_date IS NOT NULL AND customer_id <> ''")
        .groupBy("customer_id")
        .agg(
            expr("unix_date(max(order_date)) AS last_day"),
            expr("count(DISTINCT event_id) AS checkouts"),
            expr(
                f"cast(coalesce(sum(sales_amount_usd), 0) AS {USD_TYPE}) AS revenue_usd"
            ),
        )
    )
    latest_day = totals_df.selectExpr("coalesce(max(last_day), 0)").first()[0]
    return totals_df.selectExpr(
        "customer_id",
        f"{latest_day} - last_day AS recency_days",
        "checkouts",
        "revenue_usd",
    )


def compute_rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Score the output of ``compute_rfm_metrics`` from 1 to 5 by the share of customers who rank strictly lower.

    A score increases by one for each quintile cutoff the value exceeds. The four exact cutoffs per
    metric are computed with a distributed sort, then inlined as literals in the scoring expression.
    """
    metrics = {
        "recency_score": "-recency_days",
        "frequency_score": "checkouts",
        "spend_score": "revenue_usd",
    }
    stack_args = ", ".join(
        f"'{score_col}', cast({metric} AS {USD_TYPE})"
        for score_col, metric in metrics.items()
    )
    # Break ties with a hash so the sort can spread a heavily skewed value across several tasks.
    unpivoted_df = rfm_df.selectExpr(
        f"stack({len(metrics)}, {stack_args}) AS (score, merit)",
        "hash(customer_id) AS tie",
    )
    ranked_df, group_sizes = number_series(
        unpivoted_df, "score", ["merit", "tie"], "rank"
    )
    num_customers = max(group_sizes.values(), default=0)
    cutoff_ranks = [
        -(-num_customers * level // SCORE_LEVELS) for level in range(1, SCORE_LEVELS)
    ]
    cutoffs = {
        (row.score, row.rank): row.merit
        for row in ranked_df.filter(col("rank").isin(cutoff_ranks)).collect()
    }

    def build_score_expr(score_col: str, metric: str) -> str:
        comparisons = (
            f"int({metric} > {cutoffs.get((score_col, rank), 0):f}BD)"
            for rank in cutoff_ranks
        )
        return f"1 + {' + '.join(comparisons)} AS {score_col}"

    return rfm_df.selectExpr(
        "*", *(build_score_expr(*pair) for pair in metrics.items())
    )


def persons(events_df: DataFrame) -> DataFrame:
    """Resolve customers and devices transitively linked by logins to one person, keyed by the lowest customer ID.

    Each device is first mapped to its lowest customer ID, so the iterative connected components
    step only has to process the few customers who share a device.
    """
    identified_df = events_df.filter("user_id_db <> '' AND device_id <> ''")
    logins_df = materialize(
        identified_df.selectExpr("user_id_db AS customer", "device_id").distinct(),
        "logins",
    )
    devices_df = logins_df.groupBy("device_id").agg(F.min("customer").alias("node"))
    edges_df = join_lookups(
        logins_df, (devices_df, ["device_id"]), spread_by="customer"
    ).selectExpr("customer AS a", "node AS b")

    customers_df = logins_df.select("customer").distinct()
    members_df = customers_df.selectExpr(
        "'customer' AS id_type", "customer AS member_id", "customer AS node"
    ).union(devices_df.selectExpr("'device'", "device_id", "node"))
    components_df = join_lookups(
        members_df, (connected_components(edges_df), ["node"]), spread_by="member_id"
    )
    resolved_df = materialize(
        components_df.selectExpr(
            "id_type", "member_id", "coalesce(root, node) AS person_id"
        ),
        "persons",
    )
    member_counts_df = resolved_df.groupBy("person_id").agg(
        expr("count_if(id_type = 'customer') AS person_customers"),
        expr("count_if(id_type = 'device') AS person_devices"),
    )
    return join_lookups(
        resolved_df, (member_counts_df, ["person_id"]), spread_by="member_id"
    ).selectExpr(*resolved_df.columns, "person_customers", "person_devices")
