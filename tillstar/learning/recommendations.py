"""Recommend products using association rules between products that occur close together in customer histories.

A product's score for a customer is the summed confidence of the rules that link products in the customer's
history to it. Products with no matching rule fall back to a popularity score, which is below any rule's score.
The top-k products under this model are computed exactly, without scoring the full catalogue for any customer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from tillstar.events import ADD_TO_CART, PRODUCT_VIEW, filter_by_type
from tillstar.functions.times import utc_midnight_epoch
from tillstar.operators.lookup import join_lookups
from tillstar.operators.numbering import explode_sequence, number_rows
from tillstar.sources.scratch import materialize

# Two products are neighbors if they are at most this many positions apart in a customer's history.
NEIGHBOR_WINDOW = 5

# Pseudo-count added to each product's customer count to shrink confidence toward zero.
SHRINKAGE = 5

# Weaker associations are noise. This also limits each product to 2 * NEIGHBOR_WINDOW / MIN_CONFIDENCE rules.
MIN_CONFIDENCE = 0.03


def discoveries(events: DataFrame, cutoff: date) -> DataFrame:
    """Return the first view or add-to-cart time per customer and product, using events before ``cutoff``."""
    return (
        filter_by_type(events, PRODUCT_VIEW, ADD_TO_CART)
        .filter(
            f"time_stamp < {utc_midnight_epoch(cutoff)} AND user_id_db <> '' AND product_id <> ''"
        )
        .groupBy(col("user_id_db").alias("customer_id"), "product_id")
        .agg(F.min("time_stamp").alias("found_at"))
    )


def find_neighbor_pairs(interactions: DataFrame) -> DataFrame:
    """Pair each ``product_id`` with each ``other`` within ``NEIGHBOR_WINDOW`` positions in a customer's history.

    All histories are numbered in one distributed sort and self-joined on row number. This avoids skew: even
    a robot's history is spread across tasks like any other rows.
    """
    numbered = number_rows(
        interactions, ["customer_id", "found_at", "product_id"], "number"
    )
    shifted = numbered.withColumn(
        "number", expr(f"explode(sequence(number + 1, number + {NEIGHBOR_WINDOW}))")
    )
    pairs = shifted.join(
        numbered.selectExpr("customer_id", "number", "product_id AS later"),
        ["customer_id", "number"],
    )
    return pairs.selectExpr(
        "stack(2, product_id, later, later, product_id) AS (product_id, other)"
    )


def learn_association_rules(
    interactions: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return, per ``product_id``, a bounded ``leads_to`` list of associated products and their confidence."""
    pair_counts = materialize(
        find_neighbor_pairs(interactions).groupBy("product_id", "other").count(),
        "product_pairs",
    )
    return (
        join_lookups(pair_counts, (popularity, ["product_id"]), spread_by="other")
        .selectExpr(
            "product_id",
            "other",
            f"cast(count / (audience + {SHRINKAGE}) AS decimal(7,6)) AS confidence",
        )
        .filter(f"confidence >= {MIN_CONFIDENCE}")
        .groupBy("product_id")
        .agg(expr("collect_list(struct(other, confidence)) AS leads_to"))
    )


def recommend(events: DataFrame, cutoff: date, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` highest-scoring unseen products per customer, using events before ``cutoff``."""
    interactions = materialize(discoveries(events, cutoff), "discoveries")
    popularity = interactions.groupBy("product_id").agg(expr("count(*) AS audience"))
    customers = interactions.groupBy("customer_id").agg(expr("count(*) AS known"))
    rules = materialize(
        learn_association_rules(interactions, popularity), "association_rules"
    )
    rule_matches = join_lookups(
        interactions, (rules, ["product_id"]), spread_by="customer_id"
    ).selectExpr("customer_id", "inline(leads_to) AS (product_id, confidence)")
    candidates = rule_matches.unionByName(
        _get_popular_candidates(customers, popularity, top_k), allowMissingColumns=True
    )
    fallback = f"{MIN_CONFIDENCE}D * max(audience) / (max(audience) + 1)"
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        candidates.unionByName(interactions, allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            expr(f"coalesce(double(sum(confidence)), {fallback}) AS score"),
            expr("count(found_at) AS known"),
        )
        .filter("known = 0")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            "product_id",
            "score",
        )
        .filter(f"position <= {top_k}")
    )


def _get_popular_candidates(
    customers: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``top_k`` unseen ones."""
    ranked_products = number_rows(
        popularity.selectExpr("*", "-audience AS rarity"),
        ["rarity", "product_id"],
        "place",
    )
    candidate_ranks = explode_sequence(customers, f"known + {top_k}", "place")
    candidates = join_lookups(
        candidate_ranks, (ranked_products, ["place"]), spread_by="customer_id"
    )
    return candidates.filter("product_id IS NOT NULL").select(
        "customer_id", "product_id", "audience"
    )
