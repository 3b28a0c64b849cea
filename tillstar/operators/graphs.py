"""Graph algorithms implemented as joins and aggregations, without collecting any node's adjacency list.

State is checkpointed to the shared scratch directory every few iterations. This keeps query plans short
and limits recomputation after an executor failure to the iterations since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from tillstar.operators.lookup import find_hot_keys, join_lookups, salted_join
from tillstar.operators.sizing import fits_broadcast
from tillstar.sources.scratch import IterationCheckpointer, materialize

_CHECKPOINT_INTERVAL = 7
_TELEPORT_NODE_ID = "-1L"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in edges ``(a, b)`` to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until no edge changes. The number of edges never grows, and long
    chains shrink geometrically.
    """
    links = (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    checkpointer = IterationCheckpointer("components")
    links = checkpointer.advance(links)
    while True:
        observation = Observation()
        updated_links = _run_star_step(links).observe(
            observation, expr("count_if(moved) AS moved")
        )
        links = checkpointer.advance(updated_links.drop("moved"))
        if not observation.get["moved"]:
            return links.toDF("node", "root")


def _run_star_step(edges: DataFrame) -> DataFrame:
    """Shortcut each edge past its lower endpoint, then connect each node's lower neighbors to the smallest one."""
    hot_low_keys, hot_high_keys = (
        ([], []) if fits_broadcast(edges) else find_hot_keys(edges, ["low"], ["high"])
    )

    def find_min_neighbors(pairs: DataFrame, node_col: str) -> DataFrame:
        return pairs.groupBy("high").agg(F.min("low")).toDF(node_col, "least")

    large_star = salted_join(
        edges, find_min_neighbors(edges, "low"), ["low"], hot_low_keys, "high", "left"
    ).selectExpr("high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved")
    return (
        salted_join(
            large_star,
            find_min_neighbors(large_star, "high"),
            ["high"],
            hot_high_keys,
            "low",
            "left",
        )
        .selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low <> least AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def page_rank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Run PageRank on distinct ``(source, target, weight)`` edges, returning ``node``, ``score`` and ``weight_in``.

    Dangling nodes (no outgoing edges) distribute their score across all nodes. Iterations run on integer ids.
    """
    edges = materialize(edges, "rank_edges")
    observation = Observation()
    nodes = materialize(
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, weight_out, weight_in)"
        )
        .groupBy("node")
        .agg(expr("sum(weight_out) AS weight_out"), expr("sum(weight_in) AS weight_in"))
        .withColumn("id", monotonically_increasing_id())
        .observe(observation, expr("count(*) AS nodes")),
        "rank_nodes",
    )
    matrix = materialize(
        _build_transition_matrix(edges, nodes, observation.get["nodes"], damping),
        "rank_matrix",
    )
    hot_keys = [] if fits_broadcast(matrix) else find_hot_keys(matrix, ["id"])[0]

    scores = matrix.filter(f"id = {_TELEPORT_NODE_ID}").selectExpr(
        "to_id AS id", "share AS score"
    )
    incoming_score = expr("sum(score * share)")
    checkpointer = IterationCheckpointer("rank_scores")
    for iteration in range(1, num_iterations + 1):
        contributions = salted_join(matrix, scores, ["id"], hot_keys, "to_id", "inner")
        scores = contributions.groupBy("to_id").agg(incoming_score).toDF("id", "score")
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            scores = checkpointer.advance(scores)
    return nodes.join(scores, "id").select("node", "score", "weight_in")


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Compute the ``share`` of its score that node ``id`` contributes to node ``to_id`` in each iteration.

    A virtual teleport node holds the score to be redistributed uniformly: all of a dangling node's score,
    and ``1 - damping`` of every other node's. This reduces an iteration to one join and one sum, with no
    global aggregate. The teleport node's outgoing shares also serve as the initial scores.
    """
    sources = nodes.selectExpr("node AS source", "id", "weight_out")
    targets = nodes.selectExpr(
        "node AS target", "id AS to_id", "weight_out = 0 AS dead_end"
    )
    salted_edges = edges.selectExpr("*", "hash(source, target) AS edge")
    indexed_edges = join_lookups(
        salted_edges, (sources, ["source"]), (targets, ["target"]), spread_by="edge"
    )
    transitions = indexed_edges.selectExpr(
        "id", "to_id", "dead_end", f"{damping}D * weight / weight_out AS share"
    ).union(
        targets.selectExpr(
            _TELEPORT_NODE_ID, "to_id", "dead_end", f"1D / {max(node_count, 1)}"
        )
    )
    teleport_share = f"share * if(dead_end, 1, 1 - {damping}D)"
    return (
        transitions.selectExpr(
            "id",
            f"stack(2, to_id, share, {_TELEPORT_NODE_ID}, {teleport_share}) AS (to_id, share)",
        )
        .groupBy("id", "to_id")
        .agg(F.sum("share").alias("share"))
    )
