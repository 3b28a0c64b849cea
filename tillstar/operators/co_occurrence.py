"""Exact co-occurrence counts for item pairs that share at least two baskets, without enumerating all pairs."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tillstar.operators.lookup import join_lookups
from tillstar.sources.scratch import materialize

# A basket's candidates are split into tiles of about this many items to spread the self-join across tasks.
_TILE_SIZE = 256


def find_frequent_pairs(baskets: DataFrame) -> DataFrame:
    """Return frequent item pairs ``a < b`` with their ``shared``, ``with_a``, ``with_b`` and ``lift`` metrics.

    Expects ``(basket, items)`` rows with distinct items.

    Uses prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006). Each item's
    largest basket is excluded from candidate generation. Two items that share two baskets are still paired
    in the smaller one, and a single lookup checks the one basket their count may miss. As a result, items
    bought once are never paired, and the largest basket generates no candidates regardless of its size.
    """
    observation = Observation()
    non_empty = baskets.filter("size(items) > 0").observe(
        observation, expr("count(*) AS baskets")
    )
    basket_items = materialize(
        non_empty.selectExpr("basket", "size(items) AS size", "explode(items) AS item"),
        "basket_items",
    )
    stats_expr = expr(
        "struct(item, count(*) AS baskets, max(struct(size, basket)) AS largest) AS about"
    )
    item_stats = basket_items.groupBy("item").agg(stats_expr)
    candidates = materialize(
        join_lookups(basket_items, (item_stats, ["item"]), spread_by="basket")
        .filter("basket <> about.largest.basket")
        .selectExpr("basket", f"int(ceil(size / {_TILE_SIZE})) AS tiles", "about"),
        "pair_candidates",
    )

    left = candidates.selectExpr(
        "basket", "pmod(hash(about.item), tiles) AS tile", "about AS a"
    )
    right = candidates.selectExpr(
        "basket", "explode(sequence(0, tiles - 1)) AS tile", "about AS b"
    )
    pairs = (
        left.join(right.hint("merge"), ["basket", "tile"])
        .filter("a.item < b.item")
        .selectExpr(
            "a.item AS a",
            "b.item AS b",
            "a.baskets AS with_a",
            "b.baskets AS with_b",
            "least(a.largest, b.largest).basket AS basket",
            "if(a.largest < b.largest, b.item, a.item) AS item",
        )
    )
    return (
        pairs.groupBy(*pairs.columns)
        .count()
        .join(basket_items, ["basket", "item"], "left")
        .selectExpr(
            "a", "b", "count + if(size IS NULL, 0, 1) AS shared", "with_a", "with_b"
        )
        .filter("shared >= 2")
        .selectExpr(
            "*",
            f"shared * {observation.get['baskets']}D / (double(with_a) * with_b) AS lift",
        )
    )
