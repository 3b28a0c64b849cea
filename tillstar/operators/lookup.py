"""Lookup joins that handle skewed join keys, including nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.operators.sizing import fits_driver

# Upper bound on both the number of hot keys and the number of salt buckets per key.
MAX_SALTS = 1_000


def join_lookups(
    df: DataFrame, *lookups: tuple[DataFrame, Sequence[str]], spread_by: str
) -> DataFrame:
    """Left-join each ``(lookup table, join keys)`` pair to ``df``.

    A lookup whose uncompressed size is within the broadcast threshold is joined directly, without shuffling
    ``df``. If ``df`` is that small instead, as in a micro-batch, the lookup is filtered to its keys before
    being shuffled. Otherwise neither side is broadcast: one pass over ``df`` detects the hot keys, which are
    then salted using the ``spread_by`` column. That column should be nearly unique.
    """
    joins, shuffle_join_keys = [], []
    for lookup_df, join_keys in lookups:
        if not fits_driver(lookup_df):
            if fits_driver(distinct_keys_df := df.select(*join_keys).distinct()):
                lookup_df = lookup_df.join(
                    distinct_keys_df, list(join_keys), "left_semi"
                )
            else:
                lookup_df = lookup_df.hint("merge")
                shuffle_join_keys.append(tuple(join_keys))
        joins.append((lookup_df, join_keys))
    hot_key_hashes = (
        dict(
            zip(
                shuffle_join_keys,
                find_hot_keys(_sample_by_hash(df, spread_by), *shuffle_join_keys),
            )
        )
        if shuffle_join_keys
        else {}
    )
    for lookup_df, join_keys in joins:
        df = salted_join(
            df,
            lookup_df,
            join_keys,
            hot_key_hashes.get(tuple(join_keys), []),
            spread_by,
            "left",
        )
    return df


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> list[list[int]]:
    """For each key, return the hashes of values whose row count is large relative to a shuffle partition.

    The frequent-items sketch uses fixed memory per task. Filtering on its counts avoids salting rare values.
    """
    num_salts = _salts(df)
    sketches = (
        f"approx_top_k(xxhash64({', '.join(key)}), {num_salts}, {8 * num_salts})"
        for key in keys
    )
    hot_keys_df = df.selectExpr(
        *(
            f"filter({top_k}, value -> value.count * {num_salts} > count(*)).item"
            for top_k in sketches
        )
    )
    return [sorted(hashes) for hashes in hot_keys_df.first()]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    hot_key_hashes: Sequence[int],
    spread_by: str,
    how: str,
) -> DataFrame:
    """Join after salting the hot keys in ``df`` and replicating their lookup rows for every salt value."""
    if not hot_key_hashes:
        return df.join(lookup_df, list(join_keys), how)
    num_salts = _salts(df)
    is_hot = f"xxhash64({', '.join(join_keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot_key_hashes)})"
    salted_df = df.withColumn(
        "_salt", expr(f"if({is_hot}, pmod(hash({spread_by}), {num_salts}), 0)")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def _sample_by_hash(df: DataFrame, spread_by: str) -> DataFrame:
    """Sample one eighth of the rows, which is enough to detect hot keys. The join still uses every row.

    Unlike ``sample``, a hash predicate can be pushed down below the shuffles that produce ``df``.
    """
    return df.filter(f"xxhash64({spread_by}) >= {3 << 61}")


def _salts(df: DataFrame) -> int:
    """Return the number of salt buckets: several per shuffle partition, since hashing distributes them unevenly."""
    return min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
