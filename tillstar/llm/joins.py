"""Join keep/drop decisions back to documents while avoiding data skew and unnecessary shuffles of text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillstar.sources.scratch import materialize

# Rows are at most 40 bytes each, so the broadcast hash table takes about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

# Hash partitioning distributes salt buckets unevenly, so use many per partition to balance the load.
_SALTS_PER_PARTITION = 16


def text_hash() -> Column:
    """Hash ``text``. Combined with ``doc_id``, this identifies documents even when ids are null or duplicated."""
    return xxhash64("text").alias("text_hash")


def materialize_keys(keys: DataFrame, label: str) -> DataFrame:
    """Materialize a table of a few fixed-width key columns, adding a broadcast hint if it is small enough."""
    observation = Observation()
    materialized = materialize(
        keys.observe(observation, count("*").alias("rows")), label
    )
    return (
        broadcast(materialized)
        if observation.get["rows"] <= MAX_BROADCAST_KEYS
        else materialized
    )


def filter_documents_by_keys(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against a key table on ``doc_id`` and ``text_hash``."""
    condition = documents["doc_id"].eqNullSafe(keys["doc_id"]) & (
        xxhash64(documents["text"]) == keys["text_hash"]
    )
    return documents.join(keys, condition, how)


def apply_keep_decisions(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``verdicts`` (``doc_id``, ``text_hash``, ``kept``), deduplicating rows."""
    key_stats = verdicts.groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize_keys(
        key_stats.filter("NOT kept OR rows > 1").drop("rows"), "dropped_documents"
    )
    unaffected = filter_documents_by_keys(documents, affected_keys, "anti")
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    return unaffected.union(
        filter_documents_by_keys(documents, duplicate_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def join_skewed_groups(
    members: DataFrame, groups: DataFrame, key: Sequence[str], group_sizes: DataFrame
) -> DataFrame:
    """Left-join each member to its group's single row, salting hot keys to handle skew.

    ``group_sizes`` provides the ``group_size`` per join key. A group that would fill a significant fraction of a
    shuffle partition is salted in proportion to its size. There are at most 16 such groups per partition, so
    their keys can be broadcast.
    """
    key = list(key)
    num_buckets = _SALTS_PER_PARTITION * int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_bucket = members.count() // num_buckets + 1
    large_groups = group_sizes.filter(col("group_size") > rows_per_bucket)
    hot_keys = broadcast(
        large_groups.select(
            *key, ceil(col("group_size") / rows_per_bucket).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    salted = members.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(*members.columns), num_salts)
    )
    replicated = groups.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*key, "_salt"], "left")
        .drop("_salt")
    )
