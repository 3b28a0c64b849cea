"""Exact deduplication by tree-merging sorted runs of digests, using only built-in Spark expressions.

Each input partition produces one run. Each round merges the runs whose ids differ only in their last
base-``ways`` digit, as in a k-way reduction tree, until one run remains. A merge keeps one entry per text,
so a large duplicate group shrinks at every level and is never sent to a single task in full. Each run is
also partitioned by digest, so even the final run is spread across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    spark_partition_id,
    unhex,
    xxhash64,
)

from tillstar.llm.joins import (
    apply_keep_decisions,
    join_skewed_groups,
    materialize_keys,
    filter_documents_by_keys,
    text_hash,
)
from tillstar.operators.sizing import repartition_if_small
from tillstar.sources.scratch import materialize

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

# To guard against digest collisions, entries must also match on text length and a second, independent hash.
_DEDUP_KEY = ["digest", "length", "checksum"]


class DigestCollisionError(Exception):
    """Raised when different texts share a digest, so deduplicating them would lose data."""


def find_exact_duplicate_groups(documents: DataFrame, ways: int = 8) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared and hashed with ASCII whitespace removed. Each group keeps the document with the longest
    original text, breaking ties by smallest ``doc_id`` (nulls last). Null, empty and blank texts form one group.
    Texts are never truncated. Duplicate rows are each reported and counted, and exactly one row per group is
    marked ``kept``. Other columns are ignored, and an empty input
    produces no rows.

    Candidate duplicates are also compared byte for byte; a mismatch raises ``DigestCollisionError``.
    """
    return _compute_dedup_decisions(documents, ways).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame, ways: int = 8) -> DataFrame:
    """Return the rows that ``find_exact_duplicate_groups`` marks as kept, preserving all columns."""
    return apply_keep_decisions(documents, _compute_dedup_decisions(documents, ways))


def merge_runs(entries: DataFrame, runs: int, ways: int) -> DataFrame:
    """Merge runs 0 to ``runs - 1`` into one entry per text, with the minimum ``keeper`` and total ``group_size``.

    Spark computes ``min`` over a struct with a sort-based aggregate: each map task sorts and combines its part
    of a run, and each reduce task sorts the parts by digest and merges adjacent equal keys in a single pass.
    """
    if ways < 2:
        raise ValueError("a merge needs at least two ways")
    merged = entries.groupBy(expr(f"run DIV {ways} AS run"), *_DEDUP_KEY).agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )
    return (
        merged.drop("run")
        if runs <= ways
        else merge_runs(merged, -(-runs // ways), ways)
    )


def _compute_dedup_decisions(documents: DataFrame, ways: int) -> DataFrame:
    observation = Observation()
    digests = materialize(
        _compute_digests(documents).observe(
            observation, F.max("run").alias("last_run")
        ),
        "digests",
    )
    sort_key = "struct(-code_points AS brevity, doc_id IS NULL AS unnamed, doc_id, row)"
    entries = digests.selectExpr(
        "run", *_DEDUP_KEY, f"{sort_key} AS keeper", "1L AS group_size"
    )
    groups = materialize(
        merge_runs(entries, (observation.get["last_run"] or 0) + 1, ways),
        "digest_groups",
    )

    members = digests.select("doc_id", "text_hash", "row", *_DEDUP_KEY)
    decisions = join_skewed_groups(members, groups, _DEDUP_KEY, groups).withColumn(
        "kept", expr("row = keeper.row")
    )
    decisions = materialize(
        decisions.drop("row", "length", "checksum"), "exact_duplicates"
    )
    _check_digest_collisions(documents, decisions.filter("group_size > 1"))
    return decisions


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Compute each document's dedup key. Run and row ids are nondeterministic, so materialize before shuffling."""
    code_points = coalesce(length("text"), lit(0)).alias("code_points")
    texts = repartition_if_small(documents.select(col("doc_id").cast("long"), "text"))
    return texts.select(
        "doc_id", text_hash(), code_points, _remove_whitespace()
    ).select(
        "doc_id",
        "text_hash",
        "code_points",
        *(
            column.alias(name)
            for name, column in zip(_DEDUP_KEY, _identify(col("squeezed")))
        ),
        spark_partition_id().alias("run"),
        monotonically_increasing_id().alias("row"),
    )


def _identify(content: Column) -> tuple[Column, Column, Column]:
    return unhex(sha2(content, 256)), octet_length(content), xxhash64(content)


def _remove_whitespace() -> Column:
    text = coalesce("text", lit(""))
    return reduce(
        lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text
    ).alias("squeezed")


def _check_digest_collisions(documents: DataFrame, duplicates: DataFrame) -> None:
    """Raise if a group contains different texts. Equal texts always share a group, so comparing counts is enough."""
    candidates = filter_documents_by_keys(
        documents,
        materialize_keys(duplicates.select("doc_id", "text_hash"), "copies"),
        "semi",
    )
    num_texts = candidates.select(_remove_whitespace()).distinct().count()
    num_groups = duplicates.filter("kept").count()
    if num_texts != num_groups:
        raise DigestCollisionError(
            f"{num_groups} groups of copies hold {num_texts} different texts"
        )
