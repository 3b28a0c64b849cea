"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007). Texts are read once;
later stages shuffle only 64-bit integers, and fingerprints are deduplicated before the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, collect_list, count, expr

from tillstar.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    iter_batch_slices,
    ranges,
)
from tillstar.llm.joins import (
    apply_keep_decisions,
    join_skewed_groups,
    materialize_keys,
    text_hash,
)
from tillstar.llm.tasks import prepare_texts
from tillstar.operators.graphs import connected_components
from tillstar.sources.scratch import materialize

SEED = 42

_PAIR_BATCH_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long), ``component_id`` and ``group_size`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and empty texts have fingerprint zero and are linked as usual.
    Texts are never truncated. Duplicate rows are returned and counted separately. ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    clustered = _cluster_by_fingerprint(documents, shingle_words, max_distance)
    return clustered.selectExpr(
        "doc_id", "fingerprint", "keeper.doc_id AS component_id", "group_size"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row per ``find_near_duplicate_groups`` component: the one with the smallest ``doc_id``."""
    is_canonical = expr("doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash")
    return apply_keep_decisions(
        documents,
        _cluster_by_fingerprint(documents, shingle_words, max_distance).withColumn(
            "kept", is_canonical
        ),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a UTF-8 text's SimHash as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_block_masks(max_distance: int, shared_blocks: int) -> list[int]:
    """Build signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The 64 bits are split into ``max_distance + shared_blocks`` blocks. At least ``shared_blocks`` of them must
    be identical in such a pair, so one mask is built for every combination of that many blocks.
    """
    num_blocks = max_distance + shared_blocks
    blocks = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    return (
        np.array(list(map(sum, combinations(blocks, shared_blocks))), np.uint64)
        .view(np.int64)
        .tolist()
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    shared_blocks: int = 3,
    cell_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints that give the same components as all matching pairs.

    Three shared blocks out of six give blocking keys of about 32 bits, so random collisions stay rare up to tens
    of billions of fingerprints. Skewed buckets are split into cells of about ``cell_size``, and each pair of
    cells is compared independently. Tasks return a spanning forest of the verified pairs, not the pairs themselves.
    """
    masks = build_block_masks(max_distance, shared_blocks)
    blocking_keys = ", ".join(
        f"xxhash64({i}, fingerprint & {mask}L)" for i, mask in enumerate(masks)
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array({blocking_keys})) AS bucket"
    )
    candidate_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    buckets = materialize_keys(
        candidate_buckets.selectExpr("bucket", f"ceil(count / {cell_size}) AS cells"),
        "simhash_buckets",
    )
    cells = (
        bucketed.join(buckets, "bucket")
        .groupBy("bucket", "cells", expr("pmod(xxhash64(fingerprint), cells) AS cell"))
        .agg(collect_list("fingerprint").alias("members"))
    )
    cells = materialize(cells, "simhash_cells")
    left_cells = cells.selectExpr(
        "bucket",
        "cell AS low",
        "explode(sequence(cell, cells - 1)) AS high",
        "members AS a",
    )
    right_cells = cells.selectExpr(
        "bucket", "explode(sequence(0L, cell)) AS low", "cell AS high", "members AS b"
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_spanning_edges(batch["a"], batch["b"], max_distance)
            for batch in batches
        )

    cell_pairs = left_cells.join(right_cells.hint("merge"), ["bucket", "low", "high"])
    return cell_pairs.select("a", "b").mapInArrow(verify_candidates, "a long, b long")


def _cluster_by_fingerprint(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text.as_py(), shingle_words)
                for text in texts.cast(pa.binary())
            ],
            pa.int64(),
        )

    texts = prepare_texts(documents, text_hash())
    fingerprinted = materialize(
        texts.withColumn("fingerprint", compute_fingerprints("text")).drop("text"),
        "fingerprints",
    )
    edges = link_fingerprints(
        fingerprinted.select("fingerprint").distinct(), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")

    sort_key = expr("struct(doc_id IS NULL AS unnamed, doc_id, text_hash)")
    fingerprint_groups = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    fingerprint_groups = fingerprint_groups.join(
        roots, "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    fingerprint_groups = materialize(fingerprint_groups, "equal_fingerprints")
    components = fingerprint_groups.groupBy("root").agg(
        F.min("keeper").alias("keeper"),
        F.sum("group_size").alias("group_size"),
        count("*").alias("fingerprints"),
    )
    components = materialize(components, "simhash_components")
    fingerprint_counts = components.selectExpr("root", "fingerprints AS group_size")
    labelled = join_skewed_groups(
        fingerprint_groups.select("fingerprint", "root"),
        components.drop("fingerprints"),
        ["root"],
        fingerprint_counts,
    )
    return join_skewed_groups(
        fingerprinted, labelled.drop("root"), ["fingerprint"], fingerprint_groups
    )


def _find_spanning_edges(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    """Compare each row's left and right lists pairwise, and link matches to the minimum of their component."""
    left_values = left.flatten().to_numpy().view(np.uint64)
    right_values = right.flatten().to_numpy().view(np.uint64)
    values, node_ids = np.unique(
        np.concatenate([left_values, right_values]).view(np.int64), return_inverse=True
    )
    parent = np.arange(len(values))

    row_indices = segment_ids(left.value_lengths().to_numpy())
    right_lengths = right.value_lengths().to_numpy()
    right_starts = lengths_to_offsets(right_lengths)[row_indices]
    pair_counts = right_lengths[row_indices]
    for batch_slice in iter_batch_slices(
        lengths_to_offsets(pair_counts), _PAIR_BATCH_SIZE
    ):
        left_indices = batch_slice.start + segment_ids(pair_counts[batch_slice])
        right_indices = ranges(right_starts[batch_slice], pair_counts[batch_slice])
        is_match = (
            np.bitwise_count(left_values[left_indices] ^ right_values[right_indices])
            <= max_distance
        )
        _union_sets(
            parent,
            node_ids[left_indices[is_match]],
            node_ids[len(left_values) + right_indices[is_match]],
        )

    is_child = parent != np.arange(len(values))
    return pa.record_batch({"a": values[is_child], "b": values[parent[is_child]]})


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every node points to the minimum of its set."""
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent[:] = grandparent
