"""Test exact and near deduplication against plain Python and SQL reference implementations."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import count, lit, spark_partition_id

from tests.helpers import SQL_DEFINITIONS, assert_same_rows, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tillstar.llm import exact_dedup, joins, queries, simhash
from tillstar.sources.inputs import input_path, create_literal_df


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_components(fingerprints):
    fingerprints = list(set(fingerprints))
    unsigned = np.array([fp % 2**64 for fp in fingerprints], np.uint64)
    neighbors = (
        np.flatnonzero(np.bitwise_count(unsigned ^ fp) <= 3) for fp in unsigned
    )
    return find_connected_components(
        fingerprints,
        (
            (fp, fingerprints[i])
            for fp, indices in zip(fingerprints, neighbors)
            for i in indices
        ),
    )


def test_exact_duplicates_match_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(input_path(sample_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(
            SQL_DEFINITIONS.statement("exact_duplicates")
        ).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_exact_dedup_keeps_longest_text_then_smallest_id(spark, as_if_large):
    rows = [
        (5, "a b"),
        (4, "ab"),
        (7, "a\tb"),
        (3, "A b"),
        (2, "a b"),
        (1, None),
        (6, " \n"),
        (None, "a b"),
    ]
    actual_df = exact_dedup.find_exact_duplicate_groups(
        documents(spark, rows).repartition(7), ways=2
    )
    expected = [
        (5, 5, 4),
        (4, 5, 4),
        (7, 5, 4),
        (None, 5, 4),
        (3, 3, 1),
        (2, 2, 1),
        (1, 6, 2),
        (6, 6, 2),
    ]
    normalized_texts = {5: "ab", 3: "Ab", 2: "a b", 6: ""}
    assert_same_rows(
        actual_df,
        [
            (
                *row,
                row[0] == row[1],
                hashlib.sha256(normalized_texts[row[1]].encode()).hexdigest(),
            )
            for row in expected
        ],
    )


def test_merge_runs_uses_sort_aggregation_and_logarithmic_shuffle_count(spark):
    entries_df = spark.range(270).selectExpr(
        "id % 27 AS run",
        "id % 2 AS digest",
        "0 AS length",
        "0 AS checksum",
        "struct(id) AS keeper",
        "1L AS group_size",
    )
    merged_df = exact_dedup.merge_runs(entries_df, runs=27, ways=3)
    plan = merged_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 3 and "HashAggregate" not in plan
    assert_same_rows(merged_df.select("keeper.id", "group_size"), [(0, 135), (1, 135)])


def test_colliding_digests_never_merge_different_texts(spark, monkeypatch):
    docs_df = documents(spark, ["ab", "a b", "cd"])
    original_identify = exact_dedup._identify
    monkeypatch.setattr(
        exact_dedup,
        "_identify",
        lambda content: (lit(b"same"), *original_identify(content)[1:]),
    )
    assert_same_rows(
        exact_dedup.find_exact_duplicate_groups(docs_df).select("doc_id", "keep_id"),
        [(0, 1), (1, 1), (2, 2)],
    )
    monkeypatch.setattr(
        exact_dedup, "_identify", lambda content: (lit(b"same"), lit(2), lit(0))
    )
    with pytest.raises(exact_dedup.DigestCollisionError):
        exact_dedup.find_exact_duplicate_groups(docs_df)


@pytest.mark.parametrize(
    ("drop", "blank_keeper", "broadcast_keys"),
    [
        (exact_dedup.drop_exact_duplicates, 3, 0),
        (simhash.drop_near_duplicates, 1, 1000),
    ],
)
def test_dedup_keeps_one_row_per_group_for_edge_cases(
    odd_documents, monkeypatch, drop, blank_keeper, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    distinct_rows = {
        (row["doc_id"], row["text"]): row for row in collect_dicts(odd_documents)
    }
    dropped_ids = {1, 2, 3, 9} - {blank_keeper}
    assert_same_rows(
        drop(odd_documents),
        [row for row in distinct_rows.values() if row["doc_id"] not in dropped_ids],
    )


def test_empty_input_returns_no_rows(no_documents):
    assert exact_dedup.drop_exact_duplicates(no_documents).isEmpty()
    assert simhash.drop_near_duplicates(no_documents).isEmpty()


def test_fingerprints_match_reference_simhash():
    for _, text, *_ in EDGE_CASE_DOCUMENTS:
        assert simhash.fingerprint(
            (text or "").encode(), 3
        ) % 2**64 == reference_simhash(text)


def test_any_three_bit_difference_preserves_a_blocking_key():
    masks = simhash.build_block_masks(max_distance=3, shared_blocks=3)
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(not difference & mask for mask in masks)


def test_sample_components_match_all_pairs_reference(spark, large_sample_dir):
    ids_by_fingerprint = defaultdict(list)
    for row in read_sample_rows(large_sample_dir, "documents"):
        ids_by_fingerprint[reference_simhash(row["text"])].append(row["doc_id"])
    components = reference_components(ids_by_fingerprint)
    expected = []
    for fp, component in components.items():
        member_ids = [
            doc_id
            for member_fp in component
            for doc_id in ids_by_fingerprint[member_fp]
        ]
        expected += [
            (doc_id, f"{fp:016x}", min(member_ids), len(member_ids))
            for doc_id in ids_by_fingerprint[fp]
        ]
    assert any(len(component) > 1 for component in components.values())
    assert_same_rows(queries.near_duplicates(spark, large_sample_dir), expected)


def test_skewed_buckets_and_transitive_chains_preserve_components(spark, as_if_large):
    rng = random.Random(1)
    fingerprints = set()
    chain_fp = -(2**63)
    for _ in range(700):
        fingerprints.add(
            12345
            ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), rng.randint(0, 7)))
        )
    for _ in range(100):
        chain_fp ^= sum(
            1 << bit for bit in rng.sample(range(63), rng.choice([3, 3, 3, 4]))
        )
        fingerprints.add(chain_fp)
    fingerprints_df = create_literal_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, max_distance=3, cell_size=16
    ).collect()
    assert find_connected_components(fingerprints, edges) == reference_components(
        fingerprints
    )


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large):
    members_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    groups_df = members_df.groupBy("key").agg(count("*").alias("group_size"))
    joined_df = joins.join_skewed_groups(members_df, groups_df, ["key"], groups_df)
    partition_sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("group_size").alias("rows"))
        .collect()
    )
    assert (
        sum(size.rows for size in partition_sizes) == 9000
        and max(size.rows for size in partition_sizes) < 2000
    )


def test_near_dedup_drops_edited_copies(spark):
    original = generate_text(0, 3000)
    docs_df = documents(
        spark,
        [original, f"{original} postscript", original.upper(), generate_text(1, 3000)],
    )
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df).select("doc_id"), [(0,), (3,)]
    )
