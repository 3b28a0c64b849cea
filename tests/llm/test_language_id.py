"""Test language identification against a reference PPM coder and on held-out documents."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tillstar.llm import language_id, queries
from tillstar.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_profiles,
)

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 40, lang), lang)
    for doc_id, lang in enumerate(["aa", "bb"] * 20)
]


def reference_ppm_bits(training_texts, text, order):
    """Return the code length of the text in bits, using byte-level PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for position, byte in enumerate(data):
            for length in range(min(order, position) + 1):
                context_counts[data[position - length : position]][byte] += 1
    bits, data = 0, text.encode()
    for position, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, position), -1, -1):
            if counts := context_counts[data[position - length : position]]:
                total = len(counts) + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                bits -= math.log2((counts[byte] or len(counts)) / total)
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    profiles = train_language_profiles(
        documents(spark, [*TRAINING_ROWS, (-1, "k", "aa"), (-2, None, "bb")]), order
    )
    texts = [generate_text(100), "", "k", generate_text(101, lang="bb"), "katam漢 zürq"]
    corpora = [
        ["k", *(row[1] for row in TRAINING_ROWS[::2])],
        [row[1] for row in TRAINING_ROWS[1::2]],
    ]
    expected = [
        reference_ppm_bits(corpus, text, order) for text in texts for corpus in corpora
    ]
    assert profiles.code_lengths(pa.array(texts)).ravel() == pytest.approx(expected)
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 7)
    assert profiles.code_lengths(pa.array(texts)).ravel() == pytest.approx(expected)


def test_sampled_and_pruned_profiles_distinguish_languages(spark):
    profiles = train_language_profiles(
        documents(spark, TRAINING_ROWS), sample_documents=8, max_nodes=300
    )
    predictions = profiles.predict(
        pa.array([generate_text(100), generate_text(101, lang="bb")])
    )
    assert predictions.field("lang_pred").to_pylist() == ["aa", "bb"]


def test_pruning_preserves_rare_language_profile(spark):
    common_lang_rows = [
        (doc_id, generate_text(doc_id, 3000), f"large {doc_id}") for doc_id in range(12)
    ]
    rare_text = generate_text("rare", 40, "bb")
    unseen_text = generate_text("unseen", 40, "bb")
    profiles = train_language_profiles(
        documents(spark, [*common_lang_rows, (12, rare_text, "bb")]), max_nodes=1500
    )
    assert profiles.code_lengths(pa.array([unseen_text]))[0, 0] == pytest.approx(
        reference_ppm_bits([rare_text], unseen_text, 4)
    )
    assert filter_by_language(documents(spark, [unseen_text]), profiles).count() == 1


def test_pruned_counts_are_added_to_escape_count(spark):
    training_texts = ["abc"] * 9 + ["abd", "abe", "abf"]
    rows = [(doc_id, text, "aa") for doc_id, text in enumerate(training_texts)]
    profiles = train_language_profiles(documents(spark, rows), order=2, max_nodes=6)
    prefix_bits, retained_bits, pruned_bits, low_order_bits = profiles.code_lengths(
        pa.array(["ab", "abc", "abd", "bd"])
    ).ravel()
    assert [retained_bits, low_order_bits] == pytest.approx(
        [reference_ppm_bits(training_texts, text, 2) for text in ("abc", "bd")]
    )
    # In context "ab", P(escape) = (4 distinct symbols + 3 pruned counts) / 16; in "b" with "c" excluded, P("d") = 1/7.
    assert pruned_bits - prefix_bits == pytest.approx(-math.log2(7 / 16 * 1 / 7))


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    predictions = collect_dicts(queries.document_languages(spark, sample_dir))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row["score"] <= 1 for row in predictions
    )
    assert sum(is_correct) / len(is_correct) > 0.98


def test_handles_edge_cases_ties_and_empty_input(spark, odd_documents, no_documents):
    predictions = collect_dicts(
        identify_languages(odd_documents, train_language_profiles(odd_documents))
    )
    assert Counter(row["doc_id"] for row in predictions) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    undetermined_rows = [row for row in predictions if row["lang_pred"] == "und"]
    assert_same_rows(
        undetermined_rows,
        [(doc_id, "und", 0.0, None) for doc_id in (1, 2, 3, -(2**63))],
    )

    profiles = train_language_profiles(documents(spark, TRAINING_ROWS))
    identifiable_rows = [
        row for row in collect_dicts(odd_documents) if len(row["text"] or "") > 100
    ]
    assert_same_rows(filter_by_language(odd_documents, profiles), identifiable_rows)
    assert identify_languages(no_documents, profiles).isEmpty()
    assert (
        identify_languages(odd_documents, train_language_profiles(no_documents))
        .filter("lang_pred <> 'und'")
        .isEmpty()
    )

    tied_profiles = train_language_profiles(
        documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    )
    assert (
        tied_profiles.predict(pa.array(["same"]))[0].as_py().items()
        >= {"lang_pred": "yy", "score": 0.5}.items()
    )
