"""Test the attention model's numerics and training, and check the unigram baseline against reference counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.helpers import collect_dicts
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, read_sample_rows
from tillstar.llm import lm_scoring, queries
from tillstar.llm.arrays import lengths_to_offsets
from tillstar.llm.attention import Architecture, AttentionModel, TokenWindows
from tillstar.llm.unigram import compute_unigram_scores

SMALL_ARCHITECTURE = Architecture(
    width=6, hidden=5, window=8, overlap=3, classes=4, own_embeddings=6, batch_windows=3
)
BASELINE_COLUMNS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture
def model():
    """Return a model with a ten-token vocabulary and random double-precision weights."""
    attention_model = AttentionModel(
        np.arange(10), np.arange(10) % 2, SMALL_ARCHITECTURE
    )
    attention_model.weights = np.random.default_rng(0).normal(
        0, 0.5, len(attention_model.weights)
    )
    return attention_model


def get_log_probabilities(model, ids):
    return model.log_probabilities(np.array(ids), np.array([0, len(ids)]))


def assert_baseline_matches_reference(scored_rows, input_rows, is_held_out):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), "end"] for _, text in input_rows
    ]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(input_rows, tokenized_docs)
        if not is_held_out(doc_id)
        for token in tokens
    )
    expected, total = {}, counts.total()
    for (doc_id, text), tokens in zip(input_rows, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected[doc_id, text] = (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(map(counts.__contains__, tokens)),
            total,
            score,
        )

    def sort_and_flatten(rows):
        return [
            value
            for row in sorted(rows, key=lambda row: (str(row[0]), row[-1]))
            for value in row
        ]

    actual = [
        [row[column] for column in ("doc_id", *BASELINE_COLUMNS)] for row in scored_rows
    ]
    assert sort_and_flatten(actual) == pytest.approx(
        sort_and_flatten(expected.values())
    )


def test_next_token_probabilities_sum_to_one(model):
    for prefix in ([], [3, 1, 4], [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]):
        assert sum(
            math.exp(get_log_probabilities(model, [*prefix, next_id])[-1])
            for next_id in range(10)
        ) == pytest.approx(1)


def test_each_token_is_scored_once_using_only_its_document_prefix(model):
    sequences = [
        np.random.default_rng(length).integers(0, 10, length).tolist()
        for length in (1, 8, 0, 9, 13, 14, 40)
    ]
    batched_log_probs = model.log_probabilities(
        np.concatenate(sequences).astype(int),
        lengths_to_offsets(list(map(len, sequences))),
    )
    stepwise_log_probs = [
        get_log_probabilities(model, ids[: position + 1])[-1]
        for ids in sequences
        for position in range(len(ids))
    ]
    assert batched_log_probs == pytest.approx(stepwise_log_probs)


def test_overlapping_windows_preserve_context_across_boundaries(model):
    ids = [1] * 9
    modified_ids = [1] * 5 + [9] + [1] * 3
    assert get_log_probabilities(model, ids)[8] != pytest.approx(
        get_log_probabilities(model, modified_ids)[8]
    )


def test_gradient_matches_finite_differences(model):
    ids = np.array([9, 2, 7, 7, 0, 8])
    (batch,) = model._batches(
        ids, TokenWindows.covering(np.array([0, 6]), 8, 0), np.array([0])
    )
    gradient = model.gradient(*batch[:3])
    base_weights = model.weights.copy()
    numerical_gradient = []
    for perturbation in 1e-6 * np.eye(len(base_weights)):
        losses = []
        for model.weights in (base_weights + perturbation, base_weights - perturbation):
            losses.append(-get_log_probabilities(model, ids).mean())
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_attention_learns_dependencies_beyond_previous_token():
    """Each sequence repeats three random token IDs, so the model must attend three positions back."""
    model = AttentionModel(
        np.ones(8),
        np.arange(8) % 2,
        Architecture(window=12, classes=8, batch_windows=32),
    )
    sequences = np.tile(np.random.default_rng(0).integers(0, 8, (20_100, 3)), 4)
    model.train([(sequences[100:].ravel(), 12 * np.arange(20_001))])
    log_probs = model.log_probabilities(
        sequences[:100].ravel(), 12 * np.arange(101)
    ).reshape(100, 12)
    assert np.exp(log_probs[:, 3:].mean()) > 0.8


def test_sample_baseline_matches_reference_and_model_outperforms_unigram(
    spark, sample_dir, plain_ids, monkeypatch
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    monkeypatch.setattr(lm_scoring, "_TASK_TOKENS", 300_000)
    input_rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    scored_rows = collect_dicts(queries.language_model_scores(spark, sample_dir))
    assert_baseline_matches_reference(scored_rows, input_rows, is_held_out)

    ids_by_doc = {doc_id: [*plain_ids(text), 49_408] for doc_id, text in input_rows}
    assert {row["doc_id"]: row["n_subwords"] for row in scored_rows} == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    counts = 1 + np.bincount(
        [
            token_id
            for doc_id, ids in ids_by_doc.items()
            if not is_held_out(doc_id)
            for token_id in ids
        ]
    )
    unigram_score = sum(
        np.log10(counts[ids] / counts.sum()).sum()
        for doc_id, ids in ids_by_doc.items()
        if is_held_out(doc_id)
    )
    assert (
        0.98 * unigram_score
        < sum(row["score"] for row in scored_rows if row["held_out"])
        < 0
    )


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_joined_and_broadcast_word_counts_give_same_scores(
    odd_documents, as_if_large, broadcast_words
):
    scored_rows = collect_dicts(
        compute_unigram_scores(
            odd_documents, expr("(doc_id IN (5, 6, 9)) IS TRUE"), broadcast_words
        )
    )
    assert_baseline_matches_reference(
        scored_rows,
        [row[:2] for row in EDGE_CASE_DOCUMENTS],
        lambda doc_id: doc_id in (5, 6, 9),
    )


def test_handles_edge_cases_and_empty_input(
    spark, odd_documents, no_documents, encoder
):
    scored_rows = collect_dicts(
        lm_scoring.score_documents(odd_documents, col("doc_id") == 9, encoder)
    )
    assert_baseline_matches_reference(
        scored_rows,
        [row[:2] for row in EDGE_CASE_DOCUMENTS],
        lambda doc_id: doc_id == 9,
    )
    assert all(-math.inf < row["score"] < 0 for row in scored_rows)
    assert lm_scoring.score_documents(no_documents, lit(False), encoder).isEmpty()

    untrained = lm_scoring.score_documents(
        documents(spark, ["a b"]), lit(True), encoder
    ).first()
    assert (untrained.n_known, untrained.base_score, untrained.score) == (
        0,
        0,
        pytest.approx(-3 * math.log10(49_409)),
    )
