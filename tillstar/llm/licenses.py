"""Licence detection: a classifier predicts each paragraph's licence family, and template matching confirms it.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. Corpora rarely
have licence labels, so it is trained on synthetic notices for each family, embedded in corpus snippets. The
``unknown`` class consists of plain snippets, licence mentions and licences outside the supported families.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, split, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm import license_notices as notices
from tillstar.llm.arrays import Vocabulary, segment_ids, segment_sums
from tillstar.llm.tasks import (
    split_batches_by_bytes,
    sanitize_text,
    share,
    prepare_texts,
)
from tillstar.llm.words import Passages, HashedWords, hash_words

UNKNOWN = "unknown"

# A paragraph ends at a blank line, or at a line break after a full sentence; wrapped lines stay together.
_PARAGRAPH_END_PATTERN = r"[.!?][ \t\r]*\n\s*|\n\s*\n\s*"
_PASSAGE_WORDS = 48
_BATCH_BYTES = 1 << 20
_FINDING_TYPE = pa.struct(
    {
        "paragraph": pa.int64(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


class LicenseClassifier:
    """Licence family classifier fitted on ``texts`` and ``labels``, holding out every fifth example for calibration."""

    def __init__(
        self,
        families: Mapping[str, notices.LicenseFamily],
        texts: Sequence[str],
        labels: Sequence[str],
    ):
        self.classes = [UNKNOWN, *families]
        self.templates = _LicenseTemplates(families)
        vocab_words = _words(
            [
                *notices.GRANT_TEMPLATES,
                *notices.MENTION_TEMPLATES,
                *notices.HARD_NEGATIVES,
                *_iter_vocabulary_sentences(families),
            ]
        )
        self._features = Vocabulary(
            np.setdiff1d(
                np.concatenate([vocab_words.ngrams(1), vocab_words.ngrams(2)]), [0]
            )
        )

        words = _words(texts)
        targets = np.array([self.classes.index(label) for label in labels])
        features = np.zeros((len(texts), len(self._features) + 1), np.float32)
        features[:, -1] = 1
        for example_idx, feature_idx in self._present(words, _texts_to_passages(words)):
            features[example_idx, feature_idx] = 1
        held_out = np.arange(len(texts)) % 5 == 0
        weights = _fit_logistic_regression(
            features[~held_out], targets[~held_out], len(self.classes)
        )
        logit_scale, unknown_bias = _fit_calibration(
            features[held_out] @ weights, targets[held_out]
        )
        self._weights = weights * logit_scale
        self._weights[-1, 0] += unknown_bias

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        """Return the calibrated probability of each of ``classes`` (columns) for each short text (rows)."""
        words = _words(texts)
        return self._classify(words, _texts_to_passages(words))

    def findings(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> pa.ListArray:
        """Return the best template-confirmed prediction per paragraph and family for each text."""
        paragraphs = pc.split_pattern_regex(texts, _PARAGRAPH_END_PATTERN)
        paragraph_to_text = segment_ids(paragraphs.value_lengths().to_numpy())
        paragraph_offsets = paragraphs.offsets.to_numpy()
        words = hash_words(paragraphs.values)
        passages, best_findings = Passages.covering(words, _PASSAGE_WORDS), {}
        while len(passages.text):
            probs = self._classify(words, passages)
            confirmed_passages, matched_positions = [], []
            for passage_idx in np.flatnonzero(1 - probs[:, 0] >= min_probability):
                paragraph_idx, start, stop = (
                    column[passage_idx] for column in passages
                )
                label = 1 + probs[passage_idx, 1:].argmax()
                similarity, match_offsets = self.templates.compare(
                    self.classes[label], words.hashes[start:stop]
                )
                if similarity >= min_similarity:
                    finding = (similarity, float(probs[passage_idx, label]))
                    best_findings[paragraph_idx, label] = max(
                        finding, best_findings.get((paragraph_idx, label), finding)
                    )
                    if len(match_offsets):
                        confirmed_passages.append(passage_idx)
                        matched_positions.extend(start + match_offsets)
            # A paragraph may contain several notices, so mask the matched words and classify it again.
            words.hashes[matched_positions] = 1
            passages = Passages(*(column[confirmed_passages] for column in passages))

        findings_by_text = [[] for _ in range(len(texts))]
        for (paragraph_idx, label), (similarity, probability) in sorted(
            best_findings.items()
        ):
            text_idx = paragraph_to_text[paragraph_idx]
            findings_by_text[text_idx].append(
                (
                    paragraph_idx - paragraph_offsets[text_idx],
                    self.classes[label],
                    probability,
                    similarity,
                )
            )
        return pa.array(findings_by_text, pa.list_(_FINDING_TYPE))

    def _classify(self, words: HashedWords, passages: Passages) -> np.ndarray:
        logits = self._weights[-1]
        for passage_idx, feature_idx in self._present(words, passages):
            offsets = np.searchsorted(passage_idx, np.arange(len(passages.text) + 1))
            logits = logits + segment_sums(
                self._weights.take(feature_idx, axis=0), offsets
            )
        return _softmax(logits)

    def _present(
        self, words: HashedWords, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return (
            passages.terms(*self._features.find(words.ngrams(size)), size)
            for size in (1, 2)
        )


def train_license_classifier(
    documents: DataFrame,
    families: Mapping[str, notices.LicenseFamily] = notices.LICENSE_FAMILIES,
    sample_snippets: int = 2_000,
    examples_per_family: int = 300,
) -> LicenseClassifier:
    """Fit the classifier on a bounded synthetic dataset built from at most ``sample_snippets`` corpus snippets."""
    sample_df = documents.where(
        pmod(xxhash64("doc_id"), lit(documents.count() + 1)) < sample_snippets
    )
    lines_df = sample_df.select(
        explode(split(sanitize_text("text"), "\n")).alias("line")
    )
    snippets_df = (
        lines_df.selectExpr("left(line, 300) AS line")
        .orderBy(xxhash64("line"), "line")
        .limit(sample_snippets)
    )
    templates = _LicenseTemplates(families)
    snippets = [
        row.line for row in snippets_df.collect() if not templates.touches(row.line)
    ]
    return LicenseClassifier(
        families,
        *zip(
            *generate_training_examples(families, snippets, examples_per_family, seed=0)
        ),
    )


def scan_licenses(
    documents: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``license``, alphabetically sorted ``families`` and ``findings`` for each document.

    A finding is a ``paragraph`` (zero-based) that is classified as a notice with at least ``min_probability``
    and contains at least ``min_similarity`` of the bigrams in a template of its most probable ``family``.
    ``license`` is the family of the most probable finding, with ties broken alphabetically, or ``unknown`` if
    there are no findings.

    Long paragraphs are split into overlapping passages, so texts of any length are scanned in full, without a
    shuffle. Null and empty texts are ``unknown``. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    broadcast_classifier = share(documents.sparkSession, classifier)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            findings = broadcast_classifier.value.findings(
                batch["text"], min_probability, min_similarity
            )
            yield pa.record_batch([batch["doc_id"], findings], _SCAN_RESULT_SCHEMA)

    top_family_expr = "array_min(transform(findings, found -> struct(-found.probability, found.family AS family))).family"
    return (
        prepare_texts(documents)
        .mapInArrow(scan, from_arrow_schema(_SCAN_RESULT_SCHEMA))
        .selectExpr(
            "doc_id",
            f"coalesce({top_family_expr}, '{UNKNOWN}') AS license",
            "array_sort(array_distinct(findings.family)) AS families",
            "findings",
        )
    )


def generate_training_examples(
    families: Mapping[str, notices.LicenseFamily],
    snippets: Sequence[str],
    examples_per_family: int,
    seed: int,
) -> list[tuple[str, str]]:
    """Generate shuffled ``(text, label)`` pairs.

    Produces ``examples_per_family`` positives for each family, one ``unknown`` example per positive, and
    additional hard negatives.
    """
    rng = random.Random(seed)
    background_texts = [*snippets, *notices.HARD_NEGATIVES]
    names = [
        name for family in families.values() for name in family.names
    ] or notices.OTHER_LICENSE_NAMES

    def fill_random_template(
        templates: Sequence[str], license_names: Sequence[str]
    ) -> str:
        return rng.choice(templates).format(
            rng.choice(license_names) + rng.choice(notices.VERSION_SUFFIXES)
        )

    def sample_notice(family: notices.LicenseFamily) -> str:
        use_clause = family.clauses and (not family.names or rng.random() < 0.3)
        return (
            rng.choice(family.clauses)
            if use_clause
            else fill_random_template(notices.GRANT_TEMPLATES, family.names)
        )

    def sample_negative() -> str:
        return rng.choice(
            [
                fill_random_template(notices.MENTION_TEMPLATES, names),
                fill_random_template(
                    notices.GRANT_TEMPLATES, notices.OTHER_LICENSE_NAMES
                ),
                rng.choice(background_texts),
            ]
        )

    def add_context(sentence: str) -> str:
        before, after = (
            rng.choice(background_texts).split()[: rng.choice([0, 0, 5, 20, 40])]
            for _ in range(2)
        )
        return " ".join([*before, sentence, *after])

    examples = [
        (add_context(sample_notice(family)), label)
        for label, family in families.items()
        for _ in range(examples_per_family)
    ]
    examples += [
        (add_context(sample_negative()), UNKNOWN) for _ in range(len(examples))
    ]
    examples += [
        (add_context(sentence), UNKNOWN)
        for sentence in notices.HARD_NEGATIVES
        for _ in range(examples_per_family // 10)
    ]
    rng.shuffle(examples)
    return examples


class _LicenseTemplates:
    """Word n-gram templates built from each licence family's names and clauses."""

    def __init__(self, families: Mapping[str, notices.LicenseFamily]):
        self._grams = {}
        for label, family in families.items():
            words = _words([*family.names, *family.clauses])
            templates = (
                hashes.tolist()
                for hashes in np.split(words.hashes, words.offsets[1:-1])
            )
            self._grams[label] = [
                set(zip(hashes, hashes[1:])) or {tuple(hashes)} for hashes in templates
            ]
        self._all = set().union(
            *(ngrams for templates in self._grams.values() for ngrams in templates)
        )

    def compare(self, label: str, hashes: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the fraction of the best template's n-grams found in a passage, and the matched word positions."""
        ngram_index = _index_ngrams(hashes)
        template = max(
            self._grams[label],
            key=lambda ngrams: (
                len(ngrams & ngram_index.keys()) / len(ngrams),
                len(ngrams),
            ),
        )
        matched_ngrams = template & ngram_index.keys()
        positions = [
            ngram_index[ngram] + offset
            for ngram in matched_ngrams
            for offset in range(len(ngram))
        ]
        return len(matched_ngrams) / len(template), np.array(positions, np.int64)

    def touches(self, text: str) -> bool:
        """Return whether a text matches over half of any template, making it unusable as an ``unknown`` example."""
        hashes = _words([text]).hashes
        return not self._all.isdisjoint(_index_ngrams(hashes)) and any(
            self.compare(label, hashes)[0] > 0.5 for label in self._grams
        )


def _index_ngrams(hashes: np.ndarray) -> dict[tuple, int]:
    """Map each unigram and bigram to the position of its last occurrence."""
    words = hashes.tolist()
    return {
        ngram: position
        for ngrams in (zip(words), zip(words, words[1:]))
        for position, ngram in enumerate(ngrams)
    }


def _iter_vocabulary_sentences(
    families: Mapping[str, notices.LicenseFamily],
) -> Iterator[str]:
    """Yield the licence clauses and name phrases whose unigrams and bigrams belong in the feature vocabulary."""
    names = [
        *(name for family in families.values() for name in family.names),
        *notices.OTHER_LICENSE_NAMES,
    ]
    yield from (clause for family in families.values() for clause in family.clauses)
    yield from (
        f"{prefix} {name}"
        for prefix, name in product(("under", "the", "license", "identifier"), names)
    )


def _words(texts: Sequence[str]) -> HashedWords:
    return hash_words(pa.array(texts, pa.string()))


def _texts_to_passages(words: HashedWords) -> Passages:
    return Passages(
        np.arange(len(words.offsets) - 1), words.offsets[:-1], words.offsets[1:]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, num_classes: int, steps: int = 200
) -> np.ndarray:
    """Minimize cross-entropy with a small L2 penalty, using AdaGrad with momentum."""
    one_hot_targets = np.eye(num_classes, dtype=np.float32)[targets]
    weights = np.zeros((features.shape[1], num_classes), np.float32)
    velocity = np.zeros_like(weights)
    squared_grad_sum = np.full_like(weights, 1e-6)
    for _ in range(steps):
        gradient = (
            features.T @ (_softmax(features @ weights) - one_hot_targets) / len(targets)
            + 2e-5 * weights
        )
        squared_grad_sum += gradient**2
        velocity = 0.9 * velocity - 0.2 * gradient / np.sqrt(squared_grad_sum)
        weights += velocity
    return weights


def _fit_calibration(logits: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and ``unknown`` bias that maximize the likelihood of the held-out labels.

    Labels are smoothed with one pseudo-count, as in Platt scaling, so a perfect fit is not overconfident.
    """
    num_examples, num_classes = logits.shape
    smoothed_targets = (
        np.eye(num_classes)[targets] * num_examples + 1 / num_classes
    ) / (num_examples + 1)
    is_unknown = np.arange(num_classes) == 0

    def loss(params: tuple[float, float]) -> float:
        return -(
            smoothed_targets
            * np.log(_softmax(params[0] * logits + params[1] * is_unknown) + 1e-30)
        ).sum()

    return min(
        product(np.geomspace(0.5, 2, 9).tolist(), np.linspace(-2, 2, 9).tolist()),
        key=loss,
    )
