"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it was observed,
after escaping from the longer ones; escapes follow method C with exclusion (Moffat, "Implementing the PPM Data
Compression Scheme", 1990). The trees are frozen after training, so a text's code length is exact and
independent of other texts, and the language with the shortest code length is predicted.

A byte n-gram is packed into one integer, with a base-256 digit of ``byte + 1`` per byte and the predicted byte
last. UTF-8 never uses byte 255, so the digits cannot overflow. Leading zeros mark the start of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    pmod,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tillstar.functions.literals import typed_literal
from tillstar.llm.arrays import segment_sums
from tillstar.llm.tasks import (
    split_batches_by_bytes,
    get_bytes_and_offsets,
    sanitize_text,
    share,
    prepare_texts,
)
from tillstar.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_BYTES_AT_ONCE = 2 << 20


class ContextTree:
    """PPM model for one language, built from the ``counts`` of sorted ``ngrams`` that include all their suffixes.

    ``pruned_mass`` holds, for each n-gram, the mass pruned from its context. It is added to the escape count,
    since pruned bytes are now encoded through an escape.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, pruned_mass: np.ndarray):
        contexts, first_idx, context_idx, symbol_counts = np.unique(
            ngrams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        escape_counts = symbol_counts + pruned_mass[first_idx]
        context_totals = np.bincount(context_idx, counts) + escape_counts

        # An escape excludes this context's bytes, which raises the probability of the other bytes in the next
        # shorter context. The correction depends only on this context, so it is included in the escape cost.
        # Escaping from the empty context falls back to a uniform distribution over all 256 bytes.
        suffix_modulus = 1 << 8 * np.searchsorted(
            1 << 8 * np.arange(1, 8), ngrams, "right"
        )
        suffix_idx = np.searchsorted(ngrams, ngrams % suffix_modulus)
        excluded_prob = np.bincount(
            context_idx,
            np.where(
                ngrams < 256,
                1 / 256,
                (counts / context_totals[context_idx])[suffix_idx],
            ),
        )

        sentinel = np.iinfo(np.int64).max
        self._grams = np.append(ngrams, sentinel)
        self._contexts = np.append(contexts, sentinel)
        self._symbol_bits = -np.log2(counts / context_totals[context_idx])
        self._escape_bits = -np.log2(
            escape_counts / context_totals / (1 - excluded_prob)
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given up to ``order`` preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for length in range(order, -1, -1):
            rows = np.flatnonzero(pending & (ngrams >> 8 * length > 0))
            suffixes = ngrams[rows] & (256 << 8 * length) - 1
            node_idx = np.searchsorted(self._grams, suffixes)
            has_ngram = self._grams[node_idx] == suffixes
            bits[rows[has_ngram]] += self._symbol_bits[node_idx[has_ngram]]
            pending[rows[has_ngram]] = False

            rows = rows[~has_ngram]
            contexts = suffixes[~has_ngram] >> 8
            node_idx = np.searchsorted(self._contexts, contexts)
            has_context = self._contexts[node_idx] == contexts
            bits[rows[has_context]] += self._escape_bits[node_idx[has_context]]
        return bits + 8 * pending


@dataclass(frozen=True)
class LanguageProfiles:
    """A frozen context tree and a labelled document count for each of the sorted ``languages``."""

    languages: list[str]
    documents: np.ndarray
    trees: list[ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) for each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, offsets in _grams(texts, self.order):
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, inverse_idx = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            dictionary_idx = encoded.indices.to_numpy().astype(np.intp)
            for language_idx, tree in enumerate(self.trees):
                bits[:, language_idx] += segment_sums(
                    tree.code_lengths(unique_ngrams, self.order)[inverse_idx][
                        dictionary_idx
                    ],
                    offsets,
                )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most probable language for each text, with its posterior probability and bits per byte."""
        is_scorable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        best_idx = np.full(len(texts), len(self.trees))
        score = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if is_scorable.any():
            bits = self.code_lengths(texts)[is_scorable]
            cost = bits - np.log2(self.documents)
            best_idx[is_scorable] = cost.argmin(axis=1)
            score[is_scorable] = 1 / np.exp2(
                cost.min(axis=1, keepdims=True) - cost
            ).sum(axis=1)
            bits_per_byte[is_scorable] = (
                bits[np.arange(len(bits)), best_idx[is_scorable]]
                / np.diff(get_bytes_and_offsets(texts)[1])[is_scorable]
            )
        columns = [
            pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score,
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )


def train_language_profiles(
    documents: DataFrame,
    order: int = 4,
    sample_documents: int = 5_000,
    max_nodes: int = 500_000,
) -> LanguageProfiles:
    """Train a context tree with contexts of up to ``order`` bytes for each non-null ``lang``.

    Each language is trained on the full text of about ``sample_documents`` documents, sampled by id hash.
    ``max_nodes`` applies per tree, so languages are independent of each other. Larger trees are pruned to
    their most frequent nodes, but nodes with at most one byte of context are kept even beyond the limit. Rare
    contexts then back off to a lower order. The data collected and broadcast therefore scales with the number
    of languages, not documents. Null and empty texts contribute no n-gram counts.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "a byte and its context must fit into 56 bits, so order must be from 0 to 6"
        )
    labelled_df = documents.select("doc_id", "text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(
        sorted(labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    doc_count_col = try_element_at(
        typed_literal(doc_counts, "map<string,bigint>"), "lang"
    )
    sample_df = labelled_df.filter(
        pmod(xxhash64("doc_id"), doc_count_col) < sample_documents
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 4 * _BYTES_AT_ONCE):
            for language in batch["lang"].unique():
                for ngrams, _ in _grams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    for suffixes, counts in _count_suffixes(ngrams, order):
                        yield pa.record_batch(
                            {
                                "lang": pa.repeat(language, len(suffixes)),
                                "gram": suffixes,
                                "uses": counts,
                            }
                        )

    partial_counts_df = prepare_texts(sample_df, col("lang")).mapInArrow(
        count_ngrams, "lang string, gram long, uses long"
    )
    totals = materialize(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")),
        "context_counts",
    )
    nodes = _prune_to_max_nodes(totals, order, max_nodes).toArrow().sort_by("gram")
    language_tables = (
        nodes.filter(pc.field("lang") == language) for language in doc_counts
    )
    trees = [
        ContextTree(*(table[name].to_numpy() for name in ("gram", "uses", "pruned")))
        for table in language_tables
    ]
    return LanguageProfiles(
        list(doc_counts), np.array(list(doc_counts.values())), trees, order
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language from its full text, independently of other documents.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the posterior probability) and ``bits_per_byte``. Ties are
    broken alphabetically. Null texts and texts without letters get ``und``, a score of 0 and null
    ``bits_per_byte``, as do all texts if ``profiles`` has no languages. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    predictions_df = prepare_texts(documents).select(
        "doc_id", _predict_language(documents, profiles, col("text")).alias("found")
    )
    return predictions_df.select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep documents in one of the trained languages, preserving all columns. Requires no shuffle.

    Drops texts that are predicted as ``und``, score below ``min_score`` or exceed ``max_bits_per_byte``.
    The default limit rejects texts whose encoding is longer than the original even with the best tree.
    """
    prediction = _predict_language(documents, profiles, sanitize_text("text"))
    return documents.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _prune_to_max_nodes(totals: DataFrame, order: int, max_nodes: int) -> DataFrame:
    """Return the retained nodes for each language, with the mass ``pruned`` from their contexts.

    Each language's cutoff comes from a histogram, so no single task has to sort an entire tree.
    """
    # An n-gram's suffixes are at least as frequent and numerically smaller, so they are never pruned before it.
    priority = (256 * col("uses") - shiftright("gram", 8 * order)).alias("merit")
    histogram = totals.groupBy("lang", priority).count().toArrow()
    cutoffs = {}
    for language in histogram["lang"].unique().to_pylist():
        language_bins = histogram.filter(pc.field("lang") == language).sort_by(
            [("merit", "descending")]
        )
        pruned_priorities = language_bins["merit"].to_numpy()[
            np.cumsum(language_bins["count"].to_numpy()) > max_nodes
        ]
        cutoffs[language] = int(pruned_priorities.max(initial=0))
    if not any(cutoffs.values()):
        return totals.withColumn("pruned", lit(0))

    is_retained = (col("gram") < 1 << 16) | (
        priority > try_element_at(typed_literal(cutoffs, "map<string,bigint>"), "lang")
    )
    contexts_df = totals.groupBy("lang", shiftright("gram", 8)).agg(
        collect_list(when(is_retained, struct("gram", "uses"))).alias("nodes"),
        F.sum(when(is_retained, 0).otherwise(col("uses") + 1)).alias("pruned"),
    )
    return contexts_df.select("lang", inline("nodes"), "pruned")


def _predict_language(
    documents: DataFrame, profiles: LanguageProfiles, text: Column
) -> Column:
    broadcast_profiles = share(documents.sparkSession, profiles)

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_profiles.value.predict(texts)

    return predict(text)


def _grams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of packed n-grams, one per byte, with the text offsets within each chunk."""
    data, offsets = get_bytes_and_offsets(texts)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        chunk = data[max(start - order, 0) : start + _BYTES_AT_ONCE] + 1
        size = min(_BYTES_AT_ONCE, len(data) - start)
        padded = np.concatenate([np.zeros(size + 7 - len(chunk), np.uint8), chunk])
        ngrams = np.ndarray(size, ">i8", padded, strides=(1,)) & (256 << 8 * order) - 1
        for depth in range(order):
            positions = offsets + depth - start
            ngrams[positions[(positions >= 0) & (positions < size)]] &= (
                256 << 8 * depth
            ) - 1
        yield ngrams, np.clip(offsets - start, 0, size)


def _count_suffixes(
    ngrams: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-gram suffixes and their counts for each context length."""
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    for length in range(order + 1):
        has_full_context = unique_ngrams >> 8 * length > 0
        suffixes, suffix_idx = np.unique(
            unique_ngrams[has_full_context] & (256 << 8 * length) - 1,
            return_inverse=True,
        )
        yield suffixes, np.bincount(suffix_idx, counts[has_full_context]).astype(
            np.int64
        )
