"""Word-level unigram model with add-one (Laplace) smoothing, used as a baseline for neural model scores.

Text is split on ASCII whitespace, with A-Z lowercased and one end-of-sequence (EOS) token per document. The
vocabulary grows with the corpus, so only a bounded number of frequent words is broadcast. The remaining words
are joined, and because they are rare, none of them is a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, expr, lit

from tillstar.llm.arrays import segment_ids, segment_sums
from tillstar.llm.joins import text_hash
from tillstar.llm.tasks import split_batches_by_bytes, share, prepare_texts
from tillstar.sources.scratch import materialize

_BATCH_BYTES = 16 << 20

# Longer words are never broadcast, so limiting the word count also bounds the broadcast size in bytes.
_MAX_WORD_LENGTH = 64


def compute_unigram_scores(
    documents: DataFrame, held_out: Column, max_broadcast_words: int = 500_000
) -> DataFrame:
    """Score every distinct ``(doc_id, text_hash, held_out)`` with exact counts from all documents not held out.

    Adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (N) and ``base_score``: the sum of
    ``log10((c + 1) / (N + V + 1))`` over the tokens, where c is a token's count and V the training vocabulary size.
    """
    texts = prepare_texts(documents, text_hash(), held_out.alias("held_out"))
    # Batches are pre-aggregated, so another partial aggregation before the shuffle would cost more than it saves.
    counts = texts.mapInArrow(
        _count_words, "word string, uses long, seen long"
    ).repartition("word")
    counts = materialize(
        counts.groupBy("word").agg(
            F.sum("uses").alias("uses"), F.sum("seen").alias("seen")
        ),
        "words",
    )
    counts = counts.withColumn(
        "band",
        expr(f"if(octet_length(word) > {_MAX_WORD_LENGTH}, -1, floor(8 * log2(uses)))"),
    )
    band_stats = (
        counts.groupBy("band")
        .agg(count("*"), F.sum("seen"), count_if(col("seen") > 0))
        .collect()
    )
    bands, band_sizes, train_counts, vocab_sizes = (
        np.array(sorted(band_stats, reverse=True), np.int64).reshape(-1, 4).T
    )
    is_rare = col("band") <= int(
        bands[np.cumsum(band_sizes) > max_broadcast_words].max(initial=-1)
    )
    broadcast_vocab = share(
        documents.sparkSession, counts.filter(~is_rare).select("word", "seen").toArrow()
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            yield from _score_frequent_words(batch, broadcast_vocab.value)

    partial_scores = texts.mapInArrow(
        score_partition,
        "doc_id long, text_hash long, held_out boolean, word string, tokens long, known long, logs double",
    )
    # Subtotal rows have a null word. Give each a per-document join key that cannot collide with a real word.
    keyed = partial_scores.withColumn(
        "word", coalesce("word", concat_ws(" ", lit(""), "doc_id", "text_hash"))
    )
    doc_totals = (
        keyed.join(
            counts.filter(is_rare & (col("seen") > 0)).select("word", "seen"),
            "word",
            "left",
        )
        .groupBy("doc_id", "text_hash", "held_out")
        .agg(
            expr("max(tokens) AS tokens"),
            expr("(sum(known) + count(seen)) DIV count(tokens) AS known"),
            expr("sum(coalesce(logs, log10(seen + 1))) / count(tokens) AS logs"),
        )
    )
    eos_count = documents.filter(~held_out).count()
    train_tokens = int(train_counts.sum()) + eos_count
    vocab_size = int(vocab_sizes.sum()) + (eos_count > 0)
    score = (
        col("logs")
        + math.log10(eos_count + 1)
        - (col("tokens") + 1) * math.log10(train_tokens + vocab_size + 1)
    )
    return doc_totals.select(
        "doc_id",
        "text_hash",
        "held_out",
        (col("tokens") + 1).alias("n_tokens"),
        (col("known") + int(eos_count > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        score.alias("base_score"),
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts, returning a flat array of words and each text's offset into it."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.values, word_lists.offsets.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words, offsets = _words(batch["text"])
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        counts = np.bincount(word_ids)
        held_out_counts = np.bincount(
            word_ids[np.repeat(held_out, np.diff(offsets))], minlength=len(counts)
        )
        yield pa.record_batch(
            {
                "word": encoded.dictionary,
                "uses": counts,
                "seen": counts - held_out_counts,
            }
        )


def _score_frequent_words(
    batch: pa.RecordBatch, frequent_words: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield per-document subtotals for frequent words, then one row per occurrence of any other word."""
    words, offsets = _words(batch["text"])
    word_ids = (
        pc.index_in(words, frequent_words["word"].combine_chunks())
        .fill_null(len(frequent_words))
        .to_numpy()
    )
    train_counts = np.append(frequent_words["seen"].to_numpy(), 0)
    rare_idx = np.flatnonzero(word_ids == len(frequent_words))
    documents = batch.drop_columns("text")
    subtotals = {
        "tokens": pa.array(np.diff(offsets), pa.int64()),
        "known": pa.array(segment_sums(np.sign(train_counts)[word_ids], offsets)),
        "logs": pa.array(segment_sums(np.log10(train_counts + 1)[word_ids], offsets)),
    }
    nulls = {
        name: pa.nulls(len(rare_idx), values.type) for name, values in subtotals.items()
    }
    for rows, extra_columns in (
        (documents, {"word": pa.nulls(len(batch), words.type), **subtotals}),
        (
            documents.take(segment_ids(np.diff(np.searchsorted(rare_idx, offsets)))),
            {"word": words.take(rare_idx), **nulls},
        ),
    ):
        yield pa.record_batch(
            {**dict(zip(rows.column_names, rows.columns)), **extra_columns}
        )
