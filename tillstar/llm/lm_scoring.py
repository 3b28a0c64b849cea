"""Document scoring with a causal self-attention model trained on the corpus itself.

Texts are tokenized once and their token ids are persisted. Training runs for one epoch, split into phases that
each contain about eight times as many documents as the previous one. Within a phase, each task trains a local
model replica and Spark averages the updates. The small early phases give the replicas a shared warm start,
without which averaging them would be ineffective.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, lit, log, pmod, xxhash64

from tillstar.llm.attention import Architecture, AttentionModel
from tillstar.llm.joins import text_hash
from tillstar.llm.subwords import BATCH_BYTES, SubwordEncoder, pack_ids, unpack_ids
from tillstar.llm.tasks import split_batches_by_bytes, share, prepare_texts
from tillstar.llm.unigram import compute_unigram_scores
from tillstar.sources.scratch import new_scratch_path

_DOCUMENT_SCHEMA = "doc_id long, text_hash long, held_out boolean"
_ID_BATCH_BYTES = 4 << 20
_PHASE_GROWTH_FACTOR = 8

# Approximate minimum number of tokens per task; averaging barely trained replicas wastes their training steps.
_TASK_TOKENS = 1_000_000


def score_documents(
    documents: DataFrame,
    held_out: Column,
    encoder: SubwordEncoder,
    architecture: Architecture = Architecture(),
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Returns ``doc_id``, ``held_out``, the word-level baseline from ``compute_unigram_scores``, ``score`` (the
    attention model's log10 probability of the text's tokens, including the end-of-sequence (EOS) token) and
    ``n_subwords`` (the token count, including EOS).

    A null or empty text contains only the EOS token, and texts are never truncated. Duplicate rows all count
    in training but are deduplicated in the output; null ids are preserved and other columns are ignored. With
    no training documents the token distribution is uniform, and empty input returns no rows. The baseline is
    exact. Because the model is trained in parallel, its scores vary slightly with the input partitioning.
    """
    held_out = coalesce(held_out, lit(False))
    tokenized_df = tokenize(documents, held_out, encoder)
    model = train_model(tokenized_df.filter("NOT held_out"), encoder, architecture)
    baseline_df, model_scores_df = compute_unigram_scores(
        documents, held_out
    ), compute_model_scores(tokenized_df, model)
    join_keys = ["doc_id", "text_hash", "held_out"]
    model_scores_df = model_scores_df.dropDuplicates(join_keys)
    return baseline_df.join(
        model_scores_df,
        [baseline_df[name].eqNullSafe(model_scores_df[name]) for name in join_keys],
    ).select(
        *(baseline_df[name] for name in baseline_df.columns if name != "text_hash"),
        "score",
        "n_subwords",
    )


def tokenize(
    documents: DataFrame, held_out: Column, encoder: SubwordEncoder
) -> DataFrame:
    """Tokenize documents and materialize their packed ``ids`` as Parquet, partitioned by training ``phase``.

    Each sequence ends with an EOS token whose id equals the tokenizer's vocabulary size.
    """
    spark = documents.sparkSession
    eos_id = encoder.tokenizer.get_vocab_size()
    broadcast_encoder = share(spark, encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"], eos_id)
            metadata_batch = batch.drop_columns("text").append_column(
                "n_subwords", pa.array(np.diff(offsets))
            )
            yield metadata_batch.append_column(
                "ids", pack_ids(ids, offsets, "<u2" if eos_id < 1 << 16 else "<u4")
            )

    texts_df = prepare_texts(documents, text_hash(), held_out.alias("held_out"))
    encoded_df = texts_df.mapInArrow(
        encode, f"{_DOCUMENT_SCHEMA}, n_subwords long, ids binary"
    )
    hash_fraction = (pmod(xxhash64("doc_id", "text_hash"), lit(1 << 48)) + 1) / (
        1 << 48
    )
    encoded_df = encoded_df.withColumn(
        "phase", ceil(log(float(_PHASE_GROWTH_FACTOR), hash_fraction))
    )
    scratch_path = new_scratch_path(spark, "subwords")
    encoded_df.write.parquet(scratch_path, partitionBy="phase")
    return spark.read.schema(encoded_df.schema).parquet(scratch_path)


def train_model(
    tokenized_df: DataFrame,
    encoder: SubwordEncoder,
    architecture: Architecture = Architecture(),
) -> AttentionModel:
    """Count tokens and train on all of ``tokenized_df``, collecting only vocabulary- or model-sized vectors."""
    ends_word = np.append(encoder.ends_word, True)
    vocab_size = len(ends_word)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_sparse_batch(
            sum(
                (
                    np.bincount(ids, minlength=vocab_size)
                    for ids, _ in _iter_id_batches(batches)
                ),
                np.zeros(vocab_size),
            )
        )

    model = AttentionModel(
        _sum_task_vectors(tokenized_df, count_tokens, vocab_size),
        ends_word,
        architecture,
    )
    for phase, tokens in sorted(
        tokenized_df.groupBy("phase").sum("n_subwords").collect()
    ):
        phase_df = tokenized_df.filter(col("phase") == phase).coalesce(
            tokens // _TASK_TOKENS + 1
        )
        _train_phase(model, phase_df, tokens)
    return model


def compute_model_scores(tokenized_df: DataFrame, model: AttentionModel) -> DataFrame:
    """Return ``tokenized_df`` with each text's ``ids`` replaced by its ``score`` and ``phase`` dropped."""
    broadcast_model = share(tokenized_df.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids", _ID_BATCH_BYTES):
            scores = broadcast_model.value.log10_scores(*_unpack_batch(batch))
            yield batch.drop_columns("ids").append_column("score", pa.array(scores))

    return tokenized_df.drop("phase").mapInArrow(
        score, f"{_DOCUMENT_SCHEMA}, n_subwords long, score double"
    )


def _train_phase(model: AttentionModel, phase_df: DataFrame, tokens: int) -> None:
    """Update the model's weights and step count in place with the token-weighted mean of the per-task deltas."""
    broadcast_model = share(phase_df.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = broadcast_model.value
        local_model = copy.deepcopy(broadcast_model.value)
        token_fraction = local_model.train(_iter_id_batches(batches)) / tokens
        yield _to_sparse_batch(
            token_fraction
            * np.append(
                local_model.weights - initial_model.weights,
                local_model.steps - initial_model.steps,
            )
        )

    delta = _sum_task_vectors(phase_df, train_partition, len(model.weights) + 1)
    model.weights += delta[:-1]
    model.steps += round(delta[-1])


def _iter_id_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return map(_unpack_batch, split_batches_by_bytes(batches, "ids", _ID_BATCH_BYTES))


def _unpack_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    bytes_per_id = len(batch["ids"][0].as_buffer()) // batch["n_subwords"][0].as_py()
    return unpack_ids(batch["ids"], f"<u{bytes_per_id}")


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch(
        {"slot": indices, "value": vector[indices].astype(np.float64)}
    )


def _sum_task_vectors(
    tokenized_df: DataFrame, partition_fn: Callable, size: int
) -> np.ndarray:
    task_vectors_df = tokenized_df.select("n_subwords", "ids").mapInArrow(
        partition_fn, "slot long, value double"
    )
    indices, values = task_vectors_df.groupBy("slot").sum("value").toArrow().columns
    return np.bincount(indices.to_numpy(), values.to_numpy(), size)
