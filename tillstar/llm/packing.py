"""Sequence packing by power-of-two decomposition, with no padding and no cross-document sequences.

See Pouransari et al., "Dataset Decomposition" (2024). Each document is split into chunks according to the binary
representation of its length, and chunks are bucketed by length. A training batch draws a fixed number of tokens
from one bucket. Token ids are written by the task that produced them and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_element_at

from tillstar.functions.literals import typed_literal
from tillstar.llm.arrays import lengths_to_offsets, segment_ids, ranges
from tillstar.llm.joins import MAX_BROADCAST_KEYS, materialize_keys
from tillstar.llm.subwords import BATCH_BYTES, SubwordEncoder, pack_ids
from tillstar.llm.tasks import (
    split_batches_by_bytes,
    bounded_transfers,
    share,
    prepare_texts,
)

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, writer long, serial long, length long"


def write_buckets(
    documents: DataFrame,
    output_dir: str,
    encoder: SubwordEncoder,
    end_id: int,
    max_length: int = 2048,
) -> None:
    """Tokenize documents and write their chunks to a new directory, partitioned by ``length``.

    A document's token ids, followed by ``end_id``, are split into as many ``max_length`` chunks as fit and then
    into decreasing powers of two, so texts are never truncated. A null or empty text yields one chunk containing
    only ``end_id``. Duplicate rows are packed separately, null document ids are preserved, other columns are
    ignored, and empty input produces no chunks.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    chunk_lengths = max_length >> np.arange(max_length.bit_length())
    shared_encoder = share(documents.sparkSession, encoder)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        written_counts = np.zeros(len(chunk_lengths), np.int64)
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            ids, offsets = shared_encoder.value.encode(batch["text"], end_id)
            token_counts = np.diff(offsets)
            chunk_counts = token_counts[:, None] // chunk_lengths
            chunk_counts[:, 1:] %= 2
            row_indices, bucket_indices = np.divmod(
                segment_ids(chunk_counts.ravel()), len(chunk_lengths)
            )
            chunk_offsets = lengths_to_offsets(chunk_lengths[bucket_indices])
            first_serials = (
                written_counts + np.cumsum(chunk_counts, axis=0) - chunk_counts
            )
            written_counts += chunk_counts.sum(axis=0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": chunk_offsets[:-1] - offsets[row_indices],
                    "doc_tokens": token_counts[row_indices],
                    "ids": pack_ids(ids, chunk_offsets),
                    "writer": np.full(
                        len(row_indices), TaskContext.get().partitionId()
                    ),
                    "serial": ranges(first_serials.ravel(), chunk_counts.ravel()),
                    "length": chunk_lengths[bucket_indices],
                }
            )

    # Cap the number of writer tasks so their per-bucket counts can be broadcast when assigning sequence ids.
    chunks = (
        prepare_texts(documents)
        .coalesce(MAX_BROADCAST_KEYS // len(chunk_lengths))
        .mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
    )
    # The last text in a batch overshoots the byte limit, so leave headroom to avoid splitting most batches again.
    with bounded_transfers(documents.sparkSession, BATCH_BYTES * 7 // 8):
        chunks.write.option("parquet.compression.codec.zstd.level", 1).parquet(
            output_dir, None, "length", "zstd"
        )


def read_sequences(
    spark: SparkSession, buckets_dir: str, batch_tokens: int = 1 << 20
) -> DataFrame:
    """Read the chunks in ``buckets_dir``, returning one training sequence per chunk.

    Returns ``doc_id``, ``start`` (the chunk's token offset in its document), ``length``, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``batch``. Sequence ids are contiguous from 0, longest
    chunks first. Within a bucket, every ``batch`` except the last holds ``batch_tokens`` tokens.

    Each writer numbered its own chunks, so global ids only need a running sum over one count per writer and bucket.
    """
    chunks = spark.read.schema(_CHUNK_SCHEMA).parquet(buckets_dir)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("writer")
    ) - col("count")
    writer_counts = materialize_keys(
        chunks.groupBy("length", "writer")
        .count()
        .withColumn("earlier", preceding_count),
        "bucket_shares",
    )
    bucket_totals = dict(writer_counts.groupBy("length").sum("count").collect())
    bucket_offsets = {
        str(length): sum(
            bucket_totals[other] for other in bucket_totals if other > length
        )
        for length in bucket_totals
    }
    bucket_start = try_element_at(
        typed_literal(bucket_offsets, "map<string,bigint>"),
        col("length").cast("string"),
    )
    return chunks.join(writer_counts, ["length", "writer"]).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        (bucket_start + col("earlier") + col("serial")).alias("sequence_id"),
        expr(f"(earlier + serial) * length DIV {batch_tokens} AS batch"),
    )
