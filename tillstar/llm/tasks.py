"""Utilities for passing texts and models to Python tasks with bounded memory use."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tillstar.llm.arrays import iter_batch_slices
from tillstar.operators.sizing import repartition_if_small

_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str) -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def prepare_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, any extra columns and the sanitized ``text``, with enough partitions to use every core."""
    return repartition_if_small(
        documents.select(
            col("doc_id").cast("long"), *extra_columns, sanitize_text("text")
        )
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most ``max_bytes`` of ``column`` each. An oversized value gets its own batch, untruncated."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            get_bytes_and_offsets(batch[column])[1], max_bytes
        ):
            yield batch[row_slice]
            # Arrow's pool retains freed memory. Release it so NumPy can use it for the next slice or task.
            pa.default_memory_pool().release_unused()


@contextmanager
def bounded_transfers(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Temporarily configure Spark to send an Arrow batch to Python as soon as it reaches ``max_bytes``.

    Each batch is held off-heap twice in the JVM and once in the worker, regardless of how the task splits it.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() <= max_bytes:
        yield
        return
    previous_limit = spark.conf.get(_ARROW_MAX_BYTES_CONF)
    spark.conf.set(_ARROW_MAX_BYTES_CONF, max_bytes)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_MAX_BYTES_CONF, previous_limit)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view of a string or binary array, and the value offsets relative to that view."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its code."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self._model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._model),)
