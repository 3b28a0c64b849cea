"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas.

Only the texts in a batch are tokenized. The stored counts they replace are reversed, and the sum of these
deltas is added to the previous totals. Deltas, totals and the batch id are committed atomically in one
journal entry, so an interrupted commit has no visible effect and retries are idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillstar.llm.joins import materialize_keys
from tillstar.llm.subwords import BATCH_BYTES, SubwordEncoder
from tillstar.llm.tasks import (
    split_batches_by_bytes,
    get_bytes_and_offsets,
    share,
    prepare_texts,
)
from tillstar.sources.journal import Journal
from tillstar.sources.scratch import materialize

DIMENSIONS = ["source", "lang", "tokenizer_version"]
MEASURES = ["documents", "tokens", "text_bytes"]

_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, documents long, tokens long, text_bytes long"
_DELTAS_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_tokens(documents: DataFrame, encoders: Sequence[SubwordEncoder]) -> DataFrame:
    """Return ``doc_id``, ``DIMENSIONS`` and ``MEASURES`` per document and encoder. Null text is treated as empty."""
    broadcast_encoders = share(documents.sparkSession, list(encoders))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            for encoder in broadcast_encoders.value:
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in ("doc_id", "source", "lang")},
                        "tokenizer_version": pa.repeat(encoder.version, len(batch)),
                        "documents": np.ones(len(batch), np.int64),
                        "tokens": np.diff(encoder.encode(batch["text"])[1]),
                        "text_bytes": np.diff(get_bytes_and_offsets(batch["text"])[1]),
                    }
                )

    dimension_columns = (col(name).cast("string") for name in ("source", "lang"))
    return prepare_texts(documents, *dimension_columns).mapInArrow(
        count_partition, _DELTAS_SCHEMA
    )


class TokenLedger:
    """Token count deltas and totals stored at ``path``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/commits")

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return self._state()["batches"]

    def totals(self) -> DataFrame:
        """Return the current ``MEASURES`` by ``DIMENSIONS``. Nulls form a group, and empty groups are omitted."""
        return self._read("totals", _TOTALS_SCHEMA, self._state()["totals"])

    def deltas(self) -> DataFrame:
        """Return all committed deltas. A document's deltas sum to its current count."""
        return self._read("deltas", _DELTAS_SCHEMA, self._state()["deltas"])

    def commit(
        self,
        batch_id: str,
        encoders: Sequence[SubwordEncoder] = (),
        upserts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        ``upserts`` (``doc_id``, ``text``, ``source``, ``lang``) are counted with each encoder and replace any
        existing count for the same tokenizer version. ``deletes`` (``doc_id``) remove documents across all
        versions; they take precedence over upserts in the same batch, and unknown ids are ignored.

        Null and empty texts count as documents with zero tokens, and long texts are never truncated. Rows are
        deduplicated by id, keeping the one with the most tokens, then bytes, then greatest source and language.
        Rows with a null id are counted individually and can never be updated. Other columns are ignored, and
        an empty batch records only its id.
        """
        state = self._state()
        if batch_id in state["batches"]:
            return False
        if upserts is not None and not encoders:
            raise ValueError("upserts need at least one encoder")

        deltas = self._read("deltas", _DELTAS_SCHEMA, [])
        if upserts is not None:
            counts = materialize(count_tokens(upserts, encoders), "token_counts")
            deltas = _deduplicate_counts(counts)
            if state["deltas"]:
                existing = self.deltas().filter(
                    col("tokenizer_version").isin(
                        [encoder.version for encoder in encoders]
                    )
                )
                superseded = existing.join(
                    materialize_keys(counts.select("doc_id"), "upserted_ids"),
                    "doc_id",
                    "semi",
                )
                deltas = deltas.unionByName(_reverse_deltas(superseded))
        if deletes is not None:
            deleted_ids = materialize_keys(
                deletes.select(col("doc_id").cast("long")), "deleted_ids"
            )
            reversals = _reverse_deltas(
                self.deltas().join(deleted_ids, "doc_id", "semi")
            )
            deltas = deltas.join(deleted_ids, "doc_id", "anti").unionByName(reversals)

        folder = uuid.uuid4().hex
        deltas.write.parquet(f"{self.path}/deltas/{folder}")
        changes = self._read("deltas", _DELTAS_SCHEMA, [folder]).drop("doc_id")
        _sum_measures(self.totals().unionByName(changes), DIMENSIONS).write.parquet(
            f"{self.path}/totals/{folder}"
        )
        batch_ids = [*state["batches"], batch_id]
        delta_folders = [*state["deltas"], folder]
        self._journal.record(
            {"batches": batch_ids, "deltas": delta_folders, "totals": [folder]}
        )
        return True

    def compact(self) -> None:
        """Aggregate each document's deltas into its current count, so later commits scan fewer rows."""
        folder = uuid.uuid4().hex
        _sum_measures(self.deltas(), ["doc_id", *DIMENSIONS]).write.parquet(
            f"{self.path}/deltas/{folder}"
        )
        self._journal.record({**self._state(), "deltas": [folder]})

    def _state(self) -> dict[str, list[str]]:
        return self._journal.latest() or {"batches": [], "deltas": [], "totals": []}

    def _read(self, dataset: str, schema: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{dataset}/{folder}" for folder in folders)
        )


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    largest = F.max(
        struct("tokens", "text_bytes", "source", "lang", "documents")
    ).alias("largest")
    deduped = (
        counts.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "tokenizer_version")
        .agg(largest)
    )
    return counts.filter("doc_id IS NULL").unionByName(
        deduped.select("doc_id", "tokenizer_version", "largest.*")
    )


def _reverse_deltas(deltas: DataFrame) -> DataFrame:
    """Return the negated sum of the deltas for each document and combination of dimensions."""
    return _sum_measures(deltas, ["doc_id", *DIMENSIONS]).withColumns(
        {name: -col(name) for name in MEASURES}
    )


def _sum_measures(df: DataFrame, group_keys: list[str]) -> DataFrame:
    return (
        df.groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
        .filter("documents <> 0")
    )
