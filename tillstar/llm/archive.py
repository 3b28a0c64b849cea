"""A content-addressed archive of WARC records.

Each distinct payload is stored once, keyed by its SHA-256 digest. Each record's exact header is stored separately
with that digest, and joining the two restores the original bytes. Header-only queries never read
the payloads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    lower,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
)

from tillstar.llm.exact_dedup import DigestCollisionError
from tillstar.llm.joins import join_skewed_groups, materialize_keys
from tillstar.llm.warc import build_revisit_header, extract_warc_field
from tillstar.sources.journal import Journal
from tillstar.sources.scratch import materialize

_SCHEMAS = {
    "headers": "record_id long, header binary, digest binary",
    "payloads": "digest binary, payload binary",
}


class Archive:
    """A single-writer archive stored at ``path``. Each batch of records is committed atomically.

    Payloads are never truncated, and null payloads are stored as empty. Duplicate records and null ids are
    stored and returned unchanged. Extra columns are ignored, and reading an empty archive returns no rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/commits")

    def headers(self) -> DataFrame:
        """Return the ``record_id``, ``header`` and payload ``digest`` of every record."""
        return self._read("headers", self._journal.latest().get("headers", []))

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``digest``."""
        return self._read("payloads", self._journal.latest().get("payloads", []))

    def add(self, batch_id: str, records: DataFrame) -> Archive:
        """Append records (``record_id``, ``header``, ``payload``), skipping the batch if it is already committed.

        Payloads with a unique digest are written directly. The rest are compared byte for byte with new or
        stored payloads that share their digest; any mismatch raises ``DigestCollisionError``.
        The input is scanned three times rather than materialized. If it changes between scans so that a header
        does not match exactly one payload, ``RuntimeError`` is raised and nothing is committed.
        """
        state = {"batches": [], "headers": [], "payloads": [], **self._journal.latest()}
        if batch_id in state["batches"]:
            return self
        records = records.select(
            col("record_id").cast("long"),
            "header",
            coalesce("payload", lit(b"")).alias("payload"),
        ).withColumn("digest", _address(col("payload")))
        header_dir = self._write("headers", records.drop("payload"))
        payloads = records.select("digest", "payload")

        incoming = self._read("headers", [header_dir]).selectExpr(
            "digest", "false AS stored"
        )
        by_digest = incoming.union(
            self.payloads().selectExpr("digest", "true")
        ).groupBy("digest")
        duplicate_digests = by_digest.agg(
            expr("count(*) > 1 AND NOT every(stored) AS repeated")
        ).filter("repeated")
        duplicate_digests = materialize_keys(
            duplicate_digests.select("digest"), "repeated_digests"
        )
        payload_dirs = [
            self._write_compared(
                payloads.join(duplicate_digests, "digest", "semi"), duplicate_digests
            ),
            self._write("payloads", payloads.join(duplicate_digests, "digest", "anti")),
        ]
        stored = self._read("payloads", state["payloads"] + payload_dirs).selectExpr(
            "digest", "true"
        )
        if (
            not incoming.union(stored)
            .groupBy("digest")
            .agg(expr("count_if(stored) AS held"))
            .filter("held <> 1")
            .isEmpty()
        ):
            raise RuntimeError(
                f"the records of batch {batch_id!r} changed while they were being archived"
            )
        added = {
            "batches": [batch_id],
            "headers": [header_dir],
            "payloads": payload_dirs,
        }
        self._journal.record({name: state[name] + added[name] for name in added})
        return self

    def restore(self, headers: DataFrame | None = None) -> DataFrame:
        """Join ``payload`` onto ``headers`` (all headers by default). A missing or corrupt payload fails the job."""
        headers = self.headers() if headers is None else headers
        digest_counts = headers.groupBy("digest").agg(count("*").alias("group_size"))
        joined = join_skewed_groups(headers, self.payloads(), ["digest"], digest_counts)
        payload_error = raise_error(
            concat(lit("missing or damaged payload "), lower(F.hex("digest")))
        )
        is_valid = _address(col("payload")) == col("digest")
        return joined.withColumn(
            "payload", when(is_valid, col("payload")).otherwise(payload_error)
        ).drop("digest")

    def deduplicated_headers(self) -> DataFrame:
        """Return ``headers`` with duplicate responses rewritten as revisits of the first response with that payload.

        Responses are ordered by ``record_id`` (nulls last), then by WARC-Record-ID; exact duplicates of the first
        remain responses. ``refers_to`` is the first response's ``record_id`` for these revisits, otherwise null.
        """
        sort_key = struct(
            isnull("record_id"),
            "record_id",
            extract_warc_field("header", "WARC-Record-ID").alias("warc_id"),
        )
        ranked = self.headers().withColumn(
            "rank",
            when(extract_warc_field("header", "WARC-Type") == "response", sort_key),
        )
        first_responses = ranked.groupBy("digest").agg(
            F.min("rank").alias("first"), count("*").alias("group_size")
        )
        first_responses = materialize(first_responses, "first_responses")
        is_revisit = col("rank") != col("first")
        revisit_header = when(
            is_revisit, build_revisit_header("header", col("first.warc_id"))
        )
        return join_skewed_groups(
            ranked, first_responses, ["digest"], first_responses
        ).select(
            "record_id",
            coalesce(revisit_header, "header").alias("header"),
            "digest",
            when(is_revisit, col("first.record_id")).alias("refers_to"),
        )

    def deduplicated_records(self) -> DataFrame:
        """Return records for ``write_warc`` with response payloads deduplicated; revisits have an empty payload."""
        is_revisit = extract_warc_field("header", "WARC-Type") == "revisit"
        payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
        return self.restore(self.deduplicated_headers()).withColumn("payload", payload)

    def _write_compared(self, payloads: DataFrame, digests: DataFrame) -> str:
        """Write the distinct payloads that are not yet stored, checking that each digest has exactly one payload."""
        stored = self.payloads().join(digests, "digest", "semi")
        dir_name = self._write(
            "payloads", payloads.distinct().join(stored, ["digest", "payload"], "anti")
        )
        if self._read("payloads", [dir_name]).union(stored).count() != digests.count():
            raise DigestCollisionError("different payloads have the same digest")
        return dir_name

    def _write(self, kind: str, df: DataFrame) -> str:
        dir_name = uuid.uuid4().hex
        df.write.parquet(f"{self.path}/{kind}/{dir_name}", compression="zstd")
        return dir_name

    def _read(self, kind: str, dir_names: list[str]) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[kind]).parquet(
            *(f"{self.path}/{kind}/{name}" for name in dir_names)
        )


def _address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))
