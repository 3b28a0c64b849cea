"""Ingest files into the raw layer incrementally as they arrive."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import col, count, expr, xxhash64
from pyspark.sql.types import StructType

from tillstar.events import deduplicate_events
from tillstar.functions.times import utc_date
from tillstar.ingest import landing as landed
from tillstar.ingest.landing import (
    EVENT_ROUTE,
    ROUTES,
    FILE_SUFFIX,
    Route,
    logical_file_sql,
)
from tillstar.ingest.load import MAX_BAD_LINES, StagedLoad, get_or_create_raw_table
from tillstar.ingest.records import validate_lines
from tillstar.session import run_concurrently
from tillstar.sources.files import FileSystem
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.table import Table
from tillstar.streaming.runner import (
    FILES_PER_BATCH,
    append_new_events,
    create_file_stream_reader,
    is_batch_committed,
    run_foreach_batch,
    find_existing_events,
)

log = logging.getLogger(__name__)

_FILE_LOG_SCHEMA = "file_name string, table_name string, status string, rows_loaded bigint, bad_rows bigint"

# Caps the list of buckets with duplicates for any batch size. Files that share a bucket are checked together.
_MAX_PARTS = 10 * FILES_PER_BATCH


def read_landed_event_stream(
    spark: SparkSession, landing: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream valid events directly from the landing folder, for tables that should not wait for a raw load.

    Landed records have no export date, so the event's UTC date is used, which duplicates also share.
    This reads only files visible to Spark's file listing; ``load_arrivals`` also loads hidden files.
    """
    reader = create_file_stream_reader(spark, files_per_batch)
    lines = reader.text(f"{landing}/{EVENT_ROUTE.prefix}", recursiveFileLookup=True)
    lines = lines.filter(
        f"endswith({logical_file_sql('_metadata.file_path')}, '{FILE_SUFFIX}')"
    )
    valid_df = validate_lines(lines.toDF("line"), EVENT_ROUTE.schema).filter(
        "rejection IS NULL AND event_id IS NOT NULL"
    )
    return valid_df.drop("line", "rejection").withColumn(
        "export_date", utc_date("time_stamp")
    )


def stream_deduplicated_events(
    events: DataFrame, target: Table, every: str | None = None
) -> Table:
    """Deduplicate the event stream and append it to ``target``, keeping all columns.

    Duplicates come from redelivered files, so a Parquet batch is hashed into buckets (``_part``) by file and export
    date. Event IDs alone identify the buckets with duplicates. Only those are shuffled; the rest are written directly.
    This takes up to three scans of the batch, so other sources, such as parsed lines, are read once and fully shuffled.
    """

    def process_full_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_events(target, deduplicate_events(batch), batch_id)

    def process_batch_by_bucket(batch: DataFrame, batch_id: int) -> None:
        duplicates = _locate_duplicates(batch, target)
        has_duplicates = col("_part").isin(duplicates.parts)
        candidates = batch.filter(has_duplicates).drop("_part")
        new_df = (
            None
            if duplicates.everywhere
            else batch.filter(~has_duplicates).drop("_part")
        )
        append_new_events(
            target,
            deduplicate_events(candidates),
            batch_id,
            known_new=new_df,
            days=duplicates.days,
        )

    if not _is_parquet(events):
        return run_foreach_batch(target, events, process_full_batch, every)
    bucket = expr(f"pmod(hash(_metadata.file_path, export_date), {_MAX_PARTS})")
    return run_foreach_batch(
        target, events.withColumn("_part", bucket), process_batch_by_bucket, every
    )


def _is_parquet(events: DataFrame) -> bool:
    """Return whether ``events`` exposes Parquet file metadata. No other format has a ``row_index``."""
    try:
        return (
            "row_index"
            in events.select(events.metadataColumn("_metadata"))
            .schema[0]
            .dataType.names
        )
    except AnalysisException:
        return False


def _locate_duplicates(batch: DataFrame, target: Table) -> Row:
    """Return the buckets (``parts``) and export ``days`` of event IDs repeated in the batch or already in ``target``.

    ``everywhere`` is true if every bucket has duplicates. IDs are shuffled only as hashes, with one task per
    file split. A hash collision is harmless: it only sends the affected buckets through exact deduplication.
    """
    all_ids = batch_ids = batch.select("event_id", "export_date", "_part")
    if target.exists():
        existing_ids = find_existing_events(target, batch_ids.persist()).select(
            "event_id", "export_date"
        )
        all_ids = batch_ids.unionByName(existing_ids, allowMissingColumns=True)
    duplicates = (
        all_ids.withColumn("id_hash", xxhash64("event_id"))
        .repartition(max(batch.rdd.getNumPartitions(), 1), "id_hash")
        .withColumn("is_repeated", count("*").over(Window.partitionBy("id_hash")) > 1)
        .selectExpr(
            "collect_set(if(is_repeated, _part, NULL)) AS parts",
            "collect_set(if(is_repeated, export_date, NULL)) AS days",
            "collect_set(_part) AS all_parts",
        )
        .selectExpr("parts", "days", "size(parts) = size(all_parts) AS everywhere")
        .first()
    )
    batch_ids.unpersist()
    return duplicates


def load_arrivals(
    spark: SparkSession,
    landing: str,
    raw_folder: str,
    every: str | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
    files_per_batch: int = FILES_PER_BATCH,
    day: date | None = None,
) -> Table:
    """Append each new file in the landing folder to its raw table exactly once, and return the file log.

    A file that is corrupt or has more than ``max_bad_lines`` bad lines is rejected entirely without blocking
    other files. Only the file listing is streamed, ``files_per_batch`` at a time; files without a route are
    never opened. Events use ``day`` as their ``export_date``, defaulting to the UTC load date.
    """
    tables = {
        route.table: get_or_create_raw_table(spark, raw_folder, route)
        for route in ROUTES
    }
    file_log = Table(spark, f"{raw_folder}/file_log")
    if not file_log.exists():
        file_log.commit([], StructType.fromDDL(_FILE_LOG_SCHEMA), append=False)

    def load_files(route: Route, files: Sequence[Row], batch_id: int) -> list[tuple]:
        file_names = [file.file_name for file in files]
        sizes = sum(file.bytes for file in files), max(
            file.largest_part for file in files
        )
        staged = StagedLoad(
            tables[route.table],
            route,
            landed.LandedFiles(spark, landing, file_names),
            sizes,
            day,
        )
        return _commit_valid_files(staged, route, file_names, max_bad_lines, batch_id)

    def process_batch(listing: DataFrame, batch_id: int) -> None:
        # A multipart file can span two batches; the first batch loads all of its parts.
        new_files = (
            landed.route_files(listing)
            .join(file_log.read(), "file_name", "left_anti")
            .collect()
        )
        log_entries = [
            (file.file_name, None, "skipped", 0, 0)
            for file in new_files
            if file.table_name is None
        ]
        load_tasks = [
            partial(load_files, route, files, batch_id)
            for route in ROUTES
            if (files := [file for file in new_files if file.table_name == route.table])
        ]
        log_entries += [
            entry
            for entries in run_concurrently(spark, load_tasks)
            for entry in entries
        ]
        file_log.append(
            create_literal_df(spark, log_entries, _FILE_LOG_SCHEMA).coalesce(1),
            batch=batch_id,
        )

    manifest = _HiddenFileManifest(spark, landing, f"{file_log.path}/announced")
    manifest.announce()
    file_stream = landed.list_visible_files(
        spark, create_file_stream_reader(spark, files_per_batch), landing
    ).union(manifest.stream())
    return run_foreach_batch(
        file_log, file_stream, process_batch, every, meanwhile=manifest.announce
    )


class _HiddenFileManifest:
    """Streamable JSON manifests of the hidden files that Spark's file source skips. Duplicate entries are harmless."""

    def __init__(self, spark: SparkSession, landing: str, folder: str):
        self._spark = spark
        self._landing = landing
        self._folder = folder
        self._files = FileSystem(spark, folder)
        self._files.make_folder(folder)
        self._announced: set[str] = set()

    def announce(self) -> None:
        new_files = [
            file
            for file in landed.list_hidden_files(self._spark, self._landing)
            if file[0] not in self._announced
        ]
        for i in range(0, len(new_files), FILES_PER_BATCH):
            lines = (
                json.dumps({"name": name, "length": size})
                for name, size in new_files[i : i + FILES_PER_BATCH]
            )
            self._files.write_text(
                f"{self._folder}/{uuid.uuid4().hex}.json", "\n".join(lines)
            )
        self._announced.update(name for name, _ in new_files)

    def stream(self) -> DataFrame:
        return (
            create_file_stream_reader(self._spark, 1)
            .schema(landed.LISTING_SCHEMA)
            .json(self._folder, pathGlobFilter="*.json")
        )


def _commit_valid_files(
    load: StagedLoad,
    route: Route,
    file_names: Sequence[str],
    max_bad_lines: int,
    batch_id: int,
) -> list[tuple]:
    counts = {
        name: (valid_count, bad_count)
        for name, valid_count, bad_count in load.counts_by_file().collect()
    }
    rejected = [
        name for name, (_, bad_count) in counts.items() if bad_count > max_bad_lines
    ]
    failed = {*rejected, *load.damaged}
    if failed:
        log.error(
            "not loaded into %s: too many bad lines in %s, damage in %s",
            route.table,
            rejected,
            load.damaged,
        )
    if not is_batch_committed(load.table, batch_id):
        load.commit(append=True, without_files=rejected, batch=batch_id)

    def build_log_entry(name: str) -> tuple:
        valid_count, bad_count = counts.get(name, (0, 0))
        return (
            name,
            route.table,
            *(("failed", 0) if name in failed else ("loaded", valid_count)),
            bad_count,
        )

    return list(map(build_log_entry, file_names))
