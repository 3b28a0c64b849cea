"""Read event streams and apply each micro-batch to its target tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tillstar.sources.files import FileSystem
from tillstar.sources.schemas import DATED_EVENT_SCHEMA
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table

FILES_PER_BATCH = 5_000

_POLL_SECONDS = 60
_MAX_PUSHDOWN_DEVICES = 1_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that accepts new files of any age. By default Spark skips files more than a week old."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_event_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a folder of Parquet event files, or a single file, with an explicit schema."""
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(DATED_EVENT_SCHEMA)
        .parquet(path)
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table. Spark can replay a batch after a restart."""
    return table.progress().get("batch", -1) >= batch_id


def run_foreach_batch(
    target: Table,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    output_mode: str = "append",
    meanwhile: Callable[[], object] = lambda: None,
) -> Table:
    """Pass each uncommitted batch to ``process_batch``, which must commit to ``target`` last, with ``batch=<id>``.

    Returns once the available input is processed, unless ``every`` sets a trigger interval such as ``"1 minute"``.
    The checkpoint is stored inside the target's folder so that the two stay in sync.
    The ``meanwhile`` callback is invoked once a minute while the query runs.
    """

    def process_idempotently(batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(target, batch_id):
            process_batch(batch, batch_id)
        elif output_mode == "update":
            # A streaming aggregation commits its state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_idempotently)
    )
    query = writer.start(checkpointLocation=f"{target.path}/stream")
    try:
        while not query.awaitTermination(_POLL_SECONDS):
            meanwhile()
    finally:
        query.stop()
    return target


def append_new_events(
    seen: Table,
    events: DataFrame,
    batch_id: int,
    cluster_by: str | None = None,
    known_new: DataFrame | None = None,
    days: list[date] | None = None,
) -> DataFrame:
    """Append the batch's distinct events that are not yet in ``seen`` and return them, even on a replay.

    This avoids an unbounded state store of event IDs. ``events`` are checked with ``find_existing_events``;
    ``known_new`` rows skip that check and are written in the same commit. With ``cluster_by``, files are
    sorted by export date and that column, so that selective reads can skip most Parquet pages.
    """

    def append_batch(new_df: DataFrame) -> None:
        if known_new is not None:
            new_df = known_new.unionByName(new_df)
        seen.append(
            (
                new_df.sortWithinPartitions("export_date", cluster_by)
                if cluster_by
                else new_df
            ),
            batch=batch_id,
        )

    if not is_batch_committed(seen, batch_id):
        if seen.exists():
            events.persist()
            append_batch(
                events.join(
                    find_existing_events(seen, events, days), "event_id", "left_anti"
                )
            )
            events.unpersist()
        else:
            append_batch(events)
    return seen.last_append()


def find_existing_events(
    seen: Table, events: DataFrame, days: list[date] | None = None
) -> DataFrame:
    """Return the rows of ``seen`` whose ``event_id`` appears in ``events``.

    Only rows whose ``export_date`` is null or in ``days`` are read. ``days`` defaults to the export dates
    in ``events``, since a duplicate has the same ``export_date`` as its original.
    """
    if days is None:
        days = events.selectExpr("collect_set(export_date)").first()[0]
    existing_df = seen.read().filter(
        col("export_date").isin(days) | col("export_date").isNull()
    )
    return existing_df.join(events.select("event_id"), "event_id", "left_semi")


def build_device_filter(batch: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a table's rows to the devices in ``batch``.

    A small set of devices becomes a predicate that is pushed down to the scan. A larger set is materialized
    for a semi join, so that Spark has accurate size statistics and can broadcast it if it fits.
    """
    devices = batch.select("device_id").distinct()
    device_ids = [row.device_id for row in devices.take(_MAX_PUSHDOWN_DEVICES + 1)]
    if len(device_ids) <= _MAX_PUSHDOWN_DEVICES:
        return lambda df: df.filter(col("device_id").isin(device_ids))
    devices = materialize(devices, "batch_devices")
    return lambda df: df.join(devices, df.device_id == devices.device_id, "left_semi")
