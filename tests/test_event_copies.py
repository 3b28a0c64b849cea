"""Test that event deduplication keeps the data per task bounded as the table grows."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    counting_rows,
    make_event,
    make_input_df,
    write_tables,
)
from tillstar.events import deduplicate_events
from tillstar.operators import sizing
from tillstar.sources.inputs import input_path, read_events
from tillstar.sources.schemas import DATED_EVENT_SCHEMA
from tillstar.sources.table import Table
from tillstar.streaming.raw_layer import stream_deduplicated_events
from tillstar.streaming.runner import read_event_stream

EVENTS = [make_event(f"e{number}") for number in range(2_000)]

PAYLOAD_BYTES = 2_000


@pytest.fixture
def delivered_twice(spark, tmp_path, monkeypatch):
    """Return a data directory of duplicated events, twenty times the per-task sort limit in size."""
    folder = write_tables(tmp_path, {"raw_event": 2 * EVENTS})
    monkeypatch.setattr(
        sizing,
        "_SORT_BYTES",
        sizing.estimate_size_bytes(read_events(spark, folder)) // 20,
    )
    return folder


@pytest.fixture
def clean_after(spark, tmp_path):
    """Return a function that ingests event files as one micro-batch and reads the deduplicated table."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_batch(*files):
        for events in files:
            pq.write_table(
                make_arrow_table("raw_event", events),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        return stream_deduplicated_events(
            read_event_stream(spark, str(input_dir)),
            Table(spark, str(tmp_path / "clean")),
        ).read()

    return ingest_batch


def make_wide_events(prefix, **columns):
    """Build 100 events with random payloads that resist shuffle compression."""
    rng = random.Random(prefix)
    return [
        make_event(
            f"{prefix}-{number}",
            payload_json=f'"{rng.randbytes(PAYLOAD_BYTES // 2).hex()}"',
            **columns,
        )
        for number in range(100)
    ]


def test_deduplication_does_not_sort_before_shuffle(spark, tmp_path, capsys):
    deduplicate_events(
        read_events(spark, write_tables(tmp_path, {"raw_event": EVENTS}))
    ).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan


def test_partition_count_scales_with_input_size(spark, delivered_twice):
    deduped_df = deduplicate_events(read_events(spark, delivered_twice))
    assert (
        max(
            size
            for _, size in deduped_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(EVENTS) / 12
    )
    assert_same_rows(deduped_df, make_input_df(spark, "raw_event", EVENTS))


def test_partition_count_scales_with_micro_batch_size(spark, tmp_path, delivered_twice):
    stream_df = read_event_stream(spark, input_path(delivered_twice, "raw_event"))
    deduped_df = stream_deduplicated_events(
        stream_df, Table(spark, str(tmp_path / "clean"))
    ).read()
    assert (
        max(size for _, size in deduped_df.groupBy(input_file_name()).count().collect())
        < len(EVENTS) / 12
    )
    assert_same_rows(deduped_df, make_input_df(spark, "raw_event", EVENTS))


def test_deduplication_handles_unknown_input_size(spark, delivered_twice):
    unknown_size_df = spark.createDataFrame([("a",), ("b",), ("a",)], "event_id string")
    assert_same_rows(deduplicate_events(unknown_size_df), [("a",), ("b",)])
    assert deduplicate_events(
        read_event_stream(spark, input_path(delivered_twice, "raw_event"))
    ).isStreaming


def test_only_files_with_duplicates_are_shuffled(spark, as_if_large, clean_after):
    files = [make_wide_events(number) for number in range(40)]
    for batch in (files[:20], files[20:]):
        with counting_rows(spark) as metrics:
            deduped_df = clean_after(*batch, files[0])
        assert metrics["shuffled_bytes"] < 4 * len(files[0]) * PAYLOAD_BYTES
    assert_same_rows(deduped_df, make_input_df(spark, "raw_event", sum(files, [])))


def test_only_dates_with_duplicates_are_shuffled_in_multi_day_file(
    spark, as_if_large, clean_after
):
    daily_events = [
        make_wide_events(day, export_date=date(2024, 1, day)) for day in range(1, 21)
    ]
    with counting_rows(spark) as metrics:
        deduped_df = clean_after(sum(daily_events, daily_events[0]))
    assert metrics["shuffled_bytes"] < 4 * len(daily_events[0]) * PAYLOAD_BYTES
    assert_same_rows(
        deduped_df, make_input_df(spark, "raw_event", sum(daily_events, []))
    )


@pytest.mark.parametrize("deliveries", [1, 2])
def test_unique_or_fully_duplicated_batch_is_scanned_at_most_twice(
    spark, clean_after, deliveries
):
    with counting_rows(spark) as metrics:
        deduped_df = clean_after(*deliveries * [EVENTS])
    assert metrics["read"] <= 2 * deliveries * len(EVENTS)
    assert_same_rows(deduped_df, make_input_df(spark, "raw_event", EVENTS))


def test_batch_keeps_one_row_per_id_with_null_or_conflicting_values(clean_after):
    next_day = date(2024, 1, 2)
    deduped_df = clean_after(
        [
            make_event("redated"),
            make_event("bare", None, None, export_date=None),
            make_event("single", export_date=next_day),
        ],
        [
            make_event("redated", export_date=next_day),
            make_event("bare", None, None, export_date=None),
        ],
        [make_event(None), make_event("edited", ip="a", export_date=next_day)],
        [make_event(None, ip="b"), make_event("edited", ip="b", export_date=None)],
        [],
    )
    assert_same_rows(
        deduped_df.select("event_id"),
        [("redated",), ("bare",), ("single",), ("edited",), (None,)],
    )


def test_later_batches_deduplicate_against_stored_non_null_ids(clean_after):
    assert clean_after([]).count() == 0
    clean_after(
        [
            make_event("redated"),
            make_event("undated", export_date=None),
            make_event(None),
        ]
    )
    assert clean_after([]).count() == 3
    duplicates = [
        make_event("redated", export_date=date(2024, 1, 2)),
        make_event("undated", export_date=None),
    ]
    deduped_df = clean_after(duplicates, [make_event("new"), make_event(None)])
    assert_same_rows(
        deduped_df.select("event_id"),
        [("redated",), ("undated",), ("new",), (None,), (None,)],
    )


@pytest.mark.parametrize("sources", [1, 2])
def test_json_stream_is_scanned_once(spark, tmp_path, sources):
    make_input_df(spark, "raw_event", 2 * EVENTS).write.json(str(tmp_path / "lines"))
    first_df, second_df = (
        spark.readStream.schema(DATED_EVENT_SCHEMA).json(str(tmp_path / "lines"))
        for _ in range(2)
    )
    with counting_rows(spark) as metrics:
        deduped_table = stream_deduplicated_events(
            first_df if sources == 1 else first_df.union(second_df),
            Table(spark, str(tmp_path / "clean")),
        )
    assert metrics["read"] == sources * 2 * len(EVENTS)
    assert_same_rows(deduped_table.read(), make_input_df(spark, "raw_event", EVENTS))
