"""Test that streaming results match batch results regardless of batching, arrival order and restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    NEW_YEAR_EPOCH,
    make_arrow_table,
    assert_same_rows,
    make_checkout,
    counting_rows,
    run_sql_definition,
    make_event,
    collect_dicts,
    stopping_at,
    table_rows,
)
from tillstar.ingest.export import export_events, read_exported_events
from tillstar.sources.inputs import RawLayer, read_input
from tillstar.sources.journal import Journal
from tillstar.sources.table import Table
from tillstar.streaming import carts, devices, raw_layer, sales
from tillstar.streaming.runner import read_event_stream

JOBS = {
    "stream_event_dedup": lambda stream, raw, target: raw_layer.stream_deduplicated_events(
        stream, target
    ),
    "stream_sales_fact": lambda stream, raw, target: sales.upsert_sales_lines(
        stream, raw.ip_locations, raw.monthly_rates, target
    ),
    "stream_hourly_store_revenue": lambda stream, raw, target: sales.upsert_hourly_revenue(
        stream, raw.monthly_rates, target
    ),
    "stream_device_state": lambda stream, raw, target: devices.keep_device_state(
        stream, target
    ),
    "stream_device_sessions": lambda stream, raw, target: devices.keep_sessions(
        stream, target
    ),
    "stream_cart_conversion": lambda stream, raw, target: carts.keep_cart_outcomes(
        stream, target
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def deliver(source_dir, events):
    pq.write_table(
        make_arrow_table("raw_event", events),
        source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_events_and_restarts_do_not_change_result(
    spark, awkward_dir, inbox, tmp_path, monkeypatch, name
):
    events = table_rows(awkward_dir, "raw_event")
    random.Random(5).shuffle(events)
    raw = RawLayer.read(spark, awkward_dir)
    target_dir = str(tmp_path / "target")

    def run_stream():
        return JOBS[name](
            read_event_stream(spark, str(inbox), files_per_batch=1),
            raw,
            Table(spark, target_dir),
        )

    def is_target_commit(journal, entry, batch_id):
        return (
            journal.folder == f"{target_dir}/versions"
            and entry["progress"].get("batch") == batch_id
        )

    def fail_before_second_commit(journal, entry):
        return is_target_commit(journal, entry, 1)

    def fail_after_third_commit(journal, entry, original_record=Journal.record):
        if is_target_commit(journal, entry, 2):
            original_record(journal, entry)
        return is_target_commit(journal, entry, 2)

    deliver(inbox, events[0::4])
    for offset, should_fail in (
        (1, fail_before_second_commit),
        (2, fail_after_third_commit),
    ):
        deliver(inbox, events[offset::4])
        with stopping_at(monkeypatch, Journal, "record", should_fail), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_stream()
    deliver(inbox, events[3::4] + events[0::4])

    expected = run_sql_definition(awkward_dir, name)
    assert_same_rows(run_stream().read().select(*expected[0]), expected)


def test_late_event_merges_two_sessions(spark, inbox, tmp_path):
    def process_events_at(*timestamps):
        deliver(
            inbox,
            [make_event(f"e{ts}", time_stamp=ts, device_id="d") for ts in timestamps],
        )
        sessions_df = devices.keep_sessions(
            read_event_stream(spark, str(inbox)), Table(spark, str(tmp_path / "visits"))
        ).read()
        return sessions_df.selectExpr(
            "unix_seconds(started_at)", "unix_seconds(ended_at)", "events"
        )

    assert_same_rows(process_events_at(0, 3_600), [(0, 0, 1), (3_600, 3_600, 1)])
    assert_same_rows(process_events_at(1_800, 0), [(0, 3_600, 3)])
    assert_same_rows(process_events_at(0), [(0, 3_600, 3)])
    assert_same_rows(process_events_at(-1_800), [(-1_800, 3_600, 4)])


@pytest.mark.parametrize("job", [devices.keep_sessions, carts.keep_cart_outcomes])
def test_late_event_does_not_shuffle_rows_of_other_devices(
    spark, inbox, tmp_path, as_if_large, job
):
    def run_stream():
        return job(
            read_event_stream(spark, str(inbox)), Table(spark, str(tmp_path / "target"))
        )

    history = [
        make_event(
            str(n),
            "add_to_cart_action",
            NEW_YEAR_EPOCH + n,
            device_id=f"d{n}",
            product_id="p",
        )
        for n in range(6_000)
    ]
    for batch in (history[::2], history[1::2]):
        deliver(inbox, batch)
        run_stream()
    deliver(
        inbox,
        [
            make_checkout(
                "late",
                NEW_YEAR_EPOCH + 9,
                device_id="d7",
                export_date=date(2024, 1, 26),
            )
        ],
    )

    with counting_rows(spark) as row_counts:
        target = run_stream()

    assert 0 < row_counts["shuffled"] < 100
    assert target.read().count() == len(history)


def test_landing_files_work_as_streaming_source(spark, sample_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    export_events(read_input(spark, sample_dir, "source_docs"), str(landing_dir))

    def run_dedup_stream():
        stream = raw_layer.read_landed_event_stream(spark, str(landing_dir))
        return (
            raw_layer.stream_deduplicated_events(
                stream, Table(spark, str(tmp_path / "clean"))
            )
            .read()
            .drop("export_date")
        )

    expected = collect_dicts(
        read_exported_events(spark, str(landing_dir)).drop("doc_no").distinct()
    )
    assert_same_rows(run_dedup_stream(), expected)
    chunk_path = next((landing_dir / "raw/event").glob("*.jsonl.gz"))
    chunk_path.with_name("delivered_again.jsonl.gz").write_bytes(
        chunk_path.read_bytes()
    )
    assert_same_rows(run_dedup_stream(), expected)
