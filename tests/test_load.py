"""Tests for batch and streaming ingestion of landing files. All malformed lines are synthetic."""

import gzip
import os
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_input_df,
    settings,
    stopping_at,
    table_rows,
)
from tillstar.ingest import load, queries
from tillstar.ingest.landing import (
    EVENT_ROUTE,
    IP_LOCATION_ROUTE,
    PRODUCT_ROUTE,
    numbered_lines,
)
from tillstar.plans.checked_load import load_and_check
from tillstar.sources.inputs import read_input
from tillstar.sources.table import Table
from tillstar.streaming import runner
from tillstar.streaming.raw_layer import load_arrivals


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def raw(tmp_path):
    return str(tmp_path / "raw")


def write_landing_files(landing_dir, files):
    for name, lines in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            gzip.compress("".join(f"{line}\n" for line in lines).encode())
        )
    return str(landing_dir)


def read_first_column(spark, raw_dir, route):
    return sorted(row[0] for row in read_input(spark, raw_dir, route.table).collect())


def test_lines_are_numbered_across_file_splits(spark, landing):
    files = {
        "a/b+c %20.gz": ["x", "", "y"],
        "_a/.b.gz": ["z"],
        "plain.txt": [f"line {n}" for n in range(2_000)],
    }
    write_landing_files(landing, files)
    (landing / "plain.txt").write_text("\n".join(files["plain.txt"]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = numbered_lines(spark, str(landing))
    assert_same_rows(
        lines_df,
        [
            (name, *numbered)
            for name in files
            for numbered in enumerate(files[name], start=1)
        ],
    )


def test_quarantined_lines_match_reference_parser(spark, data_dir):
    expected = []
    for row in table_rows(data_dir, "landing_lines"):
        route = brute_force.find_route(row["file_name"])
        if route and row["line"].strip():
            parse_result = brute_force.parse_landed_line(row["line"], route.schema)
            if isinstance(parse_result, str):
                expected.append(
                    (
                        row["file_name"],
                        row["line_no"],
                        route.table,
                        parse_result,
                        row["line"],
                    )
                )
    assert_same_rows(queries.load_quarantine(spark, data_dir), expected)


def test_loaded_events_match_reference_parser(
    spark, sample_dir, awkward_dir, landing, raw
):
    files = defaultdict(list)
    for i, row in enumerate(
        table_rows(sample_dir, "landing_lines")
        + table_rows(awkward_dir, "landing_lines")
    ):
        if brute_force.find_route(row["file_name"]) == EVENT_ROUTE:
            files[f"raw/event/{i % 2}/part{i % 3}.jsonl.gz"].append(row["line"])
    parse_results = [
        brute_force.parse_landed_line(line, EVENT_ROUTE.schema)
        for lines in files.values()
        for line in lines
        if line.strip()
    ]
    valid_rows = [result for result in parse_results if isinstance(result, dict)]

    report = load.load_tables(
        spark, write_landing_files(landing, files), raw, day=date(2024, 3, 4)
    )

    assert report[0] == (
        "raw_event",
        6,
        len(valid_rows),
        len(parse_results) - len(valid_rows),
        "loaded",
        len(valid_rows),
    )
    assert report[1:] == [
        ("raw_ip_location", 0, 0, 0, "loaded", 0),
        ("raw_product", 0, 0, 0, "loaded", 0),
    ]
    assert_same_rows(
        read_input(spark, raw, "raw_event"),
        [{**row, "export_date": date(2024, 3, 4)} for row in valid_rows],
    )


def test_failed_table_and_subsequent_tables_stay_unchanged(spark, landing, raw, caplog):
    initial_files = {
        "raw/event/a.jsonl.gz": ['{"event_id": "e"}'],
        "raw/ip_location/a.jsonl.gz": ['{"ip": "old"}', "bad"],
        "raw/product/a.jsonl.gz": ['{"product_id": "old"}'],
    }
    assert {
        result.status
        for result in load.load_tables(
            spark, write_landing_files(landing, initial_files), raw, max_bad_lines=1
        )
    } == {"loaded"}

    new_files = {
        "raw/ip_location/b.jsonl.gz": ['{"ip": "new"}', "bad"],
        "raw/product/b.jsonl.gz": ['{"product_id": "new"}'],
    }
    report = load.load_tables(
        spark, write_landing_files(landing, new_files), raw, max_bad_lines=1
    )

    assert_same_rows(
        load.build_load_report(spark, report),
        [
            ("raw_event", 1, 1, 0, "loaded", 1),
            ("raw_ip_location", 2, 2, 2, "failed", 1),
            ("raw_product", 2, 2, 0, "not_run", 1),
        ],
    )
    assert [
        read_first_column(spark, raw, route)
        for route in (EVENT_ROUTE, IP_LOCATION_ROUTE, PRODUCT_ROUTE)
    ] == [["e"], ["old"], ["old"]]
    assert "not_json_object" in caplog.text and "b.jsonl.gz" in caplog.text


def test_streamed_files_load_exactly_once_and_fail_independently(spark, landing, raw):
    initial_files = {
        "raw/event/a [1] %41.jsonl.gz": ['{"event_id": "a"}', "bad"],
        "raw/event/too_bad.jsonl.gz": ['{"event_id": "lost"}', "bad", "worse"],
        "raw/event/empty.jsonl.gz": [],
        "raw/events/stray.jsonl.gz": ['{"event_id": "stray"}'],
    }
    new_files = {
        "raw/event/again/a.jsonl.gz": ['{"event_id": "a"}'],
        "raw/product/p.jsonl.gz": ['{"product_id": 7}'],
    }
    for files in (initial_files, new_files, {}):
        file_log = load_arrivals(
            spark,
            write_landing_files(landing, files),
            raw,
            max_bad_lines=1,
            files_per_batch=3,
        )

    assert_same_rows(
        file_log.read(),
        [
            ("raw/event/a [1] %41.jsonl.gz", "raw_event", "loaded", 1, 1),
            ("raw/event/too_bad.jsonl.gz", "raw_event", "failed", 0, 2),
            ("raw/event/empty.jsonl.gz", "raw_event", "loaded", 0, 0),
            ("raw/events/stray.jsonl.gz", None, "skipped", 0, 0),
            ("raw/event/again/a.jsonl.gz", "raw_event", "loaded", 1, 0),
            ("raw/product/p.jsonl.gz", "raw_product", "loaded", 1, 0),
        ],
    )
    assert (
        read_first_column(spark, raw, EVENT_ROUTE),
        read_first_column(spark, raw, PRODUCT_ROUTE),
    ) == (["a", "a"], ["7"])


def test_multipart_file_is_counted_and_rejected_as_one_file(spark, landing, raw):
    files = {"raw/event/stray/part-00000.txt.gz": ['{"event_id": "stray"}']}
    for part in range(3):
        files[f"raw/event/big.jsonl.gz/part-0000{part}.txt.gz"] = [
            f'{{"event_id": {part}}}'
        ]
        files[f"raw/product/bad.jsonl.gz/part-0000{part}.txt.gz"] = ["{}", "bad"]
    landing_dir = write_landing_files(landing, files)
    (landing / "raw/event/not_gzip.gz").write_text("never opened")

    report = load.load_tables(spark, landing_dir, f"{raw}/batch", max_bad_lines=2)
    file_log = load_arrivals(
        spark, landing_dir, raw, max_bad_lines=2, files_per_batch=3
    )

    assert (report[0], report[2]) == (
        ("raw_event", 1, 3, 0, "loaded", 3),
        ("raw_product", 1, 3, 3, "failed", 0),
    )
    assert_same_rows(
        file_log.read().filter("status <> 'skipped'").drop("table_name"),
        [
            ("raw/event/big.jsonl.gz", "loaded", 3, 0),
            ("raw/product/bad.jsonl.gz", "failed", 0, 3),
        ],
    )
    assert read_first_column(spark, raw, EVENT_ROUTE) == ["0", "1", "2"]


def test_corrupt_files_are_detected_in_one_pass_and_do_not_block_valid_files(
    spark, landing, raw, monkeypatch
):
    lines = [f'{{"event_id": {i}}}' for i in range(5_000)]
    corrupt_names = ["cut", "_cut", "garbled", "plain text"]
    files = {f"raw/event/{name}.jsonl.gz": lines for name in corrupt_names}
    landing_dir = write_landing_files(
        landing, {**files, "raw/event/good.jsonl.gz": ['{"event_id": "good"}']}
    )
    valid_gzip = (landing / "raw/event/cut.jsonl.gz").read_bytes()
    for name, content in zip(
        files,
        [
            valid_gzip[:-200],
            valid_gzip[:50],
            valid_gzip[:-8] + bytes(8),
            lines[0].encode(),
        ],
    ):
        (landing / name).write_bytes(content)

    stage_calls = []
    with stopping_at(
        monkeypatch, load.StagedLoad, "_stage", lambda *_: stage_calls.append(1)
    ):
        file_log_df = load_arrivals(spark, landing_dir, raw).read()

    expected = [
        ("raw/event/good.jsonl.gz", "loaded"),
        *((name, "failed") for name in files),
    ]
    assert_same_rows(file_log_df.select("file_name", "status"), expected)
    assert (read_first_column(spark, raw, EVENT_ROUTE), len(stage_calls)) == (
        ["good"],
        2,
    )
    assert load.load_tables(spark, landing_dir, raw, [EVENT_ROUTE]) == [
        ("raw_event", 5, 1, 0, "failed", 1)
    ]


def test_loads_files_that_spark_treats_as_hidden(spark, landing, raw):
    names = ["a", "_resent/b", "_c", ".d", "", "x/.y/_z [1]", "_day=1/e"]
    files = {
        f"raw/event/{name}.jsonl.gz": [f'{{"event_id": "{name}"}}'] for name in names
    }
    unmatched_files = [
        "raw/event/_SUCCESS",
        "raw/event/part-00001.json.gz",
        "raw/event/part-00002.json.gz",
    ]
    load_arrivals(
        spark, write_landing_files(landing, dict(list(files.items())[:2])), raw
    )
    load_arrivals(spark, write_landing_files(landing, files), raw)
    file_log_df = load_arrivals(
        spark, write_landing_files(landing, dict.fromkeys(unmatched_files, ["{}"])), raw
    ).read()

    expected = [(name, "loaded", 1) for name in files] + [
        (name, "skipped", 0) for name in unmatched_files
    ]
    assert_same_rows(file_log_df.select("file_name", "status", "rows_loaded"), expected)
    assert read_first_column(spark, raw, EVENT_ROUTE) == sorted(names)
    assert load.load_tables(spark, str(landing), raw)[0] == (
        "raw_event",
        7,
        7,
        0,
        "loaded",
        7,
    )
    assert read_first_column(spark, raw, EVENT_ROUTE) == sorted(names)


def test_running_stream_discovers_hidden_file(spark, landing, raw, monkeypatch):
    def wait_for_events(event_ids):
        deadline = time.monotonic() + 120
        while not (
            Table(spark, f"{raw}/file_log").exists()
            and read_first_column(spark, raw, EVENT_ROUTE) == event_ids
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    monkeypatch.setattr(runner, "_POLL_SECONDS", 1)
    landing_dir = write_landing_files(
        landing, {"raw/event/a.jsonl.gz": ['{"event_id": "a"}']}
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        stream_future = pool.submit(
            load_arrivals, spark, landing_dir, raw, every="1 second"
        )
        try:
            wait_for_events(["a"])
            write_landing_files(
                landing.with_name("upload"), {"b.jsonl.gz": ['{"event_id": "b"}']}
            )
            landing.with_name("upload").rename(landing / "raw/event/_resent")
            wait_for_events(["a", "b"])
        finally:
            for stream in spark.streams.active:
                stream.stop()


def test_loader_and_quarantine_agree_on_byte_order_marks(spark, landing, raw):
    files = {
        "raw/event/a.jsonl.gz": [
            '\ufeff{"event_id": "opening"}',
            '\ufeff{"event_id": "inside"}',
        ],
        "raw/event/b.jsonl.gz": ['\ufeff\ufeff{"event_id": "twice"}'],
    }
    rows = [
        {"file_name": name, "line_no": n, "line": line}
        for name in files
        for n, line in enumerate(files[name], 1)
    ]

    assert load.load_tables(spark, write_landing_files(landing, files), raw)[0] == (
        "raw_event",
        2,
        1,
        2,
        "loaded",
        1,
    )
    assert read_first_column(spark, raw, EVENT_ROUTE) == ["opening"]
    assert_same_rows(
        load.quarantine(make_input_df(spark, "landing_lines", rows)).drop(
            "table_name", "reason"
        ),
        rows[1:],
    )


def test_quality_checks_run_on_loaded_tables(spark, landing, raw):
    late_event = '{"event_id": "e", "collection": "view", "time_stamp": 5, "ip": "x", "option": [{}, {}]}'
    event_without_id = (
        '{"time_stamp": 5, "ip": "y", "cart_products": [{"option": [{}]}]}'
    )
    files = {
        "raw/event/a.jsonl.gz": [late_event, late_event, event_without_id, "bad"],
        "raw/ip_location/a.jsonl.gz": ['{"ip": "x"}'] * 3,
    }

    results_df = load_and_check(
        spark, write_landing_files(landing, files), raw, date(1970, 1, 2)
    )

    assert {
        (check, metric): value for check, metric, value in results_df.collect()
    }.items() >= {
        ("profile_raw_event", "total_rows"): 3,
        ("profile_raw_event", "null_event_id"): 1,
        ("profile_raw_ip_location", "distinct_ip"): 1,
        ("profile_raw_product", "total_rows"): 0,
        ("ip_match_rate", "matched_ip_rows"): 6,
        ("ip_match_rate", "unmatched_ip_rows"): 1,
        ("dq_duplicate_keys", "event_id"): 1,
        ("dq_duplicate_keys", "ip"): 1,
        ("dq_duplicate_keys", "order_id"): 0,
        ("event_type_counts", "view"): 1,
        ("event_type_counts", None): 0,
        ("nested_fields", "option"): 4,
        ("nested_fields", "cart_products"): 1,
    }.items()
    assert_same_rows(Table(spark, f"{raw}/check_results").read(), results_df)


def test_loads_file_with_old_modification_time(spark, landing, raw):
    load_arrivals(
        spark,
        write_landing_files(
            landing, {"raw/event/new.jsonl.gz": ['{"event_id": "new"}']}
        ),
        raw,
    )
    write_landing_files(
        landing, {"raw/event/restored.jsonl.gz": ['{"event_id": "restored"}']}
    )
    os.utime(landing / "raw/event/restored.jsonl.gz", (10**9, 10**9))

    load_arrivals(spark, str(landing), raw)
    assert read_first_column(spark, raw, EVENT_ROUTE) == ["new", "restored"]


def test_crash_between_table_and_log_writes_does_not_duplicate_rows(
    spark, landing, raw, monkeypatch
):
    landing_dir = write_landing_files(
        landing, {"raw/event/a.jsonl.gz": ['{"event_id": "a"}']}
    )
    with stopping_at(monkeypatch, Table, "append"), pytest.raises(
        StreamingQueryException
    ):
        load_arrivals(spark, landing_dir, raw)
    assert read_first_column(spark, raw, EVENT_ROUTE) == ["a"]

    assert_same_rows(
        load_arrivals(spark, landing_dir, raw).read(),
        [("raw/event/a.jsonl.gz", "raw_event", "loaded", 1, 0)],
    )
    assert read_first_column(spark, raw, EVENT_ROUTE) == ["a"]
