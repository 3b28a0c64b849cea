"""Tests for exporting source documents and lookup files."""

import gzip
from collections import defaultdict
from dataclasses import astuple

import pytest

from tests import brute_force
from tests.helpers import (
    Stopped,
    assert_same_rows,
    make_input_df,
    stopping_at,
    table_rows,
)
from tillstar.ingest import export, queries
from tillstar.ingest.records import normalize_documents
from tillstar.sources.files import FileSystem


def documents(spark, doc_numbers, broken=()):
    # The malformed documents are synthetic.
    return make_input_df(
        spark,
        "source_docs",
        [
            {"doc_no": n, "doc": "[" if n in broken else f'{{"_id": {n}}}'}
            for n in doc_numbers
        ],
    )


def make_lookup_lines(spark, lines_by_file):
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_input_df(spark, "landing_lines", rows)


def read_exported_doc_numbers(spark, folder):
    return sorted(
        row.doc_no for row in export.read_exported_events(spark, str(folder)).collect()
    )


def read_landed_lines(folder):
    return sorted(
        line
        for file in folder.glob("*.jsonl.gz")
        for line in gzip.decompress(file.read_bytes()).decode().split()
    )


@pytest.mark.parametrize(
    "query", [queries.export_raw_events, queries.export_sample_run]
)
def test_document_normalization_matches_reference(spark, data_dir, query):
    events = {
        row["doc_no"]: brute_force.normalize_document(row["doc"])
        for row in table_rows(data_dir, "source_docs")
    }
    assert_same_rows(
        query(spark, data_dir),
        [{"doc_no": doc_no, **event} for doc_no, event in events.items() if event],
    )


def test_scientific_notation_amounts_are_truncated_exactly(spark):
    amounts = {
        "9.223372036854775808e18": None,
        "-9.223372036854775808e18": -(2**63),
        "9007199254740993e0": 9_007_199_254_740_993,
        '"0.99999999999999999999e0"': 0,
        '" +.00125E+5 "': 125,
        "-129e-1": -12,
        '"-.5"': 0,
        '"0e99999999999999999999"': 0,
        '"1e99999999999999999999"': None,
        "1e-400": 0,
    }
    rows = [
        {"doc_no": n, "doc": f'{{"cart_products": [{{"amount": {text}}}]}}'}
        for n, text in enumerate(amounts)
    ]
    events_df = normalize_documents(make_input_df(spark, "source_docs", rows))
    assert_same_rows(
        events_df.selectExpr(
            "doc_no", "cart_products[0].amount", "skip_reason IS NOT NULL"
        ),
        [
            (doc_no, amount, amount is None)
            for doc_no, amount in enumerate(amounts.values())
        ],
    )


def test_chunks_are_bounded_and_skipped_documents_are_recorded(spark, tmp_path):
    report = export.export_events(
        documents(spark, range(11), broken={4}).coalesce(1), str(tmp_path), chunk_rows=3
    )

    assert astuple(report) == (10, 1, 4)
    chunks = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "raw/event").glob("*.jsonl.gz")
    ]
    assert sorted(chunk.count(b"\n") for chunk in chunks) == [1, 3, 3, 3]
    assert_same_rows(
        export.read_skipped_documents(spark, str(tmp_path)),
        [(4, "not_json_object", "[")],
    )


def test_rerun_exports_only_new_documents(spark, tmp_path):
    reports = [
        export.export_events(documents(spark, range(size)), str(tmp_path))
        for size in (5, 5, 8)
    ]

    assert [report.rows for report in reports] == [5, 0, 3]
    assert read_exported_doc_numbers(spark, tmp_path) == list(range(8))


def test_rerun_completes_interrupted_delivery(spark, tmp_path, monkeypatch):
    source_df = documents(spark, range(6)).coalesce(1)
    with stopping_at(
        monkeypatch, FileSystem, "move", lambda fs, src, dst: "c001" in src[-12:]
    ), pytest.raises(Stopped):
        export.export_events(source_df, str(tmp_path), chunk_rows=2)
    assert len(read_exported_doc_numbers(spark, tmp_path)) == 4

    export.export_events(source_df, str(tmp_path), chunk_rows=2)
    assert read_exported_doc_numbers(spark, tmp_path) == list(range(6))


@pytest.mark.parametrize(
    ("broken", "expected"),
    [
        ((), [0, 1, 2]),
        ({1}, [0, 2, 3]),
        (range(1, 15), [0, 15, 16]),
        (range(1, 20), [0]),
    ],
)
def test_limit_counts_exported_rows_in_source_order(spark, tmp_path, broken, expected):
    for _ in range(2):
        export.export_events(
            documents(spark, reversed(range(20)), broken), str(tmp_path), limit=3
        )
        assert read_exported_doc_numbers(spark, tmp_path) == expected


def test_sample_run_limits_every_export_and_writes_to_work_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(export, "SAMPLE_ROWS", 2)
    lines_df = make_lookup_lines(
        spark,
        {"raw/ip_location/a": ["1", "2", "3"], "raw/product/b": ["4", "", "5", "6"]},
    )

    event_report, lookup_report = export.run_exports(
        documents(spark, range(5)), lines_df, str(tmp_path), sample=True
    )

    assert (event_report.rows, lookup_report.failed) == (2, False)
    assert read_landed_lines(tmp_path / "raw/ip_location") == ["1", "2"]
    assert read_landed_lines(tmp_path / "raw/product") == ["4", "5"]


def test_lookup_file_validation_matches_reference(spark, data_dir):
    lines_by_file = defaultdict(list)
    for row in table_rows(data_dir, "landing_lines"):
        if row["file_name"].startswith(("raw/ip_location/", "raw/product/")):
            lines_by_file[row["file_name"]] += [row] if row["line"].strip() else []
    expected = []
    for name, lines in lines_by_file.items():
        invalid_lines = [
            row["line_no"]
            for row in lines
            if brute_force.parse_strict_json(row["line"]) is brute_force.INVALID
        ]
        expected.append(
            (
                name,
                len(lines) - len(invalid_lines),
                len(invalid_lines),
                min(invalid_lines, default=None),
                "rejected" if invalid_lines else "exported",
            )
        )

    assert_same_rows(queries.export_lookup_files(spark, data_dir), expected)


def test_file_with_invalid_line_is_rejected_until_fixed(spark, tmp_path):
    lines_by_file = {"raw/ip_location/a": ["1"], "raw/product/b": ["2", "oops"]}
    first_run = export.export_lookups(
        make_lookup_lines(spark, lines_by_file), str(tmp_path)
    )
    assert (first_run.failed, first_run.rejected_files) == (True, 1)
    assert_same_rows(first_run.bad_lines, [("raw/product/b", 2, "oops")])
    assert read_landed_lines(tmp_path / "raw/product") == []

    second_run = export.export_lookups(
        make_lookup_lines(spark, {**lines_by_file, "raw/product/b": ["2", "3"]}),
        str(tmp_path),
    )
    assert not second_run.failed
    assert read_landed_lines(tmp_path / "raw/ip_location") == ["1"]
    assert read_landed_lines(tmp_path / "raw/product") == ["2", "3"]


def test_export_fails_on_missing_lookup_input(spark, tmp_path):
    result = export.export_lookups(
        make_lookup_lines(spark, {"raw/product/b": ["2"]}), str(tmp_path)
    )
    assert (result.failed, result.missing_tables) == (True, ["raw_ip_location"])


def test_crash_after_delivery_does_not_duplicate_lookups(spark, tmp_path, monkeypatch):
    def after_delivery(
        outbox, batch, deliver=export.landing.Outbox.deliver, **progress
    ):
        return deliver(outbox, batch, **progress)

    lines_df = make_lookup_lines(spark, {"raw/ip_location/a": ["1"]})
    with stopping_at(
        monkeypatch, export.landing.Outbox, "deliver", after_delivery
    ), pytest.raises(Stopped):
        export.export_lookups(lines_df, str(tmp_path))
    export.export_lookups(lines_df, str(tmp_path))
    assert read_landed_lines(tmp_path / "raw/ip_location") == ["1"]
