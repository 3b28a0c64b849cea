"""Test that WARC records round-trip exactly through files and the archive. Pages and records are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, unhex

from tests.helpers import Stopped, assert_same_rows, collect_dicts, stopping_at
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tillstar.llm import archive, queries, warc
from tillstar.llm.archive import Archive
from tillstar.llm.exact_dedup import DigestCollisionError
from tillstar.sources.inputs import input_path
from tillstar.sources.journal import Journal

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)

PAGES = [
    (5, "https://a.example/é", "<p>größer 😀</p>"),
    (3, "https://a.example/x\r\nWARC-Type: forged", "<p>größer 😀</p>"),
    (None, "https://b.example/", "<p>größer 😀</p>"),
    (2, None, None),
    (4, "", ""),
    (6, "https://b.example/trap", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (7, "https://b.example/long", generate_text(0, 200_000)),
    (8, "https://b.example/twice", "same"),
    (8, "https://b.example/twice", "same"),
]


def make_expected_record(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


@pytest.mark.parametrize("rows", [PAGES, []])
def test_duplicate_payloads_become_revisits_of_smallest_id(
    spark, tmp_path, as_if_large, rows
):
    pages(spark, rows).write.parquet(input_path(str(tmp_path), "pages"))
    expected = [
        make_expected_record(page_id, html, {5: 3, None: 3, 4: 2}.get(page_id))
        for page_id, _, html in rows
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_records_round_trip_and_payloads_are_deduplicated(spark, tmp_path, monkeypatch):
    records_df = warc.build_response_records(
        with_conflicting_columns(pages(spark, PAGES)), CAPTURED_AT
    )
    early_df = records_df.filter("record_id < 4")
    late_df = records_df.filter("(record_id < 4) IS NOT TRUE")
    store = Archive(spark, str(tmp_path / "archive")).add("early", early_df)
    with stopping_at(monkeypatch, Journal, "record"), pytest.raises(Stopped):
        store.add("late", late_df)
    assert store.headers().count() == 2
    store.add("late", late_df).add("early", early_df)
    assert_same_rows(store.restore(), records_df)
    assert store.payloads().count() == 5

    exported_df = store.deduplicated_records()
    warc.write_warc(exported_df, str(tmp_path / "files"))
    parsed_df = warc.read_warc(spark, str(tmp_path / "files"))
    assert_same_rows(
        parsed_df.select("header", "payload"), exported_df.select("header", "payload")
    )
    id_columns = (
        warc.extract_warc_field("header", f"WARC-{name}").alias(name)
        for name in ("Record-ID", "Refers-To")
    )
    rows = collect_dicts(parsed_df.select(*id_columns, "payload"))
    revisits = [row for row in rows if row["Refers-To"]]
    assert len(revisits) == 3 and not any(row["payload"] for row in revisits)
    assert {row["Refers-To"] for row in revisits} <= {
        row["Record-ID"] for row in rows if not row["Refers-To"]
    }


def test_external_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    block = b"HTTP/1.0 200 OK\r\nX-Odd:  \xff\r\n\r\n" + bytes(range(256))
    raw_records = [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length:4\r\n\r\na: b\r\n\r\n",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block),
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, raw_records)))
    records_df = warc.read_warc(spark, str(tmp_path / "in.warc.gz")).withColumn(
        "record_id", col("position")
    )
    restored_df = (
        Archive(spark, str(tmp_path / "archive")).add("crawl", records_df).restore()
    )
    assert_same_rows(restored_df.select("payload"), [(b"a: b",), (bytes(range(256)),)])
    warc.write_warc(
        restored_df.repartition(1).sortWithinPartitions("record_id"),
        str(tmp_path / "out"),
        "none",
    )
    assert [file.read_bytes() for file in (tmp_path / "out").glob("part-*")] == [
        b"".join(raw_records)
    ]

    (tmp_path / "cut.warc").write_bytes(raw_records[1][:-9])
    with pytest.raises(Exception, match="cut.warc is not a whole WARC file"):
        warc.read_warc(spark, str(tmp_path / "cut.warc")).collect()


def test_detects_digest_collisions_and_corrupt_payloads(spark, tmp_path, monkeypatch):
    records_df = warc.build_response_records(
        pages(spark, [(1, "a", "one"), (2, "b", "two")]), CAPTURED_AT
    )
    store = Archive(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(
            archive, "_address", lambda payload: unhex(F.hex(octet_length(payload)))
        )
        store.add("first", records_df.filter("record_id = 1"))
        with pytest.raises(DigestCollisionError):
            store.add("second", records_df.filter("record_id = 2"))
    with pytest.raises(Exception, match="missing or damaged payload"):
        store.restore().collect()


def test_nondeterministic_input_is_not_committed(spark, tmp_path):
    records_df = warc.build_response_records(
        pages(spark, [(1, "a", "one"), (2, "b", "two")]), CAPTURED_AT
    )
    nondeterministic_df = records_df.withColumn(
        "payload", expr("payload || binary(string(current_timestamp()))")
    )
    store = Archive(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="changed while"):
        store.add("crawl", nondeterministic_df)
    assert store.headers().isEmpty()
    assert_same_rows(store.add("crawl", records_df).restore(), records_df)
