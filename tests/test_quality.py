"""Test that quality checks detect injected violations and that data and payload profiles match reference counts."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_checkout,
    make_event,
    make_input_df,
    member,
    collect_dicts,
    table_rows,
    write_tables,
)
from tillstar.quality import audits, checks, queries
from tillstar.quality.star_schema import CHECK_SUITE
from tillstar.sources.inputs import input_path, create_literal_df

JSON_TYPES = {
    str: "string",
    brute_force.JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def test_each_check_type_detects_injected_violations(spark):
    rows = [
        (1, "a", 1),
        (1, "a", 13),
        (1, "b", 0),
        (2, "z", None),
        (None, "a", 12),
        (None, "a", 5),
        (9, None, 5),
        (9, None, 5),
    ]
    models = {
        "child": create_literal_df(spark, rows, "id int, kind string, month int"),
        "parent": create_literal_df(
            spark, [(1,), (1,), (2,), (3,), (None,)], "key int"
        ),
    }
    expected = {
        checks.unique("child", "id"): 2,
        checks.unique("child", "id", "kind"): 1,
        checks.not_null("child", "id"): 2,
        checks.in_set("child", "kind", ["a", "b"]): 1,
        checks.between("child", "month", 1, 12): 2,
        checks.between("child", "id", 0): 0,
        checks.relationships("child", "id", "parent", "key"): 2,
    }
    assert_same_rows(
        checks.run_checks(models, list(expected)),
        [
            (check.model, check.column_name, check.test, failures, not failures)
            for check, failures in expected.items()
        ],
    )


def test_suite_declares_each_check_once():
    expected_counts = {
        "not_null": 32,
        "unique": 14,
        "relationships": 9,
        "between": 5,
        "in_set": 1,
        "compound_unique": 1,
    }
    assert len(CHECK_SUITE) == 62
    assert Counter(check.test for check in set(CHECK_SUITE)) == expected_counts


def test_invalid_sales_line_is_reported_once_per_duplicate(spark, tmp_path):
    refund = make_checkout(
        "e",
        cart=[member("p", amount=-1)],
        user_id_db="c",
        device_id="d",
        store_id="s",
        ip="x",
    )
    input_dir = write_tables(
        tmp_path, {"raw_event": [refund] * 2_500, "raw_ip_location": [{"ip": "x"}]}
    )
    expected = [("duplicate_sales_order_detail_key", "e", 0, 2_500)] + [
        ("negative_sales_amount", "e", 0, 1)
    ] * 2_500
    assert_same_rows(queries.dq_fact_checks(spark, input_dir), expected)


def test_detects_conflicting_rows_with_same_event_id(spark):
    events_df = make_input_df(
        spark,
        "raw_event",
        [make_event("e", ip=None), make_event("e", ip=None), make_event("e", ip="")],
    )
    lookup_dfs = make_input_df(spark, "raw_ip_location", []), make_input_df(
        spark, "raw_product", []
    )
    assert_same_rows(
        audits.find_duplicate_keys(events_df, *lookup_dfs), [("event_id", "e", 3, 2)]
    )


def test_payload_field_counts_match_reference_json_parser(spark, data_dir):
    counts = Counter()
    for row in {
        row["event_id"]: row for row in table_rows(data_dir, "raw_event")
    }.values():
        payload = brute_force.parse_strict_json(row["payload_json"])
        if isinstance(payload, dict):
            counts.update(
                (row["collection"], name, JSON_TYPES[type(value)])
                for name, value in payload.items()
            )
        else:
            counts[row["collection"], None, "invalid"] += 1
    assert_same_rows(
        queries.payload_field_census(spark, data_dir),
        [(*key, count) for key, count in counts.items()],
    )


def test_schema_listing_includes_full_nested_types(spark, sample_dir):
    listing = {
        (row["table_name"], row["column_name"]): row
        for row in collect_dicts(queries.raw_schema_listing(spark, sample_dir))
    }
    option_type = "array<struct<option_label:string,option_id:string,value_label:string,value_id:string>>"

    assert Counter(table for table, _ in listing) == {
        "raw_event": 25,
        "raw_ip_location": 5,
        "raw_product": 8,
    }
    assert tuple(listing["raw_event", "option"].values())[2:] == (22, option_type, True)
    assert tuple(listing["raw_event", "export_date"].values())[2:4] == (25, "date")


def test_schema_listing_shows_drift_and_merges_nullability_across_files(
    spark, tmp_path
):
    id_field = pa.field("id", pa.int64(), nullable=False)
    note_field = pa.field("note", pa.string(), nullable=False)
    files = {
        "a table": [id_field, note_field],
        "b": [
            id_field,
            note_field.with_nullable(True),
            pa.field("new", pa.date32(), nullable=False),
        ],
    }
    for table in queries.RAW_TABLES:
        table_dir = Path(input_path(str(tmp_path), table))
        table_dir.mkdir()
        for name, fields in files.items():
            pq.write_table(
                pa.schema(fields).empty_table(), table_dir / f"{name}.parquet"
            )
    columns = [
        ("id", 1, "bigint", False),
        ("note", 2, "string", True),
        ("new", 3, "date", True),
    ]
    expected = [(table, *column) for table in queries.RAW_TABLES for column in columns]
    assert_same_rows(queries.raw_schema_listing(spark, str(tmp_path)), expected)
