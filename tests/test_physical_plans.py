"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest

from tests.helpers import (
    assert_same_rows,
    make_checkout,
    counting_rows,
    make_event,
    collect_dicts,
    settings,
    write_tables,
)
from tillstar.catalog import get_all_queries
from tillstar.sources.inputs import create_literal_df, read_events, read_input
from tillstar.warehouse.sales import sales_lines, with_locations

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_reports_push_down_checkout_filter_and_prune_cart_fields(
    spark, sample_dir, plan_of
):
    plan = plan_of(QUERIES["revenue_trend"](spark, sample_dir))
    (event_read_schema,) = (
        schema
        for schema in re.findall("ReadSchema: (.*)", plan)
        if "event_id" in schema
    )

    assert "EqualTo(collection,checkout_success)" in plan
    assert re.findall(r"(\w+):", event_read_schema) == [
        *("event_id", "collection", "time_stamp", "order_id"),
        *("cart_products", "product_id", "amount", "price", "currency"),
    ]


def test_high_water_mark_filter_is_pushed_down(spark, sample_dir, plan_of):
    assert "GreaterThan(time_stamp,5)" in plan_of(
        sales_lines(read_events(spark, sample_dir).filter("time_stamp > 5"))
    )


def test_small_batch_prunes_large_lookup_with_semi_join_before_shuffle(
    spark, sample_dir, plan_of
):
    locations_df = read_input(spark, sample_dir, "raw_ip_location")
    known_ip = locations_df.filter("city <> '' AND ip <> ''").first().ip
    batch_df = create_literal_df(
        spark,
        [("a", known_ip), ("b", "unlisted"), ("c", None)],
        "event_id string, ip_address string",
    )
    expected = collect_dicts(with_locations(batch_df, locations_df))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        enriched_df = with_locations(batch_df, locations_df)
        plan = plan_of(enriched_df)
        assert plan.index("Join type: LeftSemi") < plan.index("partial_max")
        assert_same_rows(enriched_df, expected)


def test_top_n_limits_are_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        QUERIES["top_products_by_revenue"](spark, sample_dir)
    )
    assert "row_number(), 3, Partial" in plan_of(
        QUERIES["top_products_per_country"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "ip_location_changes",
        "campaign_attribution",
        "products_bought_together",
        "revenue_by_country",
    ],
)
def test_joins_are_equi_joins_without_forced_broadcast(
    spark, sample_dir, as_if_large, plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", plan_of(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize(
    "name", ["url_slug_names", "payload_field_census", "stg_cart_product"]
)
def test_text_and_json_parsing_avoids_python_udfs(spark, sample_dir, plan_of, name):
    assert "Python" not in plan_of(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("fact_sales_order_detail", 2),
        ("dq_fact_checks", 1),
        ("revenue_by_country", 1),
        ("build_warehouse", 6),
    ],
)
def test_event_table_scan_count(spark, tmp_path, as_if_large, name, scans):
    ids = {"user_id_db": "c", "device_id": "d", "store_id": "s", "ip": "x"}
    events = [
        make_event("view", **ids) if i % 500 else make_checkout("order", **ids)
        for i in range(20_000)
    ]
    input_dir = write_tables(
        tmp_path, {"raw_event": events, "raw_ip_location": [{"ip": "x", "city": "Vel"}]}
    )
    with counting_rows(spark) as row_counts:
        QUERIES[name](spark, input_dir).collect()
    assert round(row_counts["read"] / len(events)) == scans
