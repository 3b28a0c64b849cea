"""Test that approximate aggregates are within tolerance and PageRank matches a pure Python reference."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tests.helpers import run_sql_definition, collect_dicts, table_rows
from tillstar.behavior.queries import approx_active_devices, product_navigation_rank
from tillstar.quality.profiles import profile_table_approx
from tillstar.quality.queries import approx_profile_raw_event
from tillstar.reports.queries import approx_order_value_percentiles
from tillstar.reports.revenue import checkout_value_percentiles

PERCENTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def about(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_approx_profile_is_within_tolerance(spark, data_dir):
    events = table_rows(data_dir, "raw_event")
    profile = collect_dicts(approx_profile_raw_event(spark, data_dir))
    assert len(profile) == 10
    for row in profile:
        values = [event[row["column_name"]] for event in events]
        assert (row["total_rows"], row["null_rows"]) == (
            len(values),
            values.count(None),
        )
        assert row["distinct_estimate"] == about(len(set(values) - {None}))


def test_approx_profile_handles_high_cardinality(spark):
    assert profile_table_approx(
        spark.range(2_000_000), ["id"]
    ).first().distinct_estimate == about(2_000_000)


def test_approx_active_devices(spark, data_dir):
    active_devices = defaultdict(set)
    for event in run_sql_definition(data_dir, "traced_events"):
        if event["store_id"] is not None:
            day = datetime.fromtimestamp(event["time_stamp"], timezone.utc).date()
            active_devices[event["store_id"], day].add(event["device_id"])

    estimates = collect_dicts(approx_active_devices(spark, data_dir))

    assert sorted(
        (row["store_id"], row["activity_date"]) for row in estimates
    ) == sorted(active_devices)
    for row in estimates:
        for days in (1, 7, 28):
            daily_devices = (
                active_devices.get(
                    (row["store_id"], row["activity_date"] - timedelta(offset)), ()
                )
                for offset in range(days)
            )
            assert row[f"devices_{days}d"] == about(len(set().union(*daily_devices)))


def test_checkout_value_percentiles(spark, data_dir):
    values_by_store = defaultdict(list)
    for checkout in run_sql_definition(data_dir, "checkout_totals"):
        if checkout["revenue_usd"] is not None:
            values_by_store[checkout["store_id"]].append(float(checkout["revenue_usd"]))

    estimates = collect_dicts(approx_order_value_percentiles(spark, data_dir))

    assert {row["store_id"]: row["checkouts"] for row in estimates} == {
        store: len(values) for store, values in values_by_store.items()
    }
    for row in estimates:
        values = values_by_store[row["store_id"]]
        for column, quantile in PERCENTILES.items():
            assert row[column] in values
            assert sum(value < row[column] for value in values) <= (
                quantile + 0.01
            ) * len(values)
            assert sum(value <= row[column] for value in values) >= (
                quantile - 0.01
            ) * len(values)


def test_checkout_value_percentiles_for_large_store(spark):
    sales_df = spark.range(200_000).selectExpr(
        "id AS event_id", "'s' AS store_id", "id AS sales_amount_usd"
    )
    row = checkout_value_percentiles(sales_df).first()
    assert {column: row[column] / 200_000 for column in PERCENTILES} == pytest.approx(
        PERCENTILES, abs=0.01
    )


def check_navigation_rank(spark, data_dir):
    views = sorted(
        (
            event["device_id"],
            event["time_stamp"],
            event["event_id"],
            event["product_id"],
        )
        for event in run_sql_definition(data_dir, "traced_events")
        if event["collection"] == "view_product_detail" and event["product_id"]
    )
    edges = [
        (a[3], b[3])
        for a, b in zip(views, views[1:])
        if a[0] == b[0] and b[1] - a[1] <= 1_800 and a[3] != b[3]
    ]
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    products = {*out_degree, *in_degree}
    scores = {product: 1 / len(products) for product in products}
    for _ in range(20):
        dangling_mass = sum(
            score for product, score in scores.items() if not out_degree[product]
        )
        contributions = {product: dangling_mass / len(products) for product in products}
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            product: 0.15 / len(products) + 0.85 * total
            for product, total in contributions.items()
        }

    ranked = collect_dicts(product_navigation_rank(spark, data_dir))

    assert len(ranked) == len(products)
    assert {row["product_id"]: row["score"] for row in ranked} == pytest.approx(
        scores, rel=1e-10
    )
    assert all(row["moves_in"] == in_degree[row["product_id"]] for row in ranked)


def test_navigation_rank(spark, data_dir):
    check_navigation_rank(spark, data_dir)


def test_navigation_rank_without_broadcast_joins(spark, awkward_dir, as_if_large):
    check_navigation_rank(spark, awkward_dir)
