"""Test that tables that grow with the input are not collected to the driver, even if their files fit the broadcast threshold."""

from datetime import datetime, timezone

import pytest

from tests.helpers import counting_rows, make_input_df, settings
from tillstar.operators.history import apply_snapshot
from tillstar.operators.lookup import join_lookups
from tillstar.operators.sizing import fits_broadcast
from tillstar.sources.table import Table
from tillstar.warehouse.dimensions import with_product_details
from tillstar.warehouse.keys import DEVICE, SurrogateKeyRegistry, build_member_ids

NUM_MEMBERS = 20_000


@pytest.fixture
def members(spark, tmp_path):
    source_df = spark.range(NUM_MEMBERS, numPartitions=2).selectExpr(
        "md5(string(id)) AS id", "id AS number"
    )
    stored_df = Table(spark, str(tmp_path / "members")).replace(source_df).read()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2m"}):
        assert fits_broadcast(stored_df)
        yield stored_df


def test_lookup_table_is_broadcast_only_if_small_in_memory(members, capsys):
    input_df = members.selectExpr("id", "number AS expected")
    joined_df = join_lookups(input_df, (members, ["id"]), spread_by="expected")
    assert sorted(
        row.number for row in joined_df.collect() if row.number == row.expected
    ) == list(range(NUM_MEMBERS))
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out

    join_lookups(input_df, (members.limit(5), ["id"]), spread_by="expected").explain()
    assert "Broadcast" in capsys.readouterr().out


def test_upserted_keys_are_not_collected(spark, tmp_path, members):
    table = (
        Table(spark, str(tmp_path / "table")).replace(members).upsert(members, ["id"])
    )
    with counting_rows(spark) as metrics:
        assert table.read().count() == NUM_MEMBERS
    assert metrics["driver_bytes"] < 16 * NUM_MEMBERS


def test_surrogate_keys_are_not_collected(spark, tmp_path, members):
    registry = SurrogateKeyRegistry(spark, str(tmp_path / "keys"))
    devices_df = members.selectExpr("id AS device_id")
    registry.register(build_member_ids({DEVICE: devices_df}))
    with counting_rows(spark) as metrics:
        registry.register(build_member_ids({DEVICE: devices_df}), run=2)
        key_stats_df = registry.keyed_members(DEVICE, devices_df).selectExpr(
            "count(DISTINCT device_key)", "max(device_key)"
        )
        assert key_stats_df.first() == (NUM_MEMBERS, NUM_MEMBERS)
    assert metrics["driver_bytes"] < 16 * NUM_MEMBERS


def test_current_scd2_versions_and_crawled_products_are_not_collected(
    spark, tmp_path, members
):
    history = Table(spark, str(tmp_path / "history"))
    apply_snapshot(
        history, members, "id", ["number"], datetime(2024, 1, 1, tzinfo=timezone.utc)
    )
    product_names_df = members.selectExpr("id AS product_id", "'Ring' AS product_name")
    crawled_df = make_input_df(spark, "raw_product", []).unionByName(
        product_names_df, allowMissingColumns=True
    )
    with counting_rows(spark) as metrics:
        apply_snapshot(
            history,
            members,
            "id",
            ["number"],
            datetime(2024, 1, 2, tzinfo=timezone.utc),
        )
        products_df = with_product_details(
            product_names_df.select("product_id"), crawled_df
        )
        assert (
            history.read().count()
            == products_df.filter("product_name = 'Ring'").count()
            == NUM_MEMBERS
        )
    assert metrics["driver_bytes"] < 16 * NUM_MEMBERS
