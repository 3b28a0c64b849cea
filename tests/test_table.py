"""Tests for table storage, its commit journal and the shared scratch directory."""

from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.helpers import assert_same_rows, settings
from tillstar.sources import schemas
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.journal import Journal
from tillstar.sources.rate_lists import read_rates_csv
from tillstar.sources.scratch import materialize, new_scratch_path
from tillstar.sources.table import COMPACTION_INTERVAL, TOMBSTONE_COLUMN, Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def make_key_value_df(spark, *rows):
    return create_literal_df(spark, rows, "key string, value int")


def test_reading_nonexistent_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_table_can_be_overwritten_from_its_own_data(spark, table):
    original_df = table.replace(make_key_value_df(spark, ("a", 1))).read()
    table.replace(original_df.selectExpr("key", "value + 1 AS value"))

    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(original_df, [("a", 1)])
    assert (
        len(table.unused_folders()) == 1 and table.unused_folders() != table.folders()
    )


def test_failed_write_leaves_rows_and_progress_unchanged(spark, table):
    table.append(make_key_value_df(spark, ("a", 1)), batch=0)
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", "int(if(id = 3, raise_error('stop'), id)) AS value"
    )
    with pytest.raises(Exception, match="stop"):
        table.append(failing_df, batch=1)

    reopened = Table(spark, table.path)
    assert_same_rows(reopened.read(), [("a", 1)])
    assert reopened.progress() == {"batch": 0}


def test_upsert_handles_updates_inserts_deletes_and_null_keys(spark, table):
    table.upsert(
        make_key_value_df(spark, ("a", 1), ("b", 1), ("d", 1), (None, 1)), ["key"]
    )
    table.upsert(make_key_value_df(spark, ("a", 2), ("c", 2), (None, 2)), ["key"])
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 2), ("d", 1), (None, 2)])

    table.upsert(
        make_key_value_df(spark, ("a", 3), ("b", 0), ("c", 0)).selectExpr(
            "*", f"value = 0 AS {TOMBSTONE_COLUMN}"
        ),
        ["key"],
    )
    table.upsert(make_key_value_df(spark, ("c", 4)), ["key"])
    assert_same_rows(
        Table(spark, table.path).read(), [("a", 3), ("c", 4), ("d", 1), (None, 2)]
    )


def test_time_bounded_upsert_matches_boundary_and_null_timestamps(spark, table):
    def make_timestamped_df(*rows):
        return create_literal_df(
            spark, rows, "key string, second int, value int"
        ).selectExpr("*", "timestamp_seconds(second) AS at")

    table.upsert(
        make_timestamped_df(
            ("old", 1, 1), ("border", 5, 1), ("kept", 6, 1), ("undated", None, 1)
        ),
        ["key"],
        dated_by="at",
    )
    table.upsert(make_timestamped_df(("undated", None, 2)), ["key"], dated_by="at")
    table.upsert(
        make_timestamped_df(("border", 5, 3), ("new", 9, 3)), ["key"], dated_by="at"
    )

    assert_same_rows(
        table.read().select("key", "value"),
        [("old", 1), ("border", 3), ("kept", 1), ("undated", 2), ("new", 3)],
    )


def test_repeated_upserts_trigger_compaction(spark, table):
    for batch_id in range(COMPACTION_INTERVAL + 1):
        table.upsert(make_key_value_df(spark, ("a", batch_id)), ["key"], batch=batch_id)

    assert len(table.folders()) == 1
    assert table.progress() == {"batch": COMPACTION_INTERVAL}
    assert_same_rows(table.read(), [("a", COMPACTION_INTERVAL)])


def test_small_folder_compaction_preserves_rows(spark, table, monkeypatch):
    monkeypatch.setattr("tillstar.sources.table.MAX_FOLDERS", 4)
    for value in range(6):
        table.append(make_key_value_df(spark, (f"key {value}", value)))
    assert_same_rows(table.last_append(), [("key 5", 5)])
    for value in range(6):
        table.upsert(make_key_value_df(spark, ("key 0", -value)), ["key"])

    assert len(table.folders()) == 8
    assert_same_rows(
        table.read(),
        [("key 0", -5), *((f"key {value}", value) for value in range(1, 6))],
    )


def test_read_does_not_require_format_or_partitioning(spark, tmp_path):
    writer = Table(spark, str(tmp_path), "json", partition_by="key")
    writer.append(make_key_value_df(spark, ("a", 1))).append(
        make_key_value_df(spark)
    ).append(make_key_value_df(spark, ("b", 2), (None, 3)))
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), [("a", 1), ("b", 2), (None, 3)]
    )


def test_journal_returns_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    for number in range(1, 12):
        writer.record({"number": number})
        assert Journal(spark, str(tmp_path)).latest() == {"number": number}

    concurrent_writer = Journal(spark, str(tmp_path))
    concurrent_writer.latest()
    writer.record({"number": 12})
    with pytest.raises(FileExistsError):
        concurrent_writer.record({"number": 12})


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3), "x").inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "x")


def test_non_numeric_rate_is_parsed_as_null(spark, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "currency_code,exchange_rate_to_usd\nVND,0.000039001\nXXX,n/a\n"
    )
    rates_df = read_rates_csv(
        spark, str(tmp_path / "rates.csv"), schemas.FLAT_RATE_SCHEMA
    )
    assert_same_rows(rates_df, [("VND", Decimal("0.000039001")), ("XXX", None)])


def test_rebalanced_write_splits_large_and_coalesces_small_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="month")
    skewed_df = spark.range(80_000, numPartitions=8).selectExpr(
        "id", "if(id % 1000 = 0, 'quiet', 'busy') AS month"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        table.replace(table.balanced(skewed_df))
    assert [
        len(list(tmp_path.glob(f"data/*/month={month}/*.parquet")))
        for month in ("quiet", "busy")
    ] == [1, 8]
