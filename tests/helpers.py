"""Helpers for building small test tables and comparing results regardless of row order."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.sources import schemas
from tillstar.sources.inputs import input_path
from tillstar.sql_definitions import SqlDefinitions

SQL_DEFINITIONS = SqlDefinitions()

NEW_YEAR_EPOCH = 1_704_067_200


def make_event(
    event_id, collection="view_product_detail", time_stamp=NEW_YEAR_EPOCH, **columns
):
    defaults = {"payload_json": "{}", "export_date": date(2024, 1, 1)}
    return {
        "event_id": event_id,
        "collection": collection,
        "time_stamp": time_stamp,
        **defaults,
        **columns,
    }


def member(product_id, amount=1, price="10.00", currency="$", option=None):
    return {
        "product_id": product_id,
        "amount": amount,
        "price": price,
        "currency": currency,
        "option": option,
    }


def make_checkout(event_id, time_stamp=NEW_YEAR_EPOCH, cart=None, **columns):
    return make_event(
        event_id,
        "checkout_success",
        time_stamp,
        cart_products=cart or [member("p")],
        **columns,
    )


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.SCHEMAS_BY_TABLE[table_name])
    )


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the schema of the input table ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schemas.SCHEMAS_BY_TABLE[table_name]
    )


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for table_name in schemas.SCHEMAS_BY_TABLE:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            input_path(data_dir, table_name),
        )
    return str(data_dir)


def table_rows(data_dir, table_name):
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir, name):
    """Run the SQL definition ``name`` in DuckDB and return its rows as dicts."""
    return run_sql(data_dir, SQL_DEFINITIONS.statement(name)).to_pylist()


def assert_same_rows(actual, expected):
    """Compare DataFrames or lists of dicts or tuples as multisets, rounding floats to nine significant digits."""
    actual_rows, expected_rows = (
        Counter(
            map(
                _normalize_value,
                collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}\nmissing: {list(expected_rows - actual_rows)[:3]}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return float(f"{value:.9g}") if isinstance(value, float) else value


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(monkeypatch, owner, method, when=lambda *args, **kwargs: True):
    """Patch ``owner.method`` to raise ``Stopped`` instead of running on calls matching the ``when`` predicate."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if when(*args, **kwargs):
            raise Stopped(method)
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        yield


@contextmanager
def counting_rows(spark):
    """Yield a counter that is populated on exit with metrics for the stages run inside the block.

    ``read`` counts rows read from files and ``shuffled`` counts shuffle write rows. ``driver_bytes`` is the
    total size of task results sent to the driver and ``shuffled_bytes`` is the total shuffle write size.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=attempt.inputRecords(), shuffled=attempt.shuffleWriteRecords()
        )
        metrics.update(
            driver_bytes=attempt.resultSize(),
            shuffled_bytes=attempt.shuffleWriteBytes(),
        )
