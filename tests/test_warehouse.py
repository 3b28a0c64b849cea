"""End-to-end warehouse build tests: row counts, failure recovery, stable surrogate keys and star schema reports."""

from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from tests import brute_force
from tests.helpers import (
    SQL_DEFINITIONS,
    NEW_YEAR_EPOCH,
    Stopped,
    assert_same_rows,
    make_checkout,
    run_sql_definition,
    make_input_df,
    member,
    collect_dicts,
    run_sql,
    stopping_at,
    table_rows,
    write_tables,
)
from tillstar.enrichment.queries import map_ip_locations
from tillstar.plans import lookup_refresh, queries
from tillstar.plans.daily_revenue import run_daily_revenue_pipeline
from tillstar.plans.warehouse import MART_TABLES, Warehouse
from tillstar.quality.star_schema import (
    LINE_FAILURE_CONDITIONS,
    DUPLICATE_LINE_CHECK,
    SALES_FACT_TABLE,
)
from tillstar.reports import revenue
from tillstar.sources.inputs import RawLayer, read_input
from tillstar.sources.rate_lists import RATE_TABLES, write_rates_csv
from tillstar.sources.table import Table
from tillstar.warehouse.incremental import (
    backfill_rates,
    replay_sales_loads,
    build_run_schedule,
)
from tillstar.warehouse.queries import RUN_DAYS

STAGING_TABLES = (
    "stg_checkout_success",
    "stg_cart_product",
    "stg_ip_location",
    "stg_product",
    "stg_exchange_rate",
)


def compute_daily_revenue_from_documents(data_dir, work_dir):
    events = (
        brute_force.normalize_document(row["doc"])
        for row in table_rows(data_dir, "source_docs")
    )
    tables = {
        "raw_event": [
            event for event in events if event and event["event_id"] is not None
        ],
        "exchange_rate_monthly": table_rows(data_dir, "exchange_rate_monthly"),
    }
    select_list = "order_date, count(*), count(DISTINCT order_id), sum(order_qty), sum(sales_amount_usd)"
    statement = f"SELECT {select_list} FROM ({SQL_DEFINITIONS.statement('dollar_sales')}) GROUP BY order_date"
    return run_sql(write_tables(work_dir, tables), statement).to_pylist()


def test_build_reports_row_count_per_model(spark, data_dir):
    events = table_rows(data_dir, "raw_event")
    customer_ids = {
        row["user_id_db"] for row in events if row["collection"] == "checkout_success"
    } - {None}
    expected = [
        ("raw_row_count", "staging", 1),
        ("customer_snapshot", "snapshots", len(customer_ids)),
    ]
    for layer, models in (("staging", STAGING_TABLES), ("mart", MART_TABLES)):
        expected += [
            (model, layer, len(run_sql_definition(data_dir, model))) for model in models
        ]

    assert_same_rows(queries.build_warehouse(spark, data_dir), expected)
    assert spark.sql("SELECT total_rows FROM raw_row_count").first()[0] == len(events)


def test_rerun_completes_interrupted_build(spark, awkward_dir, tmp_path, monkeypatch):
    raw = RawLayer.read(spark, awkward_dir)
    with stopping_at(
        monkeypatch,
        Table,
        "commit",
        lambda table, *_, **__: table.path.endswith("dim_store"),
    ):
        with pytest.raises(Stopped):
            Warehouse(spark, str(tmp_path)).build_star_schema(raw)
    warehouse = Warehouse(spark, str(tmp_path))
    assert not warehouse.table("dim_store").exists()

    warehouse.build_star_schema(raw)

    for name, model_df in warehouse.models().items():
        expected = run_sql_definition(awkward_dir, name)
        assert_same_rows(model_df.select(*expected[0]), expected)
        assert model_df.filter("loaded_at IS NULL OR record_source IS NULL").isEmpty()
    assert_same_rows(
        revenue.cube(warehouse.sales()), run_sql_definition(awkward_dir, "revenue_cube")
    )


def test_surrogate_keys_are_stable_and_late_orders_require_lookback(
    spark, empty_dir, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    raw = RawLayer.read(spark, empty_dir)
    initial_events = [make_checkout("first", user_id_db="m")]
    new_events = [
        make_checkout("newer", NEW_YEAR_EPOCH + 1, user_id_db="a"),
        make_checkout("late", NEW_YEAR_EPOCH, user_id_db="b"),
        make_checkout("undated", None, user_id_db="c"),
    ]

    def build_sales(events, **options):
        warehouse.build_star_schema(
            replace(raw, events=make_input_df(spark, "raw_event", events)), **options
        )
        return warehouse.sales().select("event_id", "customer_id", "customer_key")

    expected = [
        ("first", "m", 1),
        ("newer", "a", 2),
        ("late", "b", 3),
        ("undated", "c", 4),
    ]
    assert_same_rows(build_sales(initial_events), expected[:1])
    assert_same_rows(build_sales(initial_events + new_events), expected[:2])
    assert_same_rows(
        build_sales(initial_events + new_events, lookback=timedelta(days=1)),
        expected[:3],
    )
    assert_same_rows(
        warehouse.table(SALES_FACT_TABLE).read().select("first_run", "last_run"),
        [(1, 3), (2, 3), (3, 3)],
    )
    assert_same_rows(build_sales(initial_events + new_events, rebuild=True), expected)


def test_rate_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    raw = RawLayer.read(spark, awkward_dir)
    warehouse.build_star_schema(raw)
    expected = run_sql_definition(awkward_dir, "fact_rate_backfill")

    for _ in range(2):
        backfill_rates(
            warehouse.table(SALES_FACT_TABLE),
            raw.monthly_rates,
            read_input(spark, awkward_dir, "exchange_rate"),
        )
        assert_same_rows(warehouse.sales().select(*expected[0]), expected)


def test_daily_revenue_pipeline_matches_reference(spark, data_dir, tmp_path):
    assert_same_rows(
        queries.documents_to_daily_revenue(spark, data_dir),
        compute_daily_revenue_from_documents(data_dir, tmp_path),
    )


def test_daily_revenue_pipeline_is_resumable_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table_names = (
        "source_docs",
        "raw_ip_location",
        "raw_product",
        "exchange_rate_monthly",
    )
    args = [
        *(read_input(spark, awkward_dir, name) for name in table_names),
        str(tmp_path / "flow"),
    ]
    with stopping_at(monkeypatch, Warehouse, "build_star_schema"), pytest.raises(
        Stopped
    ):
        run_daily_revenue_pipeline(*args)

    for _ in range(2):
        assert_same_rows(
            run_daily_revenue_pipeline(*args),
            compute_daily_revenue_from_documents(awkward_dir, tmp_path),
        )


def test_initial_incremental_load_matches_full_load_keys(spark, sample_dir, tmp_path):
    raw = RawLayer.read(spark, sample_dir)
    first_run = build_run_schedule(RUN_DAYS)[:1]
    fact_table = replay_sales_loads(
        raw.events,
        raw.ip_locations,
        raw.monthly_rates,
        str(tmp_path / "fact"),
        first_run,
    )

    inputs = {
        name: table_rows(sample_dir, name)
        for name in ("raw_event", "raw_ip_location", "exchange_rate_monthly")
    }
    inputs["raw_event"] = [
        row for row in inputs["raw_event"] if row["export_date"] < RUN_DAYS[0]
    ]
    expected = run_sql_definition(write_tables(tmp_path, inputs), SALES_FACT_TABLE)
    assert_same_rows(fact_table.read().select(*expected[0]), expected)


def test_build_records_dq_results_once_and_serves_masked_views(
    spark, empty_dir, tmp_path, monkeypatch
):
    warehouse_dir = str(tmp_path / "warehouse")
    raw = RawLayer.read(spark, empty_dir)
    rate_paths = [
        write_rates_csv(read_input(spark, empty_dir, name), str(tmp_path / name))
        for name in RATE_TABLES
    ]
    # The email and IP addresses are synthetic.
    purchase = make_checkout(
        "first", user_id_db="c", email_address="maribel@postbox.example", ip="10.1.2.3"
    )
    refund = make_checkout("second", NEW_YEAR_EPOCH + 1, [member("p", amount=-1)] * 2)

    def build(events, **options):
        events = make_input_df(spark, "raw_event", events)
        return Warehouse(spark, warehouse_dir).build(
            events, raw.ip_locations, raw.products, *rate_paths, **options
        )

    first_build = build([purchase, purchase])
    with stopping_at(
        monkeypatch,
        Table,
        "append",
        lambda table, *_, **__: table.path.endswith("test_history"),
    ):
        with pytest.raises(Stopped):
            build([purchase, refund])
    build([purchase, refund])
    assert_same_rows(build([purchase, refund], run=1).results, first_build.results)

    session = spark.newSession()
    warehouse = Warehouse(session, warehouse_dir)
    history_df = warehouse.table("test_history").read()
    assert_same_rows(history_df.groupBy("run").count(), [(1, 71), (2, 71)])
    failures = {
        (row.run, row.test): row.failures
        for row in history_df.filter("column_name = ''").collect()
    }
    for check, *counts in (
        ("negative_sales_amount", 0, 2),
        ("null_customer_key", 0, 2),
        ("null_store_key", 1, 3),
    ):
        assert [failures[1, check], failures[2, check]] == counts
    negative_sales_df = (
        warehouse.faulty_lines(2).read().filter("test_name = 'negative_sales_amount'")
    )
    assert_same_rows(
        negative_sales_df.select("event_id", "cart_product_index"),
        [("second", 0), ("second", 1)],
    )

    statement = f"""SELECT f.ip_address, c.email_address, s.email_address, s.ip_address FROM {SALES_FACT_TABLE} AS f
                    JOIN dim_customer AS c USING (customer_key) JOIN stg_checkout_success AS s USING (event_id)"""
    expected = {
        "Admin": ("10.1.2.0", "ma****@postbox.example"),
        "admin": (purchase["ip"], purchase["email_address"]),
    }
    for role, (ip, email) in expected.items():
        assert len(warehouse.register_views(role)) == 16
        assert session.sql(statement).collect() == [(ip, email, email, ip)]


def test_dq_history_reflects_rows_loaded_as_of_each_run(
    spark, awkward_dir, tmp_path_factory
):
    tables = {
        name: table_rows(awkward_dir, name)
        for name in ("raw_ip_location", "raw_product", *RATE_TABLES)
    }
    load_runs = {
        line["event_id"]: line["load_run"]
        for line in run_sql_definition(awkward_dir, "fact_sales_incremental")
    }
    expected = []
    for run in build_run_schedule(RUN_DAYS):
        tables["raw_event"] = [
            (
                row
                if load_runs.get(row["event_id"], 9) <= run.number
                else {**row, "collection": "never loaded"}
            )
            for row in run_sql_definition(awkward_dir, "distinct_events")
            if not run.until or row["export_date"] < run.until
        ]
        run_dir = write_tables(tmp_path_factory.mktemp("seen"), tables)
        expected += [
            (run.number, *result.values())
            for result in run_sql_definition(run_dir, "dq_declared_tests")
        ]
        failures = Counter(
            row["test_name"] for row in run_sql_definition(run_dir, "dq_fact_checks")
        )
        checks = (DUPLICATE_LINE_CHECK, *LINE_FAILURE_CONDITIONS)
        expected += [
            (run.number, SALES_FACT_TABLE, "", name, failures[name], not failures[name])
            for name in checks
        ]
    assert_same_rows(queries.warehouse_test_history(spark, awkward_dir), expected)


def test_views_mask_pii_by_role_in_every_model(spark, awkward_dir):
    snapshot = [
        row
        for row in run_sql_definition(awkward_dir, "customer_snapshot")
        if row["valid_to"] is None
    ]
    models = {
        name: run_sql_definition(awkward_dir, name)
        for name in (*STAGING_TABLES, *MART_TABLES)
    }
    expected = Counter()
    for name, rows in {
        **models,
        "customer_snapshot": snapshot,
        "raw_row_count": [{}],
    }.items():
        for row in rows:
            for column in row.keys() & {"email_address", "ip_address"} or [None]:
                (masked,) = brute_force.mask_record(
                    {"ip" if column == "ip_address" else column: row.get(column)}
                ).values()
                expected.update(
                    [
                        ("admin", name, column, row.get(column)),
                        ("viewer", name, column, masked),
                    ]
                )
    actual_df = queries.serve_warehouse_by_role(spark, awkward_dir)
    assert_same_rows(actual_df, [(*key, count) for key, count in expected.items()])


def test_lookup_refresh_updates_report_after_interruption_and_rerun(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = {
        name: table_rows(awkward_dir, name)
        for name in ("raw_event", "exchange_rate_monthly")
    }
    tables["raw_ip_location"] = collect_dicts(
        map_ip_locations(spark, awkward_dir).drop("error")
    )
    enriched_df = queries.enrich_products_end_to_end(spark, awkward_dir).filter(
        "status = 'success'"
    )
    tables["raw_product"] = collect_dicts(
        enriched_df.select("product_id", "product_name")
    )
    fact_sql, location_sql, product_sql = (
        SQL_DEFINITIONS.statement(name)
        for name in (SALES_FACT_TABLE, "dim_location", "dim_product")
    )
    statement = f"""SELECT location_key, product_id, country_code, country_name, region_name, city_name, product_name,
                           count(*), sum(order_qty), sum(sales_amount_usd)
                    FROM ({fact_sql}) JOIN ({product_sql}) USING (product_key) LEFT JOIN ({location_sql}) USING (location_key)
                    GROUP BY ALL"""
    expected = run_sql(write_tables(tmp_path, tables), statement).to_pylist()

    table_names = ("raw_event", "ip_ranges", "page_fetches", "exchange_rate_monthly")
    args = [
        *(read_input(spark, awkward_dir, name) for name in table_names),
        str(tmp_path / "flow"),
    ]
    with stopping_at(monkeypatch, lookup_refresh, "require_loaded"), pytest.raises(
        Stopped
    ):
        lookup_refresh.refresh_lookups(*args)
    for _ in range(2):
        assert_same_rows(lookup_refresh.refresh_lookups(*args), expected)
        assert_same_rows(
            read_input(spark, f"{tmp_path}/flow/raw", "raw_ip_location"),
            tables["raw_ip_location"],
        )
        products_df = read_input(spark, f"{tmp_path}/flow/raw", "raw_product").select(
            "product_id", "product_name"
        )
        assert_same_rows(products_df, tables["raw_product"])


def test_lookup_refresh_handles_empty_input(spark, empty_dir):
    assert queries.refresh_lookups_end_to_end(spark, empty_dir).isEmpty()
