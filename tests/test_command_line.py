"""Test the CLI commands end to end, in the order an operator would run them."""

import pyarrow.csv
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, run_sql_definition
from tillstar.__main__ import main
from tillstar.catalog import get_all_queries
from tillstar.plans.queries import documents_to_daily_revenue
from tillstar.plans.warehouse import Warehouse
from tillstar.reports.revenue import by_country, revenue_per_day
from tillstar.sources.inputs import input_path
from tillstar.sources.table import Table


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(get_all_queries())
    assert all(description.endswith(".") for _, description in entries)


def test_query_command_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        main(["query", "kpi_summary", sample_dir, "--output", f"{tmp_path}/kpi"], spark)
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/kpi"),
        run_sql_definition(sample_dir, "kpi_summary"),
    )


def test_builds_and_validates_warehouse_from_source_documents(
    spark, sample_dir, tmp_path
):
    def run_cli(*args):
        return main(list(map(str, args)), spark)

    landing_dir, raw_dir, locations_dir, product_names_dir = (
        tmp_path / name for name in ("landing", "raw", "places", "names")
    )
    (tmp_path / "lookups/raw/product").mkdir(parents=True)
    (tmp_path / "lookups/raw/product/by_hand.jsonl").write_text(
        '{"product_id": "by hand"}'
    )
    raw_dir.mkdir()
    rate_files = [
        raw_dir / f"{name}.csv" for name in ("exchange_rate", "exchange_rate_monthly")
    ]
    for file in rate_files:
        pyarrow.csv.write_csv(pq.read_table(input_path(sample_dir, file.stem)), file)

    export_args = (
        "export",
        input_path(sample_dir, "source_docs"),
        tmp_path / "work",
        "--publish-to",
        landing_dir,
    )
    assert run_cli(*export_args) == 0
    assert run_cli("load", landing_dir, raw_dir) == 0
    assert (
        run_cli(
            "locate",
            raw_dir / "raw_event",
            input_path(sample_dir, "ip_ranges"),
            locations_dir,
        )
        == 0
    )
    assert (
        run_cli(
            "enrich",
            raw_dir / "raw_event",
            input_path(sample_dir, "page_fetches"),
            product_names_dir,
        )
        == 0
    )
    assert (
        run_cli(
            *export_args,
            "--places",
            locations_dir,
            "--names",
            product_names_dir,
            "--lookups",
            tmp_path / "lookups",
        )
        == 0
    )
    assert run_cli("load", landing_dir, raw_dir) == 0
    assert run_cli("watch", landing_dir, tmp_path / "watched", "--check") == 0
    for query in (
        "profile_raw_event",
        "raw_schema_listing",
        "order_arrival_delays",
        "revenue_by_country",
    ):
        assert run_cli("query", query, raw_dir, "--output", tmp_path / query) == 0
    # Guests have no customer key, so a data quality test fails, but the warehouse is still built.
    assert (
        run_cli("build", raw_dir, *rate_files, tmp_path / "warehouse", "--publish") == 1
    )
    named_products_sql = (
        "SELECT * FROM dim_product WHERE product_name NOT LIKE 'Unknown%'"
    )
    assert (
        run_cli(
            "sql",
            tmp_path / "warehouse",
            named_products_sql,
            "--output",
            tmp_path / "named",
        )
        == 0
    )

    assert not (tmp_path / "work").exists()
    for name in ("raw_event", "raw_ip_location", "raw_product"):
        loaded_dfs = (
            Table(spark, f"{base_dir}/{name}").read().drop("export_date")
            for base_dir in (tmp_path / "watched", raw_dir)
        )
        assert_same_rows(*loaded_dfs)
    sales = Warehouse(spark, str(tmp_path / "warehouse")).sales()
    assert_same_rows(
        revenue_per_day(sales), documents_to_daily_revenue(spark, sample_dir)
    )
    assert_same_rows(
        by_country(sales), spark.read.parquet(f"{tmp_path}/revenue_by_country")
    )
    assert by_country(sales).count() > 1 and len(pq.read_table(tmp_path / "named"))
