"""Command line for the jobs. The exit code is 1 if a job reports a failure."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillstar.catalog import get_all_queries
from tillstar.enrichment.addresses import get_location_tables, write_locations
from tillstar.enrichment.crawl import NUM_BATCHES
from tillstar.governance.views import VIEWER
from tillstar.ingest import export, landing, load
from tillstar.plans.checked_load import load_and_check
from tillstar.plans.lookup_refresh import refresh_lookups
from tillstar.plans.product_names import ProductEnrichment
from tillstar.plans.warehouse import Warehouse
from tillstar.session import build_session
from tillstar.sources import schemas
from tillstar.sources.inputs import read_input
from tillstar.sources.table import Table
from tillstar.streaming.raw_layer import load_arrivals


def run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run one query on a data folder, and show its first rows or write it as Parquet."""
    return _output_result(
        get_all_queries()[args.name](spark, args.data_dir), args.output
    )


def run_sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a SQL statement on the models of a built warehouse, as a role may see them."""
    Warehouse(spark, args.warehouse).register_views(args.role)
    return _output_result(spark.sql(args.statement), args.output)


def run_export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Export source documents, and place and product files, as gzip JSON lines."""
    documents = _read(spark, args.documents, "source_docs")
    sources = [landing.numbered_lines(spark, args.lookups)] if args.lookups else []
    if args.places:
        sources.append(
            export.read_lookup_lines(
                get_location_tables(spark, args.places)[0], landing.IP_LOCATION_ROUTE
            )
        )
    if args.names:
        sources.append(
            export.read_lookup_lines(
                ProductEnrichment(spark, args.names).published, landing.PRODUCT_ROUTE
            )
        )
    lookup_lines = reduce(DataFrame.union, sources) if sources else None
    _, lookups = export.run_exports(
        documents, lookup_lines, args.work, args.publish_to, args.sample
    )
    return lookups is None or not lookups.failed


def run_load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Replace the raw tables with the content of a landing folder."""
    outcomes = load.load_tables(spark, args.landing, args.raw)
    load.build_load_report(spark, outcomes).show()
    return all(outcome.status == "loaded" for outcome in outcomes)


def run_watch(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Append each new file of a landing folder to its raw table."""
    if args.check:
        load_and_check(spark, args.landing, args.raw).orderBy(
            "check_name", "metric"
        ).show(200, truncate=False)
    else:
        load_arrivals(spark, args.landing, args.raw, args.every)
    return True


def run_locate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Look up the places of all visitor addresses."""
    events = _read(spark, args.events, "raw_event")
    ranges = _read(spark, args.ranges, "ip_ranges")
    tables = get_location_tables(spark, args.output)
    write_locations(events, ranges, *tables)
    print(*(folder for table in tables for folder in table.folders()), sep="\n")
    return True


def run_enrich(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Name the products that occur in events from stored page fetches."""
    enrichment = ProductEnrichment(spark, args.output)
    enrichment.run(
        _read(spark, args.events, "raw_event"),
        _read(spark, args.fetches, "page_fetches"),
        args.batches,
    )
    print(*enrichment.published.folders(), sep="\n")
    return True


def run_build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build or refresh the warehouse from the raw tables, and run its data tests."""
    warehouse = Warehouse(spark, args.warehouse)
    lookback = timedelta(days=args.lookback_days)
    raw_tables = [read_input(spark, args.raw, route.table) for route in landing.ROUTES]
    tests = warehouse.build(
        *raw_tables,
        args.flat_rates,
        args.monthly_rates,
        lookback,
        args.rebuild,
        args.run,
    )
    if args.publish:
        warehouse.publish_dashboard_sales()
    warehouse.row_counts().orderBy("layer", "model").show(truncate=False)
    tests.results.filter("NOT passed").show(tests.failed_tests, truncate=False)
    return tests.passed


def run_refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Make places and product names afresh from a data folder, and report sales by place and product."""
    names = ("raw_event", "ip_ranges", "page_fetches", "exchange_rate_monthly")
    inputs = [read_input(spark, args.data_dir, name) for name in names]
    return _output_result(refresh_lookups(*inputs, args.work), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands."""
    root = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    commands = root.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(job=None)

    def command(job, *positional: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.removeprefix("run_"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for name in positional:
            options.add_argument(name)
        return options

    query = command(run_query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the result")
    sql = command(run_sql, "warehouse", "statement")
    sql.add_argument(
        "--role",
        default=VIEWER,
        help="only admin sees e-mail and network addresses unmasked",
    )
    sql.add_argument("--output", help="a new folder for the result")
    exports = command(run_export, "documents", "work")
    exports.add_argument(
        "--lookups", help="a folder with files under raw/ip_location/ and raw/product/"
    )
    exports.add_argument("--places", help="the output folder of locate")
    exports.add_argument("--names", help="the output folder of enrich")
    exports.add_argument(
        "--publish-to",
        help="the landing folder; without it, files stay in the work folder",
    )
    exports.add_argument(
        "--sample",
        action="store_true",
        help=f"stop each export after {export.SAMPLE_ROWS} rows",
    )
    command(run_load, "landing", "raw")
    watch = command(run_watch, "landing", "raw").add_mutually_exclusive_group()
    watch.add_argument("--every", help='keep watching, e.g. every "1 minute"')
    watch.add_argument(
        "--check",
        action="store_true",
        help="afterwards, run and keep the post-load checks",
    )
    command(run_locate, "events", "ranges", "output")
    enrich = command(run_enrich, "events", "fetches", "output")
    enrich.add_argument(
        "--batches",
        type=int,
        default=NUM_BATCHES,
        help="commit each crawl stage in so many steps",
    )
    build = command(run_build, "raw", "flat_rates", "monthly_rates", "warehouse")
    build.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="reload so many days of sales for late orders",
    )
    build.add_argument("--rebuild", action="store_true", help="reload all sales")
    build.add_argument(
        "--run",
        type=int,
        help="the number of this build; a finished one is not repeated",
    )
    build.add_argument(
        "--publish",
        action="store_true",
        help="also replace the dashboard's wide sales table",
    )
    command(run_refresh, "data_dir", "work").add_argument(
        "--output", help="a new folder for the report"
    )
    return root


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.job is None:
        for name, query in get_all_queries().items():
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    return 0 if args.job(spark or build_session(), args) else 1


def _output_result(result: DataFrame, output: str | None) -> bool:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
    return True


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Open a stored table, or else plain Parquet with the declared schema of ``table``."""
    stored = Table(spark, path)
    return (
        stored.read()
        if stored.exists()
        else spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(path)
    )


if __name__ == "__main__":
    sys.exit(main())
