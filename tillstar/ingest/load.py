"""Load gzipped JSON Lines files from the landing folder into the three raw tables."""

from __future__ import annotations

import gzip
import io
import logging
import zlib
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, desc, expr, isnull, lit, udf, when
from pyspark.sql.types import StructType

from tillstar.ingest.landing import (
    EVENT_ROUTE,
    ROUTES,
    FILE_SUFFIX,
    LandedFiles,
    Route,
    list_all_files,
    list_hidden_files,
    logical_file_sql,
)
from tillstar.ingest.records import validate_lines
from tillstar.operators.sizing import repartition_if_small, repartition_unsplittable
from tillstar.session import run_concurrently
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.schemas import DATED_EVENT_SCHEMA, record
from tillstar.sources.table import Table

log = logging.getLogger(__name__)

MAX_BAD_LINES = 1_000

_LOGGED_ERRORS = 10
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableLoadResult(NamedTuple):
    """The result of a batch load for one table. ``table_rows`` is the table's row count after the load."""

    table_name: str
    files: int
    good_rows: int
    bad_rows: int
    status: str
    table_rows: int


class StagedLoad:
    """Parses landed files once and stages valid and rejected rows separately, alongside the target table.

    The caller decides whether to commit once the rejected rows have been counted. If the read fails,
    one extra pass lists all corrupt files in ``damaged``, and the remaining files are staged.
    Events use the load date ``day`` (default: today in UTC) as their ``export_date``.
    """

    def __init__(
        self,
        table: Table,
        route: Route,
        files: LandedFiles,
        byte_sizes: tuple[int, int],
        day: date | None,
    ):
        self.table = table
        self.damaged: list[str] = []
        self._route = route
        self._day = day or datetime.now(timezone.utc).date()
        lines_df = _resolve_logical_files(files.lines())
        try:
            self._stage(repartition_unsplittable(lines_df, *byte_sizes))
        except (Py4JJavaError, PySparkException):
            self.damaged = _find_corrupt_files(_resolve_logical_files(files.contents()))
            if not self.damaged:
                raise
            self._stage(
                repartition_unsplittable(
                    lines_df.filter(~col("file_name").isin(self.damaged)), *byte_sizes
                )
            )

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines with their ``file_name`` and ``rejection`` reason."""
        return self.table.scan(self._bad, record("file_name", "rejection", "line"))

    def counts_by_file(self) -> DataFrame:
        """Count ``good_rows`` and ``bad_rows`` per ``file_name``."""
        lines_df = self.table.scan(
            self._good + self._bad, record("file_name", "rejection")
        )
        return lines_df.groupBy("file_name").agg(
            expr("count_if(rejection IS NULL) AS good_rows"),
            expr("count(rejection) AS bad_rows"),
        )

    def commit(
        self, *, append: bool, without_files: Sequence[str] = (), **progress
    ) -> None:
        """Commit the valid rows to the table, rewriting them only to exclude ``without_files``."""
        folders = self._good
        schema = _get_storage_schema(self._route)
        if without_files:
            valid_df = self.table.scan(folders, record("file_name", *schema))
            folders = [
                self.table.stage(
                    valid_df.filter(~valid_df.file_name.isin(*without_files))
                )
            ]
        self.table.commit(folders, schema, append=append, **progress)

    def _stage(self, lines: DataFrame) -> None:
        """Write valid rows to one partition (the load date for events) and rejected rows to the null partition.

        A partitioned write needs a sort anyway, so events are also clustered by type. This enables data
        skipping when scanning for checkouts.
        """
        partition_col, partition_value, *cluster_cols = (
            ("export_date", self._day, "collection")
            if self._route == EVENT_ROUTE
            else ("good", 1)
        )
        observation = Observation()
        validated_df = (
            validate_lines(lines.select("file_name", "line"), self._route.schema)
            .withColumn("line", expr("if(rejection IS NULL, NULL, line)"))
            .withColumn(partition_col, when(isnull("rejection"), lit(partition_value)))
            .observe(
                observation,
                expr(f"count({partition_col}) AS good"),
                expr("count(rejection) AS bad"),
            )
        )
        folder = self.table.stage(
            validated_df.sortWithinPartitions(partition_col, *cluster_cols),
            partition_by=partition_col,
        )
        self._good, self._bad = (
            self.table.present([f"{folder}/{partition_col}={value}"])
            for value in (partition_value, _NULL_PARTITION)
        )
        self.good_rows, self.bad_rows = observation.get["good"], observation.get["bad"]


def _resolve_logical_files(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", expr(logical_file_sql("name"))).filter(
        col("file_name").endswith(FILE_SUFFIX)
    )


def _find_corrupt_files(contents: DataFrame) -> list[str]:
    """Return the names of files that are truncated, corrupt or not in gzip format."""

    @udf("boolean")
    def is_corrupt(content):
        try:
            with gzip.open(io.BytesIO(content)) as file:
                file.seek(0, io.SEEK_END)
        except (OSError, EOFError, zlib.error):
            return True
        return False

    return sorted(
        {
            row.file_name
            for row in contents.filter(is_corrupt("content"))
            .select("file_name")
            .collect()
        }
    )


def _get_storage_schema(route: Route) -> StructType:
    return DATED_EVENT_SCHEMA if route == EVENT_ROUTE else route.schema


def get_or_create_raw_table(
    spark: SparkSession, raw_folder: str, route: Route
) -> Table:
    """Return the route's raw table, creating an empty one if needed. Events are partitioned by load date."""
    table = Table(
        spark,
        f"{raw_folder}/{route.table}",
        partition_by="export_date" if route == EVENT_ROUTE else None,
    )
    return (
        table
        if table.exists()
        else table.commit([], _get_storage_schema(route), append=False)
    )


def load_tables(
    spark: SparkSession,
    landing_folder: str,
    raw_folder: str,
    routes: Sequence[Route] = ROUTES,
    max_bad_lines: int = MAX_BAD_LINES,
    day: date | None = None,
) -> list[TableLoadResult]:
    """Overwrite each raw table with the records from all of its landed files.

    A table's load fails if it has a corrupt file or more than ``max_bad_lines`` rejected lines, leaving that
    table and all subsequent tables unchanged. Tables are staged concurrently and committed in order.
    """
    hidden_files = list_hidden_files(spark, landing_folder)
    agg_exprs = (
        "count(*) AS files",
        "sum(bytes) AS total",
        "max(largest_part) AS largest",
    )
    stats_df = (
        list_all_files(spark, landing_folder, hidden_files)
        .groupBy("table_name")
        .agg(*map(expr, agg_exprs))
    )
    stats_by_table = {row.table_name: row for row in stats_df.collect()}
    route_stats = [
        stats_by_table.get(route.table, Row(files=0, total=0, largest=0))
        for route in routes
    ]

    def stage_table(route: Route, stats: Row) -> StagedLoad:
        names = [
            route.prefix,
            *(
                name
                for name, _ in hidden_files
                if name.startswith(route.prefix) and name.endswith(FILE_SUFFIX)
            ),
        ]
        source = LandedFiles(spark, landing_folder, names if stats.files else [])
        return StagedLoad(
            get_or_create_raw_table(spark, raw_folder, route),
            route,
            source,
            (stats.total, stats.largest),
            day,
        )

    staged_loads = run_concurrently(
        spark, [partial(stage_table, *args) for args in zip(routes, route_stats)]
    )
    results, aborted = [], False
    for route, stats, load in zip(routes, route_stats, staged_loads):
        if aborted or load.damaged or load.bad_rows > max_bad_lines:
            status = "not_run" if aborted else "failed"
            aborted = True
            row_count = load.table.read().count()
        else:
            load.commit(append=False)
            status, row_count = "loaded", load.good_rows
        if status == "failed":
            _log_failure(route, load)
        results.append(
            TableLoadResult(
                route.table,
                stats.files,
                load.good_rows,
                load.bad_rows,
                status,
                row_count,
            )
        )
    return results


def require_loaded(results: Sequence[TableLoadResult]) -> None:
    """Raise an error unless every table was loaded, so the job does not continue with stale data."""
    for result in results:
        if result.status != "loaded":
            raise RuntimeError(
                f"the load of {result.table_name} failed, with {result.bad_rows} bad lines"
            )


def build_load_report(
    spark: SparkSession, results: Sequence[TableLoadResult]
) -> DataFrame:
    """Return batch load results as a DataFrame."""
    ddl = "table_name string, files bigint, good_rows bigint, bad_rows bigint, status string, table_rows bigint"
    return create_literal_df(spark, results, ddl)


def _log_failure(route: Route, load: StagedLoad) -> None:
    rejection_counts_df = (
        load.rejected_lines()
        .groupBy("file_name", "rejection")
        .count()
        .orderBy(desc("count"))
    )
    top_errors = [
        f"{count} x {rejection} in {name}"
        for name, rejection, count in rejection_counts_df.take(_LOGGED_ERRORS)
    ]
    log.error(
        "%s was not loaded: damaged files %s, %d bad lines %s",
        route.table,
        load.damaged,
        load.bad_rows,
        top_errors,
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Return the ``(file_name, line_no, line)`` rows a load would reject, with their target table and reason.

    As in a load, a leading byte-order mark (BOM) is treated as an encoding marker, not as part of the first line.
    """
    strip_bom_sql = (
        r"if(line_no = 1, regexp_replace(line, '^\uFEFF', ''), line) AS line"
    )
    lines = lines.selectExpr("file_name", "line_no", "line AS original", strip_bom_sql)

    def get_rejected_lines(route: Route) -> DataFrame:
        routed_df = lines.filter(
            f"startswith(file_name, '{route.prefix}') AND endswith(file_name, '{FILE_SUFFIX}')"
        )
        rejected_df = validate_lines(
            repartition_if_small(routed_df), route.schema
        ).filter("rejection IS NOT NULL")
        rejection_exprs = f"'{route.table}' AS table_name", "rejection AS reason"
        return rejected_df.selectExpr(
            "file_name", "line_no", *rejection_exprs, "original AS line"
        )

    return reduce(DataFrame.union, map(get_rejected_lines, ROUTES))
