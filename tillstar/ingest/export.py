"""Export source documents and lookup files to a landing folder as gzipped JSON Lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, xxhash64

from tillstar.functions.json_values import with_json_value
from tillstar.functions.text import has_content
from tillstar.ingest import landing
from tillstar.ingest.records import normalize_documents
from tillstar.operators.lookup import join_lookups
from tillstar.operators.sizing import repartition_if_small
from tillstar.sources.schemas import EXPORTED_EVENT_SCHEMA
from tillstar.sources.table import Table

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10_000

_LOOKUP_ROUTES = (landing.IP_LOCATION_ROUTE, landing.PRODUCT_ROUTE)


@dataclass(frozen=True)
class EventExportResult:
    """Row and file counts for one event export run."""

    rows: int
    skipped: int
    files: int


@dataclass(frozen=True)
class LookupExportResult:
    """Validation results for each lookup file, with the malformed lines that caused any rejections."""

    files: DataFrame
    bad_lines: DataFrame
    rejected_files: int
    missing_tables: list[str]

    @property
    def failed(self) -> bool:
        """Whether any file was rejected or either lookup table had no input files."""
        return bool(self.rejected_files or self.missing_tables)


def run_exports(
    documents: DataFrame,
    lookup_lines: DataFrame | None,
    work_folder: str,
    publish_to: str | None = None,
    sample: bool = False,
) -> tuple[EventExportResult, LookupExportResult | None]:
    """Export events, then IP locations and products if ``lookup_lines`` is provided.

    Without ``publish_to``, this is a dry run that only writes under ``work_folder``. ``sample`` limits
    each export to its first ``SAMPLE_ROWS`` rows.
    """
    destination = publish_to or work_folder
    limit = SAMPLE_ROWS if sample else None
    event_result = export_events(documents, destination, limit)
    return event_result, (
        None
        if lookup_lines is None
        else export_lookups(lookup_lines, destination, limit)
    )


def export_events(
    documents: DataFrame,
    destination: str,
    limit: int | None = None,
    chunk_rows: int = landing.CHUNK_ROWS,
) -> EventExportResult:
    """Normalize documents past the ``doc_no`` high-water mark and publish them under ``raw/event/``.

    Each document is parsed once, with no large shuffles. Documents that cannot be exported are quarantined
    with a skip reason. ``limit`` counts from the start of the source, so it caps the total across runs.
    """
    outbox = landing.Outbox(documents.sparkSession, destination, "events")
    high_water_mark = outbox.resume().get("last_doc_no")
    if limit is not None:
        documents = _limit_documents(documents, limit)
    if high_water_mark is not None:
        documents = documents.filter(col("doc_no") > high_water_mark)

    observation = Observation()
    metric_exprs = (
        "count_if(skip_reason IS NULL) AS rows",
        "count(skip_reason) AS skipped",
        "max(doc_no) AS last_doc_no",
    )
    event_json_sql = f"to_json(struct({', '.join(EXPORTED_EVENT_SCHEMA.names)}))"
    skipped_json_sql = (
        "to_json(struct(doc_no, skip_reason AS reason, payload_json AS doc))"
    )
    lines_df = (
        normalize_documents(repartition_if_small(documents))
        .observe(observation, *map(expr, metric_exprs))
        .selectExpr(
            f"if(skip_reason IS NULL, '{landing.EVENT_ROUTE.table}', '{landing.SKIPPED}') AS table_name",
            f"if(skip_reason IS NULL, {event_json_sql}, {skipped_json_sql}) AS line",
        )
    )
    batch = outbox.write(lines_df, chunk_rows)
    metrics = observation.get
    file_count = (
        0
        if metrics["last_doc_no"] is None
        else outbox.deliver(batch, last_doc_no=metrics["last_doc_no"])
    )
    log.info(
        "exported %d events in %d files, skipped %d documents",
        metrics["rows"],
        file_count,
        metrics["skipped"],
    )
    return EventExportResult(metrics["rows"], metrics["skipped"], file_count)


def read_exported_events(spark: SparkSession, destination: str) -> DataFrame:
    """Read all exported events, including the ``doc_no`` of each source document."""
    return landing.read_landed(
        spark, destination, landing.EVENT_ROUTE.prefix, EXPORTED_EVENT_SCHEMA
    )


def read_skipped_documents(spark: SparkSession, destination: str) -> DataFrame:
    """Read the documents skipped during export, with their skip reasons."""
    return landing.read_landed(
        spark,
        destination,
        landing.SKIPPED_PREFIX,
        "doc_no bigint, reason string, doc string",
    )


def _limit_documents(documents: DataFrame, limit: int) -> DataFrame:
    """Return all documents up to and including the ``limit``-th exportable one.

    The search uses an expanding ``doc_no`` range that can be pushed down to the scan, so a dry run
    does not have to parse the entire source.
    """
    min_doc_no, max_doc_no, total_count = documents.selectExpr(
        "min(doc_no)", "max(doc_no)", "count(*)"
    ).first()
    upper_bound, range_size = None, 2 * limit
    while total_count > limit and upper_bound != max_doc_no:
        upper_bound = min(min_doc_no + range_size, max_doc_no)
        range_size = 16 * range_size
        candidates_df = normalize_documents(
            repartition_if_small(documents.filter(col("doc_no") <= upper_bound))
        )
        sample_df = (
            candidates_df.filter("skip_reason IS NULL")
            .select("doc_no")
            .orderBy("doc_no")
            .limit(limit)
        )
        sample_count, cutoff_doc_no = sample_df.selectExpr(
            "count(*)", "max(doc_no)"
        ).first()
        if sample_count == limit:
            return documents.filter(col("doc_no") <= cutoff_doc_no)
    return documents


def read_lookup_lines(lookups: Table, route: landing.Route) -> DataFrame:
    """Read a JSON Lines table of IP locations or products in the format expected by ``export_lookups``."""
    lines_df = reduce(
        DataFrame.union,
        (landing.numbered_lines(lookups.spark, folder) for folder in lookups.folders()),
    )
    return lines_df.withColumn("file_name", concat(lit(route.prefix), "file_name"))


def export_lookups(
    lines: DataFrame, destination: str, limit: int | None = None
) -> LookupExportResult:
    """Validate ``(file_name, line_no, line)`` rows from IP location and product files and publish the valid files.

    A line is valid if it is a single strict JSON value. Any malformed line rejects its entire file, and
    files published by the previous run are skipped if their content is unchanged. Validation results are
    committed atomically with the batch, so this also holds after an interrupted run.
    """
    spark = lines.sparkSession
    outbox = landing.Outbox(spark, destination, "lookups")
    previous_folders = outbox.resume().get("verdicts", [])
    lines = lines.filter(" OR ".join(map(_route_predicate, _LOOKUP_ROUTES)))
    non_blank_df = lines.filter(has_content("line"))

    malformed_df = (
        with_json_value(non_blank_df, "line", "value")
        .filter("value IS NULL")
        .drop("value")
    )
    bad_lines_df = (
        Table(spark, f"{outbox.folder}/bad_lines").replace(malformed_df).read()
    )
    observation = Observation()
    metric_exprs = ["count_if(bad_lines > 0) AS rejected"]
    metric_exprs += [
        f"count_if({_route_predicate(route)}) AS {route.table}"
        for route in _LOOKUP_ROUTES
    ]
    validation_df = _summarize_file_validation(lines, bad_lines_df).observe(
        observation, *map(expr, metric_exprs)
    )
    validation_table = Table(spark, f"{outbox.folder}/files")
    staged_folders = [validation_table.stage(validation_df)]
    files_df = validation_table.scan(staged_folders, validation_df.schema)

    pending_df = files_df.filter("bad_lines = 0")
    if previous_folders:
        pending_df = pending_df.join(
            validation_table.scan(previous_folders, validation_df.schema),
            ["file_name", "fingerprint"],
            "left_anti",
        )
    outbox.deliver(
        outbox.write(_select_lines_to_publish(non_blank_df, pending_df, limit)),
        verdicts=staged_folders if limit is None else previous_folders,
    )

    missing_tables = [
        route.table for route in _LOOKUP_ROUTES if not observation.get[route.table]
    ]
    result = LookupExportResult(
        files_df.drop("fingerprint"),
        bad_lines_df,
        observation.get["rejected"],
        missing_tables,
    )
    if result.failed:
        log.error(
            "lookup export failed: %d files rejected, tables without input: %s",
            result.rejected_files,
            missing_tables,
        )
    return result


def _route_predicate(route: landing.Route) -> str:
    return f"startswith(file_name, '{route.prefix}')"


def _summarize_file_validation(lines: DataFrame, bad_lines: DataFrame) -> DataFrame:
    hashed_df = lines.select(
        "file_name",
        has_content("line").alias("filled"),
        xxhash64("line_no", "line").alias("hash"),
    )
    combined_df = hashed_df.unionByName(
        bad_lines.selectExpr("file_name", "line_no AS bad_line"),
        allowMissingColumns=True,
    )
    agg_exprs = (
        "count_if(filled) - count(bad_line) AS valid_lines",
        "count(bad_line) AS bad_lines",
        "min(bad_line) AS first_bad_line",
        "if(count(bad_line) = 0, 'exported', 'rejected') AS status",
        "bit_xor(hash) AS fingerprint",
    )
    return combined_df.groupBy("file_name").agg(*map(expr, agg_exprs))


def _select_lines_to_publish(
    lines: DataFrame, files: DataFrame, limit: int | None
) -> DataFrame:
    routed_df = files.select(
        "file_name",
        landing.resolve_table_name("file_name", suffix="").alias("table_name"),
    )
    pending_df = join_lookups(
        lines, (routed_df, ["file_name"]), spread_by="line_no"
    ).filter("table_name IS NOT NULL")
    if limit is not None:
        sample_dfs = (
            pending_df.filter(_route_predicate(route))
            .orderBy("file_name", "line_no")
            .limit(limit)
            for route in _LOOKUP_ROUTES
        )
        pending_df = reduce(DataFrame.union, sample_dfs)
    return pending_df.select("table_name", "line")
