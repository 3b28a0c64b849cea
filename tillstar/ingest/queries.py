"""Standalone export and quarantine jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.ingest import export, load
from tillstar.ingest.landing import summarize_file_routes
from tillstar.sources.inputs import read_input
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.table import materialize_as_table


def export_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export source documents as typed, nested events and read them back from the gzip chunks."""
    landing_folder = new_scratch_path(spark, "landing")
    export.export_events(read_input(spark, data_dir, "source_docs"), landing_folder)
    return export.read_exported_events(spark, landing_folder)


def export_sample_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the export, writing the first 10,000 events to a work folder without publishing them."""
    work_folder = new_scratch_path(spark, "export_sample")
    export.run_exports(
        read_input(spark, data_dir, "source_docs"), None, work_folder, sample=True
    )
    return export.read_exported_events(spark, work_folder)


def export_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid IP location and product files as gzip and return valid and malformed line counts per file."""
    return export.export_lookups(
        read_input(spark, data_dir, "landing_lines"), new_scratch_path(spark, "landing")
    ).files


def landed_file_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's target raw table, or the reason the loaders will skip it."""
    return summarize_file_routes(read_input(spark, data_dir, "landing_lines"))


def load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected lines to a quarantine table with their source location and rejection reason."""
    return materialize_as_table(
        load.quarantine(read_input(spark, data_dir, "landing_lines")), "quarantine"
    )
