"""Route landed files to raw tables and publish exports to the landing folder.

Gzip is not splittable, so a very large file may also be delivered in Spark's multipart layout: a folder
named after the file, moved into place atomically, containing ``part-*.txt.gz`` or ``part-*.json.gz``.
The parts are read in parallel but treated as one logical file for counting, loading and failure handling.

Spark's readers ignore names that start with ``_`` or ``.``. Routing does not exclude these hidden files,
so they are listed separately and loaded like any other file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import basename

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstar.operators.lookup import join_lookups
from tillstar.session import run_concurrently
from tillstar.sources import schemas
from tillstar.sources.files import FileSystem, is_hidden
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.journal import Journal
from tillstar.sources.scratch import materialize, new_scratch_path

FILE_SUFFIX = ".jsonl.gz"

# Each gzip file is read by a single task, so exports are split into chunks of at most this many rows.
CHUNK_ROWS = 500_000


@dataclass(frozen=True)
class Route:
    """Maps files that start with ``prefix`` and end with ``FILE_SUFFIX`` to the raw ``table``."""

    table: str
    prefix: str
    schema: StructType


EVENT_ROUTE = Route("raw_event", "raw/event/", schemas.EVENT_SCHEMA)
IP_LOCATION_ROUTE = Route(
    "raw_ip_location", "raw/ip_location/", schemas.IP_LOCATION_SCHEMA
)
PRODUCT_ROUTE = Route("raw_product", "raw/product/", schemas.PRODUCT_SCHEMA)

ROUTES = (EVENT_ROUTE, IP_LOCATION_ROUTE, PRODUCT_ROUTE)

# Internal export folder, ignored by the loaders. It also stores skipped documents.
EXPORTS_DIR = "_exports"
SKIPPED = "skipped"
SKIPPED_PREFIX = f"{EXPORTS_DIR}/{SKIPPED}/"

LISTING_SCHEMA = "name string, length bigint"

_VISIBLE_FILE_FILTER = "NOT name RLIKE '(^|/)[_.]'"


def resolve_table_name(file_name_col: str, suffix: str = FILE_SUFFIX) -> Column:
    """Map a file name column to its raw table name, or null if no route matches."""
    cases = " ".join(
        f"WHEN startswith({file_name_col}, '{route.prefix}') THEN '{route.table}'"
        for route in ROUTES
    )
    return expr(
        f"CASE WHEN NOT endswith({file_name_col}, '{suffix}') THEN NULL {cases} END"
    )


def logical_file_sql(path_expr: str) -> str:
    """Build SQL that maps each part of a multipart file to its parent folder and leaves other paths unchanged."""
    return rf"regexp_replace({path_expr}, r'(?<=\Q{FILE_SUFFIX}\E)/part-[^/]*\.(?:txt|json)\.gz\z', '')"


def list_visible_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """List visible files as batch or streaming ``LISTING_SCHEMA`` rows, without opening any file.

    Names are relative to ``folder``.
    """
    return (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(folder, recursiveFileLookup="true")
        .selectExpr(f"{_relative_path_sql(spark, 'path', folder)} AS name", "length")
        .filter(_VISIBLE_FILE_FILTER)
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """List the files that ``list_visible_files`` skips, as ``LISTING_SCHEMA`` tuples.

    Only folders and names that are hidden or lack ``FILE_SUFFIX`` are checked individually.
    """
    fs, hidden_files, prefixes = FileSystem(spark, folder), [], [""]
    while prefixes:
        listings = run_concurrently(
            spark, [partial(fs.all_names, f"{folder}/{prefix}") for prefix in prefixes]
        )
        names, prefixes = [
            prefix + name
            for prefix, listing in zip(prefixes, listings)
            for name in listing
        ], []
        for name in names:
            is_hidden_path = any(map(is_hidden, name.split("/")))
            if name == EXPORTS_DIR or name.endswith(FILE_SUFFIX) and not is_hidden_path:
                continue
            if not name.endswith(FILE_SUFFIX) and not fs.is_file(f"{folder}/{name}"):
                prefixes.append(f"{name}/")
            elif is_hidden_path:
                hidden_files.append((name, fs.size(f"{folder}/{name}")))
    return hidden_files


def list_all_files(
    spark: SparkSession, folder: str, hidden_files: Sequence[tuple[str, int]]
) -> DataFrame:
    """Combine a folder's visible files with the output of ``list_hidden_files`` and apply ``route_files``."""
    return route_files(
        list_visible_files(spark, spark.read, folder).union(
            create_literal_df(spark, hidden_files, LISTING_SCHEMA)
        )
    )


def route_files(listing: DataFrame) -> DataFrame:
    """Aggregate ``LISTING_SCHEMA`` rows by logical file and resolve each file's target table.

    The result has the columns ``file_name``, ``bytes``, ``largest_part`` and ``table_name``.
    """
    return (
        listing.groupBy(expr(f"{logical_file_sql('name')} AS file_name"))
        .agg(expr("sum(length) AS bytes"), expr("max(length) AS largest_part"))
        .withColumn("table_name", resolve_table_name("file_name"))
    )


class LandedFiles:
    """Reads the specified files in a folder and the visible files in the specified subfolders.

    Spark reads a file in a hidden folder if given its path, but never a file whose own name is hidden.
    Such files are copied to the scratch folder and read from there.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Sequence[str]):
        self._spark = spark
        self._folder = folder
        self._copy_folder = new_scratch_path(spark, "renamed")
        fs = FileSystem(spark, folder)
        hidden_names = {name for name in names if any(map(is_hidden, name.split("/")))}
        copy_paths = {
            name: f"{name}/copy{basename(name)}"
            for name in hidden_names
            if is_hidden(basename(name)) and fs.is_file(f"{folder}/{name}")
        }
        copy_jobs = [
            partial(fs.copy, f"{folder}/{name}", f"{self._copy_folder}/{copy_path}")
            for name, copy_path in copy_paths.items()
        ]
        run_concurrently(spark, copy_jobs)
        self._visible = set(names) - hidden_names
        self._hidden = hidden_names - set(copy_paths)
        self._copies = set(copy_paths.values())

    def lines(self) -> DataFrame:
        """Read each ``line`` with its file ``name`` and the start offset of its file ``split``."""
        return self._read(
            "text", "_metadata.file_block_start AS split", "value AS line"
        )

    def contents(self) -> DataFrame:
        """Read each file's ``name`` and raw binary ``content``."""
        return self._read("binaryFile", "content")

    def _read(self, file_format: str, *columns: str) -> DataFrame:
        def scan(root: str, names: set[str]) -> DataFrame:
            escaped_paths = [
                f"{root}/" + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)
                for name in sorted(names)
            ]
            name_sql = _relative_path_sql(
                self._spark,
                "url_decode(replace(_metadata.file_path, '+', '%2B'))",
                root,
            )
            df = self._spark.read.load(
                escaped_paths, file_format, recursiveFileLookup="true"
            )
            return df.selectExpr(f"{name_sql} AS name", *columns)

        df = scan(self._folder, self._visible).filter(_VISIBLE_FILE_FILTER)
        if self._hidden:
            df = df.union(scan(self._folder, self._hidden))
        if self._copies:
            copied_df = scan(self._copy_folder, self._copies)
            df = df.union(
                copied_df.withColumn("name", regexp_replace("name", r"/[^/]*\z", ""))
            )
        return df


def _relative_path_sql(spark: SparkSession, path_expr: str, folder: str) -> str:
    return f"substr({path_expr}, {len(FileSystem(spark, folder).qualified(folder).rstrip('/')) + 2})"


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all text files under a folder, compressed or not, as ``(file_name, line_no, line)`` rows.

    To avoid sorting the lines, each is numbered by its position in its file split plus the line count of
    the preceding splits.
    """
    lines_df = LandedFiles(
        spark,
        folder,
        ["", *(name for name, length in list_hidden_files(spark, folder) if length)],
    ).lines()
    lines_df = lines_df.selectExpr(
        "name AS file_name",
        "split",
        "monotonically_increasing_id() AS position",
        "line",
    )
    lines_df = materialize(lines_df, "numbered_lines")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split")
        .agg(expr("count(*) AS lines"), expr("max(position) AS last"))
        .select("file_name", "split", (cumulative_lines - col("last")).alias("shift"))
    )
    joined_df = join_lookups(
        lines_df,
        (materialize(offsets_df, "line_shifts"), ["file_name", "split"]),
        spread_by="position",
    )
    return joined_df.selectExpr("file_name", "position + shift AS line_no", "line")


def summarize_file_routes(lines: DataFrame) -> DataFrame:
    """Return each file's target table, line count and byte size. ``problem`` explains why a file is unrouted."""
    files_df = lines.groupBy("file_name").agg(
        expr("count(*) AS lines"), expr("sum(octet_length(line) + 1L) AS bytes")
    )
    table = resolve_table_name("file_name")
    table_by_prefix = resolve_table_name("file_name", suffix="")
    unrouted_reason = when(table_by_prefix.isNull(), "unknown_folder").when(
        table.isNull(), "wrong_suffix"
    )
    return files_df.select(
        "file_name",
        table.alias("table_name"),
        unrouted_reason.alias("problem"),
        "lines",
        "bytes",
    )


def read_landed(
    spark: SparkSession, landing_folder: str, prefix: str, schema: StructType | str
) -> DataFrame:
    """Read the exported records under a prefix of the landing folder."""
    folder = f"{landing_folder}/{prefix}"
    return spark.read.schema(schema).json(
        [folder] if FileSystem(spark, folder).exists(folder) else [], mode="FAILFAST"
    )


class Outbox:
    """Publishes an export's chunks to a landing folder exactly once.

    Chunks are staged in a hidden folder, recorded in a journal along with the export's progress, and only
    then moved to their final location. Each file appears atomically, and an interrupted delivery can be resumed.
    """

    def __init__(self, spark: SparkSession, landing_folder: str, export: str):
        self.folder = f"{landing_folder}/{EXPORTS_DIR}/{export}"
        self._spark = spark
        self._landing = landing_folder
        self._journal = Journal(spark, f"{self.folder}/journal")

    def resume(self) -> dict:
        """Complete the last delivery if it was interrupted, and return its recorded progress."""
        entry = self._journal.latest()
        if entry:
            self._move_into_view(entry["batch"])
        return entry

    def write(self, lines: DataFrame, chunk_rows: int = CHUNK_ROWS) -> str:
        """Stage ``(table_name, line)`` rows as unpublished gzip chunks and return the batch ID."""
        batch = uuid.uuid4().hex
        writer = lines.write.partitionBy("table_name").option(
            "maxRecordsPerFile", chunk_rows
        )
        writer.text(f"{self.folder}/{batch}", compression="gzip")
        return batch

    def deliver(self, batch: str, **progress) -> int:
        """Commit a staged batch and return the number of files published for loading."""
        self._journal.record({"batch": batch, **progress})
        return self._move_into_view(batch)

    def _move_into_view(self, batch: str) -> int:
        self._move_chunks(batch, SKIPPED, SKIPPED_PREFIX)
        return sum(
            self._move_chunks(batch, route.table, route.prefix) for route in ROUTES
        )

    def _move_chunks(self, batch: str, table: str, prefix: str) -> int:
        fs = self._journal.files
        staging_folder = f"{self.folder}/{batch}/table_name={table}"
        move_jobs = [
            partial(
                fs.move,
                f"{staging_folder}/{name}",
                f"{self._landing}/{prefix}{name.removesuffix('.txt.gz')}{FILE_SUFFIX}",
            )
            for name in fs.names(staging_folder)
        ]
        return len(run_concurrently(self._spark, move_jobs))
