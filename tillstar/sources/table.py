"""Versioned tables with atomic commits.

Every write is a regular Spark write to a new folder under ``data/``. It is committed when a journal
entry under ``versions/`` references that folder. An interrupted job therefore leaves the last committed
version readable, and a job can read the table that it is overwriting. Files are never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.types import BooleanType, IntegerType, StructType

from tillstar.operators.sizing import with_join_hint
from tillstar.sources.journal import Journal
from tillstar.sources.schemas import record
from tillstar.sources.scratch import new_scratch_path

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

TOMBSTONE_COLUMN = "_removed"

# Upserts are periodically compacted into the base, once they reach this fraction of its size. This
# keeps the rewrite cost proportional to the volume of changes rather than to the table size.
COMPACTION_INTERVAL = 8
COMPACTION_RATIO = 0.25

# Streaming adds one folder per micro-batch. At this limit, the smaller half are compacted into one.
MAX_FOLDERS = 64


class Table:
    """A single-writer Parquet, JSON Lines or CSV table at ``path``.

    An existing table keeps its original format and partitioning.

    Extra keyword arguments to the write methods are committed atomically with the data as ``progress``
    metadata. A job that records its batch ID there can check after a restart whether the batch was committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/versions")
        self._files = self._journal.files
        self._format, self._partition_by = self._journal.latest().get(
            "layout", (file_format, partition_by)
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._journal.latest())

    def progress(self) -> dict:
        """Return the progress metadata accumulated across commits."""
        return self._journal.latest().get("progress", {})

    def folders(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        version = self._current()
        return [
            self.location(folder) for folder in version["base"] + version["changes"]
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders from old versions and uncommitted writes, for a retention policy to expire."""
        version = self._current()
        referenced = {
            folder.split("/")[0] for folder in version["base"] + version["changes"]
        }
        return [
            self.location(name)
            for name in self._files.names(f"{self.path}/data")
            if name not in referenced
        ]

    def location(self, folder: str) -> str:
        """Return the full path of a staged folder."""
        return f"{self.path}/data/{folder}"

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot. Raises ``FileNotFoundError`` if the table was never written.

        ``filter_fn`` runs before upserts are merged, so it must filter on columns that are immutable per key.
        """
        version = self._current()
        schema = StructType.fromJson(version["schema"])
        base = filter_fn(self.scan(version["base"], schema))
        if not version["changes"]:
            return base
        changes = filter_fn(self.scan(version["changes"], _with_upsert_columns(schema)))
        return _get_unchanged_rows(base, changes, version).unionByName(
            _get_latest_upserts(changes, version)
        )

    def read_partition(self, value: str) -> DataFrame:
        """Read one partition of an append-only table by path, so Spark's size estimate covers only that partition."""
        version = self._current()
        folders = self.present(
            [f"{folder}/{self._partition_by}={value}" for folder in version["base"]]
        )
        return self.scan(folders, StructType.fromJson(version["schema"]))

    def last_append(self) -> DataFrame:
        """Return the rows added by the latest ``append``, provided that the table has not been compacted since."""
        version = self._current()
        return self.scan(version["base"][-1:], StructType.fromJson(version["schema"]))

    def replace(self, df: DataFrame, **progress) -> Table:
        """Overwrite the table with ``df``."""
        return self.commit([self.stage(df)], df.schema, append=False, **progress)

    def append(self, df: DataFrame, **progress) -> Table:
        """Append rows that are known to be new, without checking for duplicates."""
        return self.commit([self.stage(df)], df.schema, append=True, **progress)

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        dated_by: str | None = None,
        **progress,
    ) -> Table:
        """Update the rows that match on ``key_cols`` and insert the rest.

        ``df`` must be unique on ``key_cols``. Rows with ``TOMBSTONE_COLUMN`` set to true delete their key.
        Only ``df`` is written; it is merged with existing rows on read. ``dated_by`` names a timestamp
        column that is immutable per key, which lets rows older than every upserted row skip the join.
        """
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        version = self._journal.latest()
        if not version:
            return self.replace(
                df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN), **progress
            )
        upsert_seq = version.get("upserts", 0) + 1
        observation = Observation()
        min_timestamp = expr(
            f"min(unix_seconds({dated_by or 'timestamp(NULL)'})) AS since"
        )
        folder = self.stage(
            df.withColumn("_upsert", lit(upsert_seq)).observe(
                observation, min_timestamp
            )
        )
        schema = _with_upsert_columns(StructType.fromJson(version["schema"]))
        changes = [*self._merge_small(version["changes"], schema), folder]
        self._journal.record(
            {
                **version,
                "changes": changes,
                "upserts": upsert_seq,
                "key": list(key_cols),
                "dated_by": (
                    dated_by if version.get("dated_by", dated_by) == dated_by else None
                ),
                "since": min(
                    {version.get("since"), observation.get["since"]} - {None},
                    default=None,
                ),
                "progress": {**version["progress"], **progress},
            }
        )
        if upsert_seq % COMPACTION_INTERVAL == 0 and self._size(
            changes
        ) >= COMPACTION_RATIO * self._size(version["base"]):
            self.compact()
        return self

    def compact(self) -> Table:
        """Rewrite all appends and upserts as one folder of evenly sized files."""
        return self.replace(self.balanced(self.read()))

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write evenly sized files instead of one file per task and partition.

        Adaptive query execution splits a large partition across tasks according to its size.
        """
        return df.hint("rebalance", *filter(None, [self._partition_by]))

    def stage(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a new folder that is not part of the table until it is committed."""
        folder = f"write=w{uuid.uuid4().hex}"
        writer = df.write.format(self._format).options(**FORMAT_OPTIONS[self._format])
        writer.save(
            self.location(folder), partitionBy=partition_by or self._partition_by
        )
        return folder

    def commit(
        self, folders: Sequence[str], schema: StructType, *, append: bool, **progress
    ) -> Table:
        """Commit staged folders, either appending to the table or overwriting it."""
        version = self._journal.latest()
        base_version = version if append and version else {"base": [], "changes": []}
        self._journal.record(
            {
                **base_version,
                "base": [*self._merge_small(base_version["base"], schema), *folders],
                "layout": [self._format, self._partition_by],
                "schema": schema.jsonValue(),
                "progress": {**version.get("progress", {}), **progress},
            }
        )
        return self

    def present(self, folders: Sequence[str]) -> list[str]:
        """Return the folders that exist. An empty partition has no folder."""
        return [
            folder for folder in folders if self._files.exists(self.location(folder))
        ]

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read staged folders with an explicit schema."""
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .options(**FORMAT_OPTIONS[self._format])
        )
        paths = [self.location(folder) for folder in folders]
        if self._partition_by and paths:
            return reader.load(paths, basePath=f"{self.path}/data").selectExpr(
                *schema.names
            )
        return reader.load(paths)

    def _current(self) -> dict:
        version = self._journal.latest()
        if not version:
            raise FileNotFoundError(f"no table at {self.path}")
        return version

    def _merge_small(self, folders: list[str], schema: StructType) -> list[str]:
        if len(folders) < MAX_FOLDERS:
            return folders
        by_size = sorted(folders, key=lambda folder: self._size([folder]))
        return [
            *by_size[MAX_FOLDERS // 2 :],
            self.stage(self.scan(by_size[: MAX_FOLDERS // 2], schema)),
        ]

    def _size(self, folders: Sequence[str]) -> int:
        return sum(self._files.size(self.location(folder)) for folder in folders)


def _with_upsert_columns(schema: StructType) -> StructType:
    return record(
        *schema, ("_upsert", IntegerType()), (TOMBSTONE_COLUMN, BooleanType())
    )


def _get_unchanged_rows(
    base: DataFrame, changes: DataFrame, version: dict
) -> DataFrame:
    """Return the base rows whose key was not upserted. Rows older than every upserted row skip the shuffle."""
    changes = with_join_hint(changes.select(*version["key"]))
    join_condition = [base[name].eqNullSafe(changes[name]) for name in version["key"]]
    ts_col = version["dated_by"]
    since = version["since"]
    if ts_col is None or since is None:
        return base.join(changes, join_condition, "left_anti")
    recent = base.filter(f"{ts_col} >= timestamp_seconds({since}) OR {ts_col} IS NULL")
    return base.filter(f"{ts_col} < timestamp_seconds({since})").union(
        recent.join(changes, join_condition, "left_anti")
    )


def _get_latest_upserts(changes: DataFrame, version: dict) -> DataFrame:
    if version["upserts"] > 1:
        recency_rank = row_number().over(
            Window.partitionBy(*version["key"]).orderBy(desc("_upsert"))
        )
        changes = changes.withColumn("_age", recency_rank).filter("_age = 1")
    return changes.filter(f"NOT {TOMBSTONE_COLUMN}").drop(
        "_age", "_upsert", TOMBSTONE_COLUMN
    )


def create_scratch_table(spark: SparkSession, name: str) -> Table:
    """Return a new, empty Parquet table in the shared scratch directory."""
    return Table(spark, new_scratch_path(spark, name))


def materialize_as_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared scratch directory and read it back."""
    return create_scratch_table(df.sparkSession, name).replace(df).read()
