"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.sizing import fits_broadcast


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only for an unconfigured local session."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tillstar-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        root = temp_dir.name
    root = root.rstrip("/")
    if not checkpoint_dir or urlsplit(root).path not in checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/tillstar/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best when the result will be reread in full."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet, giving downstream steps column pruning and accurate size statistics."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


def materialize_if_large(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough to recompute."""
    return df if fits_broadcast(df) else materialize(df, prefix)


class IterationCheckpointer:
    """Checkpoint the state of an iterative algorithm, keeping only the latest iteration's directory."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which can then no longer be read."""
        spark = df.sparkSession
        previous_folder = self._folder
        folder = new_scratch_path(spark, self._purpose)
        state_df, self._folder = _write_and_read_back(df, folder), folder
        if previous_folder:
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(previous_folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return state_df


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
