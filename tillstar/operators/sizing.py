"""Join and partitioning decisions based on Spark's size estimates, without triggering a job."""

from pyspark.sql import DataFrame

# Spark's default minimum and maximum file split sizes.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_SPLIT_BYTES = 128 * 1024 * 1024

_MIN_TASK_BYTES = 64 * 1024

# Approximate ratio of in-memory size to compressed file size.
_DECOMPRESSION_FACTOR = 10

# Compressed input per sort task, equivalent to a few hundred megabytes in memory.
_SORT_BYTES = 32 * 1024 * 1024

# Anything larger is Spark's placeholder for an unknown size, e.g. for a batch from a message queue.
_MAX_RELIABLE_ESTIMATE_BYTES = 1 << 45


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which is derived from the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_driver(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast threshold once decompressed on the driver."""
    return _DECOMPRESSION_FACTOR * estimate_size_bytes(df) <= _get_broadcast_threshold(
        df
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that grows with the input, unless it fits on the driver.

    Without the hint, Spark would use the compressed size and collect millions of rows for each broadcast join.
    """
    return df if fits_driver(df) else df.hint("merge")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that is too small to use every core, ahead of expensive per-row work.

    A scan with at least one file split per core is returned unchanged, so large inputs are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, raising the partition count if the session default would give oversized partitions.

    File-based micro-batches are sized from their files. Streams and inputs of unknown size use the session default.
    """
    size_bytes = 0 if df.isStreaming else estimate_size_bytes(df)
    num_partitions = size_bytes // _SORT_BYTES + 1
    if size_bytes > _MAX_RELIABLE_ESTIMATE_BYTES or num_partitions <= int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        return df.repartition(key)
    return df.repartition(num_partitions, key)


def repartition_unsplittable(
    df: DataFrame, total_bytes: int, largest_bytes: int
) -> DataFrame:
    """Repartition rows from unsplittable gzip files if the largest file exceeds half the input size per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if largest_bytes <= max(total_bytes / num_cores / 2, 2 * _MIN_TASK_BYTES):
        return df
    return df.repartition(max(num_cores, total_bytes // _SPLIT_BYTES))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
