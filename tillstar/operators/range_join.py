"""Range joins on 32-bit integers, using a binned equi-join instead of a nested loop join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_BLOCK_BITS = 12


def join_ranges(
    points: DataFrame,
    point_col: str,
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the containing range to each distinct row of ``points``, or null if none matches.

    Bounds are inclusive; if several ranges match, the minimum ``value_col`` is used. The join key is a bin
    of 4,096 integers, which limits skew because a bin holds at most that many points. For non-overlapping
    ranges, exploding each into its bins adds at most 2^20 rows, regardless of range width.
    """
    range_bins = f"sequence(shiftright({start_col}, {_BLOCK_BITS}), shiftright({end_col}, {_BLOCK_BITS}))"
    binned_ranges = ranges.selectExpr(
        start_col, end_col, value_col, f"explode({range_bins}) AS _block"
    )
    # Hash rows with a null point into negative bins to avoid skewing a single task.
    point_bin = f"coalesce(shiftright({point_col}, {_BLOCK_BITS}), -1 - abs(bigint(hash({', '.join(points.columns)}))))"
    join_condition = expr(
        f"_block = {point_bin} AND {point_col} >= {start_col} AND {point_col} <= {end_col}"
    )
    return (
        points.join(binned_ranges, join_condition, "left")
        .groupBy(*points.columns)
        .agg(F.min(value_col).alias(value_col))
    )
