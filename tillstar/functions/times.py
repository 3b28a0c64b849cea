"""Date and time helpers for epoch seconds and dates, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_from_unix_date, expr, substring, when

HOUR = 3_600
DAY = 86_400

# 3000-01-01 00:00:00 UTC in epoch seconds: the sentinel end time for a record's current version.
END_OF_TIME = 32_503_680_000

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def utc_midnight_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def time_bucket(epoch_col: str, bucket_seconds: int) -> Column:
    """Return the bucket index of an epoch-seconds column, using ``bucket_seconds`` intervals from the epoch."""
    return expr(
        f"({epoch_col} - pmod({epoch_col}, {bucket_seconds})) div {bucket_seconds}"
    )


def utc_date(epoch_col: str) -> Column:
    """Convert an epoch-seconds column to a UTC date."""
    return date_from_unix_date(time_bucket(epoch_col, DAY).cast("int"))


def date_key(date_col: str) -> Column:
    """Convert a date column to an integer key in yyyymmdd format."""
    return expr(
        f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
    )


def parse_local_datetime(datetime_col: str) -> Column:
    """Parse a local datetime such as ``2024-01-05 02:13:14`` (zero padding optional); return null if invalid."""
    return when(
        col(datetime_col).rlike(_LOCAL_TIME_PATTERN),
        col(datetime_col).try_cast("timestamp_ntz"),
    )


def time_of_day(local_timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``HH:mm:ss``, including times that fall in a daylight saving gap."""
    return substring(local_timestamp.cast("string"), 12, 8)
