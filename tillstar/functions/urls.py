"""URL parsing helpers. Tracked URLs are often malformed, so these functions tolerate invalid input."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
)

from tillstar.functions.text import empty_to_null, collapse_whitespace, title_case


def extract_host(url: Column | str) -> Column:
    """Extract the host, including any port, after the first ``http://`` or ``https://``; return null if absent."""
    return empty_to_null(regexp_extract(url, r"https?://([^/]+)", 1))


def slug_name(url: Column | str) -> Column:
    """A readable name from the last path segment: ``/a/gold-ring_x.HTML?q=1`` gives ``Gold Ring X``."""
    path = regexp_extract(url, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+://[^/?#]*)?([^?#]*)", 1)
    segment = substring_index(btrim(path, lit("/")), "/", -1)
    return title_case(
        collapse_whitespace(regexp_replace(segment, r"(?i)\.html?\z|[-_]", " "))
    )
