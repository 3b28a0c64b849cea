"""Array and map literals for column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def typed_literal(value: Mapping | Sequence, ddl: str) -> Column:
    """Convert a list or dict of any size to a single literal of type ``ddl``."""
    return from_json(lit(json.dumps(value)), ddl)


def map_lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a constant mapping, returning null if it is missing."""
    return try_element_at(typed_literal(mapping, "map<string,string>"), key)
