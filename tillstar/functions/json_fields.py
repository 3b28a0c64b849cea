"""Extract known fields from strict JSON objects as strings that preserve their JSON type.

``from_json`` is Spark's fastest JSON parser, but with a string schema it cannot distinguish ``7`` from ``"7"``
or ``[]`` from ``"[]"``, and it normalizes ``1.50`` to ``1.5``. A single regex therefore adds type markers first:

* a number or boolean becomes a string holding the original literal between two U+0001 markers;
* an ambiguous string is prefixed with two U+0001 markers.

Objects and arrays are returned as JSON text, and nulls are preserved. The helpers that take and return
SQL expression strings operate on these marked values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, regexp_replace

from tillstar.functions.json_values import (
    NUMBER,
    allow_duplicate_json_keys,
    with_column_computed_once,
)

_SPACE = r"[ \t\r\n]*"
_COLON = f"{_SPACE}:{_SPACE}"
_MARKER = r"\\u0001"

# In valid JSON, a quote between a word character and a colon can only end a field name.
_FIELD_NAME_END = r'"(?=[:\s])(?<=\w")'
# A literal (group 1) needs a closing quote, which group 2 captures from the field name once the literal matches.
_LITERAL = rf'(?={_COLON}(true|false|{NUMBER}))(?<=(")){_COLON}\1'
_AMBIGUOUS_STRING = rf'{_COLON}"(?=[\[{{]|\\u)'
_MARKING_PATTERN = f"{_FIELD_NAME_END}(?:{_LITERAL}|{_AMBIGUOUS_STRING})"
_MARKING_REPLACEMENT = f'":"{_MARKER}$1{_MARKER}$2'
_MARKERS_IN_JSON = rf'(?<=":)(?:"{_MARKER}([^"\\]+){_MARKER}"|("){_MARKER}{_MARKER})'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}


def with_json_fields(
    df: DataFrame, json_column: str, fields: Sequence[str], output_column: str
) -> DataFrame:
    """Add a struct column of marked ``fields``; null unless ``json_column`` is exactly one strict JSON object."""
    allow_duplicate_json_keys(df.sparkSession)
    marked = df.withColumn(
        "_marked", regexp_replace(json_column, _MARKING_PATTERN, _MARKING_REPLACEMENT)
    )
    return with_unmarked_json_fields(marked, "_marked", fields, output_column).drop(
        "_marked"
    )


def with_unmarked_json_fields(
    df: DataFrame, json_column: str, fields: Sequence[str], output_column: str
) -> DataFrame:
    """Parse like ``with_json_fields``, but without adding type markers. Duplicate keys keep the last value.

    ``from_json`` ignores trailing content. To detect it, a sentinel field holding the input's hash is
    inserted before the final brace; it is parsed only if that brace closes the first value.
    """
    sentinel = f"string(xxhash64({json_column}))"
    trimmed = rf"if(endswith({json_column}, '}}'), {json_column}, trim(TRAILING ' \t\r\n' FROM {json_column}))"
    without_closing_brace = (
        f"string(substr(binary({trimmed}), 1, octet_length({trimmed}) - 1))"
    )
    json_prefix = rf"""CASE WHEN {json_column} RLIKE r'\A{_SPACE}\{{{_SPACE}\}}{_SPACE}\z' THEN '{{'
                        WHEN endswith({trimmed}, '}}') THEN {without_closing_brace} || ',' END"""
    json_with_sentinel = expr(f"""{json_prefix} || '"_end":' || {sentinel} || '}}'""")
    parsed = with_column_computed_once(
        df,
        "_parsed",
        from_json(
            json_with_sentinel,
            _build_string_fields_ddl([*fields, "_end", "_broken"]),
            _STRICT_JSON_OPTIONS,
        ),
    )
    return parsed.selectExpr(
        "* EXCEPT (_parsed)",
        f"if(_parsed._end = {sentinel} AND _parsed._broken IS NULL, _parsed, NULL) AS {output_column}",
    )


def members(value: str, fields: Sequence[str]) -> str:
    """Build SQL to parse an array into structs of marked ``fields``. Non-arrays and non-object elements yield null.

    A single non-object element makes ``from_json`` reject the whole array, so parsing falls back to VARIANT.
    """
    fast_path = (
        f"from_json({value}, 'array<struct<{_build_string_fields_ddl(fields)}>>')"
    )
    variant_fallback = f"try_cast(try_parse_json({value}) AS array<struct<{_build_string_fields_ddl(fields)}>>)"
    return f"""CASE WHEN {value} = '[]' THEN array()
                    WHEN startswith({value}, '[') THEN coalesce({fast_path}, {variant_fallback}) END"""


def is_nested(value: str) -> str:
    """Build a SQL predicate that matches an object or array."""
    return f"(startswith({value}, '{{') OR startswith({value}, '['))"


def is_literal(value: str, literal: str) -> str:
    """Build a SQL predicate that matches the given number or boolean, but not a string with the same text."""
    return f"{value} = '\x01{literal}\x01'"


def literal_text(value: str) -> str:
    """Build SQL to extract the original text of a number or boolean; null or empty for any other value."""
    return f"if(startswith({value}, '\x01'), split_part({value}, '\x01', 2), NULL)"


def scalar_text(value: str) -> str:
    """Build SQL to extract a string's content or a literal's original text."""
    unmarked = f"if(startswith({value}, '\x01\x01'), substr({value}, 3), replace({value}, '\x01'))"
    return f"if(startswith({value}, '\x01'), {unmarked}, {value})"


def nested_text(value: str) -> str:
    """Build SQL to strip type markers from the JSON text of an object or array."""
    return f"regexp_replace({value}, r'{_MARKERS_IN_JSON}', '$1$2')"


def _build_string_fields_ddl(fields: Sequence[str]) -> str:
    return ", ".join(f"`{field}` string" for field in fields)
