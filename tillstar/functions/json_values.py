"""Strict, lossless parsing of arbitrary JSON into Spark's VARIANT type.

Spark's built-in parser ignores trailing content, rejects duplicate keys and normalizes numbers
(``7.0`` becomes ``7``). ``with_json_value`` handles all three cases without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    regexp_replace,
    try_parse_json,
    when,
)

_STRING = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_SHORT_INTEGER = r"-?[0-9]{1,38}+(?![0-9.eE])"
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# Captures the next number that Spark would normalize (group 2) and the text before it (group 1).
_NEXT_LOSSY_NUMBER = (
    rf'\G((?:[^"0-9-]++|{_STRING}|{_SHORT_INTEGER})*+)({NUMBER})(?!\s*+:)'
)
_LOSSY_NUMBER_PREFILTER = r"[:,\[]\s*+-?(?:[0-9]++[.eE]|[0-9]{39})"


def with_json_value(
    df: DataFrame,
    json_column: str,
    output_column: str,
    number_prefix: str | None = None,
) -> DataFrame:
    """Parse ``json_column`` into a VARIANT column; null unless the input is exactly one strict JSON value.

    If ``number_prefix`` is set, fractions, exponents and integers beyond 38 digits become strings that
    hold the prefix followed by the number's original text.
    """
    allow_duplicate_json_keys(df.sparkSession)
    json_text = col(json_column)
    if number_prefix is not None:
        quoted = regexp_replace(json_text, _NEXT_LOSSY_NUMBER, f'$1"{number_prefix}$2"')
        json_text = when(json_text.rlike(_LOSSY_NUMBER_PREFILTER), quoted).otherwise(
            json_text
        )
    # Use the input's hash as a sentinel: the input is a single value only if [input, hash] parses as those two elements.
    sentinel = f"cast(xxhash64({json_column}) AS string)"
    parsed_array = try_parse_json(
        concat(lit("["), json_text, F.expr(f"',' || {sentinel} || ']'"))
    )
    is_single_value = f"try_variant_get(_sealed, '$[1]', 'string') = {sentinel}"
    value = F.expr(
        f"CASE WHEN {is_single_value} THEN try_variant_get(_sealed, '$[0]') END"
    )
    return with_column_computed_once(
        with_column_computed_once(df, "_sealed", parsed_array), output_column, value
    ).drop("_sealed")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys when this session parses JSON into VARIANT, keeping the last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_column_computed_once(
    df: DataFrame, output_column: str, expr: Column
) -> DataFrame:
    """Add an expensive column, preventing predicate pushdown from re-evaluating it in downstream filters."""
    return df.withColumn(output_column, explode(array(expr)))
