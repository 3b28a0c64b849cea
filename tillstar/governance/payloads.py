"""Mask top-level fields in JSON documents while preserving all other values."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    to_json,
    transform_values,
    when,
)

from tillstar.functions.json_fields import with_unmarked_json_fields
from tillstar.functions.json_values import with_json_value

Masks = Mapping[str, Callable[[Column], Column]]

# Matches a Unicode escape that could encode a letter or underscore in a field name.
_ESCAPED_LETTER = r"\\u00[4-7]"


def mask_fields(df: DataFrame, json_col: str, masks: Masks) -> DataFrame:
    """Mask the given fields in ``json_col``, setting anything that cannot be masked safely to null.

    A protected field with a non-string value becomes null, as does any document that is not a JSON object.
    Nearly all documents are masked in place, since reserializing is several times more expensive.
    """
    number_prefix = f"#{uuid.uuid4().hex}#"
    edited_df = (
        with_unmarked_json_fields(df, json_col, list(masks), "_fields")
        .withColumn("_edited", _mask_in_place(col(json_col), col("_fields"), masks))
        .withColumn("_awkward", expr(f"if(_edited IS NULL, {json_col}, NULL)"))
    )
    return (
        with_json_value(edited_df, "_awkward", "_value", number_prefix=number_prefix)
        .withColumn(
            json_col,
            coalesce(
                "_edited", _mask_and_reserialize(col("_value"), masks, number_prefix)
            ),
        )
        .selectExpr(*df.columns)
    )


def _mask_in_place(document: Column, fields: Column, masks: Masks) -> Column:
    """Mask fields by string replacement.

    Return null unless each field name occurs at most once and its value, if any, is a string without escapes.
    """
    masked_document = document
    is_replaceable = fields.isNotNull() & ~document.rlike(_ESCAPED_LETTER)
    for name, mask in masks.items():
        original_pair = regexp_extract(document, rf'"{name}"\s*:\s*"[^"\\]*"', 0)
        is_replaceable &= (regexp_count(document, lit(f'"{name}"')) <= 1) & (
            fields[name].isNull() | (original_pair != "")
        )
        masked_pair = concat(lit(f'"{name}": "'), mask(fields[name]), lit('"'))
        masked_document = replace(
            masked_document, original_pair, coalesce(masked_pair, original_pair)
        )
    return when(is_replaceable, masked_document)


def _mask_and_reserialize(document: Column, masks: Masks, number_prefix: str) -> Column:
    """Mask fields in a parsed document and serialize it back to JSON.

    Numbers are encoded as prefixed strings and unquoted after serialization to preserve their precision.
    """

    def mask_value(name: Column, value: Column) -> Column:
        text = value.cast("string")
        is_string = (schema_of_variant(value) == "STRING") & ~text.startswith(
            number_prefix
        )
        masked = coalesce(
            *(when(name == field, mask(text)) for field, mask in masks.items())
        )
        return when(~name.isin(*masks), value).when(is_string, masked.cast("variant"))

    masked_json = to_json(
        transform_values(document.try_cast("map<string,variant>"), mask_value)
    )
    return regexp_replace(masked_json, f'"{number_prefix}([^"]+)"', "$1")
