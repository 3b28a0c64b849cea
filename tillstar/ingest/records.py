"""Parse JSON into typed rows, with lenient coercion for source documents and strict validation for landed lines.

Both parsers are SQL expressions generated from the schema, so adding a field requires no parser changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillstar.functions.json_fields import (
    is_literal,
    is_nested,
    literal_text,
    members,
    nested_text,
    scalar_text,
    with_json_fields,
)
from tillstar.functions.text import WHITE_SPACE, has_content
from tillstar.sources.schemas import EVENT_SCHEMA

NOT_AN_OBJECT = "not_json_object"
WRONG_TYPE = "wrong_type"
AMOUNT_OUT_OF_RANGE = "amount_out_of_range"


def normalize_documents(documents: DataFrame) -> DataFrame:
    """Convert ``(doc_no, doc)`` rows to events, setting ``skip_reason`` on those that cannot be exported.

    Mistyped values are coerced rather than rejected: scalars become strings, non-array values in array
    fields become empty arrays, non-object elements are dropped and unparseable amounts default to 0.
    """
    fields = [
        field
        for field in EVENT_SCHEMA
        if field.name not in ("event_id", "payload_json")
    ]
    event_id_sql = (
        f"if({is_nested('_doc._id')}, get_json_object(_doc._id, '$.$oid'), _doc._id)"
    )
    skip_reason_sql = (
        f"CASE WHEN _malformed THEN '{NOT_AN_OBJECT}' "
        f"WHEN exists(cart_products, member -> member.amount IS NULL) THEN '{AMOUNT_OUT_OF_RANGE}' END"
    )
    events_df = with_json_fields(
        documents, "doc", ["_id", *(field.name for field in fields)], "_doc"
    ).selectExpr(
        "doc_no",
        f"{_as_text(event_id_sql)} AS event_id",
        *(f"{_coerce_field_sql('_doc', field)} AS {field.name}" for field in fields),
        "doc AS payload_json",
        "_doc IS NULL AS _malformed",
    )
    return events_df.selectExpr(
        "* EXCEPT (_malformed)", f"{skip_reason_sql} AS skip_reason"
    )


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Drop blank lines, parse the rest against ``schema`` and add a ``rejection`` reason (null if valid).

    A valid ``line`` is a single strict JSON object whose string fields hold scalars, integer fields hold
    unquoted 64-bit integers and arrays hold objects. Null, missing and unknown fields are allowed.
    """
    parsed_df = with_json_fields(
        lines.filter(has_content("line")), "line", schema.names, "_fields"
    )
    rejection_sql = f"""CASE WHEN _fields IS NULL THEN '{NOT_AN_OBJECT}'
                         WHEN {_type_mismatch_sql("_fields", "_record", schema)} THEN '{WRONG_TYPE}' END"""
    typed_df = parsed_df.selectExpr(
        "*", f"{_cast_record_sql('_fields', schema)} AS _record"
    )
    return typed_df.selectExpr(
        *lines.columns, f"{rejection_sql} AS rejection", "_record.*"
    )


def _cast_record_sql(raw_struct: str, schema: StructType) -> str:
    """Build SQL that casts a struct of type-tagged JSON values to ``schema``.

    Integers, arrays and array elements that do not match the schema become null.
    """
    field_exprs = []
    for field in schema:
        value = f"{raw_struct}.{field.name}"
        if isinstance(field.dataType, ArrayType):
            element = f"{field.name}_member"
            element_schema = field.dataType.elementType
            element_sql = f"get(filter(array({_cast_record_sql(element, element_schema)}), typed -> NOT {_type_mismatch_sql(element, 'typed', element_schema)}), 0)"
            array_sql = f"transform({members(value, element_schema.names)}, {element} -> {element_sql})"
            field_exprs.append(f"if({value} IS NULL, array(), {array_sql})")
        elif isinstance(field.dataType, LongType):
            field_exprs.append(f"try_cast({literal_text(value)} AS bigint)")
        else:
            field_exprs.append(scalar_text(value))
    return _struct_sql(schema, field_exprs)


def _type_mismatch_sql(raw_struct: str, typed_struct: str, schema: StructType) -> str:
    """Build a SQL predicate that is true if ``raw_struct`` is null or any field failed to cast in ``typed_struct``."""
    conditions = [f"{raw_struct} IS NULL"]
    for field in schema:
        if isinstance(field.dataType, ArrayType):
            conditions.append(
                f"exists({typed_struct}.{field.name}, entry -> entry IS NULL) IS NOT FALSE"
            )
        elif isinstance(field.dataType, LongType):
            conditions.append(
                f"{raw_struct}.{field.name} IS NOT NULL AND {typed_struct}.{field.name} IS NULL"
            )
        else:
            conditions.append(is_nested(f"{raw_struct}.{field.name}"))
    return f"(({' OR '.join(conditions)}) IS TRUE)"


def _coerce_field_sql(raw_struct: str, field: StructField) -> str:
    value = f"{raw_struct}.{field.name}"
    if not isinstance(field.dataType, ArrayType):
        return {"time_stamp": _as_seconds, "amount": _as_quantity}.get(
            field.name, _as_text
        )(value)
    element = f"{field.name}_member"
    element_schema = field.dataType.elementType
    objects_sql = f"filter({members(value, element_schema.names)}, {element} -> {element} IS NOT NULL)"
    element_sql = _struct_sql(
        element_schema,
        [_coerce_field_sql(element, subfield) for subfield in element_schema],
    )
    return f"coalesce(transform({objects_sql}, {element} -> {element_sql}), array())"


def _struct_sql(schema: StructType, field_exprs: list[str]) -> str:
    return (
        "struct("
        + ", ".join(
            f"{value} AS {name}" for name, value in zip(schema.names, field_exprs)
        )
        + ")"
    )


def _as_text(value: str) -> str:
    return f"""CASE
        WHEN {is_literal(value, "true")} THEN 'True'
        WHEN {is_literal(value, "false")} THEN 'False'
        WHEN {is_nested(value)} THEN {nested_text(value)}
        ELSE {scalar_text(value)} END"""


def _as_seconds(value: str) -> str:
    text = scalar_text(value)
    return rf"try_cast(coalesce({literal_text(value)}, if({text} RLIKE r'\A[0-9]+\z', {text}, NULL)) AS bigint)"


def _as_quantity(value: str) -> str:
    """Build SQL that truncates a number or numeric string toward zero, yielding null on infinity or 64-bit overflow."""
    text = f"btrim({scalar_text(value)}, '{WHITE_SPACE}')"
    mantissa_pattern = r"\A[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)"
    return rf"""CASE
        WHEN {text} RLIKE r'\A[+-]?[0-9]++\.?[0-9]*\z' THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {text} RLIKE r'{mantissa_pattern}(?:[eE][+-]?[0-9]+)?\z' THEN {_truncate_scientific_notation(text)}
        WHEN {text} RLIKE r'(?i)\A[+-]?inf(?:inity)?\z' THEN NULL
        WHEN {is_literal(value, "true")} THEN 1L
        ELSE 0L END"""


def _truncate_scientific_notation(number: str) -> str:
    """Build SQL that truncates a number in scientific notation toward zero.

    The decimal point is shifted within the digit string because casting to double would lose precision.
    """
    digits = r"ltrim('0', regexp_replace(number, r'[eE].*|\D', ''))"
    exponent = "coalesce(try_cast(regexp_extract(number, '[eE](.*)') AS double), 0)"
    decimal_position = (
        rf"length({digits}) - length(regexp_extract(number, r'\.(\d*)')) + {exponent}"
    )
    integer_part = f"if(startswith(number, '-'), '-', '') || rpad({digits}, int(least({decimal_position}, 20)), '0')"
    return f"transform(array({number}), number -> if({digits} = '' OR {decimal_position} < 1, 0, try_cast({integer_part} AS bigint)))[0]"
