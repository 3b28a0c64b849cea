"""Row-by-row Python reference implementations of the JSON rules, used to verify the Spark expressions."""

import json
import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import ArrayType, LongType

from tillstar.ingest.landing import ROUTES, FILE_SUFFIX
from tillstar.sources.schemas import EVENT_SCHEMA

INVALID = object()


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its source text."""

    text: str


def parse_strict_json(text):
    """Parse ``text`` as a single strict JSON value, returning ``INVALID`` if it is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return INVALID


def find_route(file_name):
    return next(
        (
            route
            for route in ROUTES
            if file_name.startswith(route.prefix) and file_name.endswith(FILE_SUFFIX)
        ),
        None,
    )


def normalize_document(document):
    """Convert a source document to an event record, or return None if it is skipped."""
    fields = parse_strict_json(document)
    if not isinstance(fields, dict):
        return None
    event_id = fields.get("_id")
    event_id = event_id.get("$oid") if isinstance(event_id, dict) else event_id
    try:
        return _coerce_record(
            {**fields, "event_id": event_id, "payload_json": document}, EVENT_SCHEMA
        )
    except OverflowError:
        return None


def parse_landed_line(line, schema):
    """Parse a landing file line into a record, or return the rejection reason."""
    fields = parse_strict_json(line)
    if not isinstance(fields, dict):
        return "not_json_object"
    try:
        return _validate_record(fields, schema)
    except TypeError:
        return "wrong_type"


def mask_record(fields):
    """Mask the email and IP address in a row or payload, as is done for viewers."""
    masks = {"email_address": _mask_email, "ip": _mask_ip}
    return fields | {
        name: mask(fields[name]) if isinstance(fields[name], str) else None
        for name, mask in masks.items()
        if name in fields
    }


def _mask_email(address):
    local_part, separator, domain = address.rpartition("@")
    return (
        f"{local_part[:2] if len(local_part) > 2 else ''}****@{domain}"
        if separator
        else "****"
    )


def _mask_ip(address):
    return (
        address.rpartition(".")[0] + ".0"
        if re.fullmatch(r"([0-9]{1,3}\.){3}[0-9]{1,3}", address)
        else "****"
    )


def _to_json_text(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(name)}:{_to_json_text(item)}"
                for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json_text, value)) + "]"
    return (
        value.text
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def _parse_int64(text, pattern):
    return (
        int(text)
        if re.fullmatch(pattern, text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _coerce_record(fields, schema):
    row = {}
    for field in schema:
        value = fields.get(field.name)
        text = (
            None
            if value is None
            else str(value) if isinstance(value, (str, bool)) else _to_json_text(value)
        )
        if isinstance(field.dataType, ArrayType):
            items = value if isinstance(value, list) else []
            row[field.name] = [
                _coerce_record(item, field.dataType.elementType)
                for item in items
                if isinstance(item, dict)
            ]
        elif field.name == "time_stamp":
            row[field.name] = _parse_int64(
                text or "", "-?[0-9]+" if isinstance(value, JsonNumber) else "[0-9]+"
            )
        elif field.name == "amount":
            row[field.name] = 1 if value is True else _parse_quantity(text or "")
        else:
            row[field.name] = text
    return row


def _parse_quantity(text):
    try:
        number = Decimal(text.strip())
    except ArithmeticError:
        return 0
    if number.is_nan():
        return 0
    if not -(2**63) - 1 < number < 2**63:
        raise OverflowError(text)
    return int(number)


def _validate_record(fields, schema):
    row = {}
    for field in schema:
        value = fields.get(field.name)
        if isinstance(field.dataType, ArrayType):
            value = [] if value is None else value
            if not (
                isinstance(value, list)
                and all(isinstance(item, dict) for item in value)
            ):
                raise TypeError(field.name)
            value = [
                _validate_record(item, field.dataType.elementType) for item in value
            ]
        elif value is not None and isinstance(field.dataType, LongType):
            value = (
                _parse_int64(value.text, "-?[0-9]+")
                if isinstance(value, JsonNumber)
                else None
            )
            if value is None:
                raise TypeError(field.name)
        elif isinstance(value, (list, dict)):
            raise TypeError(field.name)
        elif isinstance(value, (JsonNumber, bool)):
            value = _to_json_text(value)
        row[field.name] = value
    return row
