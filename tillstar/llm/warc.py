"""Build, read and write WARC 1.1 records as DataFrame rows.

A record has a ``record_id``, a ``header`` and a ``payload``. The header holds the exact bytes before the payload:
the WARC fields and, for an HTTP message, its status line and headers. In a file, two CRLFs follow the payload.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    length,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    translate,
    xxhash64,
)

from tillstar.operators.sizing import repartition_if_small

BLANK_LINE = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BATCH_BYTES = 8 << 20


def build_response_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record per page, with ``page_id`` as ``record_id`` and the UTF-8 ``html`` as payload.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. CR and LF in URLs are
    percent-encoded.
    """
    target_expr = r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A') AS target"
    df = repartition_if_small(
        pages.selectExpr(
            "bigint(page_id) AS record_id",
            target_expr,
            "binary(coalesce(html, '')) AS payload",
        )
    )
    df = df.withColumn("sha1", F.sha1("payload"))
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload_size = octet_length("payload")
    http_header = _format_header_section(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_size},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _name_based_uuid(
            concat_ws(" ", "record_id", "target", lit(warc_date), "sha1")
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("target"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_to_base32(col("sha1"))),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length(http_header) + payload_size,
    }
    header = concat(_format_header_section("WARC/1.1", fields), http_header).cast(
        "binary"
    )
    return df.select("record_id", header.alias("header"), "payload")


def sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the uppercase base32 encoding used by WARC."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)


def extract_warc_field(header: Column | str, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    fields = substring_index(decode(header, "ISO-8859-1"), BLANK_LINE, 1)
    return nullif(regexp_extract(fields, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), lit(""))


def build_revisit_header(header: Column | str, original_id: Column) -> Column:
    """Rewrite a response header for a revisit record, which has no payload and refers to ``original_id``."""
    sections = split(decode(header, "ISO-8859-1"), BLANK_LINE, 2)
    stale_fields_pattern = (
        r"(?i)\r\n(WARC-Type|WARC-Block-Digest|Content-Length):[^\r\n]*"
    )
    fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "Content-Length": length(sections[1]),
    }
    return encode(
        concat(
            _format_header_section(
                regexp_replace(sections[0], stale_fields_pattern, ""), fields
            ),
            sections[1],
        ),
        "ISO-8859-1",
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    compression: str = "gzip",
    records_per_file: int = 10_000,
) -> None:
    """Write records as WARC files in a new directory. Spark names the files and compresses per file, not per record."""
    content = records.select(concat("header", "payload").cast("string"))
    content.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, compression, BLANK_LINE
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at ``path``, with their source ``file`` and ``position``.

    A task loads one file at a time, and Spark limits a file to 2 GB. A corrupt file fails the job with an error
    that names the file.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    yield from _iter_record_batches(file_path, content.as_py())
                except (OSError, EOFError, ValueError) as error:
                    raise ValueError(
                        f"{file_path} is not a whole WARC file: {error}"
                    ) from error

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(
        parse_files, "file string, position long, header binary, payload binary"
    )
    return records.select(
        xxhash64("file", "position").alias("record_id"),
        "header",
        "payload",
        "file",
        "position",
    )


def _iter_record_batches(file_path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    rows, buffered_bytes = [], 0
    for position, (header, payload) in enumerate(_parse_records(stream)):
        rows.append(
            {
                "file": file_path,
                "position": position,
                "header": header,
                "payload": payload,
            }
        )
        buffered_bytes += len(header) + len(payload)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    blank_line = BLANK_LINE.encode()
    while warc_header := stream.readline():
        if not warc_header.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version line")
        while not warc_header.endswith(blank_line) and (line := stream.readline()):
            warc_header += line
        length_match = re.search(rb"(?i)\nContent-Length:\s*(\d+)", warc_header)
        block = stream.read(int(length_match[1])) if length_match else None
        if block is None or stream.read(4) != blank_line:
            raise ValueError("a record does not end where its Content-Length says")
        if re.search(rb"(?i)\nContent-Type:\s*application/http", warc_header):
            http_header, separator, payload = block.partition(blank_line)
            yield warc_header + http_header + separator, payload
        else:
            yield warc_header, block


def _format_header_section(
    prefix: Column | str, fields: dict[str, Column | str]
) -> Column:
    lines = (
        concat(lit(f"\r\n{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(lit(prefix), *lines, lit(BLANK_LINE))


def _name_based_uuid(name: Column) -> Column:
    return regexp_replace(
        md5(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
