"""Fuzz tests comparing the JSON readers with Python's parser on thousands of randomly mutated inputs."""

import json
import random

import pytest

from tests import awkward_data, brute_force
from tests.helpers import assert_same_rows, collect_dicts
from tillstar.functions.json_values import with_json_value
from tillstar.governance.views import VIEWER, mask_for_role
from tillstar.ingest.records import validate_lines, normalize_documents
from tillstar.sources.inputs import create_literal_df
from tillstar.sources.schemas import EVENT_SCHEMA

JSON_FRAGMENTS = [
    *'{}[]",:\\ \t0.e-+',
    "true",
    "null",
    '"ip"',
    '"ip": ',
    '":',
    "\x01",
    "\x00",
    "\N{NO-BREAK SPACE}",
    "\N{BOM}",
]


@pytest.fixture(scope="module")
def texts():
    rng, corpus = random.Random(11), set()
    while len(corpus) < 15_000:
        fields = ", ".join(rng.sample(awkward_data.FIELDS, 2))
        text = rng.choice(
            [
                f"{{{fields}}}",
                f'{{"_id":"x",{fields}}}',
                rng.choice(awkward_data.PAYLOADS),
            ]
        )
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(text), *[rng.randrange(len(text) + 1)] * 10])
            text = (
                text[:pos]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[pos + rng.randrange(2) :]
            )
        if text.strip() and "\\ud" not in text:
            corpus.add(text)
    return sorted(corpus)


def test_json_validation_matches_reference(spark, texts):
    parsed_df = with_json_value(
        create_literal_df(spark, zip(texts), "text string"), "text", "value"
    )
    expected = [
        (text, brute_force.parse_strict_json(text) is not brute_force.INVALID)
        for text in texts
    ]
    assert_same_rows(parsed_df.selectExpr("text", "value IS NOT NULL"), expected)


def test_validate_lines_matches_reference(spark, texts):
    for row in collect_dicts(
        validate_lines(
            create_literal_df(spark, zip(texts), "line string"), EVENT_SCHEMA
        )
    ):
        line = row.pop("line")
        rejection = row.pop("rejection")
        assert (rejection or row) == brute_force.parse_landed_line(
            line, EVENT_SCHEMA
        ), line


def test_normalize_documents_matches_reference(spark, texts):
    for row in collect_dicts(
        normalize_documents(
            create_literal_df(spark, enumerate(texts), "doc_no bigint, doc string")
        )
    ):
        document = texts[row.pop("doc_no")]
        skip_reason = row.pop("skip_reason")
        assert (None if skip_reason else row) == brute_force.normalize_document(
            document
        ), document


def test_object_in_string_field_is_serialized_as_json(spark):
    nested = {"n": 1.5, "flag": True, "text": "[1]", "list": [2, {"k": "{"}]}
    documents_df = create_literal_df(
        spark, [(1, json.dumps({"ip": nested}))], "doc_no bigint, doc string"
    )
    assert json.loads(normalize_documents(documents_df).first().ip) == nested


def test_payload_masking_matches_reference(spark, texts):
    for row in collect_dicts(
        mask_for_role(
            create_literal_df(
                spark, zip(texts, texts), "text string, payload_json string"
            ),
            VIEWER,
        )
    ):
        payload = brute_force.parse_strict_json(row["text"])
        masked_payload = (
            None
            if row["payload_json"] is None
            else brute_force.parse_strict_json(row["payload_json"])
        )
        assert masked_payload == (
            brute_force.mask_record(payload) if isinstance(payload, dict) else None
        ), row["text"]
