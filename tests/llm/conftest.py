"""Fixtures for the text operators."""

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tillstar.llm.subwords import SubwordEncoder


@pytest.fixture(scope="session")
def encoder():
    return SubwordEncoder.named("word_bpe_49k.json")


@pytest.fixture(scope="session")
def plain_ids(encoder):
    """Return a function that gets reference token ids by encoding a whole text with the tokenizer library."""
    return lambda text: encoder.tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def odd_documents(spark):
    """Documents with nulls in every column, empty and very long texts, a duplicate row and conflicting column names."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
