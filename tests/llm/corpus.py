"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

from tillstar.llm.inputs import SCHEMAS
from tillstar.sources.inputs import input_path, create_literal_df

SYLLABLES = {
    "aa": "ka ta ma na ra sa la pa ki to".split(),
    "bb": "zür ver sch öb ung eit lich auf ß ge".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "kept text_hash group_size fingerprint digest run row rows score found keeper root _salt length ids".split()


def generate_text(seed, num_words=60, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Create a multi-partition documents DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], None) for row in rows_with_ids
    ]
    return create_literal_df(spark, padded_rows, SCHEMAS["documents"]).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('own', '{name}') AS {name}" for name in CONFLICTING_COLUMNS)
    )


def pages(spark, rows):
    return create_literal_df(spark, rows, SCHEMAS["pages"]).repartition(3)


def read_sample_rows(data_dir, table_name):
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


EDGE_CASE_DOCUMENTS = [
    (1, None, "aa", "web"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r", "aa", "web"),
    (4, "One", "aa", None),
    (5, "two  WORDS ", "aa", "web"),
    (6, "ÄÖ no break 漢字 😀 é \x00 \x01 <|endoftext|> it's 1,234.5", "bb", "books"),
    (7, generate_text(7, 70_000), "aa", "web"),
    (8, generate_text(8), "aa", "web"),
    (8, generate_text(8), "aa", "web"),
    (9, generate_text(8), None, "web"),
    (None, generate_text(10, lang="bb"), "bb", "books"),
    (None, generate_text(11), "aa", "web"),
    (-(2**63), "123 !!!", "aa", "web"),
    (2**63 - 1, generate_text(12, lang="bb"), "bb", "web"),
]
