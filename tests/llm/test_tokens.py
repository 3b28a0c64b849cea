"""Test subword IDs, packing and token totals against the tokenizer library applied to whole texts."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import Stopped, assert_same_rows, collect_dicts, stopping_at
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tillstar.llm import queries
from tillstar.llm.packing import read_sequences, write_buckets
from tillstar.llm.subwords import BATCH_BYTES, SubwordEncoder
from tillstar.llm.token_counts import TokenLedger
from tillstar.sources.journal import Journal

FRAGMENTS = st.sampled_from(
    [
        *" \n\x0b\x01\xa0.,Aaİ",
        ". ",
        ", ",
        " W",
        "'s",
        "J\u030c",
        "ΑΣ",
        "word",
        "<|endoftext|>",
        "<|Endoftext|>",
    ]
)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_encoding_matches_whole_text_tokenization(file_name):
    encoder = SubwordEncoder(
        Path(os.environ["TOKENIZER_DIR"], file_name), cached_words=5
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(FRAGMENTS | st.text(max_size=5)).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        expected = [
            [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_documents_are_split_into_power_of_two_chunks(
    spark, tmp_path, odd_documents, encoder, plain_ids
):
    write_buckets(
        odd_documents, str(tmp_path / "buckets"), encoder, end_id=1, max_length=256
    )
    sequences = collect_dicts(
        read_sequences(spark, str(tmp_path / "buckets"), batch_tokens=1024)
    )

    expected = []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        ids, start = [*plain_ids(text), 1], 0
        while start < len(ids):
            length = min(256, 2 ** ((len(ids) - start).bit_length() - 1))
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    np.array(ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length
    assert_same_rows([list(row.values())[:5] for row in sequences], expected)

    sorted_sequences = sorted(sequences, key=lambda row: row["sequence_id"])
    assert [row["sequence_id"] for row in sorted_sequences] == list(
        range(len(expected))
    )
    assert [row["length"] for row in sorted_sequences] == sorted(
        (row[2] for row in expected), reverse=True
    )
    batch_sizes = Counter(row["batch"] for row in sequences if row["length"] == 256)
    assert {batch_sizes[batch_id] for batch_id in range(len(batch_sizes) - 1)} == {4}


def test_packed_chunks_cover_all_sample_tokens(spark, sample_dir, plain_ids):
    ids_by_doc = {
        row["doc_id"]: np.array([*plain_ids(row["text"]), 1], "<u4")
        for row in read_sample_rows(sample_dir, "documents")
    }
    tokens_covered = Counter()
    for chunk in queries.packed_pieces(spark, sample_dir).orderBy("start").collect():
        assert (chunk.start, chunk.doc_tokens, chunk.offset) == (
            tokens_covered[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
            0,
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length].tobytes()
        )
        tokens_covered[chunk.doc_id] += chunk.length
    assert tokens_covered == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}


def test_packing_handles_empty_input_and_rejects_invalid_max_length(
    spark, tmp_path, no_documents, encoder
):
    write_buckets(no_documents, str(tmp_path / "buckets"), encoder, end_id=1)
    assert read_sequences(spark, str(tmp_path / "buckets")).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        write_buckets(
            no_documents, str(tmp_path / "other"), encoder, end_id=1, max_length=1000
        )


def reference_token_counts(rows, encoders):
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, lang, source in rows:
        for encoder in encoders:
            ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            totals[source, lang, encoder.version] += (
                1,
                len(ids),
                len((text or "").encode()),
            )
    return [(*group_key, *sums.tolist()) for group_key, sums in totals.items()]


def test_totals_reflect_inserts_updates_and_deletes(
    spark, tmp_path, monkeypatch, encoder
):
    encoders = [encoder, SubwordEncoder.named("byte_bpe_50k.json")]
    ledger = TokenLedger(spark, str(tmp_path))
    initial_rows = [
        (1, generate_text(1), "aa", "web"),
        (2, generate_text(2), "aa", "web"),
        (3, generate_text(3), "bb", "books"),
        (4, "x", None, None),
    ]
    assert ledger.commit("first", encoders[:1], documents(spark, initial_rows))
    assert ledger.commit("new tokenizer", encoders[1:], documents(spark, initial_rows))
    assert_same_rows(ledger.totals(), reference_token_counts(initial_rows, encoders))

    upserts = [
        (1, "shorter now", "bb", "web"),
        (5, generate_text(5), "aa", "web"),
        (4, "deleted too", "aa", "web"),
    ]
    batch = (
        "second",
        encoders,
        documents(spark, upserts),
        documents(spark, [(3, ""), (3, ""), (4, ""), (99, "")]),
    )
    with stopping_at(monkeypatch, Journal, "record"), pytest.raises(Stopped):
        ledger.commit(*batch)
    assert_same_rows(ledger.totals(), reference_token_counts(initial_rows, encoders))

    reopened = TokenLedger(spark, str(tmp_path))
    assert reopened.commit(*batch) and not reopened.commit(*batch)
    assert not reopened.commit("first", encoders, documents(spark, initial_rows))
    assert reopened.batches() == ["first", "new tokenizer", "second"]
    assert_same_rows(
        reopened.totals(),
        reference_token_counts([initial_rows[1], *upserts[:2]], encoders),
    )

    reopened.compact()
    assert reopened.deltas().count() == 3 * len(encoders)
    assert reopened.commit(
        "third", deletes=documents(spark, [(1, "")])
    ) and not reopened.commit(*batch)
    assert_same_rows(
        reopened.totals(),
        reference_token_counts([initial_rows[1], upserts[1]], encoders),
    )


def test_totals_handle_edge_cases_and_empty_input(
    spark, tmp_path, odd_documents, no_documents, encoder
):
    ledger = TokenLedger(spark, str(tmp_path))
    assert (
        ledger.totals().isEmpty()
        and ledger.commit("nothing", [encoder], no_documents)
        and ledger.totals().isEmpty()
    )
    ledger.commit("odd", [encoder], odd_documents)
    assert_same_rows(
        ledger.totals(), reference_token_counts(set(EDGE_CASE_DOCUMENTS), [encoder])
    )


def test_sample_totals_match_reference(spark, sample_dir, encoder):
    rows = [
        tuple(row.values())[:4] for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.token_totals(spark, sample_dir), reference_token_counts(rows, [encoder])
    )


def test_packing_limits_arrow_batch_size(spark, tmp_path):
    class BufferSizeEncoder:
        """Stub encoder that emits one ID per text: the byte size of the Arrow buffer containing it."""

        def encode(self, texts, end_id):
            return np.full(len(texts), texts.buffers()[2].size, np.uint32), np.arange(
                len(texts) + 1
            )

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    input_dir = str(tmp_path / "texts")
    output_dir = str(tmp_path / "buckets")
    spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    ).write.parquet(input_dir)
    write_buckets(spark.read.parquet(input_dir), output_dir, BufferSizeEncoder(), 1)

    buffer_sizes = [
        int.from_bytes(row.ids, "little")
        for row in read_sequences(spark, output_dir).collect()
    ]
    assert len(buffer_sizes) == 300 and max(buffer_sizes) <= BATCH_BYTES
    assert spark.conf.get(conf_key) == original_value
