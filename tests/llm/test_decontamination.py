"""Test benchmark decontamination against brute-force BM25 scoring and n-gram overlap."""

import math
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, collect_dicts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tillstar.llm import queries
from tillstar.llm.arrays import splitmix64_mix
from tillstar.llm.bm25 import K1, B, InvertedIndex
from tillstar.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_benchmark_items,
)
from tillstar.llm.words import normalize_unicode, hash_words
from tillstar.sources.inputs import create_literal_df

ITEM_SCHEMA = "item_id long, question string, answer string"


def test_hash_words_splits_on_punctuation_and_ignores_case():
    texts = [
        "Ab, ab AB—“ab”",
        "",
        "extraordinarily-long EXTRAORDINARILY extraordinarilY extraordinarilx",
        "Été été",
    ]
    words = hash_words(pa.array(["skipped", *texts])[1:])
    assert words.offsets.tolist() == [0, 4, 4, 9, 11]
    assert sorted(Counter(words.hashes.tolist()).values()) == [1, 1, 2, 3, 4]


@pytest.mark.parametrize("block_size", [1, 3, 16])
def test_block_max_wand_matches_brute_force_scoring(block_size):
    rng = np.random.default_rng(block_size)
    items = [
        splitmix64_mix(rng.zipf(1.3, rng.integers(0, 30)).astype(np.uint64) % 90 + 1)
        for _ in range(150)
    ]
    lengths = np.array(list(map(len, items)))
    index = InvertedIndex(
        np.concatenate(items), lengths, np.ceil(0.6 * lengths), block_size
    )
    query_terms = [
        np.unique(rng.integers(0, len(index.vocabulary), rng.integers(1, 50)))
        for _ in range(120)
    ]

    doc_freq = Counter(term for item in items for term in set(item.tolist()))
    expected = {}
    for query, terms in enumerate(query_terms):
        for item_id, item in enumerate(items):
            norm = K1 * (1 - B + B * len(item) / lengths.mean())
            score = 0
            for term, term_freq in Counter(
                item[np.isin(item, index.vocabulary.hashes[terms])].tolist()
            ).items():
                idf = math.log(
                    1 + (len(items) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
                )
                score += idf * term_freq * (K1 + 1) / (term_freq + norm)
            if score and score >= index.thresholds[item_id] * (1 - 1e-9):
                expected[query, item_id] = score

    query, item, score = index.search(
        np.repeat(np.arange(len(query_terms)), list(map(len, query_terms))),
        np.concatenate(query_terms),
    )
    assert len(expected) > 100 and len(query) == len(expected)
    assert dict(zip(zip(query.tolist(), item.tolist()), score)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 300])
def test_classifies_each_leak_type(spark, index_bytes):
    question = generate_text("question", 30)
    answer = generate_text("answer", 12)
    edited_words = question.split()
    edited_words[14] = "changed"
    items_df = create_literal_df(
        spark,
        [
            (1, question, answer),
            (2, generate_text("other", 30), None),
            (3, "too short", None),
        ],
        ITEM_SCHEMA,
    )
    rows = [
        f"{generate_text(0, 5000)} {question}? {answer}. {generate_text(1, 300)}",
        question.upper().replace(" ", ",\n") + f" {generate_text(2)}",
        f"{generate_text(3)} {answer}",
        " ".join([generate_text(4), *question.split()[5:18], generate_text(5)]),
        " ".join([*edited_words, "Answer:", answer]),
        " ".join([generate_text(6), *question.split()[:12], "too short"]),
        " ".join(sorted(f"{question} {answer}".split())),
    ]
    leaks_df = find_leaks(documents(spark, rows), items_df, index_bytes=index_bytes)
    assert_same_rows(
        leaks_df.drop("bm25_score"),
        [
            (0, 1, 42, 1.0, 1.0, "question_and_answer"),
            (1, 1, 30, 1.0, 0.0, "question"),
            (2, 1, 12, 0.0, 1.0, "answer"),
            (3, 1, 13, 13 / 30, 0.0, "fragment"),
            (4, 1, 41, 29 / 30, 1.0, "question_and_answer"),
        ],
    )
    clean_df = drop_contaminated(
        documents(spark, rows), items_df, index_bytes=index_bytes
    )
    assert_same_rows(clean_df.select("doc_id"), [(5,), (6,)])


def test_short_items_match_only_with_both_question_and_answer(spark):
    # These quiz items and the documents that contain them are synthetic.
    novel = "Who wrote the novel Pride and Prejudice?"
    choice = "Is Oslo or Rome further north?"
    texts = [
        f"{novel} Answer: Jane Austen",
        "Capital of Peru? Lima",
        f"{choice} Oslo",
        "Hund? Answer: dog",
    ]
    items_df = split_benchmark_items(
        create_literal_df(spark, enumerate(texts), "item_id long, text string")
    )
    leaks = [
        f"{novel} Jane Austen",
        f"{novel} It was Jane Austen.",
        texts[1],
        f"{choice} Surely Oslo.",
        "Hund: dog",
    ]
    clean = [
        novel,
        f"{novel} {generate_text(2, 200)} Jane Austen",
        "the capital of Peru is not far from Lima",
        choice,
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(0, 125)} {text} {generate_text(1)}"
            for text in leaks + clean
        ],
    )
    leaks_df = (
        find_leaks(docs_df, items_df)
        .filter("leaked = 'question_and_answer'")
        .select("doc_id", "item_id", "matched_words")
    )
    assert_same_rows(leaks_df, [(0, 0, 9), (1, 0, 9), (2, 1, 4), (3, 2, 7), (4, 3, 2)])
    assert_same_rows(
        drop_contaminated(docs_df, items_df).select("doc_id"), [(5,), (6,), (7,), (8,)]
    )


def test_detects_13_gram_overlap_at_any_offset(spark):
    rng = random.Random(0)
    items = [
        generate_text(f"item {item_id}", rng.randint(13, 300)) for item_id in range(60)
    ]
    rows = []
    for doc_id in range(300):
        words = items[doc_id % 60].split()
        start = rng.randint(0, len(words) - 13)
        rows.append(
            " ".join(
                [
                    generate_text(doc_id, doc_id),
                    *words[start : start + 13],
                    generate_text(-doc_id, doc_id % 7),
                ]
            )
        )
    leaks_df = find_leaks(
        documents(spark, rows),
        create_literal_df(
            spark, [(*item, None) for item in enumerate(items)], ITEM_SCHEMA
        ),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(doc_id, doc_id % 60) for doc_id in range(300)],
    )


def test_sample_leaks_match_brute_force_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    item_ngrams = {
        item["item_id"]: extract_ngrams(item["text"])
        for item in read_sample_rows(sample_dir, "benchmark")
    }
    doc_ngrams = {
        row["doc_id"]: extract_ngrams(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, item_id)
        for doc_id in doc_ngrams
        for item_id in item_ngrams
        if item_ngrams[item_id] & doc_ngrams[doc_id]
    ]
    assert expected
    assert_same_rows(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Why? So. ANSWER: This.",
        "Who? What? It. Is",
        "First. Second. Third.",
        "Only one.",
        None,
    ]
    assert_same_rows(
        split_benchmark_items(
            create_literal_df(spark, enumerate(texts), "item_id long, text string")
        ),
        [
            (0, "Why? So. ANSWER:", " This."),
            (1, "Who? What? ", "It. Is"),
            (2, "First. Second. ", "Third."),
            (3, "Only one.", ""),
            (4, "", ""),
        ],
    )


def test_handles_edge_case_rows_and_empty_tables(spark, odd_documents, no_documents):
    tail = " ".join(generate_text(7, 70_000).split()[-20:])
    items_df = create_literal_df(
        spark,
        [
            (1, generate_text(8), None),
            (None, None, generate_text(11)),
            (2, None, None),
            (3, tail, ""),
        ],
        ITEM_SCHEMA,
    )
    leaks_df = find_leaks(odd_documents, items_df)
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [(8, 1), (8, 1), (9, 1), (None, None), (7, 3)],
    )
    clean_rows = [
        row
        for row in collect_dicts(odd_documents)
        if row["doc_id"] not in (7, 8, 9) and row["text"] != generate_text(11)
    ]
    assert_same_rows(drop_contaminated(odd_documents, items_df), clean_rows)
    assert drop_contaminated(odd_documents, items_df.limit(0)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert find_leaks(no_documents, items_df).isEmpty()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(max_codepoint=0x3FF, exclude_characters="\xad")
            | st.sampled_from("ﬁＡ漢")
        )
    )
)
def test_batch_normalization_matches_per_text_nfkc(texts):
    expected = [unicodedata.normalize("NFKC", text) for text in texts]
    assert (
        normalize_unicode(pa.array(["ﬁrst, skipped", *texts])[1:]).to_pylist()
        == expected
    )


def test_detects_leaks_in_unicode_variants_and_unspaced_scripts(spark):
    question = "村里最老的木桥是由谁在哪一年修建的？"
    answer = "是一位姓林的木匠在三百年前修建的。"
    english_item = "What is the official name of the fifth office in the café district? The first floor office."
    items_df = split_benchmark_items(
        create_literal_df(
            spark,
            [(1, question + answer), (2, english_item)],
            "item_id long, text string",
        )
    )
    rows = [
        f"今天的题目是{question}{answer}谢谢大家",
        f"请问{question[:-1]}呢",
        unicodedata.normalize("NFD", english_item)
        .replace("fi", "ﬁ")
        .replace("fl", "ﬂ"),
        english_item.replace("ff", "f\xadf").replace("th", "t\u200bh"),
        "村里的木匠今年修建了一座新桥，大家都很高兴。",
    ]
    full_leak = "question_and_answer"
    leaks_df = find_leaks(documents(spark, rows), items_df).select(
        "doc_id", "item_id", "leaked"
    )
    assert_same_rows(
        leaks_df,
        [(0, 1, full_leak), (1, 1, "question"), (2, 2, full_leak), (3, 2, full_leak)],
    )
