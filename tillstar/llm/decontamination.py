"""Finding benchmark items in training documents: BM25 retrieval for every passage, then an overlap check.

The test items are indexed by word pairs and the index is sent to the documents, which are read once and
never shuffled. The retrieval threshold derives from the overlap rule, so it only saves work: a passage
that meets the rule is always retrieved.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillstar.llm.arrays import iter_batch_slices, ranges
from tillstar.llm.bm25 import InvertedIndex
from tillstar.llm.tasks import (
    get_bytes_and_offsets,
    sanitize_text,
    share,
    prepare_texts,
)
from tillstar.llm.words import Passages, HashedWords, normalize_unicode, hash_words
from tillstar.sources.scratch import materialize

_BATCH_BYTES = 2 << 20
_ANSWER_MARKER = r"\banswer\s*:"
_CONTAMINATION_FIELDS = {
    "item_id": pa.int64(),
    "bm25_score": pa.float64(),
    "matched_words": pa.int64(),
    "question_overlap": pa.float64(),
    "answer_overlap": pa.float64(),
    "leaked": pa.string(),
}
_LEAK_LIST_TYPE = pa.list_(pa.struct(_CONTAMINATION_FIELDS))


@dataclass(frozen=True)
class ContaminationRule:
    """Criteria for matching an item in a document. Case, punctuation, whitespace and Unicode form are ignored.

    A word of the item is *matched* if it is part of an n-gram of ``run_words`` words that also occurs in the document.
    The question or answer has leaked if at least ``part_share`` of its words are matched, provided that the item
    has ``evidence_words`` matched words or is fully matched. Otherwise, ``fragment_words`` matched words
    count as a leaked fragment. The matches must fall within one passage of ``passage_words`` words.

    Regardless of length, the question and answer have also leaked if a passage contains both verbatim. A question
    shorter than one n-gram may be a common phrase, so its answer must follow immediately. An "Answer:" marker
    between the two is not counted as part of either.
    """

    run_words: int = 5
    part_share: float = 0.8
    evidence_words: int = 10
    fragment_words: int = 13
    passage_words: int = 128


def split_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split the ``text`` of each ``item_id`` into ``question`` and ``answer``.

    The answer is the text after the last "Answer:", falling back to the text after the last question mark,
    then to the last sentence. A single sentence has an empty answer.
    """
    text = sanitize_text("text")
    delimiters = (_ANSWER_MARKER, r"(?:\?\s|？)", r"(?:[.!]\s|[。！])")
    candidates = (
        nullif(regexp_extract(text, rf"(?is)^(.*{delimiter})\s*\S", 1), lit(""))
        for delimiter in delimiters
    )
    with_question = benchmark.select(
        "item_id", text, coalesce(*candidates, text).alias("question")
    )
    return with_question.selectExpr(
        "item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per document and item (``item_id``, ``question``, ``answer``) that the document contains.

    The columns are ``doc_id``, ``item_id``, the best passage's ``bm25_score``, ``matched_words``, ``question_overlap``,
    ``answer_overlap`` (null for a part with no words) and ``leaked``, which is one of ``question_and_answer``,
    ``question``, ``answer`` or ``fragment``. Clean documents produce no rows.

    Each index holds about ``index_bytes`` of item text, which limits how much is collected and broadcast. Larger
    benchmarks are searched in multiple passes. Null texts are treated as empty. Empty texts never match, nor does a
    standalone question or answer shorter than ``rule.run_words``. Texts are never truncated. Duplicate documents
    and items are each reported, null ids are preserved, and the result is empty if either input is empty.
    Other columns are ignored.
    """
    texts = prepare_texts(documents)
    results = (
        texts.select("doc_id", inline(leak_udf("text")))
        for leak_udf in _build_leak_finders(items, rule, index_bytes)
    )
    return reduce(DataFrame.union, results)


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns. Null and empty texts are kept.

    The remaining documents are materialized between passes so that a task never holds more than one index.
    """
    for pass_idx, leak_udf in enumerate(_build_leak_finders(items, rule, index_bytes)):
        remaining = materialize(documents, "partly_clean") if pass_idx else documents
        documents = remaining.where(size(leak_udf(sanitize_text("text"))) == 0)
    return documents


def _build_leak_finders(
    items: DataFrame, rule: ContaminationRule, index_bytes: int
) -> Iterator[Callable[[Column | str], Column]]:
    """Lazily build one UDF per index shard, each mapping a text column to an array of leaks."""
    full_text = concat_ws(
        " ", sanitize_text("question"), sanitize_text("answer")
    ).alias("text")
    question = regexp_replace(
        sanitize_text("question"), rf"(?i){_ANSWER_MARKER}\s*\z", ""
    ).alias("question")
    items = items.select(
        col("item_id").cast("long"), question, sanitize_text("answer"), full_text
    )
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / index_bytes
    )

    def build_shard_udf(shard_id: int) -> Callable[[Column | str], Column]:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        finder = share(items.sparkSession, _LeakFinder(shard_items, rule))

        @arrow_udf(from_arrow_type(_LEAK_LIST_TYPE))
        def detect_leaks(texts: pa.Array) -> pa.Array:
            batches = iter_batch_slices(get_bytes_and_offsets(texts)[1], _BATCH_BYTES)
            return pa.array(
                [
                    leaks
                    for batch in batches
                    for leaks in finder.value.leaks(texts[batch])
                ],
                _LEAK_LIST_TYPE,
            )

        return detect_leaks

    return map(build_shard_udf, range(num_shards))


class _LeakFinder:
    """A BM25 index over benchmark items, plus the data needed to verify candidate matches."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        question, answer, words = (
            hash_words(normalize_unicode(items[name].combine_chunks()))
            for name in ("question", "answer", "text")
        )
        self._words, self._offsets, self._runs = *words, words.ngrams(rule.run_words)

        lengths = np.diff(words.offsets)
        self._parts = part_lengths = np.diff([question.offsets, answer.offsets])
        min_part_words = np.floor(
            rule.part_share
            * np.where(part_lengths > 0, part_lengths, lengths).min(axis=0)
        ).astype(int)
        min_words = np.minimum(
            np.maximum(min_part_words, rule.evidence_words), lengths
        ).clip(max=rule.fragment_words)
        # Each contiguous span of n matched words contributes n - 1 bigrams.
        min_bigrams = min_words - min_words // rule.run_words
        has_both_parts = part_lengths.all(axis=0)
        min_bigrams = np.where(
            has_both_parts,
            np.minimum(min_bigrams, np.maximum(part_lengths.sum(axis=0) - 2, 1)),
            min_bigrams,
        )
        num_bigrams = np.where(
            has_both_parts | (lengths >= rule.run_words), lengths - 1, 0
        )
        terms = words.ngrams(2)[ranges(words.offsets[:-1], num_bigrams)]

        # A one-word question and answer copied without the marker share no bigram with their item, so add a skip-gram.
        needs_skipgram = (part_lengths == 1).all(axis=0) & (lengths == 3)
        end_words = words.hashes[
            (words.offsets[:-1][needs_skipgram, None] + [0, 2]).ravel()
        ]
        terms = np.insert(
            terms,
            np.cumsum(num_bigrams)[needs_skipgram],
            HashedWords(end_words, np.array([0, len(end_words)])).ngrams(2)[::2],
        )
        self._index = InvertedIndex(terms, num_bigrams + needs_skipgram, min_bigrams)

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Query the index with every passage, then verify each candidate against all passages that retrieved it."""
        words = hash_words(normalize_unicode(texts))
        passages = Passages.covering(words, self._rule.passage_words)
        queries = passages.terms(*self._index.vocabulary.find(words.ngrams(2)), size=2)
        candidates = defaultdict(dict)
        for passage, item, score in zip(*self._index.search(*queries)):
            candidates[passages.text[passage], item][passage] = score

        ngrams = words.ngrams(self._rule.run_words)
        leaks_by_row = [[] for _ in range(len(texts))]
        for (row, item), scores in candidates.items():
            spans = [
                slice(passages.start[passage], passages.stop[passage])
                for passage in scores
            ]
            is_verbatim = any(
                self._has_both_parts(item, words.hashes[span]) for span in spans
            )
            if overlap := self._verify(
                item, np.concatenate([ngrams[span] for span in spans]), is_verbatim
            ):
                leaks_by_row[row].append(
                    {
                        "item_id": self._ids[item],
                        "bm25_score": max(scores.values()),
                        **overlap,
                    }
                )
        return leaks_by_row

    def _has_both_parts(self, item: int, passage: np.ndarray) -> bool:
        """Return whether the passage contains non-overlapping verbatim matches of the question and the answer."""
        words, (question_len, answer_len) = (
            self._words[self._offsets[item] : self._offsets[item + 1]],
            self._parts[:, item],
        )
        if not question_len or not answer_len:
            return False
        question = words[:question_len]
        answer = words[-answer_len:]
        if question_len < self._rule.run_words:
            return bool(
                _find_phrase_offsets(words, passage)
                or _find_phrase_offsets(np.concatenate([question, answer]), passage)
            )
        answer_starts = _find_phrase_offsets(answer, passage)
        return any(
            not -answer_len < a_start - q_start < question_len
            for q_start in _find_phrase_offsets(question, passage)
            for a_start in answer_starts
        )

    def _verify(
        self, item: int, document_ngrams: np.ndarray, is_verbatim: bool
    ) -> dict | None:
        rule = self._rule
        item_ngrams = self._runs[self._offsets[item] : self._offsets[item + 1]]
        is_shared = np.isin(item_ngrams, document_ngrams) & (item_ngrams != 0)
        is_matched = np.convolve(is_shared, np.ones(rule.run_words, bool))[
            : len(item_ngrams)
        ]
        question_len, answer_len = self._parts[:, item]
        part_masks = {
            "question": is_matched[:question_len],
            "answer": is_matched[len(is_matched) - answer_len :],
        }
        for mask in part_masks.values():
            mask |= is_verbatim
        num_matched = int(is_matched.sum())

        overlaps = {name: mask.mean() for name, mask in part_masks.items() if len(mask)}
        has_evidence = is_verbatim or num_matched >= min(
            rule.evidence_words, len(is_matched)
        )
        leaked_parts = [
            name
            for name, overlap in overlaps.items()
            if has_evidence and overlap >= rule.part_share
        ]
        if not leaked_parts and num_matched < rule.fragment_words:
            return None
        overlap_fields = {
            f"{name}_overlap": overlap for name, overlap in overlaps.items()
        }
        return {
            "matched_words": num_matched,
            **overlap_fields,
            "leaked": "_and_".join(leaked_parts) or "fragment",
        }


def _find_phrase_offsets(phrase: np.ndarray, passage: np.ndarray) -> list[int]:
    """Return the start offset of every occurrence of the phrase in the passage."""
    candidates = np.flatnonzero(passage == phrase[0]).tolist()
    return [
        start
        for start in candidates
        if np.array_equal(passage[start : start + len(phrase)], phrase)
    ]
