"""Extract the main text of web pages by removing substrings that repeat across a host's pages.

Hosts are heavily skewed (one may hold a third of the crawl), so each host's pages are split into shards. The
result does not depend on the sharding. A host may also have any number of templates, so a repeated substring
does not need to appear on a minimum fraction of the host's pages:

1. Count every substring outside ``<article>`` paragraphs across the whole host, and send each count back to the
   shards that contain the substring.
2. Identify each page's template by the most heavily repeated block outside its article. The host as a whole is
   treated as an additional template.
3. In each shard, build a suffix array over each template's pages, paragraphs included, to find candidate repeats.
4. In every shard, count the pages containing each candidate of its templates, giving exact counts per template.
5. On each page, drop the blocks covered by repeats and keep the unique runs around the article.

Pages are parsed, compressed and shuffled once; all steps reuse that shuffle. Shards emit candidates at three
quarters of the required page fraction, so for any qualifying substring the reported counts sum to at least a
quarter of the threshold. Pruning at that level bounds the candidates per template: the number of substrings on
1/40 of its pages is at most 40 times the average token count per page.

Repetition alone cannot clean a single-page host or distinguish a reader's comment from the article, so markup
that identifies an element as boilerplate or content is also used.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.arrays import (
    Vocabulary,
    distinct,
    lengths_to_offsets,
    ranges,
    segment_sums,
)
from tillstar.llm.html_blocks import Block, parse_html_blocks
from tillstar.llm.joins import materialize_keys
from tillstar.llm.suffix_array import find_repeated_substrings
from tillstar.llm.tasks import sanitize_text
from tillstar.llm.unique_runs import Coverage, is_declared_prose, main_blocks
from tillstar.llm.words import HashedWords, hash_words
from tillstar.operators.sizing import repartition_if_small

_SHARD_KEY = ["host", "shard"]
_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_FAN_OUT = 1024
_REPEAT_COLUMNS = ["substring", "pages"]
_TEMPLATE_REPEAT_COLUMNS = ["template", "template_pages", *_REPEAT_COLUMNS]

# Sentinel for a substring present on every page; its template covers the whole host.
_ALL_PAGES_TEMPLATE = 0


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying repeats as boilerplate. Tokens are words, plus a tag before each block.

    A substring of ``min_tokens`` tokens is *common* if it appears on at least ``min_pages`` pages of its host,
    regardless of host size. A block is dropped if common substrings cover at least half of it. Articles
    legitimately share lines and passages, so their paragraphs are dropped only if covered by *universal*
    substrings, and only if other paragraphs remain. A substring is universal if it appears on at least twice
    ``min_pages`` pages and on ``universal_share`` of the template's or host's pages. When choosing between
    ``<article>`` elements, text counts as repeated if it is universal or on ``common_share`` of the host's pages.
    """

    min_tokens: int = 6
    min_pages: int = 3
    common_share: float = 0.1
    universal_share: float = 0.8


def extract_main_text(
    pages: DataFrame, rule: BoilerplateRule = BoilerplateRule(), shard_pages: int = 256
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``blocks`` (the main text's paragraphs, in order) for each page.

    ``shard_pages`` is the approximate number of pages a task holds at a time. A null or empty ``html`` yields no
    blocks, and pages are never truncated. Pages with no host in their ``url`` are grouped as one host. Duplicate
    rows are returned and counted separately, null ids are preserved, other columns are ignored, and empty input
    returns no rows. If two runs of text score equally, the first is chosen as the article.
    """
    shards = (
        _parse_and_shard_pages(pages, shard_pages)
        .repartition(*_SHARD_KEY)
        .groupBy(*_SHARD_KEY)
    )

    def count_substrings(shard: pa.Table) -> pa.Table:
        parsed = _Shard(shard, rule)
        ngrams = parsed.undeclared_substrings()
        page_counts = _count_pages_per_substring(
            ngrams[ngrams != 0], ngrams, parsed.pages.offsets
        )
        return _build_shard_table(
            shard, _REPEAT_COLUMNS, [page_counts, ([_ALL_PAGES_TEMPLATE], [len(shard)])]
        )

    def find_candidates(shard: pa.Table, shard_repeats: pa.Table) -> pa.Table:
        parsed, results = _Shard(shard, rule), []
        min_pages = rule.min_pages if shard["shards"][0].as_py() == 1 else 1
        for (template, template_pages), page_indices in parsed.templates(
            shard_repeats
        ).items():
            if len(page_indices) >= min_pages:
                min_share = (
                    rule.common_share
                    if template == _ALL_PAGES_TEMPLATE
                    else rule.universal_share
                )
                tokens = parsed.tokens_of(page_indices)
                threshold = max(0.75 * min_share * len(page_indices), min_pages)
                substrings = find_repeated_substrings(
                    tokens, rule.min_tokens, threshold
                )
                results.append(
                    (
                        template,
                        template_pages,
                        *_count_pages_per_substring(
                            substrings, tokens.ngrams(rule.min_tokens), tokens.offsets
                        ),
                    )
                )
        return _build_shard_table(shard, _TEMPLATE_REPEAT_COLUMNS, results)

    def count_candidates(shard: pa.Table, shard_repeats: pa.Table) -> pa.Table:
        parsed = _Shard(shard, rule)
        template_candidates = _group_substrings_by_template(shard_repeats)
        results = []
        for (template, template_pages), page_indices in parsed.templates(
            shard_repeats
        ).items():
            if template in template_candidates:
                results.append(
                    (
                        template,
                        template_pages,
                        *parsed.page_counts(
                            template_candidates[template][0], template, page_indices
                        ),
                    )
                )
        return _build_shard_table(shard, _TEMPLATE_REPEAT_COLUMNS, results)

    def remove_boilerplate(shard: pa.Table, shard_repeats: pa.Table) -> pa.Table:
        parsed = _Shard(shard, rule)
        blocks = pa.array(
            map(main_blocks, parsed.blocks, parsed.coverage(shard_repeats)),
            pa.list_(pa.string()),
        )
        return shard.select(["page_id", "url"]).append_column("blocks", blocks)

    repeats = (
        shards.applyInArrow(count_substrings, _build_shard_schema(_REPEAT_COLUMNS))
        .withColumn(
            "pages", F.sum("pages").over(Window.partitionBy("host", "substring"))
        )
        .filter(
            (col("pages") >= rule.min_pages) | (col("substring") == _ALL_PAGES_TEMPLATE)
        )
    )
    required_share = when(
        col("template") == _ALL_PAGES_TEMPLATE, rule.common_share
    ).otherwise(rule.universal_share)
    candidates = shards.cogroup(repeats.groupBy(*_SHARD_KEY)).applyInArrow(
        find_candidates, _build_shard_schema(_TEMPLATE_REPEAT_COLUMNS)
    )
    with_candidates = shards.cogroup(
        _replicate_repeats_to_shards(repeats, candidates, 1, required_share / 4)
    )
    candidate_counts = with_candidates.applyInArrow(
        count_candidates, _build_shard_schema(_TEMPLATE_REPEAT_COLUMNS)
    ).filter("pages > 0")
    with_templates = shards.cogroup(
        _replicate_repeats_to_shards(
            repeats, candidate_counts, rule.min_pages, required_share
        )
    )
    return with_templates.applyInArrow(
        remove_boilerplate, "page_id long, url string, blocks array<string>"
    )


def _parse_and_shard_pages(pages: DataFrame, shard_pages: int) -> DataFrame:
    """Parse each page into compressed blocks and add its host, its shard and the host's shard count, ``shards``."""
    host = xxhash64(
        lower(regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))
    ).alias("host")
    pages = pages.select(
        col("page_id").cast("long"), "url", host, sanitize_text("html")
    )
    host_sizes = pages.groupBy("host").agg(count("*").alias("host_pages"))
    large_hosts = materialize_keys(
        host_sizes.filter(col("host_pages") > shard_pages), "large_hosts"
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(1).compress
        for batch in batches:
            blocks = [
                compress(
                    pickle.dumps(list(map(tuple, parse_html_blocks(html.as_py()))))
                )
                for html in batch["html"]
            ]
            yield batch.drop_columns("html").append_column(
                "blocks", pa.array(blocks, pa.binary())
            )

    salted = repartition_if_small(pages).withColumn(
        "shard", xxhash64("page_id", "url", "html")
    )
    parsed = salted.mapInArrow(
        parse_batches, "page_id long, url string, host long, shard long, blocks binary"
    )
    return (
        parsed.join(large_hosts, "host", "left")
        .withColumn("shards", coalesce(ceil(col("host_pages") / shard_pages), lit(1)))
        .withColumn("shard", pmod("shard", "shards"))
        .drop("host_pages")
    )


def _replicate_repeats_to_shards(
    repeats: DataFrame, counts: DataFrame, min_pages: int, min_share: Column
) -> GroupedData:
    """Group ``repeats`` by shard, joined with each template's list of substrings whose ``counts`` meet the thresholds.

    The lists are replicated in two stages so that no single task has to produce every copy.
    """
    template_key = ["host", "shards", "template"]
    template_repeats = (
        counts.groupBy(*template_key, "template_pages", "substring")
        .agg(F.sum("pages").alias("pages"))
        .filter(
            col("pages") >= greatest(lit(min_pages), min_share * col("template_pages"))
        )
        .groupBy(*template_key)
        .agg(collect_list(struct(*_REPEAT_COLUMNS)).alias("listed"))
        .selectExpr(
            "host AS owner",
            "template",
            "listed",
            f"explode(sequence(0L, shards DIV {_FAN_OUT})) AS span",
        )
    )
    # Use null-safe equality: plain equality would push a not-null filter into repeats and make Spark recompute them.
    join_condition = expr(
        f"host <=> owner AND substring <=> template AND shard DIV {_FAN_OUT} <=> span"
    )
    return (
        repeats.join(template_repeats, join_condition, "left")
        .drop("owner", "span")
        .groupBy(*_SHARD_KEY)
    )


def _build_shard_schema(column_names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in [*_SHARD_KEY, "shards", *column_names])


def _build_shard_table(
    shard: pa.Table, column_names: list[str], chunks: list[tuple]
) -> pa.Table:
    """Concatenate ``chunks`` into a table, prefixing each row with the shard's ``host``, ``shard`` and ``shards``."""
    expanded_chunks = [
        np.broadcast_arrays(*(np.asarray(column, np.uint64) for column in chunk))
        for chunk in chunks
    ]
    columns = np.hstack(
        [np.zeros((len(column_names), 0), np.uint64), *expanded_chunks]
    ).view(np.int64)
    shard_columns = {
        name: pa.repeat(shard[name][0], columns.shape[1])
        for name in [*_SHARD_KEY, "shards"]
    }
    return pa.table({**shard_columns, **dict(zip(column_names, columns))})


def _count_pages_per_substring(
    substrings: np.ndarray, ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct substrings and the number of pages whose ``ngrams`` contain each one."""
    vocabulary = Vocabulary(substrings)
    positions, vocab_ids = vocabulary.find(ngrams)
    ids_once_per_page = (
        distinct(vocab_ids << 32 | np.searchsorted(offsets, positions, "right")) >> 32
    )
    return vocabulary.hashes, np.bincount(ids_once_per_page, minlength=len(vocabulary))


def _lookup_page_counts(
    ngrams: np.ndarray, substrings: np.ndarray, page_counts: np.ndarray
) -> np.ndarray:
    """Return the page count of each n-gram, or zero if it is not in ``substrings``."""
    counts, (positions, vocab_ids) = np.zeros(len(ngrams), np.int64), Vocabulary(
        substrings
    ).find(ngrams)
    counts[positions] = page_counts[np.argsort(substrings)][vocab_ids]
    return counts


def _group_substrings_by_template(
    shard_repeats: pa.Table,
) -> dict[int, list[np.ndarray]]:
    """Map each template to its listed substrings and their page counts."""
    rows = shard_repeats.filter(pc.is_valid(shard_repeats["template"]))
    repeat_arrays = (
        list(map(_to_uint64, repeats.values.flatten())) for repeats in rows["listed"]
    )
    return dict(zip(_to_uint64(rows["template"]).tolist(), repeat_arrays))


def _to_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


class _Shard:
    """The parsed blocks and concatenated token streams of a shard's pages."""

    def __init__(self, rows: pa.Table, rule: BoilerplateRule):
        self._rule = rule
        decompress = zstandard.ZstdDecompressor().decompress
        self.blocks = [
            list(map(Block._make, pickle.loads(decompress(page))))
            for page in rows["blocks"].to_pylist()
        ]
        self._first_blocks = lengths_to_offsets(
            np.array(list(map(len, self.blocks)), np.int64)
        )
        tagged_texts = [
            f"{block.tag} {block.text}" for page in self.blocks for block in page
        ]
        self._tokens = hash_words(pa.array(tagged_texts, pa.large_string()))
        self.pages = HashedWords(
            self._tokens.hashes, self._tokens.offsets[self._first_blocks]
        )
        self._grams = self._main_grams = self.pages.ngrams(rule.min_tokens)
        self._declared = np.array(
            [is_declared_prose(block) for page in self.blocks for block in page], bool
        )

    def undeclared_substrings(self) -> np.ndarray:
        """Return the substring hash starting at each token, or zero if it lies entirely in ``<article>`` paragraphs."""
        return self._touching(~self._declared)

    def page_counts(
        self, substrings: np.ndarray, template: int, page_indices: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the substrings and the number of the template's pages that contain each one.

        Except for the host-wide template, only main text is counted. Otherwise an ad quoting an article would
        cause the quoted passage to be removed from that article.
        """
        ngrams = self._grams if template == _ALL_PAGES_TEMPLATE else self._main_grams
        return _count_pages_per_substring(
            substrings,
            ngrams[self._positions(page_indices)],
            self._offsets(page_indices),
        )

    def tokens_of(self, page_indices: list[int]) -> HashedWords:
        """Return the token streams of the given pages."""
        return HashedWords(
            self.pages.hashes[self._positions(page_indices)],
            self._offsets(page_indices),
        )

    def templates(self, shard_repeats: pa.Table) -> dict[tuple[int, int], list[int]]:
        """Group page indices by template, keyed by its identifying substring and that substring's host page count.

        Among the common blocks outside a page's main text, the one with the highest total repeat count is chosen,
        and its most frequent substring identifies the template. Substrings that are universal on the host are
        ignored because they cannot distinguish templates.
        """
        host_pages, counts = self._host_counts(shard_repeats)
        pages_by_template = defaultdict(
            list, {(_ALL_PAGES_TEMPLATE, host_pages): list(range(len(self.blocks)))}
        )
        non_universal_counts = counts * (counts < self._universal_pages(host_pages))
        offsets = self._tokens.offsets
        weights = segment_sums(non_universal_counts, offsets).tolist()
        is_main = np.zeros(len(self._declared), bool)
        for page, coverage in enumerate(
            self._coverage(counts, counts > non_universal_counts, host_pages)
        ):
            blocks, first_block = self.blocks[page], int(self._first_blocks[page])
            repeated_blocks = [
                i
                for i, cov in enumerate(coverage, first_block)
                if weights[i] and cov.common and not cov.universal
            ]
            main_texts = set(main_blocks(blocks, coverage) if repeated_blocks else ())
            is_main[first_block : first_block + len(blocks)] = [
                block.text in main_texts for block in blocks
            ]
            if boilerplate_blocks := [i for i in repeated_blocks if not is_main[i]]:
                top_block = max(boilerplate_blocks, key=weights.__getitem__)
                span = slice(offsets[top_block], offsets[top_block + 1])
                max_count = non_universal_counts[span].max()
                pages_by_template[
                    int(
                        self._grams[span][non_universal_counts[span] == max_count].min()
                    ),
                    int(max_count),
                ].append(page)
        self._main_grams = self._touching(is_main)
        return {
            key: pages
            for key, pages in pages_by_template.items()
            if key[1] >= min(self._universal_pages(0), host_pages)
        }

    def coverage(self, shard_repeats: pa.Table) -> list[list[Coverage]]:
        """Compute the coverage of each page's blocks from the host-level and template-level repeats."""
        (host_pages, counts), template_repeats = self._host_counts(
            shard_repeats
        ), _group_substrings_by_template(shard_repeats)
        is_universal = np.zeros(len(counts), bool)
        for (template, template_pages), page_indices in self.templates(
            shard_repeats
        ).items():
            if template in template_repeats:
                positions = self._positions(page_indices)
                template_counts = _lookup_page_counts(
                    self._grams[positions], *template_repeats[template]
                )
                positions = positions[template_counts > 0]
                template_counts = template_counts[template_counts > 0]
                # The host-wide template is processed first. A passage quoted often on the host can dominate a small
                # template by chance, so a template must exceed the host's rate by four standard deviations.
                noise_threshold = (
                    0
                    if template == _ALL_PAGES_TEMPLATE
                    else template_pages * counts[positions] / host_pages
                    + 2 * template_pages**0.5
                )
                is_universal[positions] |= template_counts >= np.maximum(
                    self._universal_pages(template_pages), noise_threshold
                )
                counts[positions] = np.maximum(counts[positions], template_counts)
        return self._coverage(counts, is_universal, host_pages)

    def _touching(self, block_mask: np.ndarray) -> np.ndarray:
        overlaps = np.repeat(block_mask, np.diff(self._tokens.offsets))
        for _ in range(self._rule.min_tokens - 1):
            overlaps[:-1] = overlaps[:-1] | overlaps[1:]
        return self._grams * overlaps

    def _offsets(self, page_indices: list[int]) -> np.ndarray:
        return lengths_to_offsets(np.diff(self.pages.offsets)[page_indices])

    def _positions(self, page_indices: list[int]) -> np.ndarray:
        return ranges(
            self.pages.offsets[page_indices], np.diff(self.pages.offsets)[page_indices]
        )

    def _universal_pages(self, num_pages: int) -> float:
        return max(2 * self._rule.min_pages, self._rule.universal_share * num_pages)

    def _host_counts(self, shard_repeats: pa.Table) -> tuple[int, np.ndarray]:
        """Return the host's page count and, per token, how many pages repeat its ``undeclared_substrings`` entry."""
        substrings = _to_uint64(shard_repeats["substring"])
        page_counts = shard_repeats["pages"].to_numpy()
        is_substring = substrings != _ALL_PAGES_TEMPLATE
        return page_counts[~is_substring].item(), _lookup_page_counts(
            self.undeclared_substrings(),
            substrings[is_substring],
            page_counts[is_substring],
        )

    def _coverage(
        self, counts: np.ndarray, is_universal: np.ndarray, host_pages: int
    ) -> list[list[Coverage]]:
        """Compute the coverage of each page's blocks from per-token substring page counts and universal flags."""
        starts = np.flatnonzero(counts)
        universal_starts = np.flatnonzero(is_universal)
        token_page_counts, universal_mask = np.ones(len(counts)), np.zeros(
            len(counts), bool
        )
        for shift in range(self._rule.min_tokens):
            token_page_counts[starts + shift] = np.maximum(
                token_page_counts[starts + shift], counts[starts]
            )
            universal_mask[universal_starts + shift] = True

        # A block's tag helps detect repeats, but only counts toward coverage if the block has no words.
        tag_positions, sizes = self._tokens.offsets[:-1], np.diff(self._tokens.offsets)
        token_page_counts, universal_mask = np.delete(
            token_page_counts, tag_positions[sizes > 1]
        ), np.delete(universal_mask, tag_positions[sizes > 1])
        sizes = np.maximum(sizes - 1, 1)
        # Duplicates of an article split each word's weight. Words that appear on every page score almost zero.
        uniqueness = (1 - token_page_counts / (host_pages + 0.01)) / token_page_counts
        common_ratio, universal_ratio, uniqueness = (
            segment_sums(values.astype(float), lengths_to_offsets(sizes)) / sizes
            for values in (token_page_counts > 1, universal_mask, uniqueness)
        )
        block_coverage = list(
            map(
                Coverage,
                (common_ratio >= 0.5).tolist(),
                (universal_ratio >= 0.5).tolist(),
                uniqueness.tolist(),
            )
        )
        return [
            block_coverage[start:stop]
            for start, stop in zip(self._first_blocks, self._first_blocks[1:])
        ]
