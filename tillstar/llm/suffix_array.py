"""Find substrings that repeat across pages using a suffix array over the pages' concatenated tokens."""

from __future__ import annotations

import numpy as np

from tillstar.llm.arrays import distinct, segment_ids, run_start_mask
from tillstar.llm.words import HashedWords


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling (Manber and Myers, 1993).

    Returns the start positions in sorted suffix order and the interval id of each suffix. An interval is a run
    of adjacent suffixes whose longest common prefix is at least ``depth``.
    """
    sort_keys, prefix_length = tokens, 1
    while True:
        suffix_starts = np.argsort(sort_keys)
        interval_ids = np.cumsum(run_start_mask(sort_keys[suffix_starts])) - 1
        if prefix_length >= depth:
            return suffix_starts, interval_ids
        ranks = np.empty(len(tokens), np.int64)
        ranks[suffix_starts] = interval_ids + 1
        step = min(prefix_length, depth - prefix_length)
        sort_keys = ranks << 32
        prefix_length = prefix_length + step
        sort_keys[:-step] |= ranks[step:]


def find_repeated_substrings(
    pages: HashedWords, length: int, min_pages: float
) -> np.ndarray:
    """Return the ``HashedWords.ngrams`` hashes of ``length``-token substrings found on at least ``min_pages`` pages.

    Any longer repeat consists of overlapping substrings of this length, so they cover the same tokens.
    """
    suffix_starts, interval_ids = build_suffix_array(pages.hashes, length)
    page_indices = segment_ids(np.diff(pages.offsets))[suffix_starts]
    fits_in_page = suffix_starts + length <= pages.offsets[page_indices + 1]
    suffix_starts = suffix_starts[fits_in_page]
    interval_ids = interval_ids[fits_in_page]
    page_indices = page_indices[fits_in_page]
    page_counts = np.bincount(distinct(interval_ids << 32 | page_indices) >> 32)
    starts_frequent_interval = run_start_mask(interval_ids) & (
        page_counts[interval_ids] >= min_pages
    )
    return pages.ngrams(length)[suffix_starts[starts_frequent_interval]]
