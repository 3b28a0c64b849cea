"""A BM25 inverted index that finds all items above a threshold with block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Unlike top-k retrieval,
this uses a fixed threshold, and cursor advancement is vectorized across a batch of queries.
"""

from __future__ import annotations

import numpy as np

from tillstar.llm.arrays import (
    Vocabulary,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_start_mask,
)

K1 = 1.2
B = 0.75

# Scores are normalized by their item's threshold. The tolerance prevents rounding errors from dropping a hit.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-6


class InvertedIndex:
    """Posting lists over zero-indexed items, built from their concatenated hashed ``terms`` and their ``lengths``.

    An item's threshold is the minimum BM25 score of any ``min_matches[item]`` of its term occurrences,
    so a query that matches at least that many is guaranteed to retrieve it.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        min_matches: np.ndarray,
        block_size: int = 16,
    ):
        self.vocabulary = Vocabulary(terms)
        self._end = len(lengths)
        item_ids = segment_ids(lengths)
        occurrence_keys = self._key(self.vocabulary.find(terms)[1], item_ids)

        # Terminate each posting list with a zero-weight sentinel, one past the last item.
        sentinel_keys = self._key(np.arange(len(self.vocabulary)), self._end)
        self._keys, term_freq = np.unique(
            np.concatenate([occurrence_keys, sentinel_keys]), return_counts=True
        )
        term_ids, self._items = np.divmod(self._keys, self._end + 1)
        list_sizes = np.bincount(term_ids)
        self._list_starts = lengths_to_offsets(list_sizes)[:-1]

        doc_freq = list_sizes[term_ids] - 1
        idf = np.log1p((self._end - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = (
            np.append(lengths, 0)[self._items] * self._end / max(len(terms), 1)
        )
        impacts = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )

        occurrence_scores = (impacts / term_freq)[
            np.searchsorted(self._keys, occurrence_keys)
        ]
        is_lowest = ranges(0, lengths) < min_matches[item_ids]
        self.thresholds = np.bincount(
            item_ids,
            occurrence_scores[np.lexsort((occurrence_scores, item_ids))] * is_lowest,
            self._end,
        )
        self._weights = impacts / np.append(self.thresholds, np.inf)[self._items]
        self._list_max = np.maximum.reduceat(self._weights, self._list_starts)

        block_starts = np.flatnonzero(
            (ranges(0, list_sizes) % block_size == 0) | (self._items == self._end)
        )
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_keys = np.maximum.reduceat(self._keys, block_starts)
        self._block_last = self._block_keys % (self._end + 1)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each ``(query, item, score)`` meeting the item's threshold, given distinct ``(query, term)`` pairs."""
        hits = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        cursors = self._items[self._list_starts[term_ids]]
        while len(query_ids):
            order = np.argsort(self._key(query_ids, cursors))
            query_ids = query_ids[order]
            term_ids = term_ids[order]
            cursors = cursors[order]
            is_start = run_start_mask(query_ids)
            starts = np.flatnonzero(is_start)
            group = np.cumsum(is_start) - 1

            # Items before the pivot cannot qualify, even with the maximum score of every list that may contain them.
            upper_bound = np.cumsum(self._list_max[term_ids])
            upper_bound -= np.append(0, upper_bound)[starts][group]
            pivots = np.minimum.reduceat(
                np.where(
                    upper_bound >= _THRESHOLD_TOLERANCE_FACTOR, cursors, self._end
                ),
                starts,
            )
            pivot = pivots[group]
            leading = np.flatnonzero((cursors <= pivot) & (pivot < self._end))

            # The maxima of the blocks that may contain the pivot give a tighter bound without reading postings.
            pivot_keys = self._key(term_ids[leading], pivot[leading])
            block = np.searchsorted(self._block_keys, pivot_keys)
            is_candidate = (
                np.bincount(group[leading], self._block_max[block], len(starts))
                >= _THRESHOLD_TOLERANCE_FACTOR
            )

            should_score = is_candidate[group[leading]]
            scores = np.bincount(
                group[leading[should_score]],
                self._weight_at(pivot_keys[should_score]),
                len(starts),
            )
            hit_idx = np.flatnonzero(scores >= _THRESHOLD_TOLERANCE_FACTOR)
            hits.append(
                (
                    query_ids[starts[hit_idx]],
                    pivots[hit_idx],
                    scores[hit_idx] * self.thresholds[pivots[hit_idx]],
                )
            )

            # A bound below the threshold stays valid until one of its blocks ends or another list's cursor is reached.
            cursors[leading] = self._block_last[block] + 1
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(cursors, starts)
            ).clip(max=self._end)
            next_postings = np.searchsorted(
                self._keys, self._key(term_ids[leading], targets[group[leading]])
            )
            cursors[leading] = self._items[next_postings]
            is_active = (cursors < self._end) & (pivot < self._end)
            query_ids = query_ids[is_active]
            term_ids = term_ids[is_active]
            cursors = cursors[is_active]
        return tuple(np.concatenate(column) for column in zip(*hits))

    def _key(self, prefix: np.ndarray, item: np.ndarray | int) -> np.ndarray:
        return prefix * (self._end + 1) + item

    def _weight_at(self, keys: np.ndarray) -> np.ndarray:
        posting_idx = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[posting_idx] == keys, self._weights[posting_idx], 0.0
        )
