"""Vectorized tokenization of text batches into word hashes, and chunking into overlapping passages."""

from __future__ import annotations

import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.arrays import (
    distinct,
    splitmix64_mix,
    lengths_to_offsets,
    segment_ids,
    ranges,
    segment_sums,
)
from tillstar.llm.tasks import get_bytes_and_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The soft hyphen, zero-width spaces and joiners, direction marks and the byte-order mark.
_INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200f\u202a-\u202e\u2060\ufeff]")


class HashedWords(NamedTuple):
    """A flat array of 64-bit word hashes, and each text's offset into it."""

    hashes: np.ndarray
    offsets: np.ndarray

    def ngrams(self, size: int) -> np.ndarray:
        """Return the hash of the ``size``-word n-gram starting at each word, or zero if it overruns the text."""
        ngram_hashes = self.hashes.copy()
        for shift in range(1, size):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-shift] += self.hashes[shift:]
        incomplete_counts = np.minimum(np.diff(self.offsets), size - 1)
        ngram_hashes[
            ranges(self.offsets[1:] - incomplete_counts, incomplete_counts)
        ] = 0
        return ngram_hashes


def normalize_unicode(texts: pa.Array) -> pa.Array:
    """Strip invisible characters and normalize to NFKC, so typographic variants produce the same words."""
    data, offsets = get_bytes_and_offsets(texts)
    # ASCII and U+00C0-00FF are already normalized, so only decode texts that contain other UTF-8 lead bytes.
    lead_positions = np.flatnonzero((data >= 0xC2) & (data != 0xC3))
    needs_decoding = pa.array(np.diff(np.searchsorted(lead_positions, offsets)) > 0)
    normalized = [
        unicodedata.normalize("NFKC", _INVISIBLE_CHAR_PATTERN.sub("", text))
        for text in texts.filter(needs_decoding).to_pylist()
    ]
    return (
        pc.replace_with_mask(texts, needs_decoding, pa.array(normalized, texts.type))
        if normalized
        else texts
    )


def hash_words(texts: pa.Array) -> HashedWords:
    """Split texts on whitespace and punctuation, and hash each word case-insensitively.

    Chinese and Japanese are written without spaces, so every ideograph (U+4000-9FFF) also starts a word.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    in_word = _is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = (
        in_word[1:] & in_word[:-1] & ((data[1:] < 0xE4) | (data[1:] > 0xE9))
    )
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return HashedWords(
        _hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of a-z, 0-9 and all non-ASCII characters except U+0080-00BF, U+2000-207F and U+3000-303F."""
    in_word = ((data - ord("a")) < 26) | ((data - ord("0")) < 10) | (data >= 0x80)
    two_byte_idx = np.flatnonzero(data == 0xC2)
    three_byte_idx = np.flatnonzero((data | 1) == 0xE3)
    three_byte_idx = three_byte_idx[
        (data[three_byte_idx + 1] == 0x80)
        | (data[three_byte_idx] == 0xE2) & (data[three_byte_idx + 1] == 0x81)
    ]
    in_word[
        np.concatenate(
            [
                two_byte_idx,
                two_byte_idx + 1,
                three_byte_idx,
                three_byte_idx + 1,
                three_byte_idx + 2,
            ]
        )
    ] = False
    return in_word


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks. Most words fit in the first chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = splitmix64_mix(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    byte_offsets = 8 * ranges(1, extra_chunk_counts)
    chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        splitmix64_mix(splitmix64_mix(chunks) + byte_offsets.view(np.uint64)),
        lengths_to_offsets(extra_chunk_counts),
    )
    return hashes


class Passages(NamedTuple):
    """Word spans, each with a text index, an inclusive start position and an exclusive stop position."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @classmethod
    def covering(cls, words: HashedWords, width: int) -> Passages:
        """Build passages with 50% overlap, so any ``width // 2`` consecutive words fall within one passage."""
        stride = width // 2
        lengths = np.diff(words.offsets)
        counts = np.where(
            lengths > 0, np.maximum(lengths - width + stride - 1, 0) // stride + 1, 0
        )
        text_ids = segment_ids(counts)
        starts = words.offsets[text_ids] + stride * ranges(0, counts)
        return cls(
            text_ids, starts, np.minimum(starts + width, words.offsets[text_ids + 1])
        )

    def terms(
        self, positions: np.ndarray, terms: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted, distinct ``(passage, term)`` pairs, given terms of ``size`` words at ascending positions."""
        first_idx = np.searchsorted(positions, self.start)
        counts = np.maximum(
            np.searchsorted(positions, self.stop - size, "right") - first_idx, 0
        )
        pairs = distinct(segment_ids(counts) << 32 | terms[ranges(first_idx, counts)])
        return pairs >> 32, pairs & 0xFFFFFFFF
