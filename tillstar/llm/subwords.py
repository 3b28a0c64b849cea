"""Batch subword tokenization using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstar.llm.arrays import lengths_to_offsets, iter_batch_slices
from tillstar.llm.tasks import get_bytes_and_offsets

# Cached words are rehashed for every batch, so a batch should contain more words than the cache.
BATCH_BYTES = 8 << 20

_BYTES_PER_CALL = 4096
_MAX_CACHED_WORD_LENGTH = 48
_ID_LIST_TYPE = pa.list_(pa.uint32())
_SEPARATOR = "\x01"
_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 Words.\r\nOr\x0bso\x0c! Unpronounceably, "


class SubwordEncoder:
    """Encode texts to the same ids as the tokenizer file, without added special tokens, truncation or padding.

    The file is read on the driver and serialized with the encoder. If the tokenizer ignores whitespace, each
    distinct word is encoded once, and each worker caches up to ``cached_words`` of the most frequent words.
    """

    def __init__(self, path: str | Path, cached_words: int = 500_000):
        self._definition = Path(path).read_text("utf-8")
        self.version = f"{Path(path).stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"
        self._cached_words = cached_words
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        self._uses = np.zeros(0, np.int64)

    @classmethod
    def named(cls, file_name: str, tokenizer_dir: str | None = None) -> SubwordEncoder:
        """Load an encoder from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def ends_word(self) -> np.ndarray:
        """Boolean mask over vocabulary ids, true for tokens with the end-of-word suffix."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        return np.array(
            [bool(suffix and token and token.endswith(suffix)) for token in tokens]
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "tokenizer"
        }

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into concatenated ids and per-text offsets, appending ``end_id`` to each if given."""
        if split := self._safe_split():
            words = split(texts.cast(pa.string()))
            word_ids = self._look_up(words.values)
            ids = word_ids.values.to_numpy()
            offsets = word_ids.offsets.to_numpy()[words.offsets.to_numpy()].astype(
                np.int64
            )
        else:
            ids, lengths = self._encode_each(texts.to_pylist())
            offsets = lengths_to_offsets(lengths)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _safe_split(self) -> Callable[[pa.Array], pa.ListArray] | None:
        """Return the finest-grained word splitter that leaves this tokenizer's ids unchanged, or ``None``."""
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *map(str.capitalize, added_tokens), ""]
        )
        for split in (_pretokenize, pc.ascii_split_whitespace):
            if self._encode_each(split(pa.array([probe])).values.to_pylist())[
                0
            ].tolist() == self._ids(probe):
                return split
        return None

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        # Dictionary codes are assigned in order of first appearance, so cached words keep their positions.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        # Release the memory of the hash table just freed; it is the largest allocation in a batch.
        pa.default_memory_pool().release_unused()
        codes = dict_encoded.indices[num_cached:]
        new_words = dict_encoded.dictionary[num_cached:]
        has_end_marker = (
            pc.utf8_is_alpha(new_words).to_numpy(zero_copy_only=False)
            & self.ends_word.any()
        )
        new_word_ids = pa.concat_arrays(
            [
                self._encode_words(new_words.filter(has_end_marker == flag), flag)
                for flag in (False, True)
            ]
        )
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                new_word_ids.take(
                    np.argsort(np.argsort(has_end_marker, kind="stable"))
                ),
            ]
        )

        frequencies = np.bincount(codes.to_numpy(), minlength=len(word_ids))
        frequencies[:num_cached] += self._uses
        cacheable_indices = np.flatnonzero(
            np.diff(get_bytes_and_offsets(dict_encoded.dictionary)[1])
            <= _MAX_CACHED_WORD_LENGTH
        )
        top_indices = cacheable_indices[
            np.argsort(-frequencies[cacheable_indices], kind="stable")[
                : self._cached_words
            ]
        ]
        self._words, self._word_ids, self._uses = (
            dict_encoded.dictionary.take(top_indices),
            word_ids.take(top_indices),
            frequencies[top_indices],
        )
        return word_ids.take(codes)

    def _encode_words(self, words: pa.Array, has_end_marker: bool) -> pa.ListArray:
        """Encode words in batches, which is much cheaper than one call per word, then recover the word boundaries.

        Unless the tokenizer marks word endings (``has_end_marker``), a separator is inserted after each word.
        """
        delimiter, separator_ids = (
            (" ", []) if has_end_marker else (f" {_SEPARATOR} ", self._ids(_SEPARATOR))
        )
        batch_offsets = [
            0,
            *(
                batch_slice.stop
                for batch_slice in iter_batch_slices(
                    get_bytes_and_offsets(words)[1], _BYTES_PER_CALL
                )
            ),
        ]
        lines = pc.binary_join(
            pa.ListArray.from_arrays(batch_offsets, words), delimiter
        ).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(self._ids(line + delimiter) for line in lines),
            np.uint32,
        )
        word_ends = np.flatnonzero(
            self.ends_word[ids] if has_end_marker else np.isin(ids, separator_ids)
        )
        lengths = np.diff(word_ends, prepend=-1) - len(separator_ids)
        if len(word_ends) != len(words):
            ids, lengths = self._encode_each(words.to_pylist())
        elif separator_ids:
            ids = np.delete(ids, word_ends)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), ids, _ID_LIST_TYPE
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.array(self._ids(text), np.uint32) for text in texts]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.array(
            list(map(len, ids)), np.int64
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into words, lowercasing ASCII initial capitals and splitting off trailing commas and periods.

    For a tokenizer that folds case and splits on punctuation, this gives the same ids with far fewer distinct words.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_lower = (data - ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_lower[offsets[offsets < len(data)]] = is_space[offsets[offsets > 0] - 1] = False
    inner = data[1:-1]
    capital_positions = 1 + np.flatnonzero(
        is_space[:-2] & ((inner - ord("A")) < 26) & is_lower[2:]
    )
    punct_positions = 1 + np.flatnonzero(
        is_lower[:-2] & ((inner == ord(",")) | (inner == ord("."))) & is_space[2:]
    )
    normalized = np.insert(data, punct_positions, ord(" "))
    normalized[
        capital_positions + np.searchsorted(punct_positions, capital_positions)
    ] += ord("a") - ord("A")
    return pc.ascii_split_whitespace(
        _array_from_bytes(
            normalized, offsets + np.searchsorted(punct_positions, offsets), pa.string()
        )
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray, id_type: str = "<u4") -> pa.Array:
    """Serialize id sequences to binary values, by default as little-endian unsigned 32-bit integers."""
    return _array_from_bytes(
        np.ascontiguousarray(ids, id_type),
        np.dtype(id_type).itemsize * offsets,
        pa.binary(),
    )


def unpack_ids(packed: pa.Array, id_type: str = "<u4") -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of ``pack_ids`` back into ids and offsets."""
    data, offsets = get_bytes_and_offsets(packed)
    return data.view(id_type), offsets // np.dtype(id_type).itemsize


def _array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
