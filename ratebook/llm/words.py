"""Vectorized word tokenization of text batches within a task."""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratebook.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    unpack_bytes,
)
from ratebook.llm.hashing import hash_slices

# Byte translation tables to apply before splitting on ASCII whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in LOWERCASE_TABLE
)

_WHITESPACE_TABLE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_MAX_MEMO_BYTES = 64 * 2**20


def split_into_word_lists(texts: pa.Array, translation_table: bytes) -> pa.ListArray:
    """Split each text into a list of words, or null if it has none."""
    data, offsets = unpack_bytes(texts)
    translated = pack_bytes(translate_bytes(data, translation_table), offsets).view(
        pa.string()
    )
    trimmed = pc.ascii_trim_whitespace(translated)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


class Words(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    distinct: pa.StringArray
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.bounds)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Split `texts` into dictionary-encoded words."""
    return Words.of(split_into_word_lists(texts, translation_table))


class SpacedWords(NamedTuple):
    """The words of a batch of texts in one byte buffer, each followed by a single space.

    `cuts` holds the byte offsets of the words in `data`; `bounds` holds each text's word offset.
    """

    data: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "SpacedWords":
        data, text_offsets = unpack_bytes(texts)
        data = translate_bytes(
            np.insert(data, text_offsets[1:], ord(" ")), _WHITESPACE_TABLE
        )
        in_word = data != ord(" ")
        prev_in_word = np.roll(in_word, 1)
        word_ends = np.flatnonzero(prev_in_word > in_word)
        normalized = data[in_word | prev_in_word]
        word_offsets = np.append(0, np.flatnonzero(normalized == ord(" ")) + 1)
        return cls(
            normalized,
            word_offsets,
            np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets))),
        )


def translate_bytes(data: np.ndarray, translation_table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table. Much faster than NumPy fancy indexing."""
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8)


class WordCache:
    """Size-limited cache for the results of an expensive per-word function.

    Frequent words appear early, so the hit rate stays high once the cache is full. Lookups
    binary-search sorted hashes and then compare the words, so only the requested entries are read.
    """

    def __init__(self, compute: Callable[[pa.StringArray], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def __call__(self, distinct_words: pa.StringArray) -> pa.Array:
        data, offsets = unpack_bytes(distinct_words)
        hashes = hash_slices(data, offsets[:-1], offsets[1:], seed=0)
        indices = self._places_of(distinct_words, hashes)
        is_new = indices < 0
        new_words = distinct_words.filter(is_new)
        cached = self._results.take(indices[~is_new])
        computed = self._compute(new_words)
        total_bytes = sum(
            array.nbytes for array in (self._words, self._results, new_words, computed)
        )
        if len(new_words) and total_bytes <= _MAX_MEMO_BYTES:
            self._remember(new_words, hashes[is_new], computed)
        order = (
            np.where(is_new, len(cached) + np.cumsum(is_new), np.cumsum(~is_new)) - 1
        )
        return pa.concat_arrays([cached, computed]).take(order)

    def _places_of(self, words: pa.StringArray, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index in the cache, or -1 on a cache miss."""
        indices = np.full(len(words), -1)
        if len(self._words):
            order = np.argsort(hashes)
            hash_positions = np.searchsorted(self._hashes, hashes[order])
            indices[order] = self._places.take(hash_positions, mode="clip")
            is_mismatch = pc.not_equal(self._words.take(indices), words)
            indices[is_mismatch.to_numpy(zero_copy_only=False)] = -1
        return indices

    def _remember(
        self, words: pa.StringArray, hashes: np.ndarray, results: pa.Array
    ) -> None:
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
        self._places = np.insert(
            self._places, insert_positions, len(self._words) + order
        )
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, results])
