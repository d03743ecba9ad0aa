"""Classify text quality with gradient-boosted trees over document-level statistics."""

import string
from collections.abc import Iterator
from itertools import pairwise
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from ratebook.llm.batches import (
    CACHED_BYTES,
    offsets_to_parent_indices,
    pack_bytes,
    pieces,
    unpack_bytes,
)
from ratebook.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from ratebook.llm.labelled import sample_labelled_documents
from ratebook.llm.words import LOWERCASE_TABLE, SpacedWords, translate_bytes

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_SENTENCE_TERMINATORS = (b".", b"!", b"?", b'"')
_SHORT_WORD_BYTES = 3
_CAPITAL, _SMALL = 1, 2
_BYTE_CASE_TABLE = bytes(
    _CAPITAL * bytes([n]).isupper() + _SMALL * bytes([n]).islower() for n in range(256)
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    num_trees: int = 100,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> GradientBoostedTrees:
    """Train on at most `max_rows` documents labelled 1 (good) or 0 by `(doc_id, label)` rows.

    Features are computed on the executors and collected only for the sample. With no labelled
    documents, the model scores everything 0.5. See `sample_labelled_documents` for label edge cases.
    """

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in pieces(batches):
            yield pa.array(list(compute_text_statistics(texts)))

    sample = sample_labelled_documents(docs, labels, max_rows)
    rows = (
        sample.select("draw", "label", extract_features("text").alias("x"))
        .toArrow()
        .sort_by("draw")
    )
    features = np.array(list(rows["x"].to_numpy()))
    return fit_boosted_trees(
        features, rows["label"].to_numpy(), num_trees, depth, learning_rate
    )


def score_quality(docs: DataFrame, model: GradientBoostedTrees) -> DataFrame:
    """Add `score`, the probability that the full text is high quality, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Null or empty text is
    scored normally with all-zero features, and empty input gives empty output. An existing `score`
    column is overwritten.
    """
    return docs.withColumn("score", _build_score_column(model))


def filter_by_quality(
    docs: DataFrame, model: GradientBoostedTrees, min_score: float
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, unchanged."""
    return docs.filter(_build_score_column(model) >= min_score)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text of language-agnostic byte, word and line features, in that order."""
    data, offsets = unpack_bytes(texts)
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )
    byte_freqs = byte_counts.reshape(-1, 256) / np.maximum(np.diff(offsets), 1)[:, None]
    entropy = -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
        axis=1
    )
    class_freqs = [
        byte_freqs[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES
    ]
    layout_features = [
        row for chunk in pieces([texts], size=CACHED_BYTES) for row in _layout(chunk)
    ]
    return np.column_stack([entropy, *class_freqs, layout_features])


def _layout(texts: pa.Array) -> np.ndarray:
    data, word_offsets, text_offsets = SpacedWords.of(texts)
    word_counts = np.diff(text_offsets)
    text_indices = offsets_to_parent_indices(text_offsets)
    word_lengths = np.diff(word_offsets) - 1
    word_ids = (
        pack_bytes(translate_bytes(data, LOWERCASE_TABLE), word_offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )
    case_flags = np.bitwise_or.reduceat(
        translate_bytes(data, _BYTE_CASE_TABLE), word_offsets[:-1]
    )
    unigram_counts, unigram_offsets = _count_ngrams(
        word_ids, text_indices, len(texts), width=1
    )
    trigram_counts, trigram_offsets = _count_ngrams(
        word_ids, text_indices, len(texts), width=3
    )
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    line_counts, *line_stats = np.array(list(map(_count_lines, raw_texts))).T
    word_stats = [
        _reduce_per_text(np.add, word_lengths, text_offsets),
        _reduce_per_text(np.add, word_lengths <= _SHORT_WORD_BYTES, text_offsets),
        _reduce_per_text(np.add, case_flags == _CAPITAL, text_offsets),
        np.diff(unigram_offsets),
        _reduce_per_text(np.maximum, unigram_counts, unigram_offsets),
        _reduce_per_text(np.add, trigram_counts - 1, trigram_offsets),
        line_counts,
    ]
    features = [
        list(map(log1p, word_counts)),
        list(map(log1p, _reduce_per_text(np.maximum, word_lengths, text_offsets))),
        *(stat / np.maximum(word_counts, 1) for stat in word_stats),
        *(stat / np.maximum(line_counts, 1) for stat in line_stats),
    ]
    return np.column_stack(features)


def _count_ngrams(
    word_ids: np.ndarray, text_indices: np.ndarray, num_texts: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's distinct `width`-word n-grams; return the counts and per-text offsets."""
    num_ngrams = max(len(word_ids) - width + 1, 0)
    vocab_size = int(word_ids.max(initial=0)) + 1
    keys = text_indices[:num_ngrams]
    for shift in range(width):
        if (int(keys.max(initial=0)) + 1) * vocab_size >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * vocab_size + word_ids[shift : shift + num_ngrams]
    # Keys are prefixed with the text index, so sorting keeps each text's n-grams in the same range.
    is_same_text = text_indices[:num_ngrams] == text_indices[width - 1 :]
    keys = np.sort(keys[is_same_text])
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    offsets = np.searchsorted(
        text_indices[:num_ngrams][is_same_text], np.arange(num_texts + 1)
    )
    return np.diff(run_starts, append=len(keys)), np.searchsorted(run_starts, offsets)


def _reduce_per_text(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the sum or maximum of each text's values, or 0 for a text with no values."""
    return np.where(
        np.diff(offsets) > 0, ufunc.reduceat(np.append(values, 0), offsets[:-1]), 0
    )


def _count_lines(text: bytes) -> tuple[int, int, int]:
    """Count the non-blank lines, the duplicates among them, and those that end a sentence."""
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    num_terminated = sum(line.endswith(_SENTENCE_TERMINATORS) for line in lines)
    return len(lines), len(lines) - len(set(lines)), num_terminated


def _build_score_column(model: GradientBoostedTrees) -> Column:
    @arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in pieces(batches):
            yield pa.array(model.probabilities(compute_text_statistics(texts)))

    return predict_quality("text")
