"""Find and collapse periodic runs: word sequences that repeat consecutively.

If a run repeats its period four times, each of its words occurs at least four times. A word that is
less frequent within a segment of text cannot be part of a run, so the segment is split there. Word
counts drop in the resulting segments, which are split recursively until all are stable. This prunes
most ordinary prose, and only the remainder is scanned at each lag.

Each document is processed within its partition, with no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, transform

from ratebook.llm.batches import (
    lengths_to_offsets,
    expand_run_lengths,
    build_list_array,
    pieces,
)
from ratebook.llm.word_spans import span, remove_spans
from ratebook.llm.words import IDENTITY_TABLE, split_words

_CHUNK_BYTES = 2**20
# Some texts, such as lists of overlapping phrases, lose only a few words per level. Segments still
# shrinking at this depth are scanned without further pruning, which finds the same runs.
_MAX_DEPTH = 64


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add `runs`, an array of (`start`, `length`, `period`) structs sorted by start, then period.

    A run is a maximal span in which words `period` positions apart are identical, using the
    smallest such period. It must have at least `min_words` words and `min_repeats` full periods.
    Runs may overlap or be nested. Words are split on ASCII whitespace, compared without
    normalization and indexed from 0.

    Null or empty texts have no runs, and texts are never truncated. Rows are processed
    independently, so duplicate rows get the same runs and empty input gives empty output. An
    existing `runs` column is overwritten; all others pass through, including nulls.
    """
    if min_repeats < 2:
        raise ValueError("a run must hold its period at least twice")
    return docs.withColumn(
        "runs", _RunFinder(min_repeats, min_words).runs_in(col("text"))
    )


def collapse_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Apply `find_periodic_runs` and remove each run's words after its first period from `text`.

    A null text stays null, and columns derived from the text are not updated.
    """
    repeats = transform(
        "runs", lambda run: span(run.start + run.period, run.start + run.length)
    )
    docs_with_runs = find_periodic_runs(docs, min_repeats, min_words)
    return docs_with_runs.withColumn("text", remove_spans(col("text"), repeats))


class _RunFinder(NamedTuple):
    """Vectorized search for periodic runs in a batch of texts."""

    min_repeats: int
    min_words: int

    def runs_in(self, text: Column) -> Column:
        @arrow_udf("array<struct<start int, length int, period int>>")
        def periodic_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._runs_of, pieces(batches, size=_CHUNK_BYTES))

        return periodic_runs(text)

    def stable_places(self, codes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the word positions that remain after recursively splitting at rare words."""
        positions, stable = np.arange(len(codes)), []
        while len(positions) and len(stable) < _MAX_DEPTH:
            segment_ids = _assign_segment_ids(positions, row_indices)
            pair_ids = _factorize_pairs(segment_ids, codes[positions])
            is_rare = np.bincount(pair_ids)[pair_ids] < self.min_repeats
            needs_split = np.bincount(segment_ids, is_rare)[segment_ids] > 0
            stable.append(positions[~needs_split])
            positions = positions[needs_split & ~is_rare]
            subsegment_ids = _assign_segment_ids(positions, row_indices)
            positions = positions[
                np.bincount(subsegment_ids)[subsegment_ids] >= self.min_words
            ]
        return np.sort(np.concatenate([*stable, positions]))

    def _runs_of(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts, IDENTITY_TABLE)
        row_indices = words.owners()
        positions = self.stable_places(words.codes, row_indices)
        starts, lengths, periods = self._scan(
            words.codes[positions], _assign_segment_ids(positions, row_indices)
        )
        order = np.lexsort([periods, starts])
        starts = positions[starts[order]]
        fields = np.int32(
            [starts - words.bounds[row_indices[starts]], lengths[order], periods[order]]
        )
        runs = pa.StructArray.from_arrays(list(fields), ["start", "length", "period"])
        return build_list_array(runs, row_indices[starts], len(texts))

    def _scan(self, codes: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
        """Return the start position, length and period of every run in the segments.

        A run shifted by its period matches itself for several consecutive periods, so it is enough
        to probe at that stride and extend each match in both directions. Lags are processed in
        bands of doubling size, each with fewer probes than there are words.
        """
        sizes = np.bincount(segment_ids)
        starts = lengths_to_offsets(sizes)
        max_lags = sizes // self.min_repeats
        lce = _LongestCommonExtension(codes, segment_ids)
        results = [np.empty((3, 0), np.int64)]
        for band in 2 ** np.arange(int(max_lags.max(initial=0)).bit_length()):
            scan_segments, lags = expand_run_lengths(
                np.clip(max_lags - band + 1, 0, band)
            )
            lags += band
            strides = np.maximum(self.min_words, self.min_repeats * lags) - lags
            scan_ids, steps = expand_run_lengths(
                (sizes[scan_segments] - lags) // strides
            )
            lags, strides = lags[scan_ids], strides[scan_ids]
            probes = starts[scan_segments[scan_ids]] + (steps + 1) * strides - 1
            is_match = codes[probes] == codes[probes + lags]
            probes = probes[is_match]
            lags = lags[is_match]
            strides = strides[is_match]
            before, after = lce.around(probes, lags)
            runs = np.stack([probes - before, before + after + lags, lags])
            results.append(_deduplicate_runs(runs[:, before + after >= strides]))
        return _deduplicate_runs(np.hstack(results))


class _LongestCommonExtension:
    """Computes the match length between two positions in a segment in logarithmic time.

    Equal sequences of 1, 2, 4, ... words get the same id, so there is no risk of hash collisions.
    """

    def __init__(self, codes: np.ndarray, segment_ids: np.ndarray):
        # Insert a unique sentinel before and after every segment.
        self._slots = np.arange(len(codes)) + segment_ids + 1
        padded = codes.max(initial=0) + 1 + np.arange(self._slots.max(initial=0) + 2)
        padded[self._slots] = codes
        self._names = [_factorize_pairs(0, padded)]
        while (ids := self._names[-1]).max() + 1 < len(ids):
            self._names.append(
                _factorize_pairs(ids, np.roll(ids, -(2 ** (len(self._names) - 1))))
            )

    def around(
        self, positions: np.ndarray, lags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match lengths at offset `lags`, before and starting at each position."""
        start = end = slots = self._slots[positions]
        for level, ids in reversed(list(enumerate(self._names))):
            candidate = np.maximum(start - 2**level, 0)
            start = np.where(ids[candidate] == ids[candidate + lags], candidate, start)
            end = np.where(ids[end] == ids[end + lags], end + 2**level, end)
        return slots - start, end - slots


def _assign_segment_ids(positions: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Assign a segment id to each range of consecutive `positions` within the same text."""
    return np.cumsum(np.diff(positions + row_indices[positions], prepend=-2) > 1) - 1


def _factorize_pairs(left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
    """Encode each distinct (left, right) pair as a 0-based integer id."""
    return pa.array(np.int64(left) << 32 | right).dictionary_encode().indices.to_numpy()


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and length, keeping the first: the period, not its multiples."""
    return runs[:, np.unique(runs[0] << 32 | runs[1], return_index=True)[1]]
