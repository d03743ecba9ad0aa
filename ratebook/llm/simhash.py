"""Near-duplicate text detection using SimHash and the pigeonring filter.

Each 64-bit fingerprint is split into a ring of `max_distance + 1` segments. If two fingerprints are
within that Hamming distance, there is a start segment from which every chain of consecutive
segments stays within its proportional share of the distance. The first segment's share is zero, so
it serves as a bucket key. Longer chains prune a bucket's candidates before the full distance check.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    row_number,
    size,
)

from ratebook.llm.batches import (
    CACHED_BYTES,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pieces,
)
from ratebook.llm.columns import unique_column_name
from ratebook.llm.components import build_spanning_edges, with_connected_components
from ratebook.llm.hashing import hash_slices
from ratebook.llm.words import LOWERCASE_TABLE, SpacedWords, translate_bytes
from ratebook.sources.scratch import Scratch, materialize

_HASH_SEED = 42
_BYTE_LSB_MASK = 0x0101010101010101
_MAX_VOTES_PER_BYTE = 255
_FINGERPRINT_BATCH_SIZE = 2**16
_BUCKET_KEY = ["start", "mask", "shared"]


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 512,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id` (its cluster's min id).

    Fingerprints within Hamming distance `max_distance` are linked, with no false negatives.
    To avoid skew from exact or near duplicates, fingerprints are deduplicated before the search
    and buckets larger than `max_bucket` are split on additional bits.

    Text with no words has fingerprint zero and is clustered normally. Duplicate rows give duplicate
    results. Rows with a null id are clustered but never supply the cluster id. Other columns are
    ignored. All shingles are used regardless of text length, and empty input gives empty output.
    """
    if max_bucket < 2**max_distance:
        raise ValueError("a bucket must have room for 2**max_distance fingerprints")
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    with Scratch(docs.sparkSession) as scratch:
        nodes = scratch.keep(
            fingerprints.groupBy("node").agg(F.min("doc_id").alias("least_id"))
        )
        buckets = _build_bounded_buckets(nodes, max_distance + 1, max_bucket, scratch)
        edges = buckets.mapInArrow(
            partial(_find_links_in_buckets, max_distance), "a long, b long"
        )
        # A cluster's spanning edges depend on row order. Materialize them before any shuffle so
        # that a task retry cannot mix two edge sets and disconnect the cluster.
        edges = scratch.keep(edges)
        clusters = materialize(
            with_connected_components(nodes, edges, scratch).select(
                "node", "component_id"
            )
        )
    return fingerprints.join(clusters, "node").selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the document with the smallest id in each near-duplicate cluster, unchanged.

    Ties on id keep the row whose text sorts first. Rows with a null id are dropped.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    canonical_ids = materialize(
        clusters.filter("doc_id = component_id").select("doc_id")
    )
    rank_col = unique_column_name(docs)
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .withColumn(
            rank_col, row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        )
        .filter(col(rank_col) == 1)
        .select(docs["*"])
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text`: the bits set in over half of its word shingles' XXH64 hashes.

    A-Z are lowercased and words are split on ASCII whitespace. Text with fewer than
    `shingle_words` words forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in pieces(batches, size=CACHED_BYTES):
            yield pa.array(_compute_fingerprints(texts, shingle_words))

    return simhash(text)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    data, word_offsets, text_offsets = SpacedWords.of(texts)
    word_counts = np.diff(text_offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    shingle_offsets = lengths_to_offsets(shingle_counts)
    first_word_indices = np.arange(shingle_offsets[-1]) + np.repeat(
        (text_offsets - shingle_offsets)[:-1], shingle_counts
    )
    ends = word_offsets[first_word_indices + np.repeat(widths, shingle_counts)] - 1
    hashes = hash_slices(
        translate_bytes(data, LOWERCASE_TABLE),
        word_offsets[first_word_indices],
        ends,
        _HASH_SEED,
    )
    is_set = 2 * _count_bit_votes(hashes, shingle_offsets) > shingle_counts[:, None]
    return np.packbits(is_set, bitorder="little").view(np.int64)


def _count_bit_votes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the hashes with each bit set, per slice. Each sum counts one bit in all 8 bytes."""
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), _MAX_VOTES_PER_BYTE))
    votes = np.zeros((len(chunk_offsets), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_offsets[:-1])
        votes[1:, :, bit] = sums.view(np.uint8).reshape(-1, 8)
    return np.diff(
        votes.reshape(-1, 64).cumsum(axis=0)[np.searchsorted(chunk_offsets, offsets)],
        axis=0,
    )


def _split_mask(mask: int, num_segments: int) -> list[int]:
    """Split a signed 64-bit mask into `num_segments` masks of successive set bits."""
    bits = np.int64(1) << np.arange(64)
    return [
        int(segment.sum())
        for segment in np.array_split(bits[bits & mask != 0], num_segments)
    ]


def _build_bounded_buckets(
    nodes: DataFrame, num_segments: int, limit: int, scratch: Scratch
) -> DataFrame:
    """Build buckets of 2 to `limit` fingerprints that match on ring segment `start`.

    Near duplicates in an oversized bucket also match on one of `num_segments` segments of their
    remaining bits, so the bucket is split on those segments until all buckets fit the limit.
    """
    shared_bits = expr("node & mask")
    rows = nodes.select(
        "node",
        posexplode(_long_array_literal(_split_mask(-1, num_segments))).alias(
            "start", "mask"
        ),
    )
    rows = rows.withColumn("shared", shared_bits)
    bounded_dfs = []
    while True:
        oversized_buckets = scratch.keep(
            rows.groupBy(_BUCKET_KEY).count().filter(col("count") > limit)
        )
        masks = [
            mask for (mask,) in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            break
        bounded_dfs.append(rows.join(oversized_buckets, _BUCKET_KEY, "left_anti"))
        refined_masks = map_from_arrays(
            _long_array_literal(masks),
            array(
                *(
                    _long_array_literal(
                        [mask | segment for segment in _split_mask(~mask, num_segments)]
                    )
                    for mask in masks
                )
            ),
        )
        rows = rows.join(oversized_buckets, _BUCKET_KEY, "left_semi")
        rows = rows.withColumn("mask", explode(refined_masks[col("mask")]))
        rows = scratch.keep(rows.withColumn("shared", shared_bits))
    return (
        reduce(DataFrame.unionByName, bounded_dfs, rows)
        .groupBy(_BUCKET_KEY)
        .agg(collect_list("node").alias("nodes"))
        .filter(size("nodes") > 1)
        .select("start", "nodes")
    )


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<long>")


def _find_links_in_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare pairs within each bucket, vectorized across buckets, one index gap at a time."""
    for buckets in pieces(batches, "nodes", _FINGERPRINT_BATCH_SIZE):
        nodes = buckets["nodes"].flatten().to_numpy()
        offsets = lengths_to_offsets(buckets["nodes"].value_lengths().to_numpy())
        bucket_indices = offsets_to_parent_indices(offsets)
        start_segments = buckets["start"].to_numpy()[bucket_indices]
        bucket_ends = offsets[bucket_indices + 1]
        left, pairs = np.arange(len(nodes)), []
        for gap in count(1):
            if not len(left := left[left + gap < bucket_ends[left]]):
                break
            diff_bits = nodes[left] ^ nodes[left + gap]
            candidates = find_viable_chains(
                diff_bits, start_segments[left], max_distance
            )
            matches = left[candidates[_popcount(diff_bits[candidates]) <= max_distance]]
            pairs.append([matches, matches + gap])
        yield build_spanning_edges(nodes, *np.concatenate(pairs, axis=1))


def find_viable_chains(
    diff_bits: np.ndarray, start_segments: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of pairs whose chains from `start_segments` all meet their thresholds.

    The chain covering the whole ring is the full Hamming distance, which the caller must check.
    """
    segment_masks = np.array(_split_mask(-1, max_distance + 1))
    candidates = np.arange(len(diff_bits))
    distances = 0
    for chain_length in range(1, len(segment_masks)):
        masks = segment_masks[
            (start_segments[candidates] + chain_length - 1) % len(segment_masks)
        ]
        distances = distances + _popcount(diff_bits[candidates] & masks)
        within_threshold = distances <= chain_length * max_distance // len(
            segment_masks
        )
        candidates = candidates[within_threshold]
        distances = distances[within_threshold]
    return candidates


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))
