"""Exact top-1 set similarity join that avoids materializing all similar pairs.

Small scopes are packed into shared tiles, and large scopes are split into a grid of tiles that run
in separate tasks. Each task emits one best match per query set. Only pairs that share enough tokens
to reach the threshold are scored, so higher thresholds prune more pairs. The search therefore
starts at the highest threshold and retries only unmatched queries at lower ones.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dense_rank,
    expr,
    monotonically_increasing_id,
    struct,
)

from ratebook.sources.scratch import Scratch, materialize

SETS_PER_TILE = 8192

_TILE_KEY = ["grid", "tile"]
_SETS_PER_SHARED_TILE = 1024
# Limit per-task memory by capping the token-by-candidate matrix and the output pair buffer.
_MAX_CELLS = 2**25
_PAIR_BATCH_SIZE = 2**15

_SCORE_DIGITS = 6
# Avoid pruning pairs whose score only reaches the threshold after rounding.
_SCORE_TOLERANCE = 10.0**-_SCORE_DIGITS


def find_best_matches(
    queries: DataFrame,
    candidates: DataFrame,
    levels: Sequence[float],
    weight: Column,
    tie_break: Column,
    tile_sets: int = SETS_PER_TILE,
) -> DataFrame:
    """Return the highest-scoring candidate in the same scope for each query that has a match.

    Both inputs have the columns `scope`, `tokens` (distinct values) and `record`. The output holds
    the query record as `seeker`, the candidate record as `offer`, and their `score`: the Jaccard
    similarity times `weight`, rounded to six decimal places.

    `weight` is an expression over `seeker` and `offer` that is at most 1, or null to exclude the
    pair. Ties go to the lowest `tie_break`. `levels` lists score thresholds in descending order,
    and the last one is the minimum accepted score.
    """
    sets = queries.selectExpr(
        "scope", "tokens", "record AS seeker", "true AS seeks"
    ).unionByName(
        candidates.selectExpr("scope", "tokens", "record AS offer", "false AS seeks"),
        allowMissingColumns=True,
    )
    with Scratch(queries.sparkSession) as scratch:
        sets = sets.filter("scope IS NOT NULL AND size(tokens) > 0")
        sets = scratch.keep(sets.withColumn("id", monotonically_increasing_id()))
        unmatched, candidates, matches = (
            sets.filter("seeks"),
            sets.filter("NOT seeks"),
            [],
        )
        num_shared_tiles = 1 + sets.count() // _SETS_PER_SHARED_TILE
        for threshold in levels:
            tiled = _assign_tiles(
                unmatched.unionByName(candidates), tile_sets, num_shared_tiles
            )
            pairs = _find_candidate_pairs(tiled, threshold)
            matches.append(
                materialize(_select_best_pairs(pairs, threshold, weight, tie_break))
            )
            # Force a shuffle join: the matches grow with the input and are unsafe to broadcast.
            unmatched = unmatched.join(
                matches[-1].hint("shuffle_hash"), "id", "left_anti"
            )
            if threshold != levels[-1]:
                unmatched = scratch.keep(unmatched)
    return reduce(DataFrame.union, matches).drop("id")


def _assign_tiles(sets: DataFrame, tile_sets: int, num_shared_tiles: int) -> DataFrame:
    """Replicate sets across tiles so that each pair in a scope occurs in exactly one tile.

    `scope` is replaced by its dense rank within the tile.
    """
    grids = sets.groupBy("scope").agg(
        expr(f"greatest(ceil(count_if(seeks) / {tile_sets}), 1) AS height"),
        expr(f"greatest(ceil(count_if(NOT seeks) / {tile_sets}), 1) AS width"),
    )
    # Safe to broadcast: there is at most one large scope per `tile_sets` sets.
    large_scopes = broadcast(grids.filter("height * width > 1"))
    row_sql = "pmod(xxhash64(id), height) * width"
    column_sql = "pmod(xxhash64(id), width)"
    tiles_sql = f"""if(seeks, sequence({row_sql}, {row_sql} + width - 1),
                          sequence({column_sql}, height * width - 1, width))"""
    grid_sql = f"if(height * width > 1, xxhash64(scope), pmod(xxhash64(scope), {num_shared_tiles}))"
    return (
        sets.join(large_scopes, "scope", "left")
        .fillna(1, ["height", "width"])
        .selectExpr(
            *sets.columns, f"{grid_sql} AS grid", f"explode({tiles_sql}) AS tile"
        )
        .withColumn(
            "scope", dense_rank().over(Window.partitionBy(_TILE_KEY).orderBy("scope"))
        )
    )


def _find_candidate_pairs(tiled: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose `similarity` may reach `threshold`, with the query's `id`."""

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = pa.concat_batches(list(batches))
        is_query = sets["seeks"].to_numpy(zero_copy_only=False)
        queries = sets.filter(is_query)
        candidates = sets.filter(~is_query)
        for query_idx, candidate_idx, jaccard in _iter_pair_similarities(
            queries, candidates, threshold
        ):
            pairs = queries.select(["id", "seeker"]).take(query_idx)
            pairs = pairs.append_column(
                "offer", candidates["offer"].take(candidate_idx)
            )
            yield pairs.append_column("similarity", pa.array(jaccard))

    schema = tiled.selectExpr(
        "id", "seeker", "offer", "double(NULL) AS similarity"
    ).schema
    return tiled.groupBy(_TILE_KEY).applyInArrow(compare_tile, schema)


def _iter_pair_similarities(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, threshold: float
) -> Iterator[tuple]:
    """Yield batches of pairs that may reach `threshold`.

    Each batch is a tuple of (query indices, candidate indices, Jaccard similarities).
    """
    query_sizes = _get_set_sizes(queries)
    candidate_sizes = _get_set_sizes(candidates)
    cutoff = threshold - _SCORE_TOLERANCE
    buffer = []
    num_pairs = 0
    for query_idx, offset, overlap in _count_shared_tokens(queries, candidates):
        hits = np.flatnonzero(overlap >= max(int(cutoff * query_sizes[query_idx]), 1))
        jaccard = overlap[hits] / (
            query_sizes[query_idx] + candidate_sizes[offset + hits] - overlap[hits]
        )
        hits = offset + hits[jaccard >= cutoff]
        jaccard = jaccard[jaccard >= cutoff]
        buffer.append((np.full(len(hits), query_idx), hits, jaccard))
        num_pairs += len(hits)
        if num_pairs >= _PAIR_BATCH_SIZE:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, num_pairs = [], 0
    if num_pairs:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _count_shared_tokens(
    queries: pa.RecordBatch, candidates: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield (query index, chunk offset, shared token counts) per query and chunk of candidates."""
    token_ids, vocab_size = _encode_tokens(pa.concat_batches([queries, candidates]))
    query_sizes = _get_set_sizes(queries)
    candidate_sizes = _get_set_sizes(candidates)
    query_offsets = np.append(0, np.cumsum(query_sizes))
    candidate_offsets = query_offsets[-1] + np.append(0, np.cumsum(candidate_sizes))
    chunk_size = max(_MAX_CELLS // vocab_size, 1)
    count_dtype = np.min_scalar_type(query_sizes.max(initial=0))
    for lo, hi in pairwise([*range(0, len(candidates), chunk_size), len(candidates)]):
        candidate_idx = np.repeat(np.arange(hi - lo), candidate_sizes[lo:hi])
        has_token = np.zeros((vocab_size, hi - lo), np.uint8)
        has_token[
            token_ids[candidate_offsets[lo] : candidate_offsets[hi]], candidate_idx
        ] = 1
        for query_idx, (start, end) in enumerate(pairwise(query_offsets)):
            yield query_idx, lo, has_token[token_ids[start:end]].sum(
                axis=0, dtype=count_dtype
            )


def _encode_tokens(sets: pa.RecordBatch) -> tuple[np.ndarray, int]:
    """Dictionary-encode (scope, token) pairs and return the flattened IDs and vocabulary size."""
    tokens = (
        sets["tokens"]
        .flatten()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    scopes = np.repeat(sets["scope"].to_numpy().astype(np.int64), _get_set_sizes(sets))
    encoded = pa.array(scopes << 32 | tokens).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def _get_set_sizes(sets: pa.RecordBatch) -> np.ndarray:
    return sets["tokens"].value_lengths().to_numpy()


def _select_best_pairs(
    pairs: DataFrame, threshold: float, weight: Column, tie_break: Column
) -> DataFrame:
    """Score pairs and keep the best per query, aggregating map-side before the shuffle."""
    best = F.min(
        struct(-col("score"), tie_break.alias("tie"), "offer", "score", "seeker")
    )
    return (
        pairs.withColumn("score", F.round(col("similarity") * weight, _SCORE_DIGITS))
        .filter(col("score") >= threshold)
        .groupBy("id")
        .agg(best.alias("best"))
        .select("id", "best.seeker", "best.offer", "best.score")
    )
