"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a sorted set of hashes. Documents are scanned
without a shuffle, and every hash match is verified word by word.
"""

import re
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from ratebook.llm.batches import build_list_array, pieces, lookup_indices
from ratebook.llm.columns import join_lookup, unique_column_name, with_struct_fields
from ratebook.llm.words import ALPHANUMERIC_TABLE, split_words
from ratebook.sources.scratch import Scratch, materialize

_MAX_BROADCAST_TEXT_BYTES = 16 * 2**20
_WORD_AND_SEPARATOR_PATTERN = re.compile(
    rb"([0-9A-Za-z\x80-\xff]+[^0-9A-Za-z\x80-\xff]*)"
)
_INITIAL_HASH_BASE = 0x9E3779B97F4A7C15
_MATCH_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    max_broadcast_bytes: int = _MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add `n_words`, matched word positions (`hit_words`) and sorted matching `item_ids` to `docs`.

    `benchmark` has `item_id` and `text` columns. An n-gram is `ngram_size` consecutive words of an
    item, or the whole item if it is shorter. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A word matches if it is part of an occurrence of such an n-gram.

    A benchmark with more than `max_broadcast_bytes` of text is split into partitions, each requiring
    one pass over the documents. Null and empty texts have no words in either input. Duplicate
    documents get identical results, item ids are deduplicated, and a null item id becomes an empty
    string. Texts are never truncated, an empty benchmark matches nothing, and empty `docs` returns
    no rows. Existing columns with the same names as the three output columns are overwritten.
    """
    docs, matches_col = _with_benchmark_matches(
        docs, benchmark, ngram_size, max_broadcast_bytes
    )
    return with_struct_fields(docs, col(matches_col)).drop(matches_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no match, unchanged."""
    docs, matches_col = _with_benchmark_matches(
        docs, benchmark, ngram_size, _MAX_BROADCAST_TEXT_BYTES
    )
    return docs.filter(size(col(matches_col)["hit_words"]) == 0).drop(matches_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Remove each matched word and its trailing separator from `text`, keeping all rows."""

    def remove_words(text: bytes, positions: list[int]) -> bytes:
        parts = _WORD_AND_SEPARATOR_PATTERN.split(text)
        for position in positions:
            parts[2 * position + 1] = b""
        return b"".join(parts)

    @arrow_udf("string")
    def remove_matches(texts: pa.Array, match_positions: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()).to_pylist(), match_positions.to_pylist())
        cleaned = [
            remove_words(text, positions) if positions else text
            for text, positions in rows
        ]
        return pa.array(cleaned, pa.binary()).view(pa.string())

    docs, matches_col = _with_benchmark_matches(
        docs, benchmark, ngram_size, _MAX_BROADCAST_TEXT_BYTES
    )
    return docs.withColumn(
        "text", remove_matches("text", col(matches_col)["hit_words"])
    ).drop(matches_col)


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark matches and return the DataFrame and the column name."""
    sc = docs.sparkSession.sparkContext
    partitions = _partition_benchmark(benchmark, max_bytes)
    indexes = (
        sc.broadcast(_build_ngram_index(partition.toArrow(), ngram_size))
        for partition in partitions
    )
    matches_col = unique_column_name(docs, "_hits")
    first_matches = _scan(next(indexes))
    if len(partitions) == 1:
        return docs.withColumn(matches_col, first_matches), matches_col
    join_keys = {"doc_id": col("doc_id"), "digest": xxhash64("text")}
    docs, extra_matches_col = join_lookup(
        docs, _materialize_matches(docs, indexes), **join_keys
    )
    merged = col(matches_col)
    for field in _MATCH_COLUMNS:
        combined = array_union(
            col(matches_col)[field], coalesce(col(extra_matches_col)[field], array())
        )
        merged = merged.withField(field, sort_array(combined))
    return (
        docs.withColumn(matches_col, first_matches)
        .withColumn(matches_col, merged)
        .drop(extra_matches_col),
        matches_col,
    )


def _materialize_matches(docs: DataFrame, indexes: Iterator[Broadcast]) -> DataFrame:
    """Materialize matches from all `indexes`, keyed by `doc_id` and text `digest` as ids may repeat.

    Executors hold one index at a time. Each pass writes only the matching rows, without their text.
    """
    texts = docs.select("doc_id", xxhash64("text").alias("digest"), "text")
    match_dfs = []
    with Scratch(docs.sparkSession) as scratch:
        for index in indexes:
            matched = with_struct_fields(texts, _scan(index)).filter(
                size("hit_words") > 0
            )
            match_dfs.append(
                scratch.keep(matched.select("doc_id", "digest", *_MATCH_COLUMNS))
            )
            index.destroy()
        aggregations = (
            flatten(collect_set(name)).alias(name) for name in _MATCH_COLUMNS
        )
        return materialize(
            reduce(DataFrame.union, match_dfs)
            .groupBy("doc_id", "digest")
            .agg(*aggregations)
        )


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items so each partition fits in `max_bytes` or has one item."""
    items = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "text"
    ).distinct()
    total_bytes = F.sum(octet_length("text") + octet_length("item_id"))
    for num_partitions in (2**exponent for exponent in count()):
        partition_id = pmod(xxhash64("item_id", "text"), lit(num_partitions))
        size_checks = items.groupBy(partition_id).agg(
            ((total_bytes > max_bytes) & (F.count("*") > 1)).alias("over")
        )
        if size_checks.filter("over").isEmpty():
            return [items.filter(partition_id == i) for i in range(num_partitions)]


def _build_ngram_index(items: pa.Table, ngram_size: int) -> dict:
    """Build an index of the items' encoded words, with one hash set per n-gram width.

    Each set holds the hash base, the sorted hashes, each n-gram's start offset in `codes`, and the
    items containing it. Only plain containers are used, so executors can load the index without
    this package.
    """
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    item_indices, ngrams_by_width = words.owners(), {}
    widths = np.minimum(np.diff(words.bounds), ngram_size)[item_indices]
    fits_in_item = (
        np.arange(len(item_indices)) + widths <= words.bounds[item_indices + 1]
    )
    for width in np.unique(widths):
        starts = np.flatnonzero(fits_in_item & (widths == width))
        # On a hash collision between distinct n-grams, retry with another base.
        for base in count(_INITIAL_HASH_BASE, 2):
            hashes, first_indices, ngram_ids, _ = np.unique_all(
                _hashes(words.codes, starts, width, base)
            )
            if _windows_equal(
                words.codes,
                starts,
                words.codes,
                starts[first_indices][ngram_ids],
                width,
            ).all():
                break
        sort_order = np.argsort(ngram_ids)
        postings = build_list_array(
            item_indices[starts][sort_order], ngram_ids[sort_order], len(hashes)
        )
        ngrams_by_width[width] = (base, hashes, starts[first_indices], postings)
    ids = items["item_id"].combine_chunks().cast(pa.string())
    return {
        "ids": ids,
        "vocabulary": words.distinct,
        "codes": words.codes,
        "windows": ngrams_by_width,
    }


def _hashes(codes: np.ndarray, starts: np.ndarray, width: int, base: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ hashes >> 29 ^ codes[starts + offset].astype(np.uint64)
        ) * np.uint64(base)
    return hashes


def _windows_equal(
    codes: np.ndarray,
    starts: np.ndarray,
    other_codes: np.ndarray,
    other_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    return np.all(
        [codes[starts + i] == other_codes[other_starts + i] for i in range(width)],
        axis=0,
    )


def _scan(index: Broadcast) -> Column:
    @arrow_udf("n_words long, hit_words array<long>, item_ids array<string>")
    def benchmark_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in pieces(batches):
            yield _hits(texts, index.value)

    return benchmark_hits.asNondeterministic()("text")


def _hits(texts: pa.Array, index: dict) -> pa.StructArray:
    """Return the word count, matched word positions and matching item ids for each text."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    codes = lookup_indices(words.distinct, index["vocabulary"])[words.codes]
    text_indices = words.owners()
    positions = np.arange(len(codes))
    # An n-gram cannot include a word missing from the benchmark or cross a text boundary.
    stops = np.where(codes < 0, positions, words.bounds[text_indices + 1])
    max_widths = np.minimum.accumulate(stops[::-1])[::-1] - positions
    is_match = np.zeros(len(codes), bool)
    text_item_pairs = [np.zeros((2, 0), np.int64)]
    for width, (base, hashes, benchmark_starts, postings) in index["windows"].items():
        starts = np.flatnonzero(max_widths >= width)
        query_hashes = _hashes(codes, starts, width, base)
        ngram_ids = np.searchsorted(hashes, query_hashes) % len(hashes)
        starts = starts[hashes[ngram_ids] == query_hashes]
        ngram_ids = ngram_ids[hashes[ngram_ids] == query_hashes]
        verified = _windows_equal(
            codes, starts, index["codes"], benchmark_starts[ngram_ids], width
        )
        starts = starts[verified]
        ngram_ids = ngram_ids[verified]
        is_match[starts[:, None] + np.arange(width)] = True
        matched_texts, matched_ngrams = np.divmod(
            np.unique(text_indices[starts] * len(hashes) + ngram_ids), len(hashes)
        )
        items = postings.take(matched_ngrams)
        text_item_pairs.append(
            [
                matched_texts[items.value_parent_indices().to_numpy()],
                items.flatten().to_numpy(),
            ]
        )
    match_positions = np.flatnonzero(is_match)
    results = {
        "n_words": np.diff(words.bounds),
        "hit_words": build_list_array(
            match_positions - words.bounds[text_indices[match_positions]],
            text_indices[match_positions],
            len(texts),
        ),
        "item_ids": _collect_sorted_item_ids(
            *np.concatenate(text_item_pairs, axis=1), index["ids"], len(texts)
        ),
    }
    return pa.record_batch(results).to_struct_array()


def _collect_sorted_item_ids(
    text_indices: np.ndarray, item_indices: np.ndarray, ids: pa.Array, num_texts: int
) -> pa.ListArray:
    """Return the sorted, distinct ids of the items paired with each text."""
    pairs = pa.table({"text": text_indices, "id": ids.take(item_indices)})
    pairs = pairs.group_by(["text", "id"], use_threads=False).aggregate([])
    pairs = pairs.sort_by([("text", "ascending"), ("id", "ascending")])
    return build_list_array(
        pairs["id"].combine_chunks(), pairs["text"].to_numpy(), num_texts
    )
