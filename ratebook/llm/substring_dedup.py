"""Exact substring deduplication: remove long passages that also occur in an earlier document.

1. Hash anchors (short word n-grams) only at the positions of a difference cover. Any two copies of
   a full window are guaranteed to share an anchor at the same offset.
2. Link each shared anchor to its first occurrence only, avoiding an all-pairs join. Merge adjacent
   anchors with the same source and shift into one candidate span (the `stretches` column).
3. Join the source excerpt for each candidate span to the later document, and extend the anchors
   word by word in both directions.
4. Where an extension fails, two later documents with the anchor may still match each other. For
   these unresolved windows only, hash the full window and look it up again.

Every step is linear in the word count, even for a passage that occurs in a third of all documents.
"""

import operator
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_digest, xxh3_128_digest

from ratebook.llm.batches import pieces
from ratebook.llm.columns import join_lookup
from ratebook.llm.difference_cover import DifferenceCover, choose_period
from ratebook.llm.word_spans import merge_spans, span, remove_spans
from ratebook.operators.skew import SkewedKeys
from ratebook.sources.scratch import Scratch, materialize

# Ids may not be unique, so a document is keyed by its id and a hash of its text.
_DOCUMENT_KEY = ["doc_id", "digest"]
_STRETCHES_PER_READING = 4096
# Each candidate span row represents an excerpt of a hundred words or more.
_SPAN_ROW_WEIGHT = 100
_EXTENDED_BYTES = 2**20


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, period: int | None = None
) -> DataFrame:
    """Remove duplicate passages from `text` and record their positions in `removed_spans`.

    A word is removed if it lies within `window_words` consecutive words that also occur in a
    document with a smaller id. Matching runs against the original input, so the first document with
    a passage keeps all its copies of it. Words are split on ASCII whitespace and compared exactly.
    Spans are structs of `start` and exclusive `end`, as zero-based word offsets. `period` is the
    difference cover's period; a longer one hashes fewer, shorter anchors but gives the same result.

    Texts are never truncated. Rows with a null id or a null, empty or short text are unchanged, and
    empty input gives empty output. Rows with the same id are not deduplicated against each other,
    and duplicate rows get the same result. An existing `removed_spans` column is overwritten; all
    other columns pass through, including those derived from the text.
    """
    period = period or choose_period(window_words)
    if not 1 <= period <= window_words:
        raise ValueError("the period must be from 1 to the words of a window")
    search = _PassageSearch(window_words, DifferenceCover.modulo(period))
    texts = docs.select("doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        candidates = scratch.keep(search.stretches(texts, scratch))
        span_batches = materialize(_batch_spans_by_source(candidates))
    matches = search.matches(texts, _with_excerpts(span_batches, texts))
    spans = merge_spans(collect_set(struct("start", "end")))
    docs, lookup_col = _lookup_by_document(
        docs, matches.groupBy(_DOCUMENT_KEY).agg(spans.alias("spans"))
    )
    removed_spans = coalesce(col(lookup_col)["spans"], array())
    output_columns = {
        "text": remove_spans(col("text"), removed_spans),
        "removed_spans": removed_spans,
    }
    return docs.withColumns(output_columns).drop(lookup_col)


class _PassageSearch(NamedTuple):
    """Search steps parameterized by the window size and the difference cover."""

    window: int
    cover: DifferenceCover

    @property
    def anchor_words(self) -> int:
        """Longest anchor, in words, that fits in a window from any offset in its first period."""
        return self.window - self.cover.period + 1

    def stretches(self, texts: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the candidate spans (`start`, `end`) covered by windows around shared anchors.

        The same anchors occur `shift` words earlier in the `source` document.
        """
        keyed_texts = texts.dropna().withColumn("digest", xxhash64("text"))
        schema = (
            "doc_id long, digest long, start int, hash long, salt long, recurs boolean"
        )
        anchors = keyed_texts.mapInArrow(self._anchors, schema)
        start = col("start")
        candidate_span = span(
            greatest(start - self.cover.period + 1, lit(0)), start + self.window
        )
        return (
            _with_first_occurrences(anchors, scratch)
            .groupBy(
                *_DOCUMENT_KEY,
                col("first").dropFields("start").alias("source"),
                expr("start - first.start AS shift"),
            )
            .agg(merge_spans(collect_set(candidate_span)).alias("spans"))
            .select(*_DOCUMENT_KEY, "source", "shift", inline("spans"))
        )

    def matches(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return spans that also occur in earlier documents, given candidates with an `excerpt`."""
        candidate_set = collect_set(struct("start", "end", "shift", "excerpt"))
        comparisons = _with_document_texts(
            candidates.groupBy(_DOCUMENT_KEY).agg(candidate_set.alias("stretches")),
            texts,
        )
        comparisons = comparisons.mapInArrow(
            self._extend,
            "doc_id long, digest long, start int, end int, hash binary, is_match boolean",
        )
        # Confirmed matches only pass through this shuffle, so salt their keys to avoid skew.
        hash_window = Window.partitionBy(
            "hash", expr("if(is_match, xxhash64(doc_id, start), 0)")
        )
        is_repeat = col("is_match") | (
            col("doc_id") > F.min("doc_id").over(hash_window)
        )
        return comparisons.withColumn("is_repeat", is_repeat).filter("is_repeat")

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield all anchors, with a nonzero `salt` on all but the first occurrence in a chunk."""
        anchor_size = self.anchor_words
        for chunk in pieces(batches, "text"):
            row_indices, starts, hashes = [], [], []
            for row_index, words in enumerate(_iter_word_lists(chunk["text"])):
                positions = self.cover.positions(len(words) - anchor_size + 1) * (
                    len(words) >= self.window
                )
                hashes += [
                    xxh3_64_digest(b" ".join(words[i : i + anchor_size]))
                    for i in positions
                ]
                starts += positions
                row_indices += [row_index] * len(positions)
            doc_keys = chunk.select(_DOCUMENT_KEY).take(np.int64(row_indices))
            doc_ids = doc_keys["doc_id"].to_numpy()
            hashes = np.frombuffer(b"".join(hashes), np.int64)
            first_indices = _find_first_occurrences(pa.array(hashes), doc_ids)
            is_first = first_indices == np.arange(len(first_indices))
            yield pa.record_batch(
                {
                    "doc_id": np.int64(doc_ids),
                    "digest": doc_keys["digest"],
                    "start": np.int32(starts),
                    "hash": hashes,
                    "salt": np.where(is_first, 0, np.int64(doc_ids) | 1),
                    "recurs": np.bincount(first_indices)[first_indices] > 1,
                }
            )

    def _extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield matches, and the `hash` of each window that the chunk alone cannot resolve."""
        for chunk in pieces(batches, "text", _EXTENDED_BYTES):
            row_indices, spans, hashes = [], [], []
            for row_index, words in enumerate(_iter_word_lists(chunk["text"])):
                matched, unresolved_starts = self._compare(
                    words, chunk["stretches"][row_index].as_py()
                )
                windows = [(start, start + self.window) for start in unresolved_starts]
                hashes += [b""] * len(matched)
                hashes += [
                    xxh3_128_digest(b" ".join(words[start:end]))
                    for start, end in windows
                ]
                spans += matched + windows
                row_indices += [row_index] * (len(matched) + len(windows))
            doc_keys = chunk.select(_DOCUMENT_KEY).take(np.int64(row_indices))
            hashes = pa.array(hashes, "binary")
            doc_ids, (starts, ends) = (
                doc_keys["doc_id"].to_numpy(),
                np.int32(spans).reshape(-1, 2).T,
            )
            was_extended = hashes.to_numpy(zero_copy_only=False) == b""
            is_match = was_extended | (
                doc_ids > doc_ids[_find_first_occurrences(hashes, doc_ids)]
            )
            columns = [*doc_keys.columns, starts, ends, hashes, is_match]
            yield pa.record_batch(
                columns, [*_DOCUMENT_KEY, "start", "end", "hash", "is_match"]
            )

    def _compare(
        self, words: list[bytes], candidates: list[dict]
    ) -> tuple[list[tuple], list[int]]:
        """Return the spans that match their source excerpts and the starts of unresolved windows."""
        match_pattern = re.compile(rb"\x01{%d,}" % self.window)
        matched = []
        is_unresolved = np.zeros(len(words) - self.window + 1, bool)
        for start, end, shift, excerpt in map(dict.values, candidates):
            is_unresolved[start : end - self.window + 1] = True
            aligned_start = max(start, shift)
            match_mask = bytes(
                map(operator.eq, words[aligned_start:end], excerpt.split())
            )
            runs = match_pattern.finditer(match_mask)
            matched += [
                (aligned_start + run.start(), aligned_start + run.end()) for run in runs
            ]
        for start, end in matched:
            is_unresolved[start : end - self.window + 1] = False
        return matched, np.flatnonzero(is_unresolved).tolist()


def _with_first_occurrences(anchors: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each later occurrence of an anchor with the position of its `first` occurrence.

    To avoid skew, only one occurrence per chunk is shuffled to the partition for its hash. The
    salted rest, which are few unless the anchor is very common, get `first` from it through a join.
    """
    position_cols = [*_DOCUMENT_KEY, "start"]
    hash_window = Window.partitionBy("hash", "salt").orderBy(position_cols)
    running_window = hash_window.rowsBetween(Window.unboundedPreceding, 0)
    # Aggregate per field, or Spark would build the struct first and shuffle it along with them.
    first = struct(
        *(F.first(name).over(running_window).alias(name) for name in position_cols)
    )
    is_later = col("first") != struct(*position_cols)
    shared_anchors = scratch.keep(
        anchors.withColumn("first", first).filter(col("recurs") | is_later)
    )
    unsalted = shared_anchors.filter("salt = 0")
    salted = shared_anchors.filter("salt != 0").drop("first")
    first_by_hash = (
        unsalted.filter("recurs").select("hash", "first").distinct().hint("merge")
    )
    return unsalted.unionByName(
        SkewedKeys(salted, ["hash"]).join(salted, first_by_hash)
    ).filter(is_later)


def _batch_spans_by_source(candidates: DataFrame) -> DataFrame:
    """Group candidate spans by source document into bounded batches, numbered by `reading`.

    This avoids both reading a heavily copied source once per span and handling it in a single task.
    """
    counts = candidates.groupBy("source").count().hint("merge")
    batch_id = expr(
        f"pmod(xxhash64(doc_id, digest), ceil(count / {_STRETCHES_PER_READING}))"
    )
    return (
        SkewedKeys(candidates, ["source"], row_weight=_SPAN_ROW_WEIGHT)
        .join(candidates, counts)
        .groupBy("source", batch_id.alias("reading"))
        .agg(
            collect_list(struct(*_DOCUMENT_KEY, "start", "end", "shift")).alias(
                "stretches"
            )
        )
        .select("source.*", "reading", "stretches")
    )


def _with_excerpts(readings: DataFrame, texts: DataFrame) -> DataFrame:
    """Flatten the span batches in `readings`, adding each span's aligned source `excerpt`.

    A document is not deduplicated against itself. When it repeats one of its own anchors, the
    excerpt is empty, which leaves those windows unresolved so that later documents can match them.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "stretches", _STRETCHES_PER_READING):
            sources = zip(
                chunk["doc_id"].to_pylist(),
                _iter_word_lists(chunk["text"]),
                chunk["stretches"],
            )
            excerpts = [
                b" ".join(
                    words[max(start - shift, 0) : end - shift]
                    if source_id < doc_id
                    else []
                )
                for source_id, words, candidates in sources
                for doc_id, _, start, end, shift in map(dict.values, candidates.as_py())
            ]
            flattened = pa.RecordBatch.from_struct_array(chunk["stretches"].flatten())
            yield flattened.append_column("excerpt", pa.array(excerpts, "binary"))

    schema = "doc_id long, digest long, start int, end int, shift int, excerpt binary"
    return _with_source_texts(readings, texts).mapInArrow(extract_excerpts, schema)


def _with_source_texts(readings: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each span batch in `readings` to the `text` of its source document.

    A source's first batch is shuffled to the text's partition. The text is replicated for each
    additional batch, which spreads excerpt extraction for a heavily copied source across tasks.
    """
    first_batches, extra_batches = readings.filter("reading = 0"), readings.filter(
        "reading > 0"
    )
    max_batch_ids = extra_batches.groupBy(_DOCUMENT_KEY).agg(
        F.max("reading").alias("reading")
    )
    replicas = _with_document_texts(max_batch_ids, texts).withColumn(
        "reading", expr("explode(sequence(1, reading))")
    )
    # A batch is much smaller than its excerpts, so Spark must not coalesce partitions by its size.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*_DOCUMENT_KEY, "reading"]
    extra_batches, replicas = (
        df.repartition(num_partitions, *join_keys) for df in (extra_batches, replicas)
    )
    return _with_document_texts(first_batches, texts).unionByName(
        extra_batches.join(replicas.hint("merge"), join_keys)
    )


def _lookup_by_document(docs: DataFrame, table: DataFrame) -> tuple[DataFrame, str]:
    """Apply `join_lookup` on the document key. Identical joins let Spark shuffle the texts once."""
    join_keys = {"doc_id": col("doc_id").cast("long"), "digest": xxhash64("text")}
    return join_lookup(docs, table.hint("merge"), **join_keys)


def _with_document_texts(table: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each row of `table` to the `text` of its document."""
    joined, lookup_col = _lookup_by_document(texts, table)
    return joined.filter(isnotnull(lookup_col)).select(f"{lookup_col}.*", "text")


def _iter_word_lists(texts: pa.Array) -> Iterator[list[bytes]]:
    return (text.as_py().split() for text in texts.cast(pa.binary()))


def _find_first_occurrences(hashes: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
    """For each row, return the index of a row with the same hash and the smallest document id."""
    sort_order = np.argsort(doc_ids, kind="stable")
    codes = hashes.dictionary_encode().indices.to_numpy()
    return sort_order[np.unique(codes[sort_order], return_index=True)[1]][codes]
