"""Score texts with prediction by partial matching (PPM) and a unigram baseline.

Each text is normalized to its lowercased words, joined by single spaces, plus an end-of-text marker.
The model is a trie of byte contexts with next-byte counts, stored as DataFrames because it grows
with the corpus. Only the most frequent entries are broadcast, up to a size limit. The rest are
looked up with joins, which the frequent keys would otherwise skew.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    when,
    zeroifnull,
)

from ratebook.llm.batches import (
    build_list_array,
    offsets_to_parent_indices,
    pieces,
    lookup_indices,
    unpack_bytes,
)
from ratebook.llm.words import LOWERCASE_TABLE, Words, split_into_word_lists
from ratebook.sources.scratch import materialize

# An n-gram (a byte and its context) is packed into one long, with that byte in the lowest bits.
MAX_ORDER = 6

_ALPHABET_SIZE = 256
# Words never contain a newline, so it can mark the end of a text and pad the initial context.
_END_SYMBOL = "\n"
_PADDING = 7
_MAX_COUNTS_IN_MEMORY = 1_500_000


class LanguageModel(NamedTuple):
    """Corpus statistics computed by `train_language_model`."""

    order: int
    edges: DataFrame  # (depth, path, count): `path` packs `depth` context bytes and the next byte
    contexts: DataFrame  # (depth, context, total, symbols, excluded)
    words: DataFrame  # (word, count)
    texts: int
    tokens: int  # words plus end-of-text markers
    distinct_tokens: int


def train_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Count words and byte n-grams with up to `order` bytes of context in one pass over `docs`.

    Counts are not pruned and rows are not deduplicated. An empty or null text counts as a single
    end-of-text marker.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    counts = materialize(
        docs.select("text")
        .mapInArrow(
            partial(_count_words_and_ngrams, order),
            "word string, gram long, count long",
        )
        .groupBy("word", "gram")
        .agg(F.sum("count").alias("count"))
    )
    edges = materialize(
        _explode_suffixes(counts.filter("gram IS NOT NULL"), order)
        .groupBy("depth", "path")
        .agg(F.sum("count").alias("count"))
    )
    # `excluded` is the total count of a context's symbols in the next shorter context.
    suffix_counts = edges.selectExpr(
        "depth + 1 AS depth", "path AS suffix", "count AS suffix_count"
    )
    contexts = materialize(
        edges.withColumn("suffix", _last_bytes("path", "depth"))
        .join(suffix_counts, ["depth", "suffix"], "left")
        .groupBy("depth", shiftright("path", 8).alias("context"))
        .agg(
            F.sum("count").alias("total"),
            count("*").alias("symbols"),
            F.sum("suffix_count").alias("excluded"),
        )
    )
    num_texts, num_words, vocabulary_size = counts.selectExpr(
        f"coalesce(sum(count) FILTER (WHERE gram & 255 = {ord(_END_SYMBOL)}), 0)",
        "coalesce(sum(count) FILTER (WHERE word IS NOT NULL), 0)",
        "count(word)",
    ).first()
    vocabulary = counts.filter("word IS NOT NULL").select("word", "count")
    return LanguageModel(
        order,
        edges,
        contexts,
        vocabulary,
        num_texts,
        num_words + num_texts,
        vocabulary_size + (num_texts > 0),
    )


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_bytes: int = 32 * 2**20
) -> DataFrame:
    """Compute the likelihood of each full text under `model`, returning one row per input row.

    - `score`: the log10 probability under PPM with escape method C and symbol exclusion.
    - `bits_per_byte`: `score` as a code length per byte, comparable across text lengths.
    - `base_score`: the log10 probability under a unigram model with add-one smoothing.
    - `n_tokens`, `n_known`: the token count (words plus end marker) and how many were seen in training.

    An empty or null text is scored as a single end-of-text marker. A model trained on an empty
    corpus gives 8 bits per byte. Ids may be null or duplicated, and other columns are ignored.
    Results do not depend on `max_broadcast_bytes`.
    """
    ngrams = model.edges.filter(col("depth") == model.order).selectExpr(
        "path AS gram", "count"
    )
    max_table_bytes = max_broadcast_bytes // 2
    common_ngrams = _select_most_frequent(ngrams, lit(16), max_table_bytes)
    common_words = _select_most_frequent(
        model.words, octet_length("word") + 12, max_table_bytes
    )
    common = docs.sparkSession.sparkContext.broadcast(
        (
            common_words.toArrow(),
            _compute_seen_ngram_log_probs(common_ngrams, model)
            .toArrow()
            .sort_by("gram"),
        )
    )
    partial_scores = materialize(
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(
            partial(_sum_broadcast_scores, model.order, common),
            "doc_id long, words long, bytes long, known long, log_counts double, log_p double,"
            "rare_words array<string>, rare_grams array<long>",
        )
        .withColumn("row", monotonically_increasing_id())
    )
    rare_word_scores = (
        partial_scores.select("row", explode("rare_words").alias("word"))
        .join(model.words, "word")
        .selectExpr(
            "row", "1L AS known", "log10(count + 1) AS log_counts", "0D AS log_p"
        )
    )
    rare_ngrams = partial_scores.select("row", explode("rare_grams").alias("gram"))
    rare_log_probs = materialize(
        compute_ngram_log_probs(rare_ngrams.select("gram").distinct(), model)
    )
    rare_scores = (
        rare_word_scores.union(
            rare_ngrams.join(rare_log_probs, "gram").selectExpr(
                "row", "0L", "0D", "log_p"
            )
        )
        .groupBy("row")
        .agg(
            *(
                F.sum(name).alias(f"rare_{name}")
                for name in ("known", "log_counts", "log_p")
            )
        )
    )

    def sum_common_and_rare(name: str) -> Column:
        return col(name) + zeroifnull(f"rare_{name}")

    num_tokens = col("words") + 1
    log_counts = sum_common_and_rare("log_counts") + log10(lit(model.texts + 1))
    log_total = log10(lit(model.tokens + model.distinct_tokens + 1))
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (sum_common_and_rare("known") + int(model.texts > 0)).alias("n_known"),
        (log_counts - num_tokens * log_total).alias("base_score"),
        sum_common_and_rare("log_p").alias("score"),
        (-sum_common_and_rare("log_p") / log10(lit(2)) / col("bytes")).alias(
            "bits_per_byte"
        ),
    )


def compute_ngram_log_probs(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute `log_p` for the last byte of each distinct `gram`, given the preceding bytes.

    Starting from the longest context, back off whenever a context has not seen the byte. The escape
    odds are its number of distinct symbols to its total count. Those symbols are then excluded from
    the next shorter context, which contains them all. After the empty context, fall back to a
    uniform distribution over the remaining bytes.
    """
    backoff_window = Window.partitionBy("gram").orderBy(desc("depth"))
    total = col("total") - zeroifnull(lag("excluded").over(backoff_window))
    num_symbols = col("symbols") - zeroifnull(lag("symbols").over(backoff_window))
    is_context_used = lag("count").over(backoff_window).isNull() & (num_symbols > 0)
    context_log_p = when(
        is_context_used, log10(coalesce("count", num_symbols) / (total + num_symbols))
    )
    unseen_log_p = when(
        expr("depth = 0 AND count IS NULL"),
        -log10(_ALPHABET_SIZE - zeroifnull("symbols")),
    )
    return (
        _explode_suffixes(ngrams, model.order)
        .join(model.edges, ["depth", "path"], "left")
        .withColumn("context", shiftright("path", 8))
        .join(model.contexts, ["depth", "context"], "left")
        .withColumn("log_p", zeroifnull(context_log_p) + zeroifnull(unseen_log_p))
        .groupBy("gram")
        .agg(F.sum("log_p").alias("log_p"))
    )


def _compute_seen_ngram_log_probs(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Like `compute_ngram_log_probs`, for the model's own `(gram, count)` rows, which need no escape."""
    max_order_contexts = model.contexts.filter(col("depth") == model.order)
    return ngrams.join(
        max_order_contexts, shiftright("gram", 8) == col("context")
    ).selectExpr("gram", "log10(count / (total + symbols)) AS log_p")


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    exploded = ngrams.withColumn("depth", explode(lit(list(range(order + 1)))))
    return exploded.withColumn("path", _last_bytes("gram", "depth + 1"))


def _last_bytes(packed_col: str, num_bytes_expr: str) -> Column:
    return expr(f"{packed_col} & (shiftleft(1L, 8 * ({num_bytes_expr})) - 1)")


def _select_most_frequent(
    entries: DataFrame, entry_bytes: Column, max_bytes: int
) -> DataFrame:
    """Select the most frequent entries that fit in `max_bytes`, in whole log-scale `count` buckets."""
    count_bucket = floor(4 * log2("count"))
    for bucket_id, bucket_bytes in sorted(
        entries.groupBy(count_bucket).agg(F.sum(entry_bytes)).collect()
    )[::-1]:
        if (max_bytes := max_bytes - bucket_bytes) < 0:
            return entries.filter(count_bucket > bucket_id)
    return entries


def _extract_ngrams(
    word_lists: pa.ListArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte and end marker, and the text offsets into that array."""
    joined = pc.binary_join(word_lists, " ").fill_null("")
    data, offsets = unpack_bytes(
        pc.binary_join_element_wise(_END_SYMBOL * _PADDING, joined, _END_SYMBOL, "")
    )
    byte_windows = np.ndarray(len(data) - _PADDING, ">i8", data, strides=(1,))
    is_text = np.ones(len(data), bool)
    is_text[offsets[:-1, None] + np.arange(_PADDING)] = False
    ngrams = (byte_windows & (256 ** (order + 1) - 1))[is_text[_PADDING:]]
    return ngrams, offsets - _PADDING * np.arange(len(offsets))


def _count_words_and_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's words and n-grams, flushing partial counts when the buffer is full."""
    word_counts, ngram_counts = [], []
    for batch in pieces(batches, "text"):
        word_lists = split_into_word_lists(batch["text"], LOWERCASE_TABLE)
        word_counts.append(pc.value_counts(word_lists.flatten()))
        ngram_counts.append(pc.value_counts(_extract_ngrams(word_lists, order)[0]))
        if sum(map(len, word_counts + ngram_counts)) > _MAX_COUNTS_IN_MEMORY:
            yield from _merge_counts(word_counts, ngram_counts)
            word_counts, ngram_counts = [], []
    if ngram_counts:
        yield from _merge_counts(word_counts, ngram_counts)


def _merge_counts(
    word_counts: list[pa.Array], ngram_counts: list[pa.Array]
) -> list[pa.RecordBatch]:
    tables = [
        pa.Table.from_struct_array(pa.concat_arrays(counts))
        .group_by("values", use_threads=False)
        .aggregate([("counts", "sum")])
        .rename_columns({"values": name, "counts_sum": "count"})
        for name, counts in (("word", word_counts), ("gram", ngram_counts))
    ]
    combined = pa.concat_tables(tables, promote_options="default")
    return combined.select(["word", "gram", "count"]).to_batches()


def _sum_broadcast_scores(
    order: int, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each text's scores for broadcast words and n-grams, and list the rest for a later join."""
    common_words, common_ngrams = common.value
    vocabulary = common_words["word"].combine_chunks().cast(pa.string())
    known_ngrams = np.append(common_ngrams["gram"].to_numpy(), np.iinfo(np.int64).max)
    # Rare entries have index -1, which selects the appended zero.
    log_counts = np.append(np.log10(common_words["count"].to_numpy() + 1), 0)
    log_p = np.append(common_ngrams["log_p"].to_numpy(), 0)
    for batch in pieces(batches, "text"):
        word_lists = split_into_word_lists(batch["text"], LOWERCASE_TABLE)
        words = Words.of(word_lists)
        word_sums, rare_words = _sum_per_text(
            words, lookup_indices(words.distinct, vocabulary), log_counts
        )
        packed_ngrams, offsets = _extract_ngrams(word_lists, order)
        encoded = pc.dictionary_encode(packed_ngrams)
        ngrams = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
        insertion_points = np.searchsorted(known_ngrams, ngrams.distinct)
        ngram_indices = np.where(
            known_ngrams[insertion_points] == ngrams.distinct.to_numpy(),
            insertion_points,
            -1,
        )
        ngram_sums, rare_ngrams = _sum_per_text(ngrams, ngram_indices, log_p)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "words": np.diff(words.bounds),
                "bytes": np.diff(ngrams.bounds),
                "known": np.diff(words.bounds) - rare_words.value_lengths().to_numpy(),
                "log_counts": word_sums,
                "log_p": ngram_sums,
                "rare_words": rare_words,
                "rare_grams": rare_ngrams,
            }
        )


def _sum_per_text(
    tokens: Words, value_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Sum `values` over each text's words or n-grams, and list those missing from the lookup."""
    text_indices = offsets_to_parent_indices(tokens.bounds)
    num_texts = len(tokens.bounds) - 1
    sums = np.bincount(
        text_indices, values[value_indices][tokens.codes], num_texts
    ).astype(np.float64)
    rare_positions = np.flatnonzero((value_indices < 0)[tokens.codes])
    return sums, build_list_array(
        tokens.distinct.take(tokens.codes[rare_positions]),
        text_indices[rare_positions],
        num_texts,
    )
