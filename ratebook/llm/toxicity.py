"""Detect toxic text by comparing how well its windows compress with two Zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text. Even a toxic document is mostly
ordinary, and a long window would dilute its few offensive words. A window is therefore a single
word or word stem, which also catches forms of an insult that were never labelled. The toxic
dictionary is trained only on windows that distinguish toxic documents. A long run without spaces
is split into overlapping character n-grams, which are treated as words.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    exp,
    expr,
    floor,
    least,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from zstandard import ZstdCompressionDict, ZstdCompressor, train_dictionary

from ratebook.llm.batches import (
    lengths_to_offsets,
    expand_run_lengths,
    make_worker_cache,
    pieces,
)
from ratebook.llm.boosting import sigmoid
from ratebook.llm.labelled import sample_labelled_documents
from ratebook.llm.words import ALPHANUMERIC_TABLE, WordCache, Words, split_words
from ratebook.session import run_concurrently
from ratebook.sources.scratch import Scratch

_NUM_FOLDS = 3
_COMPRESSION_LEVEL = 19
_DICTIONARY_BYTES = 2**17
_STEM_LENGTHS = (5, 7)
# Longer runs are split into overlapping n-grams, each just long enough to yield both stems.
_MAX_WORD_BYTES = 64
_CUT_LETTERS = max(_STEM_LENGTHS) + 1
# Maximum number of times a window is sampled per document that contains it.
_MAX_REPEATS = 10
_WINDOWS_PER_SAMPLE = 64
# The dictionary trainer needs a minimum amount of data, so smaller inputs are repeated.
_MIN_TRAINING_WINDOWS = 20 * _WINDOWS_PER_SAMPLE

# A window is toxic if its rate in toxic documents is at least this multiple of its rate in
# ordinary ones, and the log-likelihood ratio shows that the difference is significant.
_MIN_RATE_RATIO = 8
_MIN_LOG_LIKELIHOOD = 7

# Threshold pairs weighted during calibration: the maximum bytes above `usual_length` when
# compressed with the toxic dictionary, and the minimum bytes saved relative to the ordinary one.
_THRESHOLDS = list(product((0, 1, 2), (1, 2, 3, 4, 6)))
# Harmless words share stems with insults, so a whole-word match is a separate signal.
_NUM_SIGNALS = 2 * len(_THRESHOLDS)
_L2_PENALTY = 0.3


class CompressionDictionaries(NamedTuple):
    """Both dictionaries, and the median size of a toxic training window compressed with `toxic`."""

    toxic: bytes
    ordinary: bytes
    usual_length: int


class ToxicityModel(NamedTuple):
    """Compression dictionaries and logistic regression weights for the per-signal word counts."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    text_windows: int = 300_000,
) -> ToxicityModel:
    """Train on at most `max_rows` documents labelled 1 (toxic) or 0 by `(doc_id, label)` rows.

    All windows in the sample are counted and tested on the executors. Only each dictionary's
    training text is collected: about `text_windows` windows, sampled by frequency. Calibration uses
    out-of-fold features, so no document is compressed with dictionaries trained on it. With no
    labelled documents, every score is 0.5. See `sample_labelled_documents` for label edge cases.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        sample = sample_labelled_documents(docs, labels, max_rows)
        sample = scratch.keep(sample.withColumn("fold", pmod("draw", lit(_NUM_FOLDS))))
        doc_freqs = scratch.keep(_compute_document_frequencies(sample))

        def train_on_folds(folds: Iterable[int]) -> CompressionDictionaries:
            return _train_dictionaries(
                _classify_windows(doc_freqs, list(folds)), text_windows
            )

        def compute_out_of_fold_features(fold: int) -> pa.Table:
            features = _build_feature_column(
                spark, train_on_folds(set(range(_NUM_FOLDS)) - {fold})
            ).alias("x")
            return (
                sample.filter(col("fold") == fold)
                .select("draw", "label", features)
                .toArrow()
            )

        dictionaries, *fold_tables = run_concurrently(
            spark,
            lambda: train_on_folds(range(_NUM_FOLDS)),
            *(
                partial(compute_out_of_fold_features, fold)
                for fold in range(_NUM_FOLDS)
            ),
        )
    calibration_data = pa.concat_tables(fold_tables).sort_by("draw")
    features = (
        calibration_data["x"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_SIGNALS + 2)
    )
    return ToxicityModel(
        dictionaries,
        _fit_logistic_regression(features, calibration_data["label"].to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the full text is toxic, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. Each word counts once
    per text. An empty or null text has no windows and gets the intercept-only score, and empty
    input gives empty output. An existing `score` column is overwritten.
    """
    features = _build_feature_column(docs.sparkSession, model.dictionaries)
    terms = zip_with(
        features, lit(model.weights.tolist()), lambda x, weight: x * weight
    )
    logit = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return docs.withColumn("score", 1 / (1 + exp(-logit)))


def _extract_words(texts: pa.Array) -> Words:
    """Split texts into words, replacing each long run with overlapping character n-grams."""
    words = split_words(texts, ALPHANUMERIC_TABLE)
    is_long = pc.greater(pc.binary_length(words.distinct), _MAX_WORD_BYTES)
    ngrams = [
        " ".join(
            run[i : i + _CUT_LETTERS] for i in range(len(run) - min(_STEM_LENGTHS))
        )
        for run in words.distinct.filter(is_long).to_pylist()
    ]
    expanded = pc.replace_with_mask(
        words.distinct, is_long, pa.array(ngrams, pa.string())
    )
    parts = Words.of(pc.split_pattern(expanded, " "))
    part_counts = np.diff(parts.bounds)[words.codes]
    word_indices, part_indices = expand_run_lengths(part_counts)
    codes = parts.codes[parts.bounds[words.codes[word_indices]] + part_indices]
    return Words(parts.distinct, codes, lengths_to_offsets(part_counts)[words.bounds])


def _extract_windows(words: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the distinct windows, and the window indices of each word and its stems."""
    stems = (
        pc.replace_substring_regex(words, f"^(.{{{n}}}).+", r"\1-")
        for n in _STEM_LENGTHS
    )
    encoded = pa.concat_arrays([words, *stems]).dictionary_encode()
    window_indices = encoded.indices.to_numpy().reshape(
        1 + len(_STEM_LENGTHS), len(words)
    )
    return encoded.dictionary.cast(pa.binary()), window_indices.T


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Return each `window` with `holders`, its document frequencies per (fold, label) cell."""
    cell_counts = (
        expr(f"sum(if(cell = {cell}, holders, 0))") for cell in range(2 * _NUM_FOLDS)
    )
    return (
        sample.mapInArrow(
            _count_documents_per_window, "window binary, cell long, holders long"
        )
        .groupBy("window")
        .agg(array(*cell_counts).alias("holders"))
    )


def _count_documents_per_window(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the documents that contain each window, per `cell` (`2 * fold + label`)."""
    for chunk in pieces(batches, "text"):
        words = _extract_words(chunk["text"])
        windows, window_indices = _extract_windows(words.distinct)
        cells = 2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
        doc_indices, codes = _count_distinct_pairs(
            words.owners()[:, None], window_indices[words.codes]
        )[:2]
        cell, codes, doc_freqs = _count_distinct_pairs(cells[doc_indices], codes)
        yield pa.record_batch(
            {"window": windows.take(codes), "cell": cell, "holders": doc_freqs}
        )


def _count_distinct_pairs(
    groups: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (group, code) pairs and their counts."""
    pairs, counts = np.unique(groups << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts


def _classify_windows(doc_freqs: DataFrame, folds: list[int]) -> DataFrame:
    """Classify windows by a G-test on `folds`; `holders` is the document frequency in that class."""
    ordinary_count, toxic_count = (
        sum(col("holders")[2 * fold + label] for fold in folds) for label in (0, 1)
    )
    [toxic_prior] = doc_freqs.select(
        (F.sum(toxic_count) + 1) / (F.sum(toxic_count + ordinary_count) + 2)
    ).first()
    toxic_prior = toxic_prior or 0.5
    toxic_rate = toxic_count / toxic_prior
    ordinary_rate = ordinary_count / (1 - toxic_prior)
    log_likelihood = sum(
        when(
            doc_freq > 0, doc_freq * log(rate / (toxic_count + ordinary_count))
        ).otherwise(0)
        for doc_freq, rate in (
            (toxic_count, toxic_rate),
            (ordinary_count, ordinary_rate),
        )
    )
    is_toxic = toxic_rate >= _MIN_RATE_RATIO * ordinary_rate
    is_toxic &= log_likelihood >= _MIN_LOG_LIKELIHOOD
    doc_freq = when(is_toxic, toxic_count).otherwise(ordinary_count)
    return doc_freqs.select(
        "window", is_toxic.alias("is_toxic"), doc_freq.alias("holders")
    )


def _train_dictionaries(
    classified: DataFrame, text_windows: int
) -> CompressionDictionaries:
    """Train one dictionary per class on windows sampled in proportion to document frequency."""
    sampling_rate = least(
        try_divide(lit(text_windows), F.sum("holders")), lit(_MAX_REPEATS)
    )
    class_rates = classified.groupBy("is_toxic").agg(sampling_rate.alias("rate"))
    uniform_hash = shiftrightunsigned(xxhash64("window"), 11) / 2.0**53
    sampled = (
        classified.join(broadcast(class_rates), "is_toxic")
        .withColumn("repeats", floor(col("holders") * col("rate") + uniform_hash))
        .filter("repeats > 0")
        .select("is_toxic", "window", "repeats")
        .toArrow()
        .sort_by("window")
    )
    is_toxic, windows, repeats = (column.to_numpy() for column in sampled.columns)
    toxic_dictionary = _train_dictionary(windows[is_toxic], repeats[is_toxic])
    lengths = _compressed_lengths(
        _build_compressor(toxic_dictionary), windows[is_toxic]
    )
    return CompressionDictionaries(
        toxic=toxic_dictionary,
        ordinary=_train_dictionary(windows[~is_toxic], repeats[~is_toxic]),
        usual_length=int(np.median(lengths)) if len(lengths) else 0,
    )


def _train_dictionary(windows: np.ndarray, repeats: np.ndarray) -> bytes:
    # Append an empty window so the training corpus always has at least one element.
    corpus = np.random.default_rng(0).permutation(
        np.append(np.repeat(windows, repeats), b"")
    )
    corpus = np.resize(corpus, max(len(corpus), _MIN_TRAINING_WINDOWS))
    samples = [
        b"".join(map(_add_boundary_markers, batch))
        for batch in batched(corpus, _WINDOWS_PER_SAMPLE)
    ]
    return train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8, level=3).as_bytes()


def _add_boundary_markers(window: bytes) -> bytes:
    """Wrap a window in markers so that whole-word matches compress better than partial ones."""
    return b"<<<" + window + b">>>"


def _build_compressor(dictionary: bytes) -> ZstdCompressor:
    zstd_dict = ZstdCompressionDict(dictionary)
    return ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _compressed_lengths(compressor: ZstdCompressor, windows: np.ndarray) -> np.ndarray:
    # Pad with zeros, or Zstandard would store such a short input uncompressed.
    compressed = (
        compressor.compress(_add_boundary_markers(window) + bytes(16))
        for window in windows
    )
    return np.fromiter(map(len, compressed), np.int64, len(windows))


def _compute_signal_bitmasks(
    toxic: ZstdCompressor,
    ordinary: ZstdCompressor,
    usual_length: int,
    distinct: pa.StringArray,
) -> pa.Array:
    """Return a bitmask per word of the thresholds met by the whole word and by any of its windows."""
    windows, window_indices = _extract_windows(distinct)
    windows = windows.to_numpy(zero_copy_only=False)
    max_excess, min_saving = np.transpose(_THRESHOLDS)
    lengths = _compressed_lengths(toxic, windows)
    is_short = lengths[:, None] <= usual_length + max_excess
    # Skip the second compression for windows that already exceed every length threshold.
    savings = np.zeros_like(lengths)
    is_candidate = is_short.any(axis=1)
    savings[is_candidate] = (
        _compressed_lengths(ordinary, windows[is_candidate]) - lengths[is_candidate]
    )
    meets_threshold = is_short & (savings[:, None] >= min_saving)
    signals = np.hstack(
        [
            meets_threshold[window_indices[:, 0]],
            meets_threshold[window_indices].any(axis=1),
        ]
    )
    return pa.array(signals @ (1 << np.arange(_NUM_SIGNALS, dtype=np.int32)))


def _build_feature_column(
    spark: SparkSession, dictionaries: CompressionDictionaries
) -> Column:
    """Build the features: log1p of distinct words per signal and of total words, plus a bias term."""

    def create_cache() -> WordCache:
        compressors = [
            _build_compressor(dictionaries.toxic),
            _build_compressor(dictionaries.ordinary),
        ]
        return WordCache(
            partial(_compute_signal_bitmasks, *compressors, dictionaries.usual_length)
        )

    get_cache = make_worker_cache(spark, create_cache)

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in pieces(batches):
            words = _extract_words(texts)
            bitmasks = get_cache()(words.distinct).to_numpy()
            hits = np.flatnonzero(bitmasks[words.codes])
            doc_indices, codes = _count_distinct_pairs(
                words.owners()[hits], words.codes[hits]
            )[:2]
            signals = (bitmasks[codes] >> bit & 1 for bit in range(_NUM_SIGNALS))
            counts = [
                np.bincount(doc_indices, signal, len(texts)) for signal in signals
            ]
            log_counts = np.log1p([*counts, np.diff(words.bounds)])
            yield pa.array(list(np.column_stack([*log_counts, np.ones(len(texts))])))

    return extract_features("text")


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an L2-regularized logistic regression using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + _L2_PENALTY * weights
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights -= 0.5 * np.linalg.solve(hessian, gradient)
    return weights
