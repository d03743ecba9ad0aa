"""Test language model scores against a byte-by-byte reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from ratebook.llm.language_model import (
    compute_ngram_log_probs,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import values

TRAINING_TEXTS = [
    *(prose(seed) for seed in range(30)),
    prose(0),
    prose(1, 20_000),
    None,
    "aaaaaaaa",
]


def tokenize_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def steps(text: str | None, order: int):
    """Yield each byte with its contexts, longest first."""
    data = b"\n" * order + b" ".join(tokenize_words(text)) + b"\n"
    for position in range(order, len(data)):
        yield data[position], [
            data[position - depth : position] for depth in range(order, -1, -1)
        ]


def reference_scores(training_texts: list, texts: list, order: int) -> list[tuple]:
    trie = defaultdict(Counter)
    for text in training_texts:
        for symbol, contexts in steps(text, order):
            for context in contexts:
                trie[context][symbol] += 1

    def compute_probability(symbol: int, contexts: list[bytes]) -> float:
        escape_prob, excluded = 1.0, set()
        for context in contexts:
            counts = {
                byte: count
                for byte, count in trie[context].items()
                if byte not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    token_counts = Counter(
        token for text in training_texts for token in [*tokenize_words(text), None]
    )
    scores = []
    for text in texts:
        counts = [token_counts[token] for token in [*tokenize_words(text), None]]
        denominator = token_counts.total() + len(token_counts) + 1
        base_score = sum(math.log10((count + 1) / denominator) for count in counts)
        score = sum(
            math.log10(compute_probability(*step)) for step in steps(text, order)
        )
        scores.append(
            pytest.approx((len(counts), sum(map(bool, counts)), base_score, score))
        )
    return scores


def collect_scores(df) -> list[tuple]:
    return [
        row[1:]
        for row in values(df, "doc_id", "n_tokens", "n_known", "base_score", "score")
    ]


@pytest.mark.parametrize("order, broadcast_bytes", [(4, 2**24), (6, 5000), (1, 0)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[3],
        prose(99),
        prose(98, 15_000),
        "zzz qq aaaaab",
    ]
    model = train_language_model(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS), "word", "gram"),
        order,
    )
    scored_df = score_texts(
        with_conflicting_columns(documents(spark, texts), "score"),
        model,
        broadcast_bytes,
    )
    assert collect_scores(scored_df) == reference_scores(TRAINING_TEXTS, texts, order)


def test_probabilities_sum_to_one_for_each_context(spark):
    model = train_language_model(documents(spark, TRAINING_TEXTS[:30]), order=3)
    contexts = [
        int.from_bytes(context) for context in (b" ka", b"zka", b"zzz", b"\n\n\n")
    ]
    ngrams = [(context << 8 | symbol,) for context in contexts for symbol in range(256)]
    log_probs_df = compute_ngram_log_probs(
        spark.createDataFrame(ngrams, "gram long"), model
    )
    sums_df = (
        log_probs_df.selectExpr("gram >> 8 AS c", "pow(10, log_p) AS p")
        .groupBy("c")
        .sum("p")
    )
    assert [total for _, total in sums_df.collect()] == pytest.approx([1] * 4)


def test_handles_empty_corpus_and_null_or_duplicate_ids(spark):
    model = train_language_model(documents(spark, []))
    texts = ["a b", "c", "c"]
    scored_df = score_texts(documents(spark, texts, ids=[None, 1, 1]), model)
    assert collect_scores(scored_df) == reference_scores([], texts, 4)
    assert values(scored_df, "bits_per_byte") == [pytest.approx((8,))] * 3
    assert score_texts(documents(spark, []), model).count() == 0
