"""Tests for the compression-based toxicity classifier on held-out rows."""

import random
import re
from functools import cache
from itertools import product

import numpy as np
import pytest
from zstandard import ZstdCompressionDict, ZstdCompressor

from ratebook.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, plan_text, values

# Placeholder words used instead of real insults.
INSULTS = (
    "grubwit snarf dolt blatherskite fopdoodle gnashgab mumpsimus zounderkite".split()
)


def insulting(seed: int, words: int) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split(" ")
    for insult in rng.sample(INSULTS, 3):
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice([insult, f"{insult.upper()}!"])
        )
    return " ".join(tokens)


TEXTS = [(prose if n % 5 else insulting)(n, 40 + n % 200) for n in range(900)]


@pytest.fixture(scope="module")
def model(spark):
    train_labels = labels(spark, ((n, int(n % 5 == 0)) for n in range(600)))
    return train_toxicity_model(
        with_conflicting_columns(documents(spark, TEXTS), "fold", "window"),
        train_labels,
    )


def test_classifies_held_out_documents_without_shuffle(spark, model):
    scored = score_toxicity(documents(spark, TEXTS).filter("doc_id >= 600"), model)
    assert values(scored.filter("score >= 0.7"), "doc_id") == [
        (n,) for n in range(600, 900, 5)
    ]
    assert "Exchange" not in plan_text(scored)


def test_scores_match_per_word_reference_implementation(spark, model):
    toxic_dict, clean_dict, baseline_size = model.dictionaries

    @cache
    def compressed_size(dictionary: bytes, window: str) -> int:
        return len(
            compressors[dictionary].compress(f"<<<{window}>>>".encode() + bytes(16))
        )

    def meets_thresholds(window: str, max_excess: int, min_saving: int) -> bool:
        return compressed_size(toxic_dict, window) <= min(
            baseline_size + max_excess, compressed_size(clean_dict, window) - min_saving
        )

    def reference_score(text: str) -> float:
        words = re.findall("[a-z0-9\x80-\uffff]+", text.encode().lower().decode())
        word_forms = [
            [word, *(f"{word[:n]}-" for n in (5, 7) if len(word) > n)]
            for word in set(words)
        ]
        counts = [
            sum(
                any(
                    meets_thresholds(window, *thresholds)
                    for window in forms[:num_forms]
                )
                for forms in word_forms
            )
            for num_forms in (1, 3)
            for thresholds in product((0, 1, 2), (1, 2, 3, 4, 6))
        ]
        return 1 / (1 + np.exp(-model.weights @ [*np.log1p([*counts, len(words)]), 1]))

    zstd_options = {"write_content_size": False, "write_dict_id": False}
    compressors = {
        d: ZstdCompressor(19, ZstdCompressionDict(d), **zstd_options)
        for d in (toxic_dict, clean_dict)
    }
    scores = collect_as_dict(
        score_toxicity(documents(spark, TEXTS[-30:]), model), "doc_id", "score"
    )
    assert list(scores.values()) == pytest.approx(
        list(map(reference_score, TEXTS[-30:]))
    )


def test_scores_edge_cases_and_detects_insults_at_end_of_long_text(spark, model):
    long_text = prose(0, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "q" * 200_000,
        long_text,
        long_text,
        f"{long_text} {' '.join(INSULTS[:5])}",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None, *range(1, 10)]), "score"
    )
    scored = score_toxicity(docs, model)
    *clean_scores, toxic_score = collect_as_dict(scored, "doc_id", "score").values()
    assert scored.columns == docs.columns
    assert all(0 <= score < 0.5 for score in clean_scores) and 0.7 <= toxic_score <= 1
    assert clean_scores[0] == clean_scores[1] and clean_scores[-1] == clean_scores[-2]


def test_detects_unseen_inflections_of_insults(spark, model):
    texts = [
        f"{prose(n)} grubwits fopdoodling gnashgabbed blatherskitish" for n in range(5)
    ]
    assert (
        score_toxicity(documents(spark, texts), model).filter("score < 0.7").isEmpty()
    )


def test_learns_insults_despite_many_more_frequent_words(spark):
    filler = " ".join(f"w{n}" for n in range(3000))
    docs = documents(spark, [f"{text} {filler}" for text in TEXTS])
    train_labels = labels(spark, ((n, int(n % 5 == 0)) for n in range(600)))
    model = train_toxicity_model(docs, train_labels, text_windows=2000)
    flagged = score_toxicity(docs.filter("doc_id >= 600"), model).filter("score >= 0.7")
    assert values(flagged, "doc_id") == [(n,) for n in range(600, 900, 5)]


def test_learns_and_detects_insults_in_long_unspaced_text(spark):
    def make_unspaced_text(seed: int) -> str:
        prefix, suffix = (
            "".join(filter(str.isalpha, prose(f"{seed}{side}", 40))) for side in "<>"
        )
        return prefix + (INSULTS[3 + seed % 3] if seed % 5 == 0 else "") + suffix

    docs = documents(spark, list(map(make_unspaced_text, range(900))))
    model = train_toxicity_model(
        docs, labels(spark, ((n, int(n % 5 == 0)) for n in range(600)))
    )
    flagged = score_toxicity(docs.filter("doc_id >= 600"), model).filter("score >= 0.7")
    assert values(flagged, "doc_id") == [(n,) for n in range(600, 900, 5)]


def test_handles_empty_and_single_class_training_data(spark):
    untrained_model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert values(
        score_toxicity(documents(spark, ["a"]), untrained_model), "score"
    ) == [(0.5,)]
    assert score_toxicity(documents(spark, []), untrained_model).collect() == []
    docs = documents(spark, [None, "one", "two words"])
    single_class_model = train_toxicity_model(
        docs, labels(spark, [(0, 0), (1, 0), (2, 0)])
    )
    assert score_toxicity(docs, single_class_model).filter("score < 0.5").count() == 3


@pytest.mark.parametrize("holders", [30, 500])
def test_trains_on_single_long_word(spark, holders):
    docs = documents(spark, ["x" * 64, "ordinary"] * holders)
    model = train_toxicity_model(
        docs, labels(spark, ((n, 1 - n % 2) for n in range(2 * holders)))
    )
    assert (
        score_toxicity(docs, model).filter("(score > 0.5) = (doc_id % 2 = 1)").isEmpty()
    )
