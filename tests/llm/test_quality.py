"""Test the quality classifier on held-out rows and its trees against a reference traversal."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm.boosting import fit_boosted_trees
from ratebook.llm.labelled import sample_labelled_documents
from ratebook.llm.quality import (
    filter_by_quality,
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, plan_text, values

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(word.upper() + "!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:2] * len(words)),
    lambda words: "\n".join(words),
]
TEXTS = [prose(n, 30 + n % 170) for n in range(400)]
TEXTS[::3] = [
    TEXT_CORRUPTIONS[n % 4](text.split()) for n, text in enumerate(TEXTS[::3])
]
TRUE_LABELS = {n: int(n % 3 > 0) for n in range(400)}


@pytest.fixture(scope="module")
def model(spark):
    train_labels_df = labels(spark, list(TRUE_LABELS.items())[:200])
    return train_quality_model(
        with_conflicting_columns(documents(spark, TEXTS)), train_labels_df
    )


def test_classifies_held_out_documents(spark, model):
    filtered_df = filter_by_quality(
        documents(spark, TEXTS).filter("doc_id >= 200"), model, 0.7
    )
    assert values(filtered_df, "doc_id") == [
        (n,) for n in range(200, 400) if TRUE_LABELS[n]
    ]
    assert "Exchange" not in plan_text(filtered_df)


def test_edge_case_scores_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), TEXTS[1], TEXTS[1]]
    docs = with_conflicting_columns(documents(spark, texts), "score")
    scored_df = score_quality(docs, model)
    scores = list(collect_as_dict(scored_df, "doc_id", "score").values())
    assert scored_df.columns == docs.columns
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-1] == scores[-2]


def test_trailing_spam_lowers_score_of_long_text(spark, model):
    texts = [prose(0, 150), prose(0, 150) + " BUY!! NOW!!" * 5000]
    scored_df = score_quality(documents(spark, texts), model)
    clean_score, spam_score = collect_as_dict(scored_df, "doc_id", "score").values()
    assert spam_score < 0.3 < 0.7 < clean_score


def test_empty_training_set_yields_neutral_score(spark):
    untrained_model = train_quality_model(documents(spark, []), labels(spark, [(1, 1)]))
    assert values(score_quality(documents(spark, ["a"]), untrained_model), "score") == [
        (0.5,)
    ]
    assert score_quality(documents(spark, []), untrained_model).collect() == []


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = documents(spark, ["a", "b", None, "c", "d", "e"], ids=[1, 1, 2, 3, 4, None])
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (99, 1)]
    )
    assert values(sample_labelled_documents(docs, labels_df, 10), "label", "text") == [
        (0, None),
        (1, "b"),
    ]
    assert sample_labelled_documents(docs, labels_df, 1).count() == 1


def test_sample_of_large_label_set_selects_smallest_hashes(spark):
    labelled_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'' AS text", "1 AS label"
    )
    smallest_hashes = values(labelled_df.selectExpr("xxhash64(doc_id) AS draw"))[:20]
    assert (
        values(sample_labelled_documents(labelled_df, labelled_df, 20), "draw")
        == smallest_hashes
    )


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    targets = (samples[:, 0] * samples[:, 1] > 0.1).astype(int)
    forest = fit_boosted_trees(
        samples[:2000], targets[:2000], trees=150, depth=3, learning_rate=0.3
    )
    assert ((forest.probabilities(samples[2000:]) > 0.5) == targets[2000:]).mean() > 0.9

    def predict_by_traversal(row) -> float:
        margin = forest.prior
        for features, thresholds, leaves in zip(*forest[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + math.exp(-margin))

    assert forest.probabilities(samples[:50]) == pytest.approx(
        list(map(predict_by_traversal, samples[:50]))
    )


def test_histogram_split_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    feature = rng.integers(0, 40, 500).astype(float)
    targets = (rng.random(500) < feature / 40).astype(int)
    base_rate = (targets.sum() + 1) / 502

    def compute_gain(mask: np.ndarray) -> float:
        return (targets[mask] - base_rate).sum() ** 2 / (
            mask.sum() * base_rate * (1 - base_rate) + 1
        )

    best_split = max(
        range(39),
        key=lambda value: compute_gain(feature <= value)
        + compute_gain(feature > value),
    )
    [[threshold]] = fit_boosted_trees(feature[:, None], targets, 1, 1, 1.0).thresholds
    assert best_split <= threshold < best_split + 1


def test_text_statistics_match_hand_computed_values():
    text = "AB ab.\nAB ab.\n1?"
    entropy = -sum(text.count(c) / 16 * np.log2(text.count(c) / 16) for c in set(text))
    char_class_ratios = np.array([4, 4, 1, 4, 2, 1, 0, 0]) / 16
    word_stats = [np.log(6), np.log(4), 12 / 5, 1, 2 / 5, 3 / 5, 2 / 5, 0, 3 / 5]
    [actual] = compute_text_statistics(pa.array([text]))
    assert actual == pytest.approx([entropy, *char_class_ratios, *word_stats, 1 / 3, 1])
