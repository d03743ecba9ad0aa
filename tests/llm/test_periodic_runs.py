"""Test periodic run detection against a brute-force search over all spans and lags."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ratebook.llm.periodic_runs import (
    _RunFinder,
    collapse_periodic_runs,
    find_periodic_runs,
)
from ratebook.llm.words import IDENTITY_TABLE, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_as_dict, plan_text, values


def reference_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple]:
    """Return (start, length, period) for each run by comparing words at every lag."""
    codes = np.unique([repr(word) for word in words], return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(codes[lag:] == codes[:-lag], prepend=False, append=False)
        )
        for start, end in edges.reshape(-1, 2).tolist():
            if end + lag - start >= max(min_words, min_repeats * lag):
                periods.setdefault((start, end + lag - start), lag)
    return sorted(
        ((*run, lag) for run, lag in periods.items()), key=lambda run: run[::2]
    )


def reference_collapse(words: list, runs: list[tuple]) -> list:
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return [word for n, word in enumerate(words) if n not in dropped_indices]


def repetitive(seed: int) -> str:
    """Generate nested repeats over a tiny vocabulary, with partial periods and mismatches."""
    rng = random.Random(seed)

    def generate_words(depth: int) -> list[str]:
        if depth == 0:
            return rng.choices("aAbc"[: rng.randint(1, 4)], k=rng.randint(1, 4))
        unit = [
            word for _ in range(rng.randint(1, 2)) for word in generate_words(depth - 1)
        ]
        return (unit * 7)[: rng.randint(1, 6 * len(unit))]

    return "".join(
        word + rng.choice("   \n\t") for word in generate_words(rng.randint(1, 3))
    )


@pytest.mark.parametrize("limits", [(4, 6), (2, 1), (3, 20)])
def test_runs_and_collapsed_text_match_reference(spark, limits):
    texts = [*map(repetitive, range(400)), *map(prose, range(20)), "a a a", "a a a"]
    collapsed_df = collapse_periodic_runs(documents(spark, texts), *limits)
    actual = values(collapsed_df, "doc_id", "runs", "text")
    expected = [reference_runs(words_of(text), *limits) for text in texts]
    assert [runs for _, runs, _ in actual] == expected and sum(map(len, expected)) > 400
    for (_, runs, collapsed_text), text in zip(actual, texts):
        assert words_of(collapsed_text) == reference_collapse(words_of(text), runs)


def test_detects_runs_at_minimum_thresholds(spark):
    texts = [
        "x " * 5,
        "x " * 6,
        "a b " * 3 + "a",
        "a b " * 4,
        "z " + "a b c " * 4 + "a z",
    ]
    runs = collect_as_dict(
        find_periodic_runs(documents(spark, texts)), "doc_id", "runs"
    )
    assert list(runs.values()) == [[], [(0, 6, 1)], [], [(0, 8, 2)], [(1, 13, 3)]]


def test_collapse_preserves_whitespace_and_avoids_shuffle(spark):
    docs = documents(spark, ["  Title\n\nha ha ha\tha ha ha\nThe  end. "])
    collapsed_df = collapse_periodic_runs(docs)
    assert values(collapsed_df, "text") == [("  Title\n\nha\nThe  end. ",)]
    assert "Exchange" not in plan_text(collapsed_df)


def test_splitting_repeats_until_only_stable_segments_remain():
    # Splitting at "once" makes "b" too rare on each side; splitting at "b" then makes "a" too rare.
    cascade_text = "a a a b a a a b once b a a a b a a a"
    words = split_words(
        pa.array([cascade_text, prose(0, 500), "x y " * 5]), IDENTITY_TABLE
    )
    stable_positions = _RunFinder(4, 6).stable_places(words.codes, words.owners())
    assert stable_positions.tolist() == list(range(*words.bounds[2:]))


def test_avoids_quadratic_runtime_on_long_texts(spark):
    sliding_windows = " ".join(f"{n} {n + 1} {n + 2} {n + 3}" for n in range(25_000))
    texts = [
        "a " * 300_000,
        f"{prose(0, 40_000)} " * 4 + "end",
        sliding_windows + " z" * 6,
    ]
    word_runs, passage_runs, trailing_runs = collect_as_dict(
        find_periodic_runs(documents(spark, texts)), "doc_id", "runs"
    ).values()
    assert word_runs == [(0, 300_000, 1)] and trailing_runs == [(100_000, 6, 1)]
    assert (0, 160_000, 40_000) in passage_runs


def test_handles_edge_case_and_duplicate_rows(spark):
    texts = ["é " * 6] * 3 + EDGE_CASE_TEXTS
    ids = [None, 1, 1, *range(2, 8)]
    docs = with_conflicting_columns(documents(spark, texts, ids), "runs", "start")
    collapsed_df = collapse_periodic_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert values(collapsed_df, "text", "runs", "start") == values(
        spark.createDataFrame(
            [("é ", [(0, 6, 1)], "mine")] * 3
            + [(text, [], "mine") for text in EDGE_CASE_TEXTS],
            collapsed_df.select("text", "runs", "start").schema,
        )
    )


def test_handles_empty_input_and_rejects_min_repeats_of_one(spark):
    assert collapse_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(documents(spark, []), min_repeats=1)
