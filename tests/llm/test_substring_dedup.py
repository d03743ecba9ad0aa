"""Test substring deduplication against a brute-force comparison of all windows."""

import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from ratebook.llm import substring_dedup
from ratebook.llm.difference_cover import DifferenceCover, choose_period
from ratebook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_as_dict, plan_text, values


def reference_removals(texts: list, window: int) -> list[set[int]]:
    seen_windows, removals = set(), []
    for words in map(words_of, texts):
        windows = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        starts = [n for n, passage in enumerate(windows) if passage in seen_windows]
        removals.append({start + n for start in starts for n in range(window)})
        seen_windows.update(windows)
    return removals


def assert_matches_reference(
    spark, texts: list, window: int = 50, period: int | None = None
) -> None:
    result_df = remove_repeated_passages(
        documents(spark, texts).repartition(3), window, period
    )
    actual = values(result_df, "doc_id", "text", "removed_spans")
    expected = reference_removals(texts, window)
    assert [
        {n for span in spans for n in range(*span)} for *_, spans in actual
    ] == expected
    assert any(expected)
    for (_, deduped_text, spans), text, removed_indices in zip(actual, texts, expected):
        assert words_of(deduped_text) == [
            word for n, word in enumerate(words_of(text)) if n not in removed_indices
        ]
        assert all(
            span.end < next_span.start for span, next_span in zip(spans, spans[1:])
        )


@pytest.mark.parametrize("period", [*range(1, 60), 73, 91, 133])
def test_difference_cover_covers_every_shift(period):
    remainders = DifferenceCover.modulo(period).remainders
    assert {(a - b) % period for a in remainders for b in remainders} == set(
        range(period)
    )
    assert len(remainders) <= 1.5 * period**0.5 + 2


def test_difference_cover_samples_about_one_fifth_of_positions():
    assert len(DifferenceCover.modulo(choose_period(50)).positions(3100)) == 600


def test_detects_full_window_at_every_shift_and_ignores_shorter_matches(spark):
    passages = [prose(f"passage {n}", 50 - n % 2) for n in range(62)]
    texts = [
        f"{prose(f'a{n}', n // 2)} {passage}" for n, passage in enumerate(passages)
    ]
    for shift in range(31):
        quotes = (f"{passage} {shift}/{n}" for n, passage in enumerate(passages))
        texts.append(" ".join([prose(shift, shift), "Quotes:", *quotes]))
    assert_matches_reference(spark, texts)


@pytest.mark.parametrize("window, period", [(50, None), (12, 7), (9, 9), (8, 1)])
def test_deduplicates_chains_of_edited_copies(spark, split_heavy_keys, window, period):
    rng = random.Random(window)
    texts = [rng.choices("abc", k=300) for _ in range(3)] + [
        ["a"] * 200,
        ["a", "b"] * 90,
    ]
    for _ in range(120):
        words = rng.choice(texts)[rng.randrange(20) :] + rng.choice(texts)[:40]
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words)), rng.choice("abX"))
        texts.append(words)
    assert_matches_reference(
        spark, [rng.choice(" \n").join(words) for words in texts], window, period
    )


def test_removes_passage_when_all_anchors_first_occur_in_other_documents(spark):
    passage = prose("passage", 60).split()
    parts = [passage[start : start + 49] for start in (0, 11)]
    partial_matches = [
        " ".join([prose(n, n + 1), "|", *part]) for n in range(31) for part in parts
    ]
    full_matches = [f"{prose(n, n)} {' '.join(passage)}" for n in range(40, 45)]
    assert_matches_reference(spark, partial_matches + full_matches)


def test_handles_many_duplicates_and_long_source_with_many_matches(
    spark, split_heavy_keys
):
    source_words = prose("anthology", 100_000).split()
    quotes = [
        " ".join(source_words[start : start + 55]) for start in range(0, 99_000, 20)
    ]
    assert_matches_reference(
        spark, [" ".join(source_words), *quotes, *[prose("copy", 70)] * 5000]
    )


def test_excerpt_extraction_for_skewed_source_is_spread_across_partitions(
    spark, monkeypatch
):
    original_with_excerpts = substring_dedup._with_excerpts
    partition_sizes = []

    def spy_with_excerpts(requests_df, texts_df):
        excerpts_df = original_with_excerpts(requests_df, texts_df)
        counts_df = (
            excerpts_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        partition_sizes.extend(collect_as_dict(counts_df, "task", "count").values())
        return excerpts_df

    monkeypatch.setattr(substring_dedup, "_with_excerpts", spy_with_excerpts)
    monkeypatch.setattr(substring_dedup, "_STRETCHES_PER_READING", 10)
    assert_matches_reference(spark, [prose("copy", 70)] * 1001)
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 300


def test_preserves_whitespace_and_shuffles_texts_once(spark, tmp_path):
    passage = prose("passage", 50)
    texts = [passage, f" Before.\n\n{passage.replace(' ', '  ')}\n\nAfter.\n"]
    documents(spark, texts).write.parquet(f"{tmp_path}/docs")
    result_df = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs")).select(
        "text"
    )
    assert {text for (text,) in result_df.collect()} == {
        passage,
        " Before.\n\nAfter.\n",
    }
    final_plan = plan_text(result_df).partition("== Initial Plan ==")[0]
    assert len(re.findall("ReusedExchange", final_plan)) == 2


def test_handles_edge_case_and_duplicate_rows(spark):
    text, other_text = prose(0, 60), prose(1, 60)
    texts = (
        [text] * 5
        + [other_text, f"{other_text} more", other_text]
        + EDGE_CASE_TEXTS * 2
    )
    ids = [None, 1, 1, 2, 2, 2, 2, 3, *range(10, 22)]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "removed_spans", "digest", "spans", "start"
    )
    result_df = remove_repeated_passages(docs)
    assert result_df.columns == docs.columns
    expected_emptied = [(2, "", [(0, 60)], "mine")] * 2 + [(3, "", [(0, 60)], "mine")]
    expected_unchanged = [
        (n, doc_text, [], "mine")
        for n, doc_text in zip(ids, texts)
        if n != 3 and (n, doc_text) != (2, text)
    ]
    actual = values(result_df, "doc_id", "text", "removed_spans", "digest")
    assert [row for row in actual if row[2]] == expected_emptied and [
        row for row in actual if not row[2]
    ] == expected_unchanged


def test_handles_empty_input_and_rejects_period_larger_than_window(spark):
    assert (
        collect_as_dict(
            remove_repeated_passages(documents(spark, [])), "doc_id", "text"
        )
        == {}
    )
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), 10, 13)
