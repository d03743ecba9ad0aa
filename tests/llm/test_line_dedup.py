"""Test line deduplication on injected duplicate blocks, and the properties of line alignment."""

import random
from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from ratebook.llm import line_dedup
from ratebook.llm.line_dedup import (
    SharedRun,
    dedup_lines,
    group_runs_by_source,
    patience_matches,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_as_dict, values


def collect_deduplicated_texts(spark, texts: list, **options) -> list:
    return list(
        collect_as_dict(
            dedup_lines(documents(spark, texts), **options), "doc_id", "text"
        ).values()
    )


@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 9)))
def test_matches_pair_equal_lines_in_increasing_order(earlier, later):
    matches = patience_matches(earlier, later)
    assert all(earlier[a] == later[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(matches))
    assert bool(matches) == bool(set(earlier) & set(later))
    assert patience_matches(later, later) == [(n, n) for n in range(len(later))]


def test_unique_lines_are_aligned_before_frequent_ones():
    assert patience_matches("x---A", "yA---") == [(4, 1)]
    assert patience_matches("1ABCD2", "3DABC4") == [(1, 2), (2, 3), (3, 4)]


def test_block_alignment_stays_contiguous_despite_common_prefix_and_suffix():
    assert patience_matches("(A)", "(x)(A)(y)") == [(0, 3), (1, 4), (2, 5)]


def test_removes_shared_block_from_later_document_only(spark):
    block = f"{prose('block', 30)}\n\nOk.\n{prose('more', 15)}"
    unique_texts = list(map(prose, range(5)))
    indented = block.replace("\n", " \r\n\t")
    texts = [
        f"{unique_texts[0]}\n{block}\n{unique_texts[1]}",
        f"{unique_texts[2]}\n{indented}\n{unique_texts[3]}",
        f"{unique_texts[4]}\nOk.",
    ]
    assert collect_deduplicated_texts(spark, texts) == [
        texts[0],
        f"{unique_texts[2]}\n{unique_texts[3]}",
        texts[2],
    ]


def test_removes_duplicate_phrases_passages_and_texts_at_any_document_frequency(
    spark, split_heavy_keys
):
    texts, expected = [], []
    for doc_count in (20, 21, 2000):
        phrase = f"All rights reserved by the {doc_count} who wrote this text."
        passage, duplicate_text = prose(f"passage {doc_count}", 60, 60), prose(
            f"copy {doc_count}", 60, 3
        )
        unique_texts = [f"{doc_count}/{n}" for n in range(doc_count)]
        texts += [
            *(f"{passage}\n{text}\n{phrase}" for text in unique_texts),
            *[duplicate_text] * doc_count,
        ]
        expected += [
            f"{passage}\n{unique_texts[0]}\n{phrase}",
            *unique_texts[1:],
            duplicate_text,
            *[""] * (doc_count - 1),
        ]
    assert collect_deduplicated_texts(spark, texts) == expected


def test_removes_nothing_when_alignment_finds_no_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "patience_matches", lambda earlier, later: [])
    assert collect_deduplicated_texts(spark, [prose(0)] * 2) == [prose(0)] * 2


def test_selects_sources_by_rarest_lines_and_groups_distant_runs_separately():
    def make_run(
        occurrences: int, source: int, start: int, line_count: int = 1
    ) -> SharedRun:
        return SharedRun(occurrences, source, 0, start, start, line_count)

    rare = make_run(2, 7, 0, 3)
    near = make_run(2, 7, 9)
    far = make_run(2, 7, 5000)
    common = make_run(900, 1, 3)
    runs = [make_run(900, 1, 2), common, far, near, rare]
    assert group_runs_by_source(runs) == [[common], [rare, near], [far]]


def test_removes_reordered_passages(spark):
    passage_a = prose("p", 60)
    passage_b = prose("q", 60)
    unique_texts = list(map(prose, range(30)))
    texts = [
        f"{passage_a}\n{passage_b}",
        *(f"{text}\n{passage_b}\n{passage_a}" for text in unique_texts),
    ]
    assert collect_deduplicated_texts(spark, texts) == [texts[0], *unique_texts]


def test_removes_block_whose_short_lines_first_appear_in_different_documents(spark):
    block = prose("block", 24, 4)
    texts = [
        f"{prose(n)}\n{line}" for n, line in enumerate([*block.split("\n"), block])
    ]
    assert collect_deduplicated_texts(spark, [*texts, f"{block}\nThe end."]) == [
        *texts,
        "The end.",
    ]


def test_removes_short_texts_and_blocks_at_any_document_frequency(spark):
    short_text = prose("short", 15)
    block = prose("block", 15, 5)
    unique_texts = list(map(prose, range(30)))
    assert all(40 <= len(text) < 100 for text in (short_text, block))
    texts = [*[short_text] * 30, *(f"{text}\n{block}" for text in unique_texts)]
    assert collect_deduplicated_texts(spark, texts) == [
        short_text,
        *[""] * 29,
        texts[30],
        *unique_texts[1:],
    ]


def test_removes_common_passage_whose_lines_first_appear_in_different_documents(spark):
    passage = prose("passage", 60)
    unique_texts = list(map(prose, range(30)))
    source_texts = [f"{prose(line)}\n{line}" for line in passage.split("\n")]
    texts_with_passage = [f"{text}\n{passage}" for text in unique_texts]
    # Each line qualifies as a block on its own, so even the passage's first full copy is removed.
    assert min(map(len, passage.split("\n"))) >= 40
    assert collect_deduplicated_texts(spark, [*source_texts, *texts_with_passage]) == [
        *source_texts,
        *unique_texts,
    ]


def test_removals_match_brute_force_block_comparison(spark):
    rng = random.Random(0)
    line_pool = [
        letter * size
        for letter, size in zip("abcdefgh", [2, 9, 15, 24, 39, 40, 99, 150])
    ]
    docs = [
        rng.choices(line_pool, [9] * 5 + [1] * 3, k=rng.randint(1, 14))
        for _ in range(300)
    ]
    expected, seen_blocks = [], set()
    for lines in docs:
        blocks = {
            (a, b): tuple(lines[a:b]) for a, b in combinations(range(len(lines) + 1), 2)
        }
        removed_indices = {
            n
            for span, block in blocks.items()
            if block in seen_blocks
            for n in range(*span)
        }
        expected.append(
            "\n".join(line for n, line in enumerate(lines) if n not in removed_indices)
        )
        seen_blocks |= {block for block in blocks.values() if len("".join(block)) >= 40}
    assert (
        collect_deduplicated_texts(spark, ["\n".join(lines) for lines in docs])
        == expected
    )


def test_deduplicates_long_document_against_multiple_earlier_documents(spark):
    parts = [prose(seed, 30_000, 8) for seed in range(3)]
    texts = [parts[0], parts[1], "\n".join([parts[1], parts[2], parts[0]])]
    assert collect_deduplicated_texts(spark, texts) == parts


def test_handles_long_document_overlapping_thousands_of_documents(spark):
    # Only the middle line identifies a block's source document; the others are common to all.
    blocks = [f"Quote:\n\n{prose(n, 15)}\n\nEnd of quote." for n in range(2000)]
    notes = [f"Note {n}" for n in range(2000)]
    combined_text = "\n".join(f"{note}\n{block}" for note, block in zip(notes, blocks))
    assert collect_deduplicated_texts(spark, [*blocks, combined_text]) == [
        *blocks,
        "\n".join(notes),
    ]
    lines = [prose(n, 15) for n in range(2000)]
    quoting_texts = [f"{note}\n{line}" for note, line in zip(notes, lines)]
    assert collect_deduplicated_texts(spark, [combined_text, *quoting_texts]) == [
        combined_text,
        *notes,
    ]


def test_handles_edge_case_and_duplicate_rows(spark):
    text = prose(0, 30)
    texts = [text] * 5 + EDGE_CASE_TEXTS * 2
    ids = [None, 1, 1, 2, 2, *range(10, 22)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "removed_lines", "digest", "lines"
    )
    result_df = dedup_lines(docs_df)
    assert result_df.columns == docs_df.columns
    assert values(result_df, "doc_id", "text", "removed_lines", "digest") == [
        (
            (doc_id, "", [0, 1], "mine")
            if doc_id == 2
            else (doc_id, original_text, [], "mine")
        )
        for doc_id, original_text in zip(ids, texts)
    ]


def test_handles_empty_input(spark):
    assert collect_deduplicated_texts(spark, []) == []
