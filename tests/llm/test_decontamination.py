"""Test benchmark decontamination against a brute-force n-gram search of every document."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratebook.llm import decontamination
from ratebook.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import plan_text, values


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def tokenize_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(window_words, len(item_words))
        ngrams = {
            item_words[n : n + ngram_size]
            for n in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("window_words, broadcast_bytes", [(10, 2**20), (4, 150)])
def test_hits_match_reference_regardless_of_benchmark_sharding(
    spark, window_words, broadcast_bytes
):
    rng = random.Random(0)

    def generate_text(word_count: int) -> str:
        separators = rng.choices([" ", ", ", "_", "\n"], k=word_count)
        return "".join(rng.choice("aAbÉ") + separator for separator in separators)

    items = [(n, generate_text(rng.randrange(7, 30))) for n in range(5, 15)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "Two-words"),
        (1, None),
        (2, "?!"),
        (3, "X"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two",
        "words",
        generate_text(20_000),
        *(generate_text(n) for n in range(60)),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "n_words", "_more")
    result_df = find_contamination(
        docs_df, benchmark(spark, items), window_words, broadcast_bytes
    )
    assert result_df.columns == [*docs_df.columns, "hit_words", "item_ids"]
    assert values(result_df, "doc_id", "n_words", "hit_words", "item_ids") == [
        (n, *reference_contamination(text, items, window_words))
        for n, text in enumerate(texts)
    ]


def test_removes_contaminated_documents_or_spans_without_a_shuffle(spark):
    leaked_text = prose("leak", 25)
    clean_text = prose("clean")
    texts = [
        clean_text,
        f"Before, {leaked_text.replace('.', '?')} and after.",
        None,
        clean_text,
    ]
    docs_df = documents(spark, texts, ids=[1, 2, None, 1])
    benchmark_df = benchmark(spark, [(1, leaked_text)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert values(clean_df) == [
        (None, None, None),
        (1, clean_text, None),
        (1, clean_text, None),
    ]
    assert "Exchange" not in plan_text(clean_df)
    assert values(remove_contaminated_spans(docs_df, benchmark_df)) == [
        *values(clean_df),
        (2, "Before, and after.", None),
    ]


def test_sharded_benchmark_keeps_rows_aligned_without_writing_text(
    spark, monkeypatch, tmp_path
):
    leaked_texts = [prose(f"leak {n}", 12) for n in range(3)]
    texts = [*leaked_texts, *leaked_texts, " ".join(leaked_texts), prose("clean"), None]
    docs_df = documents(
        spark, texts * 2, ids=[1, 1, 1, None, None, None, 2, 1, None] * 2
    )
    docs_df = with_conflicting_columns(docs_df, "digest", "_result", "_hits")
    items = list(enumerate(leaked_texts))
    monkeypatch.setattr(
        "ratebook.sources.scratch.shared_folder", lambda spark: tmp_path
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), max_broadcast_bytes=1
    )
    assert result_df.columns == [*docs_df.columns, "n_words", "hit_words", "item_ids"]
    assert values(result_df, "doc_id", "text") == values(docs_df, "doc_id", "text")
    for text, *results in values(result_df, "text", "n_words", "hit_words", "item_ids"):
        assert tuple(results) == reference_contamination(text, items, 10)
    written_columns = [
        pq.read_schema(file).names for file in tmp_path.rglob("*.parquet")
    ]
    assert written_columns and not any("text" in names for names in written_columns)


def test_handles_empty_inputs(spark):
    assert drop_contaminated(documents(spark, ["a"]), benchmark(spark, [])).count() == 1
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )


def test_hash_collision_is_not_a_hit(monkeypatch):
    monkeypatch.setattr(
        decontamination, "_hashes", lambda _, starts, *args: np.zeros(len(starts))
    )
    index = decontamination._build_ngram_index(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 10
    )
    hits = decontamination._hits(pa.array(["b a", "a b"]), index)
    assert hits.field("hit_words").to_pylist() == [[], [0, 1]]
