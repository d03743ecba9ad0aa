"""Tests for token files against the reference tokenizer, and for varbyte encoding round trips."""

import os
import random
from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ratebook.llm import varbyte, words
from ratebook.llm.token_files import read_token_files, write_token_files
from ratebook.llm.tokenizing import encodes_words_independently, load_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import values

TOKENIZER_EDGE_CASES = [
    "it's 'S don 't",
    "a<|endoftext|>b <|endoftext|>",
    "e ́ é",
    "a b\x0b12.5",
]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 2**24]))
    )
)
def test_varbyte_round_trip(sequences):
    numbers = np.fromiter(chain(*sequences), np.uint32)
    counts = np.fromiter(map(len, sequences), np.int64)
    control, data = varbyte.encode(numbers, counts)
    assert varbyte.decode(control, data, counts).tolist() == numbers.tolist()
    assert varbyte.decode(control[1:], data[1:], counts[1:]).tolist() == [
        *chain(*sequences[1:])
    ]


def test_varbyte_encodes_expected_bytes():
    control, data = varbyte.encode(np.array([1, 256, 65536, 2**24, 7]), np.array([5]))
    assert control.to_pylist() == [bytes([0b11100100, 0])]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0])]


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [("word_bpe_49k.json", True, 2), ("byte_bpe_50k.json", False, 70_000)],
)
def test_token_files_match_tokenizer_ids_in_order(
    spark, settings, tmp_path, name, by_word, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        prose(0, 30_000),
        *map(prose, range(40)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "ids", "start", "shard"
    ).repartition(5)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(docs, str(tmp_path), tokenizer_file(name), end_id)
    rows = values(read_token_files(spark, str(tmp_path)))
    offsets = accumulate(map(len, ids), initial=0)
    assert [(*row[:3], np.frombuffer(row[3], "<u4").tolist()) for row in rows] == [
        (n, offset, len(tokens), tokens)
        for n, (offset, tokens) in enumerate(zip(offsets, ids))
    ]
    assert (
        encodes_words_independently(Path(tokenizer_file(name)).read_text()) == by_word
    )

    shards = [pq.read_table(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert len(shards) > 1
    assert pa.concat_tables(shards)["doc_id"].to_pylist() == list(range(len(texts)))
    counts = Counter(chain(*ids))
    ranked_ids = (
        pq.read_table(tmp_path / "ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_ids == sorted(counts, key=lambda token: (-counts[token], token))


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(0)
    encode_by_word = load_tokenizer(Path(tokenizer_file()).read_text())
    parts = [
        *"aIJsTéÉß×İΣ字😀1 \n\x1c\xa0.,!'<|>\u0301\u030c\u0338",
        "'ll",
        "word",
        " Word",
    ]
    parts += ["...", "<|endoftext|>", "<|EndOfText|>", "</w>"]
    for rare_chars in ([], [], ["\u0958", "\u1100", "\u1161"]):
        texts = [
            "".join(rng.choices(parts + rare_chars, k=n % 12)) for n in range(3000)
        ]
        expected_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_by_word(pa.array(texts)).to_pylist() == expected_ids


def test_writes_all_rows_and_refuses_to_overwrite(spark, tmp_path):
    docs = documents(spark, ["a b", "a b", "c", "d"], ids=[7, 7, None, 2])
    write_token_files(docs, str(tmp_path), tokenizer_file(), 2)
    doc_offsets = values(read_token_files(spark, str(tmp_path)), "doc_id", "start")
    assert doc_offsets == [(None, 0), (2, 2), (7, 4), (7, 7)]
    with pytest.raises(AnalysisException):
        write_token_files(docs, str(tmp_path), tokenizer_file(), 2)


def test_empty_table_round_trip(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file(), 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_full_cache_computes_misses_without_storing_them(monkeypatch):
    computed = []
    cache = words.WordCache(
        lambda misses: computed.extend(misses.to_pylist()) or misses
    )
    assert cache(pa.array(["a", "b"])).to_pylist() == ["a", "b"]
    monkeypatch.setattr(words, "_MAX_MEMO_BYTES", 0)
    for _ in range(2):
        assert cache(pa.array(["c", "a"])).to_pylist() == ["c", "a"]
    assert computed == ["a", "b", "c", "c"]


def test_lookup_does_not_copy_cache():
    cached_words = pa.array([f"word{n}" for n in range(200_000)])
    cache = words.WordCache(lambda misses: misses)
    cache(cached_words)
    default_pool = pa.default_memory_pool()
    pa.set_memory_pool(proxy_pool := pa.proxy_memory_pool(default_pool))
    try:
        results = cache(cached_words[7:9]).to_pylist()
    finally:
        pa.set_memory_pool(default_pool)
    assert results == ["word7", "word8"]
    assert proxy_pool.max_memory() < cached_words.nbytes / 100


def test_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        words, "hash_slices", lambda _, starts, *__, seed: np.uint64(0 * starts)
    )
    cache = words.WordCache(lambda misses: misses)
    for batch in (["a", "b"], ["b", "c", "a"], ["c"]):
        assert cache(pa.array(batch)).to_pylist() == batch
