"""Test SimHash clustering against reference fingerprints and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from ratebook.llm import simhash
from ratebook.llm.simhash import (
    drop_near_duplicates,
    cluster_by_simhash,
    find_viable_chains,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, values


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: list[int], max_distance: int) -> dict:
    return reference_components(
        range(len(fingerprints)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance,
    )


def test_fingerprints_and_clusters_match_reference(spark):
    original = prose(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a a a a b",
        prose(1, 70_000),
        original,
        original.upper(),
    ]
    texts += [f"{original} {prose(seed, 2)}" for seed in range(25)]
    fingerprints = list(map(plain_fingerprint, texts))
    expected = reference_clusters(fingerprints, 2)
    actual = values(
        cluster_by_simhash(
            with_conflicting_columns(documents(spark, texts), "fingerprint", "mask")
        )
    )
    assert [(n, bits % 2**64, component_id) for n, bits, component_id in actual] == [
        (n, bits, expected[n]) for n, bits in enumerate(fingerprints)
    ]
    assert len(set(expected.values())) < len(set(fingerprints))


@pytest.mark.parametrize("max_distance, max_bucket", [(2, 8), (3, 40), (0, 1)])
def test_oversized_buckets_do_not_lose_matches(
    spark, monkeypatch, max_distance, max_bucket
):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = [
        base_fingerprint ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(250)
    ]
    fingerprints += [
        bits ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)
        for bits in fingerprints[:80]
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text, words: col(text).cast("long")
    )
    clusters_df = cluster_by_simhash(
        documents(spark, list(map(str, signed_fingerprints))),
        3,
        max_distance,
        max_bucket,
    )
    assert collect_as_dict(clusters_df, "doc_id", "component_id") == reference_clusters(
        fingerprints, max_distance
    )


def test_chain_filter_keeps_all_close_pairs_and_prunes_most_others():
    close_pair_xors = np.array(
        [1 << a | 1 << b for a, b in combinations(range(64), 2)], np.uint64
    )
    viable_indices = [
        find_viable_chains(
            close_pair_xors.view(np.int64), np.full(len(close_pair_xors), n), 2
        )
        for n in range(3)
    ]
    assert len(np.unique(np.concatenate(viable_indices))) == len(close_pair_xors)
    same_first_segment = np.random.default_rng(0).integers(0, 2**41, 10_000) << 22
    assert len(find_viable_chains(same_first_segment, np.zeros(10_000, int), 2)) < 5


def test_keeps_one_unmodified_row_per_cluster(spark):
    texts = [prose(0), prose(0), prose(0), prose(1), None, "", prose(1)]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[3, 3, 9, 4, 6, 5, None]), "component_id"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "component_id") == [
        (3, "mine"),
        (4, "mine"),
        (5, "mine"),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
