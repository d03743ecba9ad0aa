"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from ratebook.llm.embedding_dedup import cluster_embeddings, estimate_required_passes
from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import values


def vectors(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


def brute_force_dedup(matrix: np.ndarray) -> list[tuple]:
    unit_vectors = matrix.astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    components = reference_components(
        range(len(unit_vectors)), lambda a, b: adjacency[a, b]
    )
    return [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(unit_vectors))
    ]


def test_clusters_much_larger_than_window_are_complete_with_exact_link_counts(
    spark, split_heavy_keys, monkeypatch
):
    monkeypatch.setattr("ratebook.llm.embedding_dedup._NUMBERS_PER_BLOCK", 1)
    rng = np.random.default_rng(1)

    def sample_cluster(count: int, stddev: float) -> np.ndarray:
        return rng.normal(size=24) + stddev * rng.normal(size=(count, 24))

    angles = np.arange(8)[:, None] * 0.3
    arc = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    duplicates = sample_cluster(50, 0)
    tight_cluster = sample_cluster(150, 0.05)
    loose_cluster = sample_cluster(60, 0.25)
    pairs = [sample_cluster(2, 0.15) for _ in range(20)]
    singletons = rng.normal(size=(200, 24))
    matrix = np.vstack(
        [
            singletons,
            duplicates,
            tight_cluster,
            loose_cluster,
            loose_cluster[:9],
            arc,
            *pairs,
        ]
    )
    matrix = rng.permutation(matrix).astype(np.float32)
    clusters_df = cluster_embeddings(
        vectors(spark, enumerate(matrix.tolist())), window=16, recall=0.9999
    )
    assert values(clusters_df) == brute_force_dedup(matrix)


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(1000, 64, 2))).Q.transpose(2, 0, 1)
    cosines = np.repeat([0.9001, 0.8999], 500)[:, None]
    matrix = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    clusters_df = cluster_embeddings(
        vectors(spark, enumerate(matrix.tolist())), window=32
    )
    link_counts = [n_links for _, n_links in values(clusters_df, "vec_id", "n_links")]
    assert sum(link_counts[:500]) >= 0.97 * 500
    assert sum(link_counts[500:1000]) == 0


def test_meets_target_recall_in_dense_region_of_non_duplicates(spark):
    rng = np.random.default_rng(4)
    base, orthogonal = np.linalg.qr(rng.normal(size=(500, 255, 2))).Q.transpose(2, 0, 1)
    # A shared axis gives a cosine similarity of about 0.8 across the region and 0.9002 per pair.
    offsets = np.vstack([base, 0.501 * base + math.sqrt(1 - 0.501**2) * orthogonal])
    dense_region = np.hstack(
        [np.full((1000, 1), math.sqrt(0.8)), math.sqrt(0.2) * offsets]
    )
    matrix = np.vstack([dense_region, rng.normal(size=(2000, 256))]).astype(np.float32)
    actual = values(
        cluster_embeddings(vectors(spark, enumerate(matrix.tolist())), window=2)
    )
    expected = brute_force_dedup(matrix)
    assert len(set(actual[:1000]) & set(expected)) >= 0.98 * 1000
    assert actual[1000:] == expected[1000:]


def test_dense_range_is_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("ratebook.llm.embedding_dedup._NUMBERS_PER_BLOCK", 16 * 32)
    monkeypatch.setattr("ratebook.llm.embedding_dedup._range_bits", lambda *_: 0)
    rng = np.random.default_rng(5)
    stddevs = np.repeat([0.1, 0.6], [60, 140])[:, None]
    matrix = (1 + stddevs * rng.normal(size=(200, 32))).astype(np.float32)
    clusters_df = cluster_embeddings(
        vectors(spark, enumerate(matrix.tolist())), window=2
    )
    assert values(clusters_df) == brute_force_dedup(matrix)


def test_windows_span_partition_boundaries(spark, settings):
    points = np.random.default_rng(3).normal(size=(150, 64))
    vectors_df = vectors(spark, enumerate(np.vstack([points, 2 * points]).tolist()))
    with settings({"spark.sql.shuffle.partitions": "23"}):
        link_counts = values(
            cluster_embeddings(vectors_df, min_cosine=0.999999, window=1), "n_links"
        )
    assert estimate_required_passes(300, 0.999999, 1, 0.99) == 1
    assert link_counts == [(1,)] * 300


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [2.0, 2.1]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (None, [3.0, 3.0])]
    assert values(
        cluster_embeddings(
            with_conflicting_columns(vectors(spark, rows), "kept", "component")
        )
    ) == [
        (None, 2, 20, False),
        *((n, 0, n, True) for n in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert values(cluster_embeddings(vectors(spark, rows))) == [(1, 0, 1, True)] * len(
        rows
    )
