"""Shortest paths and connected components, in O(log n) iterations for a chain of length n.

Each iteration is checkpointed to shared storage, which keeps query plans short and limits the
cost of a lost executor to its share of one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ratebook.operators.skew import SkewedKeys
from ratebook.sources.scratch import Scratch, materialize

_MAX_EDGES_IN_MEMORY = 1_000_000
_INFINITE_DISTANCE = 2**61


def compute_shortest_distances(edges: DataFrame) -> DataFrame:
    """Compute the shortest `distance` to each reachable `node` over `(source, target, length)` edges.

    An edge with a null source is an entry point. Cycles, forks and merges are supported.

    Each task first propagates distances within its partition, so co-locating related edges helps.
    Each later iteration doubles the number of hops covered along chains that span partitions.
    """
    edges = edges.selectExpr("bigint(source)", "bigint(target)", "bigint(length)")
    edges = edges.mapInArrow(
        _propagate_local_distances, "source long, target long, length long"
    )
    with Scratch(edges.sparkSession) as scratch:
        previous_stats = None
        while True:
            edges = scratch.keep(_deduplicate_edges(edges))
            internal_edge_count, *distance_stats = edges.selectExpr(
                "count(source)",
                "count_if(source IS NULL)",
                "sum(if(source IS NULL, length, 0))",
            ).first()
            if internal_edge_count == 0 or distance_stats == previous_stats:
                entry_edges = edges.filter("source IS NULL")
                return materialize(
                    entry_edges.selectExpr("target AS node", "length AS distance")
                )
            previous_stats = distance_stats
            edges = _relax_and_shortcut_edges(edges, internal_edge_count)


def _propagate_local_distances(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the input edges plus an entry edge for every node reachable within each chunk."""
    for edges in _chunk_batches(batches):
        nodes, source, target = _encode_endpoints(edges["source"], edges["target"])
        is_start = nodes.is_null().to_numpy(zero_copy_only=False)
        distance = _compute_local_distances(
            source, target, edges["length"].to_numpy(), is_start
        )
        reachable = np.flatnonzero(~is_start & (distance < _INFINITE_DISTANCE))
        yield from edges.to_batches()
        entry_edges = [
            pa.nulls(len(reachable), pa.int64()),
            nodes.take(reachable),
            distance[reachable],
        ]
        yield pa.record_batch(
            entry_edges, edges.schema.set(0, edges.field(0).with_nullable(True))
        )


def _compute_local_distances(
    source: np.ndarray, target: np.ndarray, length: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Run the NumPy equivalent of `_relax_and_shortcut_edges` until the distances converge."""
    distance = np.where(is_start, 0, _INFINITE_DISTANCE)
    has_single_in_edge = np.bincount(target, minlength=len(distance)) == 1
    in_edge = np.zeros(len(distance), np.int64)
    in_edge[target] = np.arange(len(target))
    while (distance[source] + length < distance[target]).any():
        np.minimum.at(distance, target, distance[source] + length)
        can_shortcut = has_single_in_edge[source]
        prev_edge = in_edge[source]
        length = np.where(
            can_shortcut,
            np.minimum(length + length[prev_edge], _INFINITE_DISTANCE),
            length,
        )
        source = np.where(can_shortcut, source[prev_edge], source)
    return distance


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter("length IS NOT NULL AND source IS DISTINCT FROM target")
    return valid_edges.groupBy("source", "target").agg(expr("min(length) AS length"))


def _relax_and_shortcut_edges(edges: DataFrame, internal_edge_count: int) -> DataFrame:
    """Relax every edge and bypass source nodes with an in-degree of 1 (pointer jumping).

    Edges are rewired but never duplicated, so their count is bounded by input edges plus nodes.
    """
    internal_edges = edges.filter("source IS NOT NULL")
    source_stats = (
        edges.groupBy("target")
        .agg(
            expr("min(length) FILTER (WHERE source IS NULL) AS distance"),
            expr("count(source) AS ways_in"),
            expr("min(source) AS before"),
            expr("min(length) FILTER (WHERE source IS NOT NULL) AS step"),
        )
        .withColumnRenamed("target", "source")
    )
    joined = SkewedKeys(internal_edges, ["source"], total=internal_edge_count).join(
        internal_edges, source_stats
    )
    return joined.selectExpr(
        "target",
        """stack(3,
            NULL, distance + length,
            before, if(ways_in = 1, try_add(step, length), NULL),
            source, if(ways_in > 1, length, NULL)) AS (source, length)""",
    ).unionByName(edges.filter("source IS NULL"))


def find_connected_components(edges: DataFrame, row_weight: int = 1) -> DataFrame:
    """Label each `node` of the `(a, b)` edges with its `component`, the ID of an arbitrary member.

    Each task merges its own edges into local components. Local components that share a node form
    the edges of the next, contracted graph. Self-loops and edges with a null endpoint are ignored.
    `row_weight` is passed to `SkewedKeys` when joining the nodes of large components.
    """
    with Scratch(edges.sparkSession) as scratch:
        levels = []
        while not (
            local_components := scratch.keep(
                _find_local_components(edges, seed=len(levels))
            )
        ).isEmpty():
            levels.append(local_components)
            # Regardless of its degree, a node is in only one local component per chunk.
            min_component = F.min("component").over(Window.partitionBy("node"))
            edges = local_components.select(
                col("component").alias("a"), min_component.alias("b")
            )
        components = levels.pop().distinct() if levels else local_components
        for local_components in reversed(levels):
            node_labels = local_components.groupBy("node").agg(
                F.min("component").alias("component")
            )
            parent_labels = components.selectExpr(
                "node AS component", "component AS merged"
            )
            skewed_keys = SkewedKeys(
                local_components, ["component"], row_weight=row_weight
            )
            joined = skewed_keys.join(node_labels, parent_labels, "left")
            components = joined.selectExpr(
                "node", "coalesce(merged, component) AS component"
            )
        return materialize(components)


def compute_component_labels(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the lowest node connected by the `(a, b)` edges."""
    labels = np.arange(num_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
        a, b = labels[a], labels[b]
    return labels


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    # Label each component by its lowest-hash node, reseeding every iteration. If ranked by ID, a
    # sorted chain spread over many tasks would shrink by only one node per iteration.
    ranked_edges = (
        edges.filter("a != b")
        .hint("rebalance", "b")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
        )
    )
    node_type = edges.schema["a"].dataType.simpleString()
    return ranked_edges.mapInArrow(
        _label_batch_components, f"node {node_type}, component {node_type}"
    )


def _label_batch_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in _chunk_batches(batches):
        nodes, a, b = _encode_endpoints(edges["a"], edges["b"])
        ranks = np.empty(len(nodes), np.int64)
        ranks[a], ranks[b] = edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()
        rank_order = np.argsort(ranks)
        nodes = nodes.take(rank_order)
        positions = np.argsort(rank_order)
        labels = nodes.take(
            compute_component_labels(positions[a], positions[b], len(nodes))
        )
        yield pa.record_batch({"node": nodes, "component": labels})


def _encode_endpoints(
    *endpoints: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode edge endpoints, returning the distinct nodes and both index arrays."""
    combined = pa.concat_arrays([endpoint.combine_chunks() for endpoint in endpoints])
    encoded = combined.dictionary_encode(null_encoding="encode")
    return encoded.dictionary, *np.split(encoded.indices.to_numpy(), 2)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a task's edges in chunks that fit in memory, regardless of partition size."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
