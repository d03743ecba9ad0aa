"""Find near-duplicate embeddings with a multi-pass sorted neighbourhood search.

Each pass sorts the vectors by the sign bits of random projections, which places similar vectors
close together, and compares each vector with a sliding window of its neighbours. Edges from all
passes are merged into connected components. Vectors that share a key prefix form a bucket. A bucket
larger than the window is compared in full, so dense regions do not cause missed pairs. A component
can also exceed the window, so the edges within each component are then counted exactly.

The passes first run on compact sign-bit sketches. A full vector is sorted only for the passes in
which another sketch in its window is close to its own.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from ratebook.llm.batches import pieces
from ratebook.llm.columns import let
from ratebook.llm.components import build_spanning_edges, with_connected_components
from ratebook.operators.graphs import compute_component_labels
from ratebook.operators.skew import SkewedKeys
from ratebook.sources.scratch import Scratch, materialize

_KEY_BITS = 63
_SKETCH_WORDS = 4
# In standard deviations. The sketch distance of a pair at the threshold exceeds it 1 in 15,000 times.
_SKETCH_DEVIATIONS = 4
_MIN_WINDOWS_PER_TASK = 8
_MAX_VALUES_PER_BATCH = 2**20
_NUMBERS_PER_BLOCK = 2**18
# Prevents floating-point error from assigning a borderline vector to a cluster's core.
_CORE_MARGIN = 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    window: int = 256,
    recall: float = 0.99,
    seed: int = 0,
) -> DataFrame:
    """Cluster `(vec_id, embedding)` rows with double-precision cosine similarity >= `min_cosine`.

    Returns `vec_id`, `n_links` (the number of other vectors meeting the threshold), `component_id`
    (the minimum id in the connected component) and `kept` (whether the two ids are equal). The
    number of passes grows slowly with the input, so that a pair exactly at `min_cosine` is compared
    with probability `recall` regardless of local density; closer pairs have a higher probability.
    Pairs below `min_cosine` never get an edge.

    Vectors that are null, empty, zero or contain a null or non-finite value have no edges, and
    vectors of different dimensions never match. Duplicate rows count once. A row with a null id can
    have edges, but never represents a cluster and is not marked `kept`. Other columns are ignored,
    and empty input returns no rows.
    """
    norm = _l2_norm(col("embedding"))
    hashes = (
        xxhash64(lit(salt), F.size("embedding"), "embedding") for salt in range(2)
    )
    digest = array(*hashes).alias("digest")
    with Scratch(vectors.sparkSession) as scratch:
        nodes = scratch.keep(
            vectors.filter((norm > 0) & (norm < math.inf))
            .select("vec_id", "embedding")
            .distinct()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
            .withColumn("node", monotonically_increasing_id())
        )
        search = _SimilaritySearch(min_cosine, window, seed)
        nodes = search.grouped(nodes, recall, scratch)
        edge_counts = search.link_counts(nodes.filter("component IS NOT NULL"), scratch)
        clusters = materialize(
            nodes.select("node", "component_id", "copies", digest)
            .join(edge_counts, "node", "left")
            .selectExpr(
                "digest", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
            )
        )
    vector_digests = materialize(vectors.select("vec_id", digest).distinct())
    return (
        SkewedKeys(vector_digests, ["digest"])
        .join(vector_digests, clusters, "left")
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
    )


def estimate_required_passes(
    num_vectors: int, min_cosine: float, window: int, recall: float
) -> int:
    """Estimate the passes needed for a pair at `min_cosine` to share a bucket with probability `recall`."""
    if num_vectors <= window:
        return 1
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** _range_bits(
        num_vectors, window
    )
    return math.ceil(math.log1p(-recall) / math.log1p(-min(collision_prob, recall)))


def _range_bits(num_vectors: int, window: int) -> int:
    """Return the key prefix length at which buckets average at most half a window, so few exceed one."""
    return math.ceil(math.log2(2 * num_vectors / window))


class _SimilaritySearch(NamedTuple):
    """A similarity search over distinct vectors, each a `node` in the similarity graph."""

    min_cosine: float
    window: int
    seed: int

    def grouped(self, nodes: DataFrame, recall: float, scratch: Scratch) -> DataFrame:
        """Add the `component` and `component_id` columns to `nodes`."""
        num_nodes = nodes.count()
        num_passes = estimate_required_passes(
            num_nodes, self.min_cosine, self.window, recall
        )
        edges = scratch.keep(self.links(nodes, num_nodes, num_passes, scratch))
        components = scratch.keep(
            with_connected_components(nodes, edges, scratch, self.window)
        )
        if num_nodes <= self.window:
            return components
        missed_edges = scratch.keep(
            self.crowded_links(components, num_nodes, num_passes, scratch)
        )
        if missed_edges.isEmpty():
            return components
        return scratch.keep(
            with_connected_components(
                nodes, edges.union(missed_edges), scratch, self.window
            )
        )

    def links(
        self, nodes: DataFrame, num_nodes: int, num_passes: int, scratch: Scratch
    ) -> DataFrame:
        """Return `(a, b)` edges connecting all verified pairs. All passes share one global sort."""
        node_columns = ["node", "least_id", F.size("embedding").alias("dimensions")]
        sketches = scratch.keep(
            nodes.select(
                *node_columns,
                self._keys(num_passes).alias("keys"),
                self._replace(seed=self.seed + 1)._keys(_SKETCH_WORDS).alias("sketch"),
            )
        )
        keyed = sketches.select("*", posexplode("keys").alias("pass", "key"))
        candidates = scratch.keep(
            self._sorted(keyed, num_nodes * num_passes)
            .select("node", "pass", "key", "sketch")
            .mapInArrow(self._screen, "node long, pass int, key long")
        )
        candidate_keys = candidates.groupBy("node").agg(
            collect_set(struct("pass", "key")).alias("at")
        )
        keyed = nodes.join(candidate_keys, "node").select(
            *node_columns, "embedding", inline("at")
        )
        scan_results = scratch.keep(
            self._sorted(keyed, candidates.count())
            .select("node", col("embedding").cast("array<double>"))
            .mapInArrow(
                self._scan_task,
                "link struct<a long, b long>,"
                "border struct<node long, embedding array<double>, seam long, place long>",
            )
        )
        boundaries = (
            scan_results.filter("border IS NOT NULL").select("border.*").groupBy("seam")
        )
        boundary_edges = boundaries.applyInArrow(
            lambda rows: self._scan_seam(rows), "a long, b long"
        )
        return (
            scan_results.filter("link IS NOT NULL")
            .select("link.*")
            .union(boundary_edges)
            .distinct()
        )

    def crowded_links(
        self, components: DataFrame, num_nodes: int, num_passes: int, scratch: Scratch
    ) -> DataFrame:
        """Return `(a, b)` edges between components that share a bucket larger than the window.

        The largest component in a bucket is its core. It is already connected and is compared only
        with the remaining vectors, so a large cluster of near-duplicates takes linear time.
        """
        prefix = shiftright("key", _KEY_BITS - _range_bits(num_nodes, self.window))
        keyed = (
            components.selectExpr(
                "node", "embedding", "coalesce(component, node) AS component"
            )
            .select("*", posexplode(self._keys(num_passes)).alias("pass", "key"))
            .withColumns({"dimensions": F.size("embedding"), "key": prefix})
        )
        bucket_keys = ["dimensions", "pass", "key"]
        block_size = f"greatest({self.window}, {_NUMBERS_PER_BLOCK} / dimensions)"
        oversized_buckets = scratch.keep(
            keyed.groupBy(*bucket_keys, "component")
            .count()
            .groupBy(bucket_keys)
            .agg(
                F.sum("count").alias("vectors"),
                expr("max(struct(count, component)) AS core"),
            )
            .filter(f"vectors > greatest({self.window}, core.count)")
            .selectExpr(
                *bucket_keys,
                "core.component AS core",
                f"ceil(core.count / {block_size}) AS core_blocks",
                f"ceil((vectors - core.count) / {block_size}) AS rim_blocks",
            )
        )
        members = keyed.join(oversized_buckets, bucket_keys).withColumn(
            "in_core", expr("component = core")
        )
        block_pairs = _group_block_pairs(members, bucket_keys, "component")
        return block_pairs.applyInArrow(
            lambda rows: self._scan_tile(rows), "a long, b long"
        ).distinct()

    def link_counts(self, members: DataFrame, scratch: Scratch) -> DataFrame:
        """Count the other similar vectors in each node's component, including copies, as `links`.

        A component's core lies within half the threshold angle of its centroid, so all core vectors
        match each other without a comparison. Only pairs involving a non-core vector are compared,
        one block pair at a time.
        """
        min_core_cosine = math.cos(math.acos(self.min_cosine) / 2) + _CORE_MARGIN
        embedding = col("embedding")
        centroid = col("centre")
        in_core = _dot(embedding, centroid) > min_core_cosine * _l2_norm(
            embedding
        ) * _l2_norm(centroid)
        skewed_components = SkewedKeys(members, ["component"], row_weight=self.window)
        members = skewed_components.join(
            members, scratch.keep(_sum_cluster_vectors(members))
        )
        members = scratch.keep(
            members.select(
                "component", "node", "copies", "embedding", in_core.alias("in_core")
            )
        )
        block_size = (
            f"greatest({self.window}, {_NUMBERS_PER_BLOCK} / max(size(embedding)))"
        )
        component_sizes = members.groupBy("component").agg(
            expr("sum(copies) FILTER (WHERE in_core) AS core_copies"),
            expr(f"ceil(count_if(in_core) / {block_size}) AS core_blocks"),
            expr(f"ceil(count_if(NOT in_core) / {block_size}) AS rim_blocks"),
        )
        members = skewed_components.join(members, scratch.keep(component_sizes))
        block_pairs = _group_block_pairs(members, ["component"], "copies")
        non_core_counts = block_pairs.applyInArrow(
            lambda rows: self._count_in_tile(rows), "node long, links long"
        )
        core_counts = members.filter("in_core").selectExpr(
            "node", "core_copies - copies AS links"
        )
        return (
            core_counts.union(non_core_counts)
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )

    def _keys(self, num_keys: int) -> Column:
        @arrow_udf("array<long>")
        def projection_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for embeddings in pieces(batches, size=_MAX_VALUES_PER_BATCH):
                keys = np.zeros((len(embeddings), num_keys), np.int64)
                for row_indices, unit_vectors in _normalize_embeddings(embeddings):
                    rng = np.random.default_rng(self.seed)
                    for key_index in range(num_keys):
                        signs = (
                            unit_vectors
                            @ rng.standard_normal((unit_vectors.shape[1], _KEY_BITS))
                            > 0
                        )
                        keys[row_indices, key_index] = signs @ (
                            1 << np.arange(_KEY_BITS)
                        )
                yield pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, num_keys), keys.ravel()
                )

        return projection_keys("embedding")

    def _sorted(self, keyed: DataFrame, estimated_rows: int) -> DataFrame:
        """Range-partition and sort by pass and key, sizing each partition to hold several windows."""
        num_partitions = min(
            int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            1 + estimated_rows // (_MIN_WINDOWS_PER_TASK * self.window),
        )
        sort_keys = ["dimensions", "pass", "key", "least_id"]
        return keyed.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)

    def _screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield rows whose window contains a similar sketch or crosses a partition boundary."""
        num_bits = _SKETCH_WORDS * _KEY_BITS
        mismatch_prob = math.acos(self.min_cosine) / math.pi
        max_hamming_distance = (
            num_bits * mismatch_prob
            + _SKETCH_DEVIATIONS
            * math.sqrt(num_bits * mismatch_prob * (1 - mismatch_prob))
        )
        buffered, is_candidate, rows_seen = [], np.zeros(0, bool), 0
        for chunk in self._stretches(batches):
            rows = pa.concat_batches([*buffered, chunk])
            sketch_words = (
                rows["sketch"].flatten().to_numpy().reshape(-1, _SKETCH_WORDS).T
            )
            is_close = (
                sum(np.bitwise_count(w[-len(chunk) :, None] ^ w) for w in sketch_words)
                <= max_hamming_distance
            )
            np.fill_diagonal(is_close[:, -len(chunk) :], False)
            is_near_start = rows_seen + np.arange(len(chunk)) < self.window
            is_candidate = np.append(
                is_candidate, is_close.any(axis=1) | is_near_start
            ) | is_close.any(axis=0)
            num_finalized = max(len(rows) - self.window, 0)
            yield rows.slice(0, num_finalized).filter(
                is_candidate[:num_finalized]
            ).drop_columns("sketch")
            buffered, is_candidate, rows_seen = (
                [rows.slice(num_finalized)],
                is_candidate[num_finalized:],
                rows_seen + len(chunk),
            )
        yield from (rows.drop_columns("sketch") for rows in buffered)

    def _stretches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                batch.slice(offset, self.window)
                for offset in range(0, len(batch), self.window)
            )

    def _scan_task(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's edges, plus its first and last windows for cross-partition comparison."""
        partition_id = TaskContext.get().partitionId()
        first_window = None
        last_window = None
        for rows, edges in self._slide(batches):
            if first_window is None or len(first_window) < self.window:
                first_window = _build_boundary_batch(
                    rows[: self.window], partition_id, 0
                )
            last_window = rows[-self.window :]
            yield _union_links_and_boundaries(edges, first_window[:0])
        if last_window is not None:
            yield _union_links_and_boundaries(edges[:0], first_window)
            yield _union_links_and_boundaries(
                edges[:0],
                _build_boundary_batch(last_window, partition_id + 1, -len(last_window)),
            )

    def _scan_seam(self, rows: pa.Table) -> pa.Table:
        """Find edges between the last window of one partition and the first window of the next."""
        batches = rows.sort_by("place").to_batches()
        return pa.Table.from_batches([edges for _, edges in self._slide(batches)])

    def _slide(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk of rows, prefixed with the preceding window, and the edges it adds."""
        previous_window = []
        for chunk in self._stretches(batches):
            rows = pa.concat_batches([*previous_window, chunk])
            pairs = []
            for row_indices, unit_vectors in _normalize_embeddings(rows["embedding"]):
                is_new = row_indices >= len(rows) - len(chunk)
                later, earlier = np.nonzero(
                    unit_vectors[is_new] @ unit_vectors.T >= self.min_cosine
                )
                later = row_indices[is_new][later]
                earlier = row_indices[earlier]
                in_window = (earlier < later) & (later <= earlier + self.window)
                pairs.append([earlier[in_window], later[in_window]])
            yield rows, build_spanning_edges(
                rows["node"].to_numpy(), *np.concatenate(pairs, axis=1)
            )
            previous_window = [rows[-self.window :]]

    def _scan_tile(self, rows: pa.Table) -> pa.Table:
        """Find edges that merge components across two blocks, or within a block paired with itself."""
        [(_, unit_vectors)] = _normalize_embeddings(rows["embedding"].combine_chunks())
        blocks = rows["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == block) for block in rows["tile"][0].as_py()
        )
        component_ids, component_indices = np.unique(
            rows["component"].to_numpy(), return_inverse=True
        )
        right_vectors = unit_vectors[right].T
        labels = np.arange(len(component_ids))
        for chunk in np.array_split(
            left, 1 + len(left) * len(right) // _MAX_VALUES_PER_BATCH
        ):
            a, b = np.divmod(
                np.flatnonzero(unit_vectors[chunk] @ right_vectors >= self.min_cosine),
                len(right),
            )
            row_labels = labels[component_indices]
            labels = compute_component_labels(
                row_labels[chunk[a]], row_labels[right[b]], len(component_ids)
            )[labels]
        return pa.table(
            build_spanning_edges(component_ids, np.arange(len(component_ids)), labels)
        )

    def _count_in_tile(self, rows: pa.Table) -> pa.Table:
        """Count each node's edges across two blocks, or within a block paired with itself."""
        [(_, unit_vectors)] = _normalize_embeddings(rows["embedding"].combine_chunks())
        blocks = rows["block"].to_numpy()
        copies = rows["copies"].to_numpy()
        left_block, right_block = rows["tile"][0].as_py()
        left = np.flatnonzero(blocks == left_block)
        right = np.flatnonzero(blocks == right_block)
        right_vectors = unit_vectors[right].T
        edge_counts = np.zeros(len(rows), np.int64)
        for chunk in np.array_split(
            left, 1 + len(left) * len(right) // _MAX_VALUES_PER_BATCH
        ):
            adjacency = (unit_vectors[chunk] @ right_vectors >= self.min_cosine) & (
                chunk[:, None] != right
            )
            edge_counts[chunk] += adjacency @ copies[right]
            edge_counts[right] += (
                copies[chunk] @ adjacency if left_block != right_block else 0
            )
        return pa.table({"node": rows["node"], "links": edge_counts})


def _group_block_pairs(
    members: DataFrame, group_keys: list[str], *columns: str
) -> GroupedData:
    """Within each group, pair every non-core block with itself and with every other block."""
    block_expr = """if(in_core, rim_blocks + pmod(xxhash64(node), core_blocks),
                           pmod(xxhash64(node), rim_blocks))"""
    paired_block_expr = (
        "explode(sequence(0, rim_blocks + if(in_core, 0, core_blocks) - 1))"
    )
    return (
        members.filter("rim_blocks > 0")
        .selectExpr(
            *group_keys,
            *columns,
            "node",
            "embedding",
            f"{block_expr} AS block",
            paired_block_expr,
        )
        .withColumn("tile", sort_array(array("block", "col")))
        .groupBy(*group_keys, "tile")
    )


def _build_boundary_batch(
    rows: pa.RecordBatch, boundary_id: int, start_position: int
) -> pa.RecordBatch:
    rows = rows.append_column("seam", pa.array(np.full(len(rows), boundary_id)))
    return rows.append_column("place", pa.array(start_position + np.arange(len(rows))))


def _union_links_and_boundaries(
    edges: pa.RecordBatch, boundary_rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Combine edges and boundary rows in one batch, with null in each row's unused struct column."""
    edge_structs = edges.to_struct_array()
    boundary_structs = boundary_rows.to_struct_array()
    return pa.record_batch(
        {
            "link": pa.concat_arrays(
                [edge_structs, pa.nulls(len(boundary_structs), edge_structs.type)]
            ),
            "border": pa.concat_arrays(
                [pa.nulls(len(edge_structs), boundary_structs.type), boundary_structs]
            ),
        }
    )


def _normalize_embeddings(
    embeddings: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalized vectors for each distinct embedding size."""
    sizes = embeddings.value_lengths().to_numpy()
    for size in np.unique(sizes):
        row_indices = np.flatnonzero(sizes == size)
        matrix = (
            embeddings.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, size)
        )
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sum_cluster_vectors(members: DataFrame) -> DataFrame:
    """Sum the unit vectors in each component."""
    unit_vector = let(
        _l2_norm(col("embedding")),
        lambda norm: transform("embedding", lambda x: x / norm),
    )
    return (
        members.select("component", posexplode(unit_vector).alias("axis", "value"))
        .groupBy("component", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"))
    )


def _dot(a: Column, b: Column) -> Column:
    products = zip_with(a, b, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _l2_norm(vector: Column) -> Column:
    return sqrt(_dot(vector, vector))
