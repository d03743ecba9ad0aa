"""Merkle trees stored as node logs in postorder, the order in which nodes are completed.

Each builder processes one aligned block of leaves, so its subtree occupies a contiguous range of
the log and all builders run in parallel. The subtree roots become the leaves of the next, much
smaller tier of builders. The log stores no pointers: a node's position is computed from the sizes
of the preceding subtrees, which is how siblings are looked up for an inclusion proof.

Digests are lowercase hex SHA-256. A parent is the hash of its children's concatenated hex digests.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ratebook.schemas import INT, LONG, STRING, build_schema
from ratebook.sources.scratch import Scratch, materialize

# One step per level, from leaf to root, holding the concatenated left and right sibling digests.
PROOF_TYPE = "array<struct<left: binary, right: binary>>"

_DIGEST_BYTES = 32
_NODE_SCHEMA = build_schema(tree=LONG, size=LONG, level=INT, index=LONG, digest=STRING)


@dataclass(frozen=True)
class PostorderLog:
    """Merkle trees stored in `folder`, where up to `fan_out` consecutive nodes share a parent."""

    spark: SparkSession
    folder: str
    fan_out: int

    def write(self, df: DataFrame, builder_levels: int) -> None:
        """Write one tree per `group` from `(group, key, digest)` rows, sorted by key then digest.

        A builder holds at most `fan_out ** builder_levels` leaves, regardless of group size.
        """
        with Scratch(self.spark) as scratch:
            _with_leaf_indices(df, scratch).write.parquet(f"{self.folder}/leaves")
        nodes = leaves = self.leaves()
        height = self._height()
        for base_level in range(0, max(height, 1), builder_levels):
            nodes = self._append_tier(
                nodes, base_level, base_level + builder_levels, height
            )
        log_nodes = self.spark.read.schema(_NODE_SCHEMA).parquet(f"{self.folder}/log")
        roots = log_nodes.where(
            (col("index") == 0) & (col("size") <= self._span(height))
        )
        groups = leaves.where("index = 0").select("tree", "group")
        groups.join(roots.select("tree", "size", "digest"), "tree").write.parquet(
            f"{self.folder}/roots"
        )

    def leaves(self) -> DataFrame:
        """Read the leaf rows with their `tree`, its leaf count `size` and their leaf `index`."""
        return self.spark.read.parquet(f"{self.folder}/leaves")

    def nodes(self) -> DataFrame:
        """Read the logs: each `tree` has a `digest` at every `position` from 0 to its root's."""
        schema = build_schema(tree=LONG, position=LONG, digest=STRING)
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/log")
            .select(schema.names)
        )

    def roots(self) -> DataFrame:
        """Read the `group`, `size` and root `digest` of every `tree`."""
        return self.spark.read.parquet(f"{self.folder}/roots")

    def with_proofs(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Add the inclusion `proof` and tree `root` to `(tree, size, index)` rows.

        `roots` holds each tree's root with a `proof` that continues upwards from it. Only the
        nodes these proofs need are fetched. Levels are joined top-down, so each node joins to its
        direct children rather than to all of its descendant leaves.
        """
        height = self._height()
        parents = roots.selectExpr(
            "tree",
            "0L AS parent",
            "binary(NULL) AS siblings",
            "proof",
            "digest AS root",
        )
        ancestors = materialize(self._ancestors(leaves, height))
        for level in reversed(range(height)):
            parents = self._step_down(
                ancestors.where(col("level") == level), parents
            ).selectExpr(
                "tree", "index AS parent", "children AS siblings", "proof", "root"
            )
        return self._step_down(leaves, parents)

    def _append_tier(
        self, nodes: DataFrame, base_level: int, top_level: int, height: int
    ) -> DataFrame:
        """Build the levels above `nodes` up to `top_level`; return nodes still needing a parent."""
        fan_out = self.fan_out
        tier_path = f"{self.folder}/log/base={base_level}"
        schema = to_arrow_schema(_NODE_SCHEMA)

        def build_subtree(block: pa.Table) -> pa.Table:
            block = block.sort_by("index")
            tree, size, start_index = (
                block[name][0].as_py() for name in ("tree", "size", "index")
            )
            levels = range(base_level, min(top_level, tree_height(size, fan_out)) + 1)
            subtree_nodes = iter_completed_nodes(
                block["digest"].to_pylist(), start_index, levels, fan_out
            )
            # After the first tier, a builder's input nodes are already in the log.
            new_nodes = [
                (tree, size, *node)
                for node in subtree_nodes
                if node[0] > base_level or base_level == 0
            ]
            return pa.table(list(zip(*new_nodes)), schema=schema)

        (
            nodes.select("tree", "size", "index", "digest")
            .groupBy("tree", expr(f"index DIV {fan_out ** (top_level - base_level)}"))
            .applyInArrow(build_subtree, _NODE_SCHEMA)
            .withColumn("position", self._position(col("index"), height))
            .write.parquet(tier_path)
        )
        tier_nodes = self.spark.read.schema(_NODE_SCHEMA).parquet(tier_path)
        return tier_nodes.where(f"level = {top_level} AND size > {fan_out**top_level}")

    def _ancestors(self, leaves: DataFrame, height: int) -> DataFrame:
        """Return every ancestor of `leaves` with the digests of its `children` and their `level`.

        Trees shorter than `height` are padded with nodes whose `children` value is null.
        """
        node_key = ["tree", "size", "level", "index"]
        leaves_per_node = self._span(height)
        first_child = col("index") * self.fan_out
        last_child = least(
            first_child + self.fan_out - 1, _div(col("size") - 1, leaves_per_node)
        )
        ordered_digests = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ]
        children = when(
            col("size") > leaves_per_node, unhex(array_join(ordered_digests, ""))
        )
        return (
            leaves.select(
                "tree", "size", _div(col("index"), self.fan_out).alias("index")
            )
            .distinct()
            .withColumn("level", explode(lit(list(range(height))).cast("array<int>")))
            .withColumn("index", _div(col("index"), leaves_per_node))
            .distinct()
            .withColumn("child", explode(sequence(first_child, last_child)))
            .select(*node_key, self._position(col("child"), height).alias("position"))
            .join(self.nodes().hint("merge"), ["tree", "position"], "left")
            .groupBy(node_key)
            .agg(children.alias("children"))
        )

    def _step_down(self, nodes: DataFrame, parents: DataFrame) -> DataFrame:
        """Add the parent's `root` and `proof` to each node, prepending its siblings to `proof`."""
        offset = (col("index") % self.fan_out * _DIGEST_BYTES).cast("int")
        step = struct(
            substr("siblings", lit(1), offset).alias("left"),
            substr("siblings", offset + _DIGEST_BYTES + 1).alias("right"),
        )
        extended_proof = concat(array(step), "proof")
        return (
            nodes.withColumn("parent", _div(col("index"), self.fan_out))
            .join(parents.hint("merge"), ["tree", "parent"])
            .withColumn(
                "proof",
                when(isnull("siblings"), col("proof")).otherwise(extended_proof),
            )
            .drop("parent", "siblings")
        )

    def _position(self, index: Column, height: int) -> Column:
        """Compute the log position of the node at `index` on the row's `level`.

        Its last leaf is preceded by all full subtrees, of every height, formed by earlier leaves.
        That leaf is followed by one node per level, up to the node itself.
        """
        last_leaf = least((index + 1) * self._span(height), col("size")) - 1
        full_subtrees = (
            _div(last_leaf, self.fan_out**level) for level in range(height)
        )
        return sum(full_subtrees, col("level").cast("long"))

    def _span(self, height: int) -> Column:
        """Return the number of leaves in a full subtree rooted at the row's `level`."""
        leaf_counts = [
            lit(self.fan_out**level).cast("long") for level in range(height + 1)
        ]
        return array(*leaf_counts)[col("level")]

    def _height(self) -> int:
        [max_size] = self.leaves().select(F.max("size")).first()
        return tree_height(max_size or 1, self.fan_out)


def compute_root_from_proof(digest: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf's `digest` and its inclusion `proof`."""

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(lower(concat(F.hex(step.left), node, F.hex(step.right))), 256)

    return aggregate(proof, digest, hash_parent)


def tree_height(num_leaves: int, fan_out: int) -> int:
    """Return the level of the root. A single leaf is its own root, at level 0."""
    return next(level for level in range(num_leaves) if fan_out**level >= num_leaves)


def iter_completed_nodes(
    digests: Sequence[str], start_index: int, levels: range, fan_out: int
) -> Iterator[tuple[int, int, str]]:
    """Yield `(level, index, digest)` for each node of a subtree in postorder.

    `digests` holds the nodes at the lowest of `levels`, beginning at the aligned `start_index`.
    """
    pending_children = {level: [] for level in levels[1:]}
    for index, digest in enumerate(digests, start_index):
        is_last = index == start_index + len(digests) - 1
        yield levels[0], index, digest
        for level, children in pending_children.items():
            children.append(digest)
            if len(children) < fan_out and not is_last:
                break
            index = index // fan_out
            digest = sha256("".join(children).encode()).hexdigest()
            children.clear()
            yield level, index, digest


def _with_leaf_indices(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add `tree`, tree `size` and leaf `index` using one sort into balanced range partitions.

    Only the counts per group and partition are combined in a single task. Each step is
    materialized, so partition-dependent ids are generated once and stay stable across task retries.
    """
    sort_cols = ["group", "key", "digest", "row"]
    row_id = monotonically_increasing_id()
    # Without a unique tiebreaker, many identical rows could not be split across range partitions.
    df = scratch.keep(df.withColumn("row", row_id))
    sorted_df = scratch.keep(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns({"row": row_id, "range": spark_partition_id()})
    )
    group_window = Window.partitionBy("group")
    partition_offsets = scratch.keep(
        sorted_df.groupBy("group", "range")
        .agg(F.min("row").alias("first"), count("*").alias("rows"))
        .select(
            struct("group", "range").alias("part"),
            F.min("first").over(group_window).alias("tree"),
            F.sum("rows").over(group_window).alias("size"),
            (
                F.sum("rows").over(group_window.orderBy("range")) - expr("rows + first")
            ).alias("offset"),
        )
    )
    return sorted_df.join(
        partition_offsets, struct("group", "range") == col("part")
    ).selectExpr("group", "key", "digest", "tree", "size", "row + offset AS index")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
