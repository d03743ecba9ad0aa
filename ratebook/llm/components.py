"""Cluster near-duplicates into connected components, each labeled with its minimum ID."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ratebook.operators.graphs import (
    find_connected_components,
    compute_component_labels,
)
from ratebook.operators.skew import SkewedKeys
from ratebook.sources.scratch import Scratch


def build_spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce node index pairs to a spanning forest, emitting at most one `(a, b)` edge per node.

    Each task calls this on its local pairs to avoid shuffling every pair of a dense cluster.
    """
    roots = compute_component_labels(left, right, len(nodes))
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def with_connected_components(
    nodes: DataFrame, edges: DataFrame, scratch: Scratch, row_weight: int = 1
) -> DataFrame:
    """Add `component_id`, the minimum ID reachable via `edges`, to `(node, least_id)` rows.

    `component` distinguishes components even if their IDs collide; it is null for isolated nodes.
    `row_weight` is passed to `SkewedKeys`.
    """
    components = find_connected_components(edges, row_weight)
    members = scratch.keep(nodes.select("node", "least_id").join(components, "node"))
    labels = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labeled_nodes = SkewedKeys(members, ["component"], row_weight=row_weight).join(
        members, labels
    )
    return nodes.join(labeled_nodes.drop("least_id"), "node", "left").withColumn(
        "component_id", coalesce("component_id", "least_id")
    )
