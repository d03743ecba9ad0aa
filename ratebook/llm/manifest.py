"""Merkle manifests for datasets: one root hash for all rows and a short inclusion proof per row.

Each row is a leaf. The leaves of a group, such as a language, form a tree with its own subroot, so
a group can be verified or distributed independently. The subroots form the top-level tree.

    documents/   leaves, log and roots of the per-group trees
    groups/      the same for the top-level tree
    manifest.json   the root hash and the parameters used to compute it; written last
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
)

from ratebook.llm.postorder_log import PROOF_TYPE, PostorderLog, compute_root_from_proof
from ratebook.operators.skew import SkewedKeys
from ratebook.session import run_concurrently
from ratebook.sources.folders import Folder
from ratebook.sources.scratch import Scratch, materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_FILE = "manifest.json"


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. `root` is None if the dataset has no rows."""

    spark: SparkSession
    folder: str
    fields: Sequence[str]
    group_by: str
    fan_out: int
    root: str | None

    @property
    def documents(self) -> PostorderLog:
        """The per-group Merkle trees."""
        return PostorderLog(self.spark, f"{self.folder}/documents", self.fan_out)

    @property
    def groups(self) -> PostorderLog:
        """The top-level Merkle tree, built from the subroots."""
        return PostorderLog(self.spark, f"{self.folder}/groups", self.fan_out)

    def subroots(self) -> DataFrame:
        """Return each `group` with its `tree`, `size`, `digest` and inclusion `proof`."""
        root = self.groups.roots().withColumn("proof", array().cast(PROOF_TYPE))
        proofs = self.groups.with_proofs(self.groups.leaves(), root).select(
            "key", "proof"
        )
        return self.documents.roots().join(proofs, expr("group <=> key")).drop("key")


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    fan_out: int = 8,
    builder_levels: int = 4,
) -> Manifest:
    """Write the manifest of `docs` to a new `folder`. Texts are hashed in full and never shuffled.

    Each leaf is the `leaf_digest` of `fields`; other columns are ignored, regardless of name.
    Leaves are sorted by `doc_id` and groups by value (bytewise for strings), both with nulls first.
    Ties on id are broken by leaf digest, and each duplicate row gets its own leaf. Consecutive
    nodes are hashed into parents in chunks of `fan_out`, including a final partial chunk, until
    one node remains. An empty table has no root.

    The result is independent of partitioning and of `builder_levels`, which only sets the size of
    the subtrees that a task builds: `fan_out ** builder_levels` leaves.
    """
    draft = Manifest(
        docs.sparkSession, folder, list(fields), group_by, fan_out, root=None
    )
    return _write(draft, _compute_leaves(docs, draft), builder_levels)


def amend_manifest(
    old: Manifest,
    folder: str,
    docs: DataFrame,
    removed: DataFrame | None = None,
    builder_levels: int = 4,
) -> Manifest:
    """Apply upserts and deletes to `old` and write the next release's manifest to a new `folder`.

    Rows whose `doc_id` is in `removed` or `docs` are deleted from all groups, then all of `docs` is
    inserted. Id matching is null-safe. The result equals `write_manifest` on the full release, but
    unchanged leaves are reused from `old`, so their texts are not read again. Row and column edge
    cases are handled as in `write_manifest`, and empty inputs change nothing.
    """
    old_leaves = old.documents.leaves()
    new_leaves = _compute_leaves(docs, old)
    affected_ids = docs.select("doc_id")
    if removed is not None:
        affected_ids = affected_ids.union(removed.select("doc_id"))
    # Wrap the join key in a struct to make the join null-safe.
    key = col("doc_id").cast(old_leaves.schema["key"].dataType).alias("key")
    deletes = affected_ids.select(
        struct(key).alias("id"), lit(True).alias("goes")
    ).distinct()
    existing = old_leaves.withColumn("id", struct("key"))
    unchanged = (
        SkewedKeys(existing, ["id"])
        .join(existing, deletes, "left")
        .filter("goes IS NULL")
    )
    draft = replace(old, folder=folder, root=None)
    return _write(
        draft, unchanged.select(new_leaves.columns).union(new_leaves), builder_levels
    )


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read the manifest in `folder`. Fails if the manifest was only partially written."""
    return Manifest(
        spark, folder, **json.loads(Folder(spark, folder).read_text(_HEADER_FILE))
    )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of `fields`, each encoded as `<UTF-8 length>:<value>`, or `-` if null."""
    texts = (col(field).cast("string") for field in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in prefixed)), 256)


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a dataset, or any subset of its rows, against a manifest.

    Returns, per row: `doc_id`; the `leaf`, `subroot`, `root` and `proof` from the manifest;
    `folded_root`, recomputed from the current row and that proof; and `verified`, whether it equals
    `root`. A row is matched to the first leaf with the same id and digest, falling back to the
    first with the same id. Unmatched rows, including modified rows with a null id, are unverified
    and have only `root` set. Duplicate rows get the same result, and empty input gives no rows.
    """
    by_digest = docs.groupBy(
        col("doc_id").alias("key"), leaf_digest(manifest.fields).alias("claim")
    )
    with Scratch(docs.sparkSession) as scratch:
        joined, subroots = run_concurrently(
            docs.sparkSession,
            lambda: materialize(
                _with_leaves(by_digest.count(), manifest.documents.leaves(), scratch)
            ),
            lambda: materialize(manifest.subroots()),
        )
    matched = joined.filter("leaf IS NOT NULL")
    unmatched = joined.filter("leaf IS NULL")
    root = lit(manifest.root).cast("string")
    return (
        manifest.documents.with_proofs(matched, subroots)
        .withColumnRenamed("root", "subroot")
        .unionByName(unmatched, allowMissingColumns=True)
        .withColumns(
            {
                "root": root,
                "folded_root": compute_root_from_proof(col("claim"), col("proof")),
            }
        )
        .withColumn("repeat", explode(sequence(lit(1), "count")))
        .selectExpr(
            "key AS doc_id",
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
            "coalesce(folded_root = root, false) AS verified",
        )
    )


def find_missing_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the manifest ids missing from `docs`, which row-level verification cannot detect."""
    manifest_ids = manifest.documents.leaves().selectExpr("key AS doc_id").distinct()
    return manifest_ids.subtract(docs.select("doc_id").distinct())


def diff_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Compare two releases of a dataset using only their manifests.

    Returns `group`, `doc_id` and `change` (added, removed or changed). Groups with equal subroots
    are identical, so their leaves are skipped. A row that moves is reported as removed from one
    group and added to the other. Ids and groups are compared null-safely, and an id is changed if
    any of its rows or its row count differs. The manifest of an empty table contains no ids.
    """
    if list(old.fields) != list(new.fields):
        raise ValueError("manifests of different fields cannot be compared")
    old_leaves, new_leaves = (
        _get_changed_group_leaves(manifest, other).withColumn("is_new", lit(is_new))
        for manifest, other, is_new in ((old, new, False), (new, old, True))
    )
    change_expr = """CASE WHEN sum(before) = 0 THEN 'added'
                     WHEN sum(after) = 0 THEN 'removed'
                     WHEN any(before != after) THEN 'changed' END AS change"""
    return (
        old_leaves.union(new_leaves)
        .groupBy("group", col("key").alias("doc_id"), "digest")
        .agg(expr("count_if(NOT is_new) AS before"), expr("count_if(is_new) AS after"))
        .groupBy("group", "doc_id")
        .agg(expr(change_expr))
        .dropna(subset="change")
    )


def _compute_leaves(docs: DataFrame, manifest: Manifest) -> DataFrame:
    leaves = docs.select(manifest.group_by, "doc_id", leaf_digest(manifest.fields))
    return leaves.toDF("group", "key", "digest")


def _write(draft: Manifest, leaves: DataFrame, builder_levels: int) -> Manifest:
    """Write the per-group trees and the top-level tree, then commit by writing the header."""
    if draft.fan_out < 2 or builder_levels < 1:
        raise ValueError(
            "a parent needs room for two children, and a builder at least one level"
        )
    draft.documents.write(leaves, builder_levels)
    subroots = draft.documents.roots().selectExpr(
        "0 AS group", "group AS key", "digest"
    )
    draft.groups.write(subroots, builder_levels)
    [root] = draft.groups.roots().select(F.max("digest")).first()
    header = dict(
        fields=draft.fields, group_by=draft.group_by, fan_out=draft.fan_out, root=root
    )
    Folder(draft.spark, draft.folder).create_text(_HEADER_FILE, json.dumps(header))
    return read_manifest(draft.spark, draft.folder)


def _get_changed_group_leaves(manifest: Manifest, other: Manifest) -> DataFrame:
    """Return the leaves of the groups whose subroot is missing or different in `other`."""
    subroot = struct("group", "size", "digest").alias("subroot")
    roots, other_roots = (
        m.documents.roots().select("tree", subroot) for m in (manifest, other)
    )
    leaves = manifest.documents.leaves()
    trees = roots.join(other_roots, "subroot", "left_anti")
    return (
        SkewedKeys(leaves, ["tree"])
        .join(leaves, trees)
        .select("group", "key", "digest")
    )


def _with_leaves(digests: DataFrame, leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """Join distinct `(key, claim)` rows to their `tree`, `size`, `index` and `leaf` digest."""
    first_leaf = expr("min(struct(tree, size, index, digest AS leaf)) AS place")
    by_digest = leaves.groupBy(
        struct("key", col("digest").alias("claim")).alias("row")
    ).agg(first_leaf)
    joined = scratch.keep(
        digests.join(
            by_digest.hint("merge"), expr("struct(key, claim) = row"), "left"
        ).drop("row")
    )
    unmatched = joined.filter("place IS NULL")
    by_id = leaves.groupBy("key").agg(first_leaf).hint("merge")
    joined_by_id = SkewedKeys(unmatched, ["key"]).join(
        unmatched.drop("place"), by_id, "left"
    )
    combined = joined.filter("place IS NOT NULL").unionByName(joined_by_id)
    return combined.select(*digests.columns, "place.*")
