"""Test the manifest against reference Merkle trees built level by level in pure Python."""

import random
from dataclasses import replace
from hashlib import sha256
from itertools import batched, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import struct

from ratebook.llm.manifest import (
    amend_manifest,
    diff_manifests,
    find_missing_documents,
    read_manifest,
    verify_documents,
    write_manifest,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import collect_as_dict, shuffled_columns, values

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple]], list[str]]:
    """Return the root, the inclusion proof of each leaf, and all nodes in postorder."""
    proofs, logs, width = [[] for _ in nodes], [[node] for node in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for leaf, proof in enumerate(proofs):
            parent, offset = divmod(leaf // width, fan_out)
            proof.append(
                (
                    "".join(groups[parent][:offset]),
                    "".join(groups[parent][offset + 1 :]),
                )
            )
        nodes, width = [digest(*group) for group in groups], width * fan_out
        logs = [
            [*sum(child_logs, []), node]
            for child_logs, node in zip(batched(logs, fan_out), nodes)
        ]
    return nodes[0], proofs, logs[0]


def reference_manifest(rows: list[tuple], fan_out: int = 8) -> tuple[str, dict]:
    """Return the root and a mapping from each row to its subroot and inclusion proof."""

    def sort_key(row: tuple) -> tuple:
        doc_id, _, lang, *_ = row
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            plain_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        reference_merkle_tree(list(map(plain_leaf, group)), fan_out) for group in groups
    ]
    root, subroot_proofs, _ = reference_merkle_tree(
        [subroot for subroot, *_ in trees], fan_out
    )
    return root, {
        row: (subroot, proof + subroot_proof)
        for group, (subroot, proofs, _), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in reversed(list(zip(group, proofs)))
    }


def make_rows_by_language(row_counts: dict) -> list[tuple]:
    langs = [lang for lang, count in row_counts.items() for _ in range(count)]
    ids = random.Random(0).sample(range(-50, 10**6), len(langs))
    return [(n, f"s{n % 3}", lang, n % 7, f"Text {n}") for n, lang in zip(ids, langs)]


def assert_proofs_match_reference(
    verification_df, rows: list[tuple], fan_out: int = 8
) -> None:
    root, proofs_by_row = reference_manifest(rows, fan_out)
    actual = [
        (
            row.leaf,
            row.subroot,
            [(a.hex(), b.hex()) for a, b in row.proof],
            row.folded_root,
        )
        for row in verification_df.filter("verified AND root = folded_root").collect()
    ]
    assert sorted(actual) == sorted(
        (plain_leaf(row), *proofs_by_row[row], root) for row in rows
    )


# Group sizes straddle full-subtree boundaries, and the names sort differently in UTF-8 and UTF-16.
ROWS = make_rows_by_language(
    {"en": 82, None: 1, "": 2, "de": 27, "Z": 28, "ｚ": 9, "🌱": 10, "é": 3}
)


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    docs = with_conflicting_columns(
        spark.createDataFrame(ROWS, SCHEMA), "group", "key", "digest", "tree"
    )
    manifest_dir = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(docs, manifest_dir, fan_out=3, builder_levels=2)
    return read_manifest(spark, manifest_dir)


def test_roots_and_proofs_match_reference(spark, manifest):
    docs = with_conflicting_columns(
        spark.createDataFrame(ROWS, SCHEMA), "key", "claim", "proof", "root"
    )
    verification_df = verify_documents(docs, manifest)
    assert_proofs_match_reference(verification_df, ROWS, fan_out=3)
    assert not any("text" in columns for columns in shuffled_columns(verification_df))


def test_log_stores_each_node_once_in_postorder(manifest):
    english_tree_df = manifest.documents.roots().filter("group = 'en'").select("tree")
    leaves = [plain_leaf(row) for row in sorted(row for row in ROWS if row[2] == "en")]
    log_entries = values(
        manifest.documents.nodes().join(english_tree_df, "tree"), "position", "digest"
    )
    assert log_entries == list(enumerate(reference_merkle_tree(leaves, 3)[2]))
    for file in Path(manifest.folder).glob("*/log/*/*.parquet"):
        sort_keys = [
            (row["tree"], row["position"]) for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_detects_changed_added_and_missing_rows(spark, manifest):
    unchanged, edited, moved = ROWS[:3]
    rows = [
        unchanged,
        (*edited[:4], "Other"),
        (*moved[:2], "de", *moved[3:]),
        (-99, *unchanged[1:]),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    verification_df = verify_documents(docs, manifest).withColumn(
        "result", struct("leaf", "verified")
    )
    assert collect_as_dict(verification_df, "doc_id", "result") == {
        unchanged[0]: (plain_leaf(unchanged), True),
        edited[0]: (plain_leaf(edited), False),
        moved[0]: (plain_leaf(moved), False),
        -99: (None, False),
    }
    assert values(find_missing_documents(docs, manifest)) == sorted(
        row[:1] for row in ROWS[3:]
    )


def test_manifest_diff_reports_changes_between_releases(spark, manifest, tmp_path):
    dropped, edited, moved, duplicated = [row for row in ROWS if row[2] == "en"][:4]
    rows = [row for row in ROWS if row not in (dropped, edited, moved)]
    rows += [
        (*edited[:4], None),
        (*moved[:2], None, *moved[3:]),
        duplicated,
        (None, *duplicated[1:]),
    ]
    new_manifest = write_manifest(
        spark.createDataFrame(rows, SCHEMA), str(tmp_path), fan_out=3
    )
    assert sorted(values(diff_manifests(manifest, new_manifest)), key=str) == sorted(
        [
            ("en", dropped[0], "removed"),
            ("en", edited[0], "changed"),
            ("en", moved[0], "removed"),
            (None, moved[0], "added"),
            ("en", duplicated[0], "changed"),
            ("en", None, "added"),
        ],
        key=str,
    )
    assert diff_manifests(new_manifest, new_manifest).isEmpty()
    with pytest.raises(ValueError, match="different fields"):
        diff_manifests(manifest, replace(new_manifest, fields=["text"]))


def test_amended_manifest_matches_full_rebuild(spark, manifest, tmp_path):
    dropped, moved = ROWS[:2]
    [null_lang_row] = [row for row in ROWS if row[2] is None]
    new_rows = [(*moved[:2], "fr", *moved[3:]), *[(None, None, "en", None, None)] * 2]
    docs = with_conflicting_columns(
        spark.createDataFrame(new_rows, SCHEMA), "id", "key", "goes"
    )
    removed_ids = [dropped[0], dropped[0], null_lang_row[0], moved[0], -99]
    removed_df = spark.createDataFrame(zip(removed_ids), "doc_id int")
    manifest_v2 = amend_manifest(manifest, f"{tmp_path}/2", docs, removed_df)
    release_rows = [row for row in ROWS if row[0] not in removed_ids] + new_rows
    assert manifest_v2.root == reference_manifest(release_rows, fan_out=3)[0]

    null_id_df = spark.sql("SELECT bigint(NULL) AS doc_id")
    manifest_v3 = amend_manifest(
        manifest_v2, f"{tmp_path}/3", docs.limit(0), null_id_df
    )
    assert manifest_v3.root == reference_manifest(release_rows[:-2], fan_out=3)[0]


def test_handles_nulls_long_texts_duplicate_ids_and_skew(
    spark, tmp_path, split_heavy_keys
):
    rows = [(n, None, None, None, text) for n in (None, 1) for text in EDGE_CASE_TEXTS]
    rows += [(2, "-", "en", 0, prose(0, 50_000)), *[(3, "", "en", -1, "1:a")] * 70]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert_proofs_match_reference(
        verify_documents(docs, write_manifest(docs, str(tmp_path))), rows
    )


def test_empty_manifest_has_no_root_and_verifies_no_documents(spark, tmp_path):
    docs = spark.createDataFrame(ROWS[:1], SCHEMA)
    manifest = write_manifest(docs.limit(0), str(tmp_path))
    assert manifest.root is None and diff_manifests(manifest, manifest).isEmpty()
    assert values(verify_documents(docs, manifest), "root", "verified") == [
        (None, False)
    ]


def test_single_leaf_is_root_and_overwrite_is_rejected(spark, tmp_path):
    docs = spark.createDataFrame(ROWS[:1], SCHEMA)
    manifest = write_manifest(docs, str(tmp_path))
    assert manifest.root == plain_leaf(ROWS[0])
    assert verify_documents(docs.limit(0), manifest).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_manifest(docs, str(tmp_path))
