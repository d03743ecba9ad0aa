"""Test source mixing against hand-computed targets and the guarantees of pivotal rounding."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ratebook.llm.mixing import mix_documents, plan_mix
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import plan_text, values

MIX_OPTIONS = {"weights": (5, 2, 1), "total_share": 1.5, "max_copies": 2}


def test_redistributes_excess_from_capped_sources(spark):
    # 300-word budget: a (weight 2) is capped first, then null (5) and B (5), leaving 160 for é.
    sizes = {"B": 50, "a": 5, "é": 130, None: 15}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    plan_df = plan_mix(documents(spark, ["word"] * 200, sources=sources), **MIX_OPTIONS)
    assert values(plan_df.groupBy("source", "source_size", "target").sum("taken")) == [
        (None, 15, 30.0, 30),
        ("B", 50, 100.0, 100),
        ("a", 5, 10.0, 10),
        ("é", 130, 160.0, 160),
    ]


@pytest.mark.parametrize("total_share, taken", [(1, [40, 20, 0]), (9, [40, 40, 0])])
def test_named_weights_exclude_unlisted_sources(spark, total_share, taken):
    docs = documents(spark, ["word"] * 60, sources=[None, "books", "spam"] * 20)
    plan_df = plan_mix(docs, {"books": 1, None: 2}, total_share, max_copies=2)
    assert [
        n_words for _, n_words in values(plan_df.groupBy("source").sum("taken"))
    ] == taken


def test_deep_rounding_tree_meets_targets_without_size_bias(spark, settings):
    rng = random.Random(0)
    sources = [rng.choice(["hot", f"s{rng.randrange(11)}"]) for _ in range(6000)]
    docs = documents(
        spark, ["w " * rng.choice([1, 40]) for _ in sources], sources=sources
    )
    options = {"weights": (5, 2, 1), "total_share": 0.8, "max_copies": 2, "fan_in": 8}
    plan_df = plan_mix(docs, **options)
    errors_df = plan_df.groupBy("source", "target").agg(
        F.abs(F.sum("taken") - col("target"))
    )
    assert max(error for *_, error in errors_df.collect()) <= 20 + 1e-6
    assert plan_df.where("abs(copies - target / source_size) >= 1").isEmpty()
    size_groups = plan_df.where("source = 'hot'").groupBy(
        "size", expr("target / source_size")
    )
    for _, rate, mean_copies in size_groups.avg("copies").collect():
        assert mean_copies == pytest.approx(rate, abs=0.04)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert values(plan_mix(docs.repartition(7), **options)) == values(plan_df)
    assert values(plan_mix(docs, **options, seed=1)) != values(plan_df)


def test_edge_case_rows_are_replicated_according_to_plan(spark):
    texts = [None, " \n", "a b", "a b", "c d e", "w " * 100_000]
    docs = documents(
        spark, texts, [1, 2, 3, 3, None, 5], ["x", None, "y", "y", "y", "z"]
    )
    docs = with_conflicting_columns(docs, "copies", "target", "group")
    options = {**MIX_OPTIONS, "total_share": 3}
    assert values(plan_mix(docs, **options), "doc_id", "size", "target", "taken") == [
        (None, 2, 12.0, 4),
        (1, 0, 0.0, 0),
        (2, 0, 0.0, 0),
        (3, 2, 12.0, 4),
        (3, 2, 12.0, 4),
        (5, 100_000, 200_000.0, 200_000),
    ]
    mixed_df = mix_documents(docs, **options)
    assert mixed_df.columns == docs.columns
    expected_ids = [None, None, 3, 3, 3, 3, 5, 5]
    assert values(mixed_df, "doc_id", "copies") == [(n, "mine") for n in expected_ids]
    assert not re.search("EvalPython|Arrow|Pandas", plan_text(mixed_df))


def test_duplicate_rows_are_rounded_individually(spark, split_heavy_keys):
    docs = spark.range(1000).selectExpr(
        "id", "7L AS doc_id", "'a b' AS text", "'s' AS source"
    )
    copy_counts_df = (
        mix_documents(with_conflicting_columns(docs, "_row", "_slice"), **MIX_OPTIONS)
        .groupBy("id")
        .count()
    )
    assert values(copy_counts_df.groupBy("count").agg(count("id"))) == [
        (1, 500),
        (2, 500),
    ]


def test_handles_empty_input(spark):
    assert mix_documents(documents(spark, []), **MIX_OPTIONS).collect() == []
