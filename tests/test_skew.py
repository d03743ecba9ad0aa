"""Test that group splitting and salted joins reduce partition skew without changing results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from ratebook.operators import skew
from ratebook.operators.groups import compute_order_statistics
from ratebook.operators.offers import get_base_rates, find_price_alerts
from tests.support import collect_as_dict, price, values

FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    """Return 20,000 rows in two narrow time ranges, with two thirds sharing one hot key."""
    return spark.range(20_000).selectExpr(
        "if(id % 3 = 0, id % 999, -1) AS key",
        "id + (id % 2) * 1000000000000 AS time",
        "if(id % 4000 = 1001, id, NULL) AS rare",
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(counts.values()) / counts.total()


def test_split_windows_match_unsplit_windows(rows, settings):
    def apply_windows():
        return skew.OrderedGroups(rows, ["key"], ["time"], col("time")).with_columns(
            rows,
            number=skew.running_sum(lit(1)),
            greatest=skew.group_aggregate(F.max, col("rare")),
            before=skew.previous_row("rare", "time"),
            after=skew.following("time"),
            known=skew.last_non_null("rare"),
        )

    with settings(FIXED_PARTITIONS):
        unsplit_df = apply_windows()
        assert max_partition_share(unsplit_df) > 0.66
        with settings({skew.MIN_HEAVY_ROWS_SETTING: "1000"}):
            split_df = apply_windows()
        assert max_partition_share(split_df) < 0.25
        assert values(split_df) == values(unsplit_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(
    spark, rows, settings, split_heavy_keys, how
):
    lookup_df = spark.createDataFrame(
        [(-1, "a"), (-1, "b"), (3, "c")], "key long, label string"
    )
    with settings(FIXED_PARTITIONS):
        salted_df = skew.SkewedKeys(rows, ["key"]).join(rows, lookup_df, how)
        assert max_partition_share(salted_df) < 0.25
        assert values(salted_df) == values(rows.join(lookup_df, "key", how))


def test_tied_rows_are_spread_across_partitions_and_forward_filled(
    spark, settings, split_heavy_keys
):
    df = spark.range(9000).selectExpr(
        "1 AS key",
        "if(id < 9, id, 5) AS time",
        "if(id < 9, NULL, id) AS line",
        "if(id < 9, id, NULL) AS version",
    )
    groups = skew.OrderedGroups(
        df, ["key"], ["time", "line"], col("time"), spread_by="line"
    )
    with settings(FIXED_PARTITIONS):
        filled_df = groups.with_columns(df, version=skew.last_non_null("version"))
        assert max_partition_share(filled_df) < 0.25
        assert values(
            filled_df.filter("line IS NOT NULL").groupBy("version").count()
        ) == [(5, 8991)]


def test_medians_are_exact_for_skewed_groups_with_ties(spark, split_heavy_keys):
    rng = random.Random(1)
    groups = {
        size: [rng.choice([7, rng.randrange(500)]) for _ in range(size)]
        for size in (1, 2, 3000, 3001)
    }
    groups[0] = list(range(2000))
    df = spark.createDataFrame(
        [(k, v) for k, group in groups.items() for v in group], "key int, value int"
    )
    stats_df = compute_order_statistics(
        skew.OrderedGroups(df, ["key"], ["value"], col("value")), df, "value"
    )
    medians_df = stats_df.selectExpr(
        "key", "(lower_middle + upper_middle) / 2 AS median"
    )
    assert collect_as_dict(medians_df, "key", "median") == {
        k: statistics.median(v) for k, v in groups.items()
    }


def test_price_alerts_split_hot_meter_across_partitions(
    spark, prices, settings, split_heavy_keys
):
    items_df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, string(id), 'm') AS meter_id",
        "TIMESTAMP_NTZ '2026-01-01' AS effective_start_date",
        "'USD' AS currency_code",
        "CAST(id + 1 AS DECIMAL(38, 10)) AS retail_price",
        "'Consumption' AS price_type",
        "0 AS tier_minimum_units",
    )
    with settings(FIXED_PARTITIONS):
        alerts_df = find_price_alerts(get_base_rates(items_df), prices(price()))
        assert alerts_df.count() == 13_333
        assert max_partition_share(alerts_df) < 0.25
