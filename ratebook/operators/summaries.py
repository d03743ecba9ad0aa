"""Price summaries with exact, mergeable distinct meter counts.

Plain distinct counts are not additive: a meter is sold in several currencies and may have moved
between services. Instead, each meter gets an integer ID, and each partial aggregate stores its
meters as a bitmap. Partial aggregates can then be merged by bitwise OR without rescanning prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    grouping_id,
    lit,
    struct,
    when,
    zeroifnull,
)

from ratebook.functions.money import is_paid, mean_price
from ratebook.functions.names import folded
from ratebook.operators.groups import with_global_row_number, combine_single_row_results
from ratebook.operators.status import compute_dimension_stats, compute_ledger_stats
from ratebook.sources.scratch import Scratch

_DIMENSION_COLUMNS = ["service_family", "service_name", "arm_region_name"]
_SUMMARY_KEY = ["currency_code", "is_paid", *_DIMENSION_COLUMNS]
# The aggregate function that merges each metric across rows or partial aggregates.
_MERGE_FUNCTIONS = {
    "versions": F.sum,
    "price_sum": F.sum,
    "min_price": F.min,
    "max_price": F.max,
    "last_seen_utc": F.max,
}


def compute_meter_stats(prices: DataFrame) -> DataFrame:
    """Aggregate prices by meter and summary key, so a long series is a single row downstream."""
    price = when(is_paid(), col("retail_price"))
    metrics = {
        "versions": lit(1),
        "price_sum": price,
        "min_price": price,
        "max_price": price,
    }
    metrics_df = prices.withColumns(metrics | {"is_paid": price.isNotNull()})
    return metrics_df.groupBy("meter_id", *_SUMMARY_KEY).agg(*_merge_stats_exprs())


def assign_new_meter_numbers(
    meter_stats: DataFrame, existing: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign the next `meter_no` values to meters in `meter_stats` that are not in `existing`.

    Meters in the same service and region get consecutive numbers, so each group needs few bitmaps.
    """
    sort_key = F.min(struct(*map(folded, _DIMENSION_COLUMNS))).alias("home")
    new_meters = scratch.keep(
        meter_stats.groupBy("meter_id")
        .agg(sort_key)
        .join(existing, "meter_id", "left_anti")
    )
    numbered = with_global_row_number(
        new_meters, ["home", "meter_id"], "meter_no", scratch
    )
    return numbered.withColumn("meter_no", col("meter_no") + existing.count())


def summary_parts(meter_stats: DataFrame, meter_numbers: DataFrame) -> DataFrame:
    """Build partial aggregates by currency, paid flag, raw dimension values and bitmap `bucket`."""
    return (
        meter_stats.join(meter_numbers, "meter_id")
        .groupBy(*_SUMMARY_KEY, bitmap_bucket_number("meter_no").alias("bucket"))
        .agg(
            bitmap_construct_agg(bitmap_bit_position("meter_no")).alias("meters"),
            *_merge_stats_exprs(),
        )
    )


def service_pricing_summary(partial_aggs: DataFrame) -> DataFrame:
    """Summarize meter counts and prices of paid versions by family, service, currency and region."""
    normalized_keys = {f"folded_{name}": folded(name) for name in _DIMENSION_COLUMNS}
    group_key = [*normalized_keys, "currency_code"]
    agg_exprs = [
        *(F.min(name).alias(name) for name in _DIMENSION_COLUMNS),
        *_merge_stats_exprs(),
    ]
    return (
        partial_aggs.filter("is_paid")
        .withColumns(normalized_keys)
        .groupBy(*group_key, "bucket")
        .agg(_count_distinct_meters(), *agg_exprs)
        .groupBy(group_key)
        .agg(F.sum("meter_count").alias("meter_count"), *agg_exprs)
        .select(
            "service_family",
            "service_name",
            "currency_code",
            "arm_region_name",
            "meter_count",
            "min_price",
            "max_price",
            mean_price("price_sum", "versions").alias("avg_price"),
            col("last_seen_utc").alias("last_updated"),
        )
    )


def summary_stats(partial_aggs: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the dashboard's key metrics from partial aggregates."""
    bucket_counts = partial_aggs.groupBy("bucket").agg(_count_distinct_meters())
    meter_count = bucket_counts.agg(
        zeroifnull(F.sum("meter_count")).alias("total_meters")
    )
    return combine_single_row_results(
        meter_count, compute_dimension_stats(partial_aggs), compute_ledger_stats(runs)
    )


def build_meter_rollup(partial_aggs: DataFrame) -> DataFrame:
    """Roll up distinct meter counts across currencies by normalized family, service and region.

    `depth` is the number of dimensions a row is grouped by (0 for the grand total). It
    distinguishes subtotals from rows whose dimension value is itself null.
    """
    grouping_sets = [
        [*_DIMENSION_COLUMNS[:depth], "bucket"]
        for depth in range(len(_DIMENSION_COLUMNS) + 1)
    ]
    return (
        partial_aggs.withColumns({name: folded(name) for name in _DIMENSION_COLUMNS})
        .groupingSets(grouping_sets, *_DIMENSION_COLUMNS, "bucket")
        .agg(
            _count_distinct_meters(),
            (len(_DIMENSION_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        )
        .groupBy("depth", *_DIMENSION_COLUMNS)
        .agg(F.sum("meter_count").alias("meter_count"))
    )


def _count_distinct_meters() -> Column:
    return bitmap_count(bitmap_or_agg("meters")).alias("meter_count")


def _merge_stats_exprs() -> list[Column]:
    return [merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()]
