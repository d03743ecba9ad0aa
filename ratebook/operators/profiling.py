"""Profile the feed and the catalog, using exact aggregates where cheap and sketches otherwise."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from ratebook.functions.names import folded
from ratebook.operators.groups import get_top_n_per_group
from ratebook.operators.prices import get_paid_current_prices
from ratebook.operators.skew import SkewedKeys
from ratebook.schemas import PULL_KEY

PROFILED_COLUMNS = (
    "arm_region_name",
    "product_name",
    "sku_name",
    "service_name",
    "service_family",
    "meter_name",
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def profile_columns(
    raw_items: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length per snapshot and column.

    Distinct values are counted both before and after normalization.
    """
    group_key = ["snapshot_id", "column_name"]
    return (
        raw_items.select("page_id", "item_pos", "snapshot_id", *columns)
        .distinct()
        .unpivot("snapshot_id", list(columns), "column_name", "value")
        .groupBy(*group_key, "value")
        .count()
        .groupBy(group_key)
        .agg(
            expr("sum(count) AS item_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("sum(if(rtrim(value) = '', count, 0)) AS blank_count"),
            expr("count(value) AS spellings"),
            count_distinct(folded("value")).alias("folded_values"),
            expr("max(length(value)) AS max_length"),
        )
    )


def approx_catalog_counts(raw_items: DataFrame) -> DataFrame:
    """Estimate distinct meters and SKUs per pull, snapshot, currency and overall.

    A null grouping column marks a total over that column. HyperLogLog sketches are built once
    per pull and merged to compute the totals.
    """
    sketch_inputs = {"approx_meters": folded("meter_id"), "approx_skus": col("sku_id")}
    # Prefix every value because the sketch ignores empty strings.
    pull_sketches = raw_items.groupBy(PULL_KEY).agg(
        *(
            hll_sketch_agg(concat(lit("="), value), _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_inputs
    ]
    # A cube would omit the grand total for an empty feed, so compute it separately.
    subtotals = pull_sketches.groupingSets(
        [PULL_KEY, ["snapshot_id"], ["currency_code"]], *PULL_KEY
    )
    return subtotals.agg(*estimates).unionByName(
        pull_sketches.agg(*estimates), allowMissingColumns=True
    )


def find_approx_heavy_meters(
    raw_items: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: meters that account for at least `min_share` of a snapshot's rows.

    Meters below `min_share / 2` are never returned. Each batch emits only the meters that exceed
    `min_share / 10` within it, so very little is shuffled and counts are underestimated by at
    most `min_share / 10` of the snapshot's rows.
    """

    def count_frequent_meters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for snapshot_id in pc.unique(batch["snapshot_id"]):
                meters = batch["meter_id"].filter(
                    pc.equal(batch["snapshot_id"], snapshot_id)
                )
                counts = pc.value_counts(meters)
                counts = counts.filter(
                    pc.greater(counts.field("counts"), len(meters) * min_share / 10)
                )
                yield pa.record_batch(
                    {
                        "snapshot_id": pa.repeat(snapshot_id, len(counts) + 1),
                        "meter_id": pa.array(
                            [None, *counts.field("values")], pa.string()
                        ),
                        "rows": [len(meters), *counts.field("counts").to_pylist()],
                    }
                )

    # The row with a null meter_id holds the snapshot total, so it ranks first in the top N.
    counts = (
        raw_items.filter("meter_id IS NOT NULL")
        .select("snapshot_id", folded("meter_id").alias("meter_id"))
        .mapInArrow(
            count_frequent_meters, "snapshot_id string, meter_id string, rows long"
        )
        .groupBy("snapshot_id", "meter_id")
        .agg(F.sum("rows").alias("approx_rows"))
    )
    cutoff = 0.75 * min_share
    top_meters = get_top_n_per_group(
        counts, ["snapshot_id"], [desc("approx_rows")], int(1 / cutoff) + 1, "place"
    )
    return (
        top_meters.withColumn(
            "snapshot_rows",
            F.max("approx_rows").over(Window.partitionBy("snapshot_id")),
        )
        .filter(f"meter_id IS NOT NULL AND approx_rows >= {cutoff} * snapshot_rows")
        .drop("place")
    )


def compute_approx_price_quantiles(
    prices: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of paid current prices per currency and service.

    The relative rank error is at most `1 / accuracy`. The sketch operates on doubles, so a second
    pass looks up the exact stored price for each quantile.
    """
    service_key = ["currency_code", "service"]
    normalized_prices = prices.withColumn("service", folded("service_name"))
    offers = (
        get_paid_current_prices(normalized_prices)
        .filter("service IS NOT NULL")
        .select("meter_id", *service_key, "retail_price")
    )
    price = col("retail_price").cast("double")
    approx_quantiles = offers.groupBy(service_key).agg(
        percentile_approx(price, list(_QUANTILES.values()), accuracy).alias("quantiles")
    )
    exact_price_exprs = (
        expr(
            f"min(retail_price) FILTER (WHERE double(retail_price) = quantiles[{i}]) AS {name}"
        )
        for i, name in enumerate(_QUANTILES)
    )
    return (
        SkewedKeys(normalized_prices, service_key)
        .join(offers, approx_quantiles)
        .groupBy(service_key)
        .agg(count("*").alias("meter_count"), *exact_price_exprs)
    )
