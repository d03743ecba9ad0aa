"""Compare prices between regions using the SKUs they have in common.

Spark aggregates the catalog into one short list of regional prices per SKU. Each task pivots a
batch of those lists into a SKU-by-region matrix and aggregates it with matrix products. Pairs of
offers are never materialized as rows: tasks emit only the totals per region pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank, expr

from ratebook.functions.names import folded
from ratebook.operators.prices import get_paid_current_prices

_REGION_PAIR_KEY = ["currency_code", "region_a", "region_b"]
_PAIR_COUNT_COLUMNS = ["shared_skus", "a_cheaper", "b_cheaper"]


def get_regional_offers(prices: DataFrame) -> DataFrame:
    """Return paid current rows with a non-null SKU and region, adding a normalized `region`."""
    offers = get_paid_current_prices(prices).filter(
        "sku_id IS NOT NULL AND arm_region_name IS NOT NULL"
    )
    return offers.withColumn("region", folded("arm_region_name"))


def build_region_matrices(offers: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Return the sorted regions, then one SKU-by-region matrix per field, from per-SKU offer lists.

    A cell is 0 if the SKU is not sold in that region.
    """
    flat_offers = offers.flatten()
    regions = pc.unique(flat_offers.field("region")).sort()
    cell_indices = (
        pc.list_parent_indices(offers).to_numpy(),
        pc.index_in(flat_offers.field("region"), regions).to_numpy(),
    )
    matrices = np.zeros((len(fields), len(offers), len(regions)))
    for matrix, field in zip(matrices, fields):
        matrix[cell_indices] = flat_offers.field(field).to_numpy()
    return regions.to_numpy(zero_copy_only=False), *matrices


def compare_region_pairs(prices: DataFrame) -> DataFrame:
    """Compare every pair of regions that share a SKU.

    Returns how often each region is cheaper and the geometric mean of their price ratios.
    """
    sku_key = ["sku_id", "currency_code"]
    # Compare ranks instead of prices, because distinct prices can round to the same double.
    price_rank = dense_rank().over(Window.partitionBy(sku_key).orderBy("price"))
    offers_by_sku = (
        get_regional_offers(prices)
        .groupBy(*sku_key, "region")
        .agg(F.min("retail_price").alias("price"))
        .withColumn("price_rank", price_rank)
        .groupBy(sku_key)
        .agg(
            expr(
                "collect_list(struct(region, price_rank, ln(price) AS log_price)) AS offers"
            )
        )
        .select("currency_code", "offers")
    )
    schema_fields = [
        *(f"{name} string" for name in _REGION_PAIR_KEY),
        *(f"{name} long" for name in _PAIR_COUNT_COLUMNS),
    ]
    return (
        offers_by_sku.mapInArrow(
            _compute_pair_totals, ", ".join([*schema_fields, "log_ratios double"])
        )
        .groupBy(_REGION_PAIR_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _PAIR_COUNT_COLUMNS),
            expr("exp(sum(log_ratios) / sum(shared_skus)) AS price_ratio"),
        )
    )


def _compute_pair_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for currency in pc.unique(batch["currency_code"]):
            offers = batch["offers"].filter(pc.equal(batch["currency_code"], currency))
            regions, ranks, log_prices = build_region_matrices(
                offers, "price_rank", "log_price"
            )
            sold_mask = (ranks > 0).astype(float)
            shared_counts = sold_mask.T @ sold_mask
            log_sums = sold_mask.T @ log_prices
            cheaper_counts = np.array(
                [_count_cheaper_skus(ranks, i) for i in range(len(regions))]
            )
            a, b = np.nonzero(np.triu(shared_counts, 1))
            yield pa.record_batch(
                {
                    "currency_code": pa.repeat(currency, len(a)),
                    "region_a": pa.array(regions[a], pa.string()),
                    "region_b": pa.array(regions[b], pa.string()),
                    "shared_skus": shared_counts[a, b].astype(np.int64),
                    "a_cheaper": cheaper_counts[a, b],
                    "b_cheaper": cheaper_counts[b, a],
                    "log_ratios": log_sums[a, b] - log_sums[b, a],
                }
            )


def _count_cheaper_skus(ranks: np.ndarray, region_index: int) -> np.ndarray:
    """Count, against each region, the shared SKUs that are cheaper in region `region_index`."""
    sold_sku_ranks = ranks[ranks[:, region_index] > 0]
    return (sold_sku_ranks[:, [region_index]] < sold_sku_ranks).sum(axis=0)
