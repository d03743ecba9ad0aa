"""Estimate each region's relative price level, controlling for its SKU mix.

The model is `ln price = SKU effect + region effect`, fitted by least squares with a ridge penalty
on the region effects. A SKU's optimal effect is its mean residual, so SKUs can be eliminated,
leaving one equation per region. Spark aggregates these equations in a single pass, and the matrix
stays distributed during the conjugate gradient solve; only per-region values are collected.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratebook.operators.offers import is_consumption
from ratebook.operators.prices import filter_by_currency
from ratebook.operators.regions import build_region_matrices, get_regional_offers
from ratebook.schemas import BASE_CURRENCY, DOUBLE, LONG, STRING, build_schema
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.scratch import Scratch

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1000

_EQUATION_SCHEMA = (
    "region string, other string, coefficient double, residual double, meters long"
)
_FACTOR_SCHEMA = build_schema(region=STRING, meter_count=LONG, price_factor=DOUBLE)


def fit_region_price_factors(
    prices: DataFrame, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Fit a `price_factor` for each region. The product of the factors is 1."""
    skus = (
        get_regional_offers(filter_by_currency(prices, currency))
        .filter(is_consumption())
        .groupBy("sku_id", "region")
        .agg(expr("count(*) AS meters"), expr("sum(ln(retail_price)) AS log_prices"))
        .groupBy("sku_id")
        .agg(expr("collect_list(struct(region, meters, log_prices)) AS offers"))
    )
    with Scratch(prices.sparkSession) as scratch:
        equations = scratch.keep(
            skus.select("offers")
            .mapInArrow(_build_partial_equations, _EQUATION_SCHEMA)
            .groupBy("region", "other")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ["coefficient", "residual", "meters"]
                )
            )
        )
        diagonal = equations.filter("region = other").collect()
        regions = [row.region for row in diagonal]
        effects = _solve_conjugate_gradient(
            partial(_multiply_matrix_vector, equations, regions),
            target=np.array([row.residual for row in diagonal]),
            scales=np.array([1 + row.coefficient for row in diagonal]),
        )
    factors = zip(regions, (row.meters for row in diagonal), np.exp(effects))
    return create_local_dataframe(prices.sparkSession, factors, _FACTOR_SCHEMA)


def _build_partial_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial normal equations per batch; diagonal entries carry the right-hand side."""
    for batch in batches:
        regions, meter_counts, log_prices = build_region_matrices(
            batch["offers"], "meters", "log_prices"
        )
        weights = meter_counts / meter_counts.sum(axis=1, keepdims=True)
        overlap = weights.T @ meter_counts
        residuals = log_prices.sum(axis=0) - weights.T @ log_prices.sum(axis=1)
        i, j = np.nonzero(overlap)
        diagonal_counts = np.where(i == j, meter_counts.sum(axis=0)[i], 0)
        yield pa.record_batch(
            {
                "region": regions[i],
                "other": regions[j],
                "coefficient": diagonal_counts - overlap[i, j],
                "residual": np.where(i == j, residuals[i], 0),
                "meters": diagonal_counts.astype(np.int64),
            }
        )


def _multiply_matrix_vector(
    equations: DataFrame, regions: list[str], vector: np.ndarray
) -> np.ndarray:
    """Multiply the coefficient matrix by `vector` on the cluster, then add the ridge term."""
    schema = build_schema(other=STRING, value=DOUBLE)
    vector_df = create_local_dataframe(
        equations.sparkSession, zip(regions, vector), schema
    )
    product_df = (
        equations.join(vector_df, "other")
        .groupBy("region")
        .agg(expr("sum(coefficient * value)"))
    )
    sums = dict(product_df.collect())
    return vector + np.array([sums[region] for region in regions])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = target` by conjugate gradient with a Jacobi preconditioner.

    Dividing by the diagonal, `scales`, balances large and small regions and speeds up convergence.
    """
    solution = np.zeros_like(target)
    residual = target
    direction = target / scales
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= _TOLERANCE * np.linalg.norm(target):
            return solution
        product = matvec(direction)
        rho = residual @ (residual / scales)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual / scales + residual @ (residual / scales) / rho * direction
    raise ArithmeticError(
        f"the region factors did not settle in {_MAX_ITERATIONS} steps"
    )
