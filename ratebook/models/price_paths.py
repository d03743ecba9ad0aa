"""Cluster meters by how their price changed over the years."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from ratebook.operators.prices import filter_by_currency
from ratebook.schemas import BASE_CURRENCY
from ratebook.sources.scratch import materialize

# Clip price changes so that outliers caused by unit errors do not form their own clusters.
MAX_LOG_PRICE_CHANGE = 0.5


def compute_log_price_changes(
    prices: DataFrame, years: range, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Compute each meter's clipped log price change from the first year to each later year.

    Only meters with a positive price on 1 January of all `years` are included.
    """
    year_start_prices = (
        expr(
            "max_by(retail_price, effective_start_date) FILTER "
            f"(WHERE effective_start_date <= TIMESTAMP_NTZ '{year}-01-01') AS price_{year}"
        )
        for year in years
    )
    change_exprs = (
        f"greatest(least(ln(double(price_{year}) / double(price_{years[0]})), {MAX_LOG_PRICE_CHANGE}), "
        f"-{MAX_LOG_PRICE_CHANGE}) AS move_{year}"
        for year in years[1:]
    )
    return (
        filter_by_currency(prices, currency)
        .groupBy("meter_id")
        .agg(*year_start_prices)
        .filter(" AND ".join(f"price_{year} > 0" for year in years))
        .selectExpr("meter_id", *change_exprs)
    )


def cluster_price_paths(
    prices: DataFrame,
    years: range,
    num_clusters: int = 5,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return the output of `compute_log_price_changes` with a k-means `cluster_id`."""
    changes = materialize(compute_log_price_changes(prices, years, currency))
    if changes.isEmpty():
        return changes.withColumn("cluster_id", lit(0))
    features = changes.withColumn(
        "features", array_to_vector(array(changes.columns[1:]))
    )
    model = KMeans(
        k=num_clusters, predictionCol="cluster_id", maxIter=50, tol=1e-3, seed=1
    ).fit(features)
    return model.transform(features).drop("features")
