"""Price comparisons across regions, currencies and peers."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import anomalies, profiling, regions
from ratebook.sources.inputs import read_prices


def region_pair_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of regions on the SKUs they have in common."""
    return regions.compare_region_pairs(read_prices(spark, data_dir))


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly exchange rates implied by the catalog's local prices."""
    return anomalies.compute_implied_exchange_rates(read_prices(spark, data_dir))


def currency_price_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Find local prices that are inconsistent with their USD price."""
    return anomalies.currency_price_audit(read_prices(spark, data_dir), tolerance)


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 5) -> DataFrame:
    """Find current prices that are outliers for their SKU."""
    return anomalies.price_outliers(read_prices(spark, data_dir), factor)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per service and currency."""
    return profiling.compute_approx_price_quantiles(read_prices(spark, data_dir))
