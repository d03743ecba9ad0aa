"""Model predictions and estimates based on the price table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring

from ratebook.models import price_paths, region_factors, repricing, successors
from ratebook.models.family_classifier import predict_families
from ratebook.models.likely_successors import find_likely_successors
from ratebook.models.price_model import predict_holdout_prices
from ratebook.sources.inputs import read_prices, read_tables


def price_model(
    spark: SparkSession, data_dir: str, holdout_suffixes: str = "012"
) -> DataFrame:
    """Train a price model on names and predict prices for meters held out by ID suffix."""
    return predict_holdout_prices(
        read_prices(spark, data_dir), _ends_with_any("meter_id", holdout_suffixes)
    )


def reprice_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return each meter's probability of repricing within a year, with the actual outcome."""
    return repricing.predict_repricing_risk(read_prices(spark, data_dir), cutoff)


def service_family_classifier(
    spark: SparkSession, data_dir: str, holdout_suffixes: str = "012"
) -> DataFrame:
    """Predict the service family for unlabeled meters and for products held out by ID suffix."""
    return predict_families(
        read_prices(spark, data_dir), _ends_with_any("product_id", holdout_suffixes)
    )


def price_path_clusters(
    spark: SparkSession, data_dir: str, years: range = range(2023, 2027)
) -> DataFrame:
    """Cluster meters by their price trajectory."""
    return price_paths.cluster_price_paths(read_prices(spark, data_dir), years)


def region_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's relative price level, controlling for SKU mix."""
    return region_factors.fit_region_price_factors(read_prices(spark, data_dir))


def meter_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score the most likely successor of each retired meter in reissued product lines."""
    return find_likely_successors(
        *read_tables(spark, data_dir, "reissued_prices", "snapshot_runs")
    )


def reissue_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match retired meters to their reissued successors by rule and report the name differences."""
    prices, runs = read_tables(spark, data_dir, "reissued_prices", "snapshot_runs")
    return successors.match_meter_successors(prices, runs)


def _ends_with_any(column: str, suffix_chars: str) -> Column:
    return substring(column, -1, 1).isin(*suffix_chars)
