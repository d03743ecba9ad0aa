"""Cost estimates and potential savings for metered usage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import usage
from ratebook.operators.items import get_valid_items
from ratebook.operators.offers import build_price_tiers
from ratebook.sources.inputs import read_tables


def usage_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each usage record's cost at the list price in effect at the time of use."""
    return usage.compute_usage_costs(
        *read_tables(spark, data_dir, "meter_usage", "retail_prices")
    )


def price_change_impact(
    spark: SparkSession, data_dir: str, base_time: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Return the change in each account's monthly cost due to price changes alone."""
    meter_usage, prices = read_tables(spark, data_dir, "meter_usage", "retail_prices")
    return usage.price_change_impact(meter_usage, prices, base_time)


def region_move_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account's savings from using the same SKU in its cheapest region."""
    return usage.region_move_savings(
        *read_tables(spark, data_dir, "meter_usage", "retail_prices")
    )


def tiered_usage_cost(
    spark: SparkSession, data_dir: str, snapshot_id: str = "202610"
) -> DataFrame:
    """Return each account's monthly cost per meter under one snapshot's volume tiers."""
    meter_usage, raw_items = read_tables(spark, data_dir, "meter_usage", "feed_items")
    return usage.compute_tiered_costs(
        meter_usage, build_price_tiers(get_valid_items(raw_items), snapshot_id)
    )
