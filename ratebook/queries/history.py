"""Change history of the catalog's prices, meters and products."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import history, lineage, snapshots
from ratebook.operators.history import QuarterRange
from ratebook.queries.defaults import DEFAULT_QUARTERS
from ratebook.sources.inputs import read_prices, read_tables


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change with its old price, new price and relative change."""
    return history.price_changes(read_prices(spark, data_dir))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of constant price in each series."""
    return history.price_periods(read_prices(spark, data_dir))


def prices_as_of(
    spark: SparkSession, data_dir: str, quarters: QuarterRange = DEFAULT_QUARTERS
) -> DataFrame:
    """Return the full price list as of the start of each quarter."""
    return history.get_prices_as_of(read_prices(spark, data_dir), quarters)


def top_price_movers(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the largest price increases and decreases per service and currency."""
    return history.top_price_movers(read_prices(spark, data_dir), limit)


def service_price_index(
    spark: SparkSession, data_dir: str, quarters: QuarterRange = DEFAULT_QUARTERS
) -> DataFrame:
    """Return a like-for-like quarterly price index per service and currency."""
    return history.compute_service_price_index(read_prices(spark, data_dir), quarters)


def snapshot_diff(
    spark: SparkSession, data_dir: str, old: str = "202507", new: str = "202510"
) -> DataFrame:
    """Return the meters added, removed or moved to another price version between two snapshots."""
    tables = read_tables(spark, data_dir, "snapshot_map", "retail_prices")
    return snapshots.diff_snapshots(*tables, old, new)


def meter_presence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each meter was present in the catalog."""
    return snapshots.compute_presence_spans(
        *read_tables(spark, data_dir, "snapshot_map", "snapshot_runs")
    )


def retired_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that still appear current but were absent from later loads."""
    return snapshots.find_retired_meters(
        *read_tables(spark, data_dir, "retail_prices", "snapshot_runs")
    )


def product_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected by meters that moved between them."""
    return lineage.product_lineage(read_prices(spark, data_dir))
