"""Queries for the dashboard's panels, drill-downs and search."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import dashboard, search, status
from ratebook.plans import search_index
from ratebook.plans.exports import refresh_dashboard
from ratebook.plans.lookups import PriceFilter, find_prices
from ratebook.queries.defaults import DEFAULT_METER_ID, DEFAULT_SKU
from ratebook.schemas import BASE_CURRENCY
from ratebook.sources.inputs import read_prices, read_table, read_tables
from ratebook.sources.scratch import new_scratch_path
from ratebook.sources.store import PriceStore


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the price table and the run ledger."""
    return status.summary_stats(
        *read_tables(spark, data_dir, "retail_prices", "snapshot_runs")
    )


def top_services(
    spark: SparkSession,
    data_dir: str,
    currency: str = BASE_CURRENCY,
    limit: int = dashboard.TOP_SERVICES,
) -> DataFrame:
    """Return the services with the most paid meters, with their current pricing."""
    return dashboard.top_services(read_prices(spark, data_dir), currency, limit)


def region_pricing(
    spark: SparkSession, data_dir: str, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return the paid meter count and mean current price per region."""
    return dashboard.region_pricing(read_prices(spark, data_dir), currency)


def region_pricing_by_service(
    spark: SparkSession,
    data_dir: str,
    service: str | None = dashboard.DEFAULT_SERVICE,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return the paid meter count and mean current price per region for one service."""
    return dashboard.region_pricing(read_prices(spark, data_dir), currency, service)


def service_price_trend(
    spark: SparkSession,
    data_dir: str,
    service: str = dashboard.DEFAULT_SERVICE,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return a service's mean price by version start date, newest first."""
    store = PriceStore(spark, str(data_dir), seed_dir=data_dir)
    versions = find_prices(
        store, PriceFilter(service_name=service or dashboard.DEFAULT_SERVICE)
    )
    return dashboard.get_price_trend(versions, currency, service=service)


def meter_price_trend(
    spark: SparkSession,
    data_dir: str,
    meter_id: str = DEFAULT_METER_ID,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return one meter's price history, newest first, including free and unpriced versions."""
    return dashboard.get_price_trend(
        read_prices(spark, data_dir), currency, meter_id=meter_id
    )


def meter_price_history(
    spark: SparkSession,
    data_dir: str,
    meter_id: str = DEFAULT_METER_ID,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return one meter's paid price history, oldest first."""
    return dashboard.meter_price_history(
        read_prices(spark, data_dir), meter_id, currency
    )


def search_prices(
    spark: SparkSession,
    data_dir: str,
    text: str = "k4_g2",
    currency: str = BASE_CURRENCY,
    limit: int = search.DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Find the highest current prices whose product, SKU, service or meter name contains `text`."""
    store = PriceStore(spark, str(data_dir), seed_dir=data_dir)
    return search_index.search_prices(store, text, currency, limit)


def batch_price_search(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Run every search in `price_searches` against the prices in `store`, or else `data_dir`."""
    price_store = PriceStore(spark, store or str(data_dir), seed_dir=store or data_dir)
    return search_index.batch_search(
        price_store, read_table(spark, data_dir, "price_searches")
    )


def hierarchical_pricing(
    spark: SparkSession, data_dir: str, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return the price tree: each service family with its nested SKU families."""
    return dashboard.build_price_tree(read_prices(spark, data_dir), currency)


def sku_family_stats(
    spark: SparkSession, data_dir: str, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return SKU family statistics, one row per leaf of the price tree."""
    return dashboard.compute_sku_family_stats(read_prices(spark, data_dir), currency)


def sku_meters(
    spark: SparkSession,
    data_dir: str,
    sku: str = DEFAULT_SKU,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return the paid meters of one SKU, most expensive first."""
    return dashboard.sku_meters(read_prices(spark, data_dir), sku, currency)


def cheapest_region(
    spark: SparkSession,
    data_dir: str,
    sku: str = DEFAULT_SKU,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return the region with the lowest mean price for one SKU."""
    return dashboard.cheapest_region(read_prices(spark, data_dir), sku, currency)


def sku_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drill-down for every SKU and currency."""
    return dashboard.build_sku_drill_down(read_prices(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the service, region and category panels as JSON and return the written rows."""
    path = output or new_scratch_path(spark, "dashboard")
    return refresh_dashboard(read_prices(spark, data_dir), path)
