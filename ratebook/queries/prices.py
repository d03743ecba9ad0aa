"""Views, lookups and the SQL catalog for stored prices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ratebook.operators import prices
from ratebook.plans import catalog, exports, folded_catalog, lookups
from ratebook.queries.defaults import DEFAULT_METER_ID, DEFAULT_SNAPSHOT_ID
from ratebook.schemas import BASE_CURRENCY
from ratebook.sources.inputs import read_prices, read_table, read_tables
from ratebook.sources.scratch import new_scratch_path
from ratebook.sources.store import PriceStore


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each meter and currency."""
    return prices.current_prices(read_prices(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price versions, numbered newest first within each meter and currency."""
    return prices.price_history(read_prices(spark, data_dir))


def service_pricing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meter counts and price ranges by family, service, currency and region.

    Results are sorted by meter count, descending.
    """
    summary = prices.service_pricing_summary(read_prices(spark, data_dir))
    return summary.orderBy(desc("meter_count"))


def snapshot_prices(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
    currency: str | None = BASE_CURRENCY,
) -> DataFrame:
    """Return the prices included in a snapshot."""
    tables = read_tables(spark, data_dir, "retail_prices", "snapshot_map")
    return prices.snapshot_prices(*tables, snapshot_id, currency)


def snapshot_prices_sql(
    spark: SparkSession, data_dir: str, snapshot_id: str = DEFAULT_SNAPSHOT_ID
) -> DataFrame:
    """Return a snapshot's prices in all currencies using the SQL table function."""
    for name in ("retail_prices", "snapshot_map"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    catalog.create_snapshot_function(spark)
    return spark.sql(
        "SELECT * FROM snapshot_prices(:snapshot)", {"snapshot": snapshot_id}
    )


def deploy_catalog(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Register the SQL tables, views and snapshot function, and return their row counts.

    Objects are created in `database`, which defaults to one per data directory. Objects backed by
    a store reflect subsequent loads.
    """
    return catalog.count_catalog_rows(
        spark, catalog.deploy_folder(spark, data_dir, database)
    )


def folded_name_sql(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Create SQL objects for case-insensitive name matching and report matches per spelling."""
    database = catalog.deploy_folder(spark, data_dir, database)
    folded_catalog.create_folded_objects(spark, database)
    name_columns = [
        "service_family",
        "service_name",
        "arm_region_name",
        "product_name",
        "sku_name",
    ]
    columns_by_view = {
        "current_prices": name_columns,
        "price_history": name_columns,
        "snapshot_run_summary": ["status"],
    }
    return folded_catalog.spelling_report(spark, columns_by_view, database)


def find_prices(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    family: str | None = None,
    service: str | None = None,
    product: str | None = None,
    sku: str | None = None,
    starts_from: datetime | None = None,
    starts_before: datetime | None = None,
    currency: str | None = None,
    meter_id: str | None = None,
) -> DataFrame:
    """Return prices matching all given filters, scanning less data if the store is indexed."""
    conditions = (region, family, service, product, sku, starts_from, starts_before)
    store = PriceStore(spark, str(data_dir), seed_dir=data_dir)
    return lookups.find_prices(
        store, lookups.PriceFilter(*conditions, currency, meter_id)
    )


def family_current_prices(
    spark: SparkSession, data_dir: str, family: str = "Compute"
) -> DataFrame:
    """Return the current prices for a service family, highest first."""
    return prices.family_current_prices(read_prices(spark, data_dir), family)


def sample_current_prices(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return a deterministic preview of the current prices."""
    return prices.preview_current_prices(read_prices(spark, data_dir), limit)


def meter_versions(
    spark: SparkSession, data_dir: str, meter_id: str = DEFAULT_METER_ID
) -> DataFrame:
    """Return all numbered price versions of a meter, newest first."""
    return prices.meter_versions(read_prices(spark, data_dir), meter_id)


def lookup_record(
    spark: SparkSession,
    data_dir: str,
    meter_id: str = DEFAULT_METER_ID,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """Return the earliest version for a meter and currency, to verify that it is stored."""
    return prices.get_earliest_version(read_prices(spark, data_dir), meter_id, currency)


def recently_seen_prices(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Return the most recently loaded price rows."""
    return prices.get_recently_seen_prices(read_prices(spark, data_dir), limit)


def export_price_sheet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the current prices to CSV, pivoted by currency, and return the exported rows."""
    path = output or new_scratch_path(spark, "price-sheet")
    return exports.export_price_sheet(read_prices(spark, data_dir), path)
