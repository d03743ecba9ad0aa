"""Copies and summaries materialized once after a load to speed up repeated reads.

Each query writes its copy to `output` and reads its result from that copy. To keep an existing
store's copies up to date, also pass that store as `output`.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratebook.operators import summaries
from ratebook.plans.buckets import BucketedPrices
from ratebook.plans.catalog import get_database_name
from ratebook.plans.lookups import PriceFilter, cluster_prices, find_prices
from ratebook.plans.search_index import batch_search, refresh_search_index
from ratebook.plans.summaries import refresh_summaries
from ratebook.queries.defaults import DEFAULT_SKU, DEFAULT_SNAPSHOT_ID
from ratebook.schemas import BASE_CURRENCY, PRICE_KEY
from ratebook.sources.folders import Folder
from ratebook.sources.inputs import read_prices, read_table, read_tables
from ratebook.sources.scratch import new_scratch_path
from ratebook.sources.store import PriceStore


def index_prices(
    spark: SparkSession,
    data_dir: str,
    region: str = "brisnanorth",
    family: str = "Compute",
    service: str = "Virtual Machines",
    product: str = "Virtual Machines Spare Capacity",
    sku: str = DEFAULT_SKU,
    starts_from: datetime = datetime(2025, 3, 1),
    starts_before: datetime = datetime(2025, 4, 1),
    output: str | None = None,
) -> DataFrame:
    """Cluster the prices and look them up by region, service, product, SKU and start date."""
    store = _prepare_store(spark, data_dir, output)
    cluster_prices(store)
    lookups = {
        "region": PriceFilter(arm_region_name=region),
        "service": PriceFilter(service_family=family, service_name=service),
        "product": PriceFilter(product_name=product),
        "sku": PriceFilter(sku_name=sku),
        "start_date": PriceFilter(starts_from=starts_from, starts_before=starts_before),
    }
    columns = [
        *PRICE_KEY,
        "retail_price",
        "unit_price",
        "arm_region_name",
        "service_family",
    ]
    columns += ["service_name", "product_name", "sku_name"]
    results = (
        find_prices(store, lookup).select(lit(name).alias("lookup_name"), *columns)
        for name, lookup in lookups.items()
    )
    return reduce(DataFrame.union, results)


def bucketed_current_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bucket the prices and read the current price list from the buckets without a shuffle."""
    return _prepare_bucketed_prices(spark, data_dir, output).current_prices()


def bucketed_snapshot_prices(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: str = DEFAULT_SNAPSHOT_ID,
    currency: str | None = BASE_CURRENCY,
    output: str | None = None,
) -> DataFrame:
    """Bucket the prices and the snapshot map, then join one snapshot's prices without a shuffle."""
    return _prepare_bucketed_prices(spark, data_dir, output).snapshot_prices(
        snapshot_id, currency
    )


def indexed_price_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the trigram index of current prices and use it to run `price_searches`."""
    store = _prepare_store(spark, data_dir, output)
    refresh_search_index(store)
    return batch_search(store, read_table(spark, data_dir, "price_searches"))


def merged_service_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge stored partial aggregates into a summary per family, service, currency and region."""
    return summaries.service_pricing_summary(
        refresh_summaries(_prepare_store(spark, data_dir, output))
    )


def merged_summary_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the stored partial aggregates of all currencies into dashboard summary statistics."""
    parts = refresh_summaries(_prepare_store(spark, data_dir, output))
    return summaries.summary_stats(parts, read_table(spark, data_dir, "snapshot_runs"))


def meter_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up exact distinct meter counts by family, service and region, with a grand total."""
    return summaries.build_meter_rollup(
        refresh_summaries(_prepare_store(spark, data_dir, output))
    )


def _prepare_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> PriceStore:
    """Open the store at `output` and copy in the input prices, unless a load has written to it."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    copy_markers = Folder(spark, f"{store.prices.path}/_copied")
    version = store.prices.version().number
    if version == 0 or copy_markers.exists(str(version)):
        store.prices.replace(read_prices(spark, data_dir))
        copy_markers.create_text(str(version + 1), "")
    return store


def _prepare_bucketed_prices(
    spark: SparkSession, data_dir: str, output: str | None
) -> BucketedPrices:
    path = output or new_scratch_path(spark, "buckets")
    bucketed_prices = BucketedPrices(spark, get_database_name(path))
    bucketed_prices.write(
        *read_tables(spark, data_dir, "retail_prices", "snapshot_map"), path
    )
    return bucketed_prices
