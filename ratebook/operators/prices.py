"""Views and lookups over the stored price table.

A series is all versions of one meter in one currency. Its current row is the version with the
latest start date, even if that is in the future. Apply filters other than meter and currency only
after selecting current rows, or an older version could be returned as current.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from ratebook.functions.money import is_paid, mean_price
from ratebook.functions.names import folded, matches_name
from ratebook.functions.times import epoch_micros
from ratebook.operators.groups import get_first_per_group
from ratebook.operators.skew import OrderedGroups, group_aggregate, running_sum
from ratebook.schemas import PRICE_KEY, SERIES_KEY

_VERSION_COLUMNS = [*SERIES_KEY, "effective_start_date", "retail_price", "unit_price"]
_REGION_COLUMNS = ["arm_region_name", "location_name"]
_PRODUCT_COLUMNS = ["product_name", "sku_name", "service_name", "service_family"]

CURRENT_COLUMNS = [
    *_VERSION_COLUMNS,
    "unit_of_measure",
    *_REGION_COLUMNS,
    *_PRODUCT_COLUMNS,
    "meter_name",
    "arm_sku_name",
    "price_type",
    "last_seen_utc",
]
HISTORY_COLUMNS = [
    *_VERSION_COLUMNS,
    *_PRODUCT_COLUMNS,
    *_REGION_COLUMNS,
    "meter_name",
    "last_seen_utc",
]


def filter_by_currency(df: DataFrame, currency: str) -> DataFrame:
    """Filter to one currency, ignoring case and trailing spaces in `currency`."""
    return df.filter(col("currency_code") == currency.rstrip(" ").upper())


def filter_by_meter(prices: DataFrame, meter_id: str) -> DataFrame:
    """Filter to one meter, normalizing `meter_id` the same way as IDs from the feed."""
    return prices.filter(col("meter_id") == meter_id.rstrip(" ").lower())


def current_rows(prices: DataFrame) -> DataFrame:
    """Return the current row of each series, with all columns."""
    return get_first_per_group(prices, SERIES_KEY, [desc("effective_start_date")])


def get_paid_current_prices(prices: DataFrame) -> DataFrame:
    """Return the current rows that have a paid price."""
    return current_rows(prices).filter(is_paid())


def build_ordered_series(prices: DataFrame) -> OrderedGroups:
    """Group `prices` by series, oldest version first, splitting very long series by date."""
    date_column = "effective_start_date"
    return OrderedGroups(prices, SERIES_KEY, [date_column], epoch_micros(date_column))


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the current price list."""
    return current_rows(prices.select(CURRENT_COLUMNS))


def price_history(prices: DataFrame) -> DataFrame:
    """Return all versions, numbered by `price_version` from 1 for the latest in each series."""
    one = lit(1)
    numbered = build_ordered_series(prices).with_columns(
        prices, version_no=running_sum(one), versions=group_aggregate(F.sum, one)
    )
    return numbered.selectExpr(
        *HISTORY_COLUMNS, "versions - version_no + 1 AS price_version"
    )


def service_pricing_summary(prices: DataFrame) -> DataFrame:
    """Summarize meter counts and prices per family, service, currency and region.

    Covers all paid versions. The distinct meter count shuffles one row per meter, so it is
    aggregated separately to keep the original names and price sums out of that shuffle.
    """
    paid_prices = prices.filter(is_paid())
    name_columns = ["service_family", "service_name", "arm_region_name"]
    normalized_names = {f"folded_{name}": folded(name) for name in name_columns}
    group_key = [*normalized_names, "currency_code"]
    meter_counts = (
        paid_prices.withColumns(normalized_names)
        .groupBy(group_key)
        .agg(F.expr("count(DISTINCT meter_id) AS meters"))
    )
    stats_by_raw_name = paid_prices.groupBy(*name_columns, "currency_code").agg(
        F.expr("count(*) AS versions"),
        F.expr("sum(retail_price) AS price_sum"),
        F.expr("min(retail_price) AS min_price"),
        F.expr("max(retail_price) AS max_price"),
        F.expr("max(last_seen_utc) AS last_updated"),
    )
    metrics = {
        "meter_count": F.max("meters"),
        "min_price": F.min("min_price"),
        "max_price": F.max("max_price"),
        "avg_price": mean_price("sum(price_sum)", "sum(versions)"),
        "last_updated": F.max("last_updated"),
    }
    display_names = {name: F.min(name) for name in name_columns}
    return (
        stats_by_raw_name.withColumns(normalized_names)
        .unionByName(meter_counts, allowMissingColumns=True)
        .groupBy(group_key)
        .agg(*(expr.alias(name) for name, expr in (display_names | metrics).items()))
        .select(
            "service_family",
            "service_name",
            "currency_code",
            "arm_region_name",
            *metrics,
        )
    )


def snapshot_prices(
    prices: DataFrame,
    snapshot_map: DataFrame,
    snapshot_id: str,
    currency: str | None = None,
) -> DataFrame:
    """Return the price rows whose keys appear in a snapshot, with their currently stored values."""
    snapshot_keys = snapshot_map.filter(col("snapshot_id") == snapshot_id)
    if currency is not None:
        prices = filter_by_currency(prices, currency)
        snapshot_keys = filter_by_currency(snapshot_keys, currency)
    # Deduplicate the map before joining so that a heavily duplicated key cannot cause skew.
    matched_prices = prices.join(snapshot_keys.select(PRICE_KEY).distinct(), PRICE_KEY)
    return matched_prices.withColumn("snapshot_id", lit(snapshot_id))


def family_current_prices(prices: DataFrame, family: str) -> DataFrame:
    """Return the current prices of one service family, sorted by descending price."""
    family_prices = current_prices(prices).filter(
        matches_name("service_family", family)
    )
    return family_prices.orderBy(desc_nulls_last("retail_price"), *SERIES_KEY)


def preview_current_prices(prices: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first `limit` current prices in key order."""
    return current_prices(prices).orderBy(SERIES_KEY).limit(limit)


def meter_versions(prices: DataFrame, meter_id: str) -> DataFrame:
    """Return the numbered versions of one meter in all currencies, newest first."""
    history = price_history(filter_by_meter(prices, meter_id))
    return history.orderBy(desc("effective_start_date"), "currency_code")


def get_earliest_version(prices: DataFrame, meter_id: str, currency: str) -> DataFrame:
    """Return the earliest version of a series, or an empty DataFrame if it is not stored."""
    series = filter_by_currency(filter_by_meter(prices, meter_id), currency)
    projected = series.select(*PRICE_KEY, "retail_price", "meter_name", "service_name")
    return projected.orderBy("effective_start_date").limit(1)


def get_recently_seen_prices(prices: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recently loaded rows, by `last_seen_utc`."""
    name_columns = ["product_name", "sku_name", "service_name", "meter_name"]
    projected = prices.select(
        *PRICE_KEY, *name_columns, "retail_price", "arm_region_name", "last_seen_utc"
    )
    return projected.orderBy(desc("last_seen_utc"), *PRICE_KEY).limit(limit)
