"""Aggregations for the pricing dashboard: services, regions, trends and the price tree.

Names are grouped by their normalized (`folded`) form, and each group is displayed using the
spelling that sorts first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    desc,
    expr,
    isnotnull,
    row_number,
    sort_array,
    struct,
    when,
)

from ratebook.functions.money import exact_mean_sort_key, is_paid, mean_price
from ratebook.functions.names import folded, matches_name
from ratebook.operators.prices import (
    filter_by_currency,
    filter_by_meter,
    get_paid_current_prices,
)
from ratebook.schemas import BASE_CURRENCY

DEFAULT_SERVICE = "Virtual Machines"
TOP_SERVICES = 15

# Price tree labels for a null service family and a null SKU name.
NO_FAMILY, NO_SKU = "Other", "Unknown"

_PRICE_RANGE_EXPRS = [
    "double(min_price) AS min_price",
    "double(max_price) AS max_price",
]


def top_services(
    prices: DataFrame, currency: str = BASE_CURRENCY, limit: int = TOP_SERVICES
) -> DataFrame:
    """Return current price statistics for the services with the most paid meters."""
    paid_prices = get_paid_current_prices(filter_by_currency(prices, currency)).filter(
        "service_name IS NOT NULL"
    )
    return (
        _compute_price_stats(paid_prices, ["service_name"])
        .orderBy(desc("meter_count"), folded("service_name"))
        .limit(limit)
        .selectExpr(
            "service_name AS name", "meter_count", "avg_price", *_PRICE_RANGE_EXPRS
        )
    )


def region_pricing(
    prices: DataFrame, currency: str = BASE_CURRENCY, service: str | None = None
) -> DataFrame:
    """Return paid meter count and mean current price per region, optionally for one service."""
    paid_prices = get_paid_current_prices(filter_by_currency(prices, currency))
    if service:
        paid_prices = paid_prices.filter(matches_name("service_name", service))
    region_stats = _compute_region_stats(paid_prices).select(
        "region", "meter_count", "avg_price"
    )
    return region_stats.orderBy(desc("meter_count"), folded("region"))


def cheapest_region(
    prices: DataFrame, sku: str, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return the region with the lowest mean price for a SKU, or no rows if none sells it."""
    paid_prices = get_paid_current_prices(filter_by_currency(prices, currency)).filter(
        matches_name("sku_name", sku)
    )
    return (
        _compute_region_stats(paid_prices)
        .orderBy(exact_mean_sort_key("price_sum", "meter_count"), folded("region"))
        .limit(1)
        .select("region", "avg_price", "meter_count")
    )


def sku_meters(prices: DataFrame, sku: str, currency: str = BASE_CURRENCY) -> DataFrame:
    """Return a SKU's paid meters with their current prices, most expensive first."""
    return (
        get_paid_current_prices(filter_by_currency(prices, currency))
        .filter(matches_name("sku_name", sku))
        .orderBy(desc("retail_price"), "meter_id")
        .selectExpr(
            "meter_id",
            "meter_name",
            "product_name",
            "service_name",
            "arm_region_name AS region",
            "double(retail_price) AS price",
            "unit_of_measure AS unit",
        )
    )


def get_price_trend(
    prices: DataFrame,
    currency: str = BASE_CURRENCY,
    meter_id: str | None = None,
    service: str | None = None,
) -> DataFrame:
    """Return prices by start date, newest first, for a meter if given, otherwise for a service.

    For a meter, all versions are returned, with null prices as 0. For a service, each price is
    the mean of the paid versions starting on that date.
    """
    versions = filter_by_currency(prices, currency)
    if meter_id:
        trend = filter_by_meter(versions, meter_id).selectExpr(
            "effective_start_date",
            "coalesce(double(retail_price), 0) AS price",
            "product_name",
        )
    else:
        paid_versions = versions.filter(
            is_paid() & matches_name("service_name", service or DEFAULT_SERVICE)
        )
        trend = paid_versions.groupBy("effective_start_date").agg(
            mean_price("sum(retail_price)", "count(*)").alias("price"),
            F.min("service_name").alias("service_name"),
        )
    return trend.orderBy(desc("effective_start_date"))


def meter_price_history(
    prices: DataFrame, meter_id: str, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return the paid versions of one price series, oldest first."""
    paid_versions = filter_by_currency(
        filter_by_meter(prices, meter_id), currency
    ).filter(is_paid())
    return paid_versions.selectExpr(
        "effective_start_date",
        "double(retail_price) AS price",
        "arm_region_name AS region",
        "unit_of_measure AS unit",
    ).orderBy("effective_start_date")


def compute_sku_family_stats(
    prices: DataFrame, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return the leaves of the price tree as a flat table, in tree order."""
    return (
        _build_tree_leaves(prices, currency)
        .orderBy(folded("category"), *_leaf_sort_keys())
        .select(
            "category", "name", "meter_count", "avg_price", "min_price", "max_price"
        )
    )


def build_price_tree(prices: DataFrame, currency: str = BASE_CURRENCY) -> DataFrame:
    """Return each service family with its nested SKU families and the mean of their mean prices.

    Each row holds one small struct per SKU name in the family. If that makes a row too large,
    use `compute_sku_family_stats`, which returns the same leaves as separate rows.
    """
    leaf = struct("name", "meter_count", "avg_price", "min_price", "max_price").alias(
        "leaf"
    )
    sorted_leaves = sort_array(collect_list(struct(*_leaf_sort_keys(), leaf)))["leaf"]
    return (
        _build_tree_leaves(prices, currency)
        .groupBy(folded("category"))
        .agg(
            F.min("category").alias("category"),
            F.sum("meter_count").alias("total_meters"),
            avg("avg_price").alias("avg_price"),
            sorted_leaves.alias("sku_families"),
        )
        .selectExpr("category AS name", "total_meters", "avg_price", "sku_families")
    )


def build_panels(prices: DataFrame, max_services: int = TOP_SERVICES) -> DataFrame:
    """Build the service, region and category panels for every currency in one scan of `prices`.

    An entry's price is the mean of its leaves' mean prices. Only categories have multiple leaves.
    """
    entries = get_paid_current_prices(prices).selectExpr(
        "currency_code",
        "retail_price",
        "stack(3, 'service', service_name, NULL, 'region', arm_region_name, NULL, "
        "'category', service_family, sku_name) AS (panel, name, leaf)",
    )
    visible_entries = entries.filter("name IS NOT NULL OR panel = 'category'")
    panel_keys = ["currency_code", "panel"]
    rank_window = Window.partitionBy(panel_keys).orderBy(
        desc("meter_count"), "folded_name"
    )
    return (
        _compute_price_stats(visible_entries, ["name", "leaf"], panel_keys)
        .fillna(NO_FAMILY, ["name"])
        .groupBy(*panel_keys, folded("name").alias("folded_name"))
        .agg(
            F.min("name").alias("name"),
            F.sum("meter_count").alias("meter_count"),
            avg("avg_price").alias("avg_price"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(f"panel != 'service' OR place <= {max_services}")
        .drop("folded_name", "place")
    )


def build_sku_drill_down(prices: DataFrame) -> DataFrame:
    """Compute the meter count, price range and cheapest region per currency and SKU name."""
    region_stats = (
        get_paid_current_prices(prices)
        .filter("sku_name IS NOT NULL")
        .groupBy(
            folded("sku_name").alias("sku"),
            folded("arm_region_name").alias("region"),
            "currency_code",
        )
        .agg(
            *_price_agg_exprs(), expr("min(struct(-retail_price, meter_id)) AS dearest")
        )
    )
    regional_price = struct(
        exact_mean_sort_key("price_sum", "meter_count"),
        "region",
        mean_price("price_sum", "meter_count").alias("avg_price"),
    )
    cheapest = F.min(when(isnotnull("region"), regional_price))
    return region_stats.groupBy("currency_code", "sku").agg(
        F.sum("meter_count").alias("meter_count"),
        mean_price("sum(price_sum)", "sum(meter_count)").alias("avg_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("dearest")["meter_id"].alias("dearest_meter_id"),
        count("region").alias("region_count"),
        cheapest["region"].alias("cheapest_region"),
        cheapest["avg_price"].alias("cheapest_avg_price"),
    )


def _price_agg_exprs() -> list[Column]:
    return [
        expr("count(*) AS meter_count"),
        expr("sum(retail_price) AS price_sum"),
        expr("min(retail_price) AS min_price"),
        expr("max(retail_price) AS max_price"),
    ]


def _compute_price_stats(
    prices: DataFrame, name_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute price count, sum, range and mean by exact `keys` and normalized `name_cols`.

    Taking the `min` of a string forces Spark to use a sort aggregation. Pre-aggregating by exact
    spelling keeps the pass over all rows a hash aggregation.
    """
    return (
        prices.groupBy(*keys, *name_cols)
        .agg(*_price_agg_exprs())
        .groupBy(*keys, *map(folded, name_cols))
        .agg(
            *(expr(f"min({name}) AS {name}") for name in name_cols),
            expr("sum(meter_count) AS meter_count"),
            expr("sum(price_sum) AS price_sum"),
            expr("min(min_price) AS min_price"),
            expr("max(max_price) AS max_price"),
        )
        .withColumn("avg_price", mean_price("price_sum", "meter_count"))
    )


def _compute_region_stats(prices: DataFrame) -> DataFrame:
    regional_prices = prices.selectExpr("arm_region_name AS region", "retail_price")
    return _compute_price_stats(
        regional_prices.filter("region IS NOT NULL"), ["region"]
    )


def _build_tree_leaves(prices: DataFrame, currency: str) -> DataFrame:
    """Aggregate by SKU and family, then label nulls so they don't merge with real names."""
    paid_prices = get_paid_current_prices(filter_by_currency(prices, currency))
    return _compute_price_stats(paid_prices, ["sku_name", "service_family"]).selectExpr(
        f"coalesce(service_family, '{NO_FAMILY}') AS category",
        f"coalesce(sku_name, '{NO_SKU}') AS name",
        "service_family IS NULL AS lacks_family",
        "sku_name IS NULL AS lacks_sku",
        "meter_count",
        "avg_price",
        *_PRICE_RANGE_EXPRS,
    )


def _leaf_sort_keys() -> list[Column | str]:
    return [folded("name"), "lacks_family", "lacks_sku"]
