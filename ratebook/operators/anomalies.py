"""Detect prices that are outliers relative to their peers or to their base currency price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from ratebook.functions.money import is_paid, weighted_sum
from ratebook.functions.times import month_start
from ratebook.operators.groups import compute_order_statistics
from ratebook.operators.prices import get_paid_current_prices
from ratebook.operators.skew import OrderedGroups
from ratebook.schemas import BASE_CURRENCY, PRICE_KEY, SERIES_KEY
from ratebook.sources.scratch import materialize

_MEDIAN_SQL = "(double(lower_middle) + double(upper_middle)) / 2"
_CURRENCY_MONTH_KEY = ["currency_code", "start_month"]


def compute_implied_exchange_rates(prices: DataFrame) -> DataFrame:
    """Compute the min, max and exact median local-to-USD price ratio per currency and month."""
    pairs, month_groups = _join_usd_prices(prices)
    return _aggregate_monthly_rates(pairs, month_groups)


def currency_price_audit(prices: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return local prices whose USD rate deviates from the monthly median by over `tolerance`."""
    pairs, month_groups = _join_usd_prices(prices)
    median_rates = _aggregate_monthly_rates(pairs, month_groups).select(
        *_CURRENCY_MONTH_KEY, "median_rate"
    )
    return (
        month_groups.join(pairs, median_rates)
        .select(*PRICE_KEY, "local_price", "usd_price", "rate", "median_rate")
        .withColumn("deviation", expr("rate / median_rate - 1"))
        .filter(F.round(F.abs("deviation"), 6) > tolerance)
    )


def price_outliers(prices: DataFrame, factor: int = 5, min_peers: int = 3) -> DataFrame:
    """Return current prices more than `factor` times above or below their SKU's median."""
    sku_key = ["sku_id", "currency_code"]
    is_comparable = is_paid() & isnotnull("sku_id")
    peer_groups = OrderedGroups(
        prices.filter(is_comparable), sku_key, ["retail_price"], col("retail_price")
    )
    offers = (
        get_paid_current_prices(prices)
        .filter(is_comparable)
        .select("meter_id", *sku_key, "retail_price")
    )
    offers = peer_groups.computed_once(offers)

    def compare_to_median(price_weight: int, median_weight: int) -> Column:
        median_terms = (
            (-median_weight, name) for name in ["lower_middle", "upper_middle"]
        )
        return weighted_sum((2 * price_weight, "retail_price"), *median_terms)

    direction = when(compare_to_median(1, factor) > 0, "high").when(
        compare_to_median(factor, 1) < 0, "low"
    )
    peer_stats = compute_order_statistics(peer_groups, offers, "retail_price").filter(
        f"row_count >= {min_peers}"
    )
    return (
        peer_groups.join(offers, peer_stats)
        .withColumn("direction", direction)
        .filter("direction IS NOT NULL")
        .selectExpr(
            *SERIES_KEY,
            "sku_id",
            "retail_price",
            f"{_MEDIAN_SQL} AS median_price",
            "row_count AS peer_count",
            "direction",
        )
    )


def _join_usd_prices(prices: DataFrame) -> tuple[DataFrame, OrderedGroups]:
    """Join paid local and USD versions; also return their currency-month groups ordered by rate."""
    paid_prices = prices.filter(is_paid())
    join_keys = ["meter_id", "effective_start_date"]
    is_base = col("currency_code") == BASE_CURRENCY
    local_prices = paid_prices.filter(~is_base).selectExpr(
        *PRICE_KEY, "retail_price AS local_price"
    )
    usd_prices = paid_prices.filter(is_base).selectExpr(
        *join_keys, "retail_price AS usd_price"
    )
    derived_cols = {
        "start_month": month_start("effective_start_date"),
        "rate": expr("double(local_price) / double(usd_price)"),
    }
    pairs = materialize(
        local_prices.join(usd_prices, join_keys).withColumns(derived_cols)
    )
    return pairs, OrderedGroups(pairs, _CURRENCY_MONTH_KEY, ["rate"], col("rate"))


def _aggregate_monthly_rates(
    pairs: DataFrame, month_groups: OrderedGroups
) -> DataFrame:
    return compute_order_statistics(month_groups, pairs, "rate").selectExpr(
        *_CURRENCY_MONTH_KEY,
        "row_count AS pair_count",
        "least AS min_rate",
        f"{_MEDIAN_SQL} AS median_rate",
        "greatest AS max_rate",
    )
