"""Cost calculations for metered usage. All calculations deduplicate usage records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when, zeroifnull

from ratebook.functions.money import weighted_sum
from ratebook.functions.times import epoch_micros, month_start, time_literal
from ratebook.operators.prices import get_paid_current_prices
from ratebook.operators.skew import (
    SkewedKeys,
    OrderedGroups,
    last_non_null,
    group_aggregate,
)
from ratebook.schemas import SERIES_KEY
from ratebook.sources.scratch import materialize


def compute_usage_costs(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Price each usage record as of its usage time, or report why it cannot be priced."""
    return _join_prices_as_of(
        usage, prices, has_series=isnotnull("version")
    ).selectExpr(
        "usage_id",
        "account_id",
        "currency_code",
        "version.*",
        f"{_cost_sql('version.retail_price')} AS cost",
        """CASE WHEN NOT has_series THEN 'no_series'
                WHEN version IS NULL THEN 'too_early'
                WHEN version.retail_price IS NULL THEN 'no_price'
                WHEN quantity IS NULL THEN 'no_quantity'
                ELSE 'priced' END AS outcome""",
    )


def price_change_impact(
    usage: DataFrame, prices: DataFrame, base_time: datetime
) -> DataFrame:
    """Compare each account's monthly cost with the cost of the same usage at `base_time` prices."""
    base_version = when(col("time") <= time_literal(base_time), col("version"))
    return (
        _join_prices_as_of(
            usage.dropna(subset=["meter_id", "quantity"]), prices, base=base_version
        )
        .filter("version.retail_price IS NOT NULL AND base.retail_price IS NOT NULL")
        .groupBy(
            "account_id", "currency_code", month_start("time").alias("usage_month")
        )
        .agg(
            count("*").alias("line_count"),
            F.expr(f"sum({_cost_sql('version.retail_price')}) AS actual_cost"),
            F.expr(f"sum({_cost_sql('base.retail_price')}) AS base_cost"),
        )
        .withColumn("price_effect", F.expr("actual_cost - base_cost"))
    )


def region_move_savings(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute savings per account and meter from moving to the cheapest meter of the same SKU."""
    sku_key = ["sku_id", "currency_code"]
    # Spark infers this filter from the joins below for only one of the two uses of `offers`.
    # Applying it to both lets them reuse the same scan and shuffle.
    offers = (
        get_paid_current_prices(prices.filter("meter_id IS NOT NULL"))
        .filter("sku_id IS NOT NULL AND arm_region_name IS NOT NULL")
        .selectExpr(
            *SERIES_KEY, "sku_id", "arm_region_name", "retail_price AS current_price"
        )
    )
    cheapest = F.min(struct("current_price", "meter_id", "arm_region_name"))
    cheaper_alternatives = (
        SkewedKeys(prices, sku_key)
        .join(offers, offers.groupBy(sku_key).agg(cheapest.alias("target")))
        .filter("target.current_price < current_price")
        .selectExpr(
            *SERIES_KEY,
            "current_price",
            "target.meter_id AS target_meter_id",
            "target.arm_region_name AS target_region",
            "target.current_price AS target_price",
        )
    )
    saving = col("quantity") * weighted_sum((1, "current_price"), (-1, "target_price"))
    return (
        SkewedKeys(usage, SERIES_KEY)
        .join(_aggregate_positive_usage(usage), cheaper_alternatives)
        .select(
            "account_id",
            *SERIES_KEY,
            "quantity",
            "current_price",
            "target_meter_id",
            "target_region",
            "target_price",
            saving.alias("saving"),
        )
    )


def compute_tiered_costs(usage: DataFrame, price_tiers: DataFrame) -> DataFrame:
    """Compute monthly cost per account and meter with volume tiers from `offers.build_price_tiers`.

    Usage totals and tiers are unioned and sorted by quantity within each series, then the tier is
    forward-filled. Each total matches only the highest tier it reaches, however many tiers exist.
    """
    # Quantities are multiples of 0.0001. Each tier sorts at the smallest quantity that falls in it.
    totals = _aggregate_positive_usage(
        usage, month_start("used_utc").alias("usage_month")
    ).selectExpr(
        "*",
        "floor(quantity * 10000) AS mark",
        "xxhash64(account_id, usage_month) AS total_id",
    )
    tiers = price_tiers.selectExpr(
        *SERIES_KEY,
        "floor(floor(tier_start, 4) * 10000) + 1 AS mark",
        "struct(tier_no, tier_start, tier_price, cost_below) AS tier",
    )
    combined = materialize(totals.unionByName(tiers, allowMissingColumns=True))
    order = ["mark", "total_id", "tier.tier_no"]
    series_groups = OrderedGroups(combined, SERIES_KEY, order, col("mark"), "total_id")
    has_tiers = group_aggregate(F.max, isnotnull("tier"))
    last_tier_units = weighted_sum((1, "quantity"), (-1, "tier.tier_start"))
    cost = col("tier.cost_below") + last_tier_units * F.expr("double(tier.tier_price)")
    return (
        series_groups.with_columns(
            combined, tier=last_non_null("tier"), has_tariff=has_tiers
        )
        .filter("total_id IS NOT NULL AND has_tariff")
        .select(
            "account_id",
            *SERIES_KEY,
            "usage_month",
            "quantity",
            F.expr("int(zeroifnull(tier.tier_no)) AS tiers_used"),
            zeroifnull(cost).alias("cost"),
        )
    )


def _join_prices_as_of(
    usage: DataFrame, prices: DataFrame, **max_exprs: Column
) -> DataFrame:
    """As-of join usage records to the price `version` in effect at their `time`.

    Usage records and versions are unioned into one timeline per series, then the version is
    forward-filled. Unlike a range join, this never pairs a record with more than one version. Each
    entry in `max_exprs` adds a column with that expression's maximum over the series' timeline.
    """
    versions = prices.selectExpr(
        *SERIES_KEY,
        "effective_start_date AS time",
        "struct(effective_start_date, retail_price) AS version",
    )

    def build_timeline(records: DataFrame) -> DataFrame:
        records = records.withColumnRenamed("used_utc", "time")
        return records.unionByName(versions, allowMissingColumns=True)

    # Versions have a null `usage_id`, so they sort before usage records with the same timestamp.
    order = ["time", "usage_id"]
    series_groups = OrderedGroups(
        build_timeline(usage), SERIES_KEY, order, epoch_micros("time"), "usage_id"
    )
    max_fns = {name: group_aggregate(F.max, expr) for name, expr in max_exprs.items()}
    events = build_timeline(usage.distinct())
    filled = series_groups.with_columns(
        events, version=last_non_null("version"), **max_fns
    )
    return filled.filter("usage_id IS NOT NULL")


def _aggregate_positive_usage(usage: DataFrame, *periods: Column) -> DataFrame:
    return (
        usage.dropna(subset=["meter_id", "quantity"])
        .distinct()
        .groupBy("account_id", *SERIES_KEY, *periods)
        .agg(F.expr("CAST(sum(quantity) AS DECIMAL(38, 4)) AS quantity"))
        .filter("quantity > 0")
    )


def _cost_sql(price_col: str) -> str:
    return f"CAST(quantity * {price_col} AS DECIMAL(38, 6))"
