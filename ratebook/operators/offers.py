"""Analyze offer details that are in the feed but not retained in the price table.

The price key excludes type, term, tier, SKU and region, and a merge keeps no history of the values
it overwrites. These operators run on valid, typed feed items, before that detail is lost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ratebook.functions.money import change_ratio, is_paid, weighted_sum
from ratebook.functions.names import folded, matches_name
from ratebook.operators.merge import (
    precedence_expr,
    snapshot_winners,
    with_previous_snapshot_values,
)
from ratebook.operators.skew import SkewedKeys, OrderedGroups, previous_row, running_sum
from ratebook.schemas import PRICE_KEY, SERIES_KEY
from ratebook.sources.scratch import materialize

HOURS_PER_YEAR = 8760
RESERVATION_YEARS = {"1 Year": 1, "3 Years": 3}

_SNAPSHOT_KEY = ["snapshot_id", *PRICE_KEY]
_OFFER_NAME_COLUMNS = ["price_type", "reservation_term", "arm_region_name"]


def is_consumption() -> Column:
    """Return whether a price is pay-as-you-go, rather than a reservation or a trial."""
    return matches_name("price_type", "Consumption")


def is_base_rate() -> Column:
    """Return whether a price is the pay-as-you-go rate before any volume tier applies."""
    return is_consumption() & F.expr("coalesce(tier_minimum_units, 0) = 0")


def find_restated_prices(items: DataFrame) -> DataFrame:
    """Find prices that changed since the previous snapshot containing the same key."""
    with_previous = with_previous_snapshot_values(
        snapshot_winners(items), "snapshot_id", "retail_price", "price_type"
    )
    return with_previous.filter(
        "overwritten IS NOT NULL AND overwritten.retail_price IS DISTINCT FROM retail_price"
    ).selectExpr(
        *PRICE_KEY,
        "snapshot_id",
        "overwritten.snapshot_id AS previous_snapshot_id",
        "overwritten.retail_price AS old_price",
        "retail_price AS new_price",
        "overwritten.price_type AS old_price_type",
        "price_type AS new_price_type",
    )


def find_collapsed_offers(items: DataFrame) -> DataFrame:
    """Find keys with multiple distinct offers in a snapshot, and the price the merge retains."""
    offer_key = [
        *PRICE_KEY,
        "snapshot_id",
        *_OFFER_NAME_COLUMNS,
        "sku_id",
        "tier_minimum_units",
    ]
    offers = (
        items.withColumns({name: folded(name) for name in _OFFER_NAME_COLUMNS})
        .select(*offer_key, "retail_price", "page_id", "item_pos")
        .distinct()
        .groupBy(offer_key)
        .agg(
            F.expr("count(*) AS item_count"),
            F.expr("min(retail_price) AS min_price"),
            F.expr("max(retail_price) AS max_price"),
            F.max(struct(precedence_expr(), "retail_price")).alias("winner"),
        )
    )
    metrics = {
        "item_count": "sum(item_count)",
        "offer_count": "count(*)",
        "min_price": "min(min_price)",
        "max_price": "max(max_price)",
        "kept_price": "max(winner).retail_price",
    }
    return (
        offers.groupBy(*PRICE_KEY, "snapshot_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()))
        .filter("offer_count > 1")
        .select(*_SNAPSHOT_KEY, *metrics)
    )


def compute_reservation_savings(items: DataFrame) -> DataFrame:
    """Compute each reservation's savings relative to the hourly base rate over its full term."""

    def min_price_where(condition: Column, name: str) -> Column:
        return F.min(when(condition, col("retail_price"))).alias(name)

    hourly_price = min_price_where(
        is_base_rate() & matches_name("unit_of_measure", "1 Hour"), "hourly_price"
    )
    is_reservation = matches_name("price_type", "Reservation")
    reservations = (
        struct(
            lit(years).alias("term_years"),
            min_price_where(
                is_reservation & matches_name("reservation_term", term),
                "reserved_price",
            ),
        )
        for term, years in RESERVATION_YEARS.items()
    )
    on_demand_cost = f"double(hourly_price) * {HOURS_PER_YEAR} * term_years"
    return (
        items.filter(is_paid())
        .groupBy(_SNAPSHOT_KEY)
        .agg(hourly_price, array(*reservations).alias("reservations"))
        .select("*", inline("reservations"))
        .filter("hourly_price IS NOT NULL AND reserved_price IS NOT NULL")
        .selectExpr(
            *_SNAPSHOT_KEY,
            "term_years",
            "hourly_price",
            "reserved_price",
            f"1 - double(reserved_price) / ({on_demand_cost}) AS saving_ratio",
        )
    )


def build_price_tiers(items: DataFrame, snapshot_id: str) -> DataFrame:
    """Build the volume tiers for the latest version of each series in a snapshot.

    Each tier has a one-based `tier_no` and `cost_below`, the cumulative cost of all units before
    its start, so a quantity can be priced from just the tier it falls in. Series with very many
    tiers are split into slices to limit skew.
    """
    consumption_items = items.filter(
        (col("snapshot_id") == snapshot_id) & is_consumption()
    )
    tiers = materialize(
        consumption_items.filter("retail_price IS NOT NULL")
        .groupBy(
            *PRICE_KEY, F.expr("greatest(tier_minimum_units, 0)").alias("tier_start")
        )
        .agg(F.min("retail_price").alias("tier_price"))
    )
    series = OrderedGroups(tiers, SERIES_KEY, ["tier_start"], col("tier_start"))
    latest_dates = tiers.groupBy(SERIES_KEY).agg(
        F.max("effective_start_date").alias("newest")
    )
    latest_tiers = series.computed_once(
        series.join(tiers, latest_dates).filter("effective_start_date = newest")
    )
    with_previous = series.with_columns(
        latest_tiers, below=previous_row("tier_start", "tier_price")
    )
    previous_tier_units = weighted_sum((1, "tier_start"), (-1, "below.tier_start"))
    return series.with_columns(
        series.computed_once(with_previous),
        tier_no=running_sum(lit(1)),
        cost_below=running_sum(
            zeroifnull(previous_tier_units * F.expr("double(below.tier_price)"))
        ),
    ).select(*SERIES_KEY, "tier_no", "tier_start", "tier_price", "cost_below")


def get_base_rates(items: DataFrame) -> DataFrame:
    """Return the distinct base rates for each price key as `new_price`."""
    base_rate_items = items.filter(is_base_rate() & isnotnull("retail_price"))
    return base_rate_items.selectExpr(
        *PRICE_KEY, "retail_price AS new_price"
    ).distinct()


def find_price_alerts(
    base_rates: DataFrame, current_prices: DataFrame, threshold_pct: int = 10
) -> DataFrame:
    """Find base rates at least `threshold_pct` percent above or below the series' current price."""
    stored_prices = current_prices.filter(is_paid()).selectExpr(
        *SERIES_KEY,
        "effective_start_date AS stored_start_date",
        "retail_price AS stored_price",
    )
    is_increase = (
        weighted_sum((100, "new_price"), (-100 - threshold_pct, "stored_price")) >= 0
    )
    is_decrease = (
        weighted_sum((100, "new_price"), (-100 + threshold_pct, "stored_price")) <= 0
    )
    return (
        SkewedKeys(base_rates, SERIES_KEY)
        .join(base_rates, stored_prices)
        .filter(
            F.expr("effective_start_date >= stored_start_date")
            & (is_increase | is_decrease)
        )
        .select(*PRICE_KEY, "new_price", "stored_price")
        .withColumn("change_ratio", change_ratio("stored_price", "new_price"))
    )
