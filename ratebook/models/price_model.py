"""Predict a meter's price from meters with similar names.

The predicted log price is the median of the meter's most specific group in the training data,
plus a region effect. Medians are robust to unit errors in the catalog. The model is a table with
one row per group, so it scales with the catalog and never has to fit on a single machine.
Fitting and prediction scan the input meters several times, so materialize them first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from ratebook.functions.names import folded
from ratebook.operators.offers import is_consumption
from ratebook.operators.prices import filter_by_currency, get_paid_current_prices
from ratebook.operators.skew import SkewedKeys
from ratebook.schemas import BASE_CURRENCY
from ratebook.sources.scratch import materialize

# Grouping levels, from the most general to the most specific.
_LEVELS = [
    [],
    ["service_name"],
    ["service_name", "unit_of_measure"],
    ["service_name", "unit_of_measure", "product_name"],
    ["product_name", "sku_name"],
    ["service_name", "unit_of_measure", "product_name", "sku_name"],
]
_FINEST_LEVEL = len(_LEVELS) - 1
_REGION_LEVEL = -1
_NAME_COLUMNS = [*_LEVELS[_FINEST_LEVEL], "arm_region_name"]
_MIN_PEERS_FOR_REGION_EFFECT = 3


def fit_price_model(meters: DataFrame) -> DataFrame:
    """Fit the model on paid meters and return one `log_effect` per `group`."""
    training = _with_groups(meters, "ln(retail_price) AS log_price")
    medians = materialize(
        training.selectExpr("log_price", "inline(groups)")
        .filter(f"level != {_REGION_LEVEL}")
        .groupBy("group")
        .agg(_median_log_effect("log_price"), count("*").alias("peers"))
    )
    meter_groups = training.selectExpr(
        "meter_id",
        "log_price",
        f"groups[{_FINEST_LEVEL}].group AS group",
        f"element_at(groups, {_REGION_LEVEL}).group AS region",
    )
    region_effects = (
        SkewedKeys(meter_groups, ["group"])
        .join(meter_groups, medians.filter(f"peers >= {_MIN_PEERS_FOR_REGION_EFFECT}"))
        .groupBy("region")
        .agg(_median_log_effect("log_price - log_effect"))
    )
    return medians.drop("peers").union(region_effects)


def predict_prices(model: DataFrame, meters: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `meter_id`, `extra_cols` and a `predicted_price`, which is 1 if no group matches."""
    memberships = _with_groups(meters, *extra_cols).selectExpr(
        "meter_id", *extra_cols, "inline(groups)"
    )
    is_known_group = f"level != {_REGION_LEVEL} AND log_effect IS NOT NULL"
    group_effect = f"max_by(log_effect, level) FILTER (WHERE {is_known_group})"
    region_effect = f"max(log_effect) FILTER (WHERE level = {_REGION_LEVEL})"
    return (
        SkewedKeys(memberships, ["group"])
        .join(memberships, model, "left")
        .groupBy("meter_id", *extra_cols)
        .agg(
            expr(
                f"exp(coalesce({group_effect}, 0) + coalesce({region_effect}, 0)) AS predicted_price"
            )
        )
    )


def predict_holdout_prices(
    prices: DataFrame, held_out: Column, currency: str = BASE_CURRENCY
) -> DataFrame:
    """Return actual and predicted prices for the `held_out` meters, training on the rest."""
    offers = get_paid_current_prices(filter_by_currency(prices, currency)).filter(
        is_consumption()
    )
    meters = materialize(offers.select("meter_id", "retail_price", *_NAME_COLUMNS))
    test_meters = meters.filter(held_out).withColumnRenamed(
        "retail_price", "actual_price"
    )
    return predict_prices(
        fit_price_model(meters.filter(~held_out)), test_meters, "actual_price"
    )


def _with_groups(meters: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each meter with `groups`: one `(level, group)` struct per level, the region last."""

    def build_group_sql(level: int, columns: list[str]) -> str:
        # xxhash64 skips nulls, so hash a null indicator along with each column.
        hash_inputs = [str(level), *(f"{name}, {name} IS NULL" for name in columns)]
        return f"struct({level} AS level, xxhash64({', '.join(hash_inputs)}) AS group)"

    levels = [*enumerate(_LEVELS), (_REGION_LEVEL, ["arm_region_name"])]
    groups_sql = ", ".join(build_group_sql(level, columns) for level, columns in levels)
    normalized = meters.withColumns({name: folded(name) for name in _NAME_COLUMNS})
    return normalized.selectExpr(
        "meter_id", *extra_cols, f"array({groups_sql}) AS groups"
    )


def _median_log_effect(value_sql: str) -> Column:
    return expr(f"percentile_approx({value_sql}, 0.5) AS log_effect")
