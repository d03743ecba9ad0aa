"""Parse raw feed items into typed, validated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from ratebook.functions.feed_values import (
    parse_date_sql,
    parse_number_sql,
    exceeds_length_sql,
)
from ratebook.functions.rules import ValidationRule, passes_all_rules, problems
from ratebook.schemas import (
    FEED_ITEMS_SCHEMA,
    ITEM_TEXT_LIMITS,
    DECIMAL_COLUMNS,
    PRICE_ITEM_SCHEMA,
)

ITEM_POSITION_COLUMNS = ["page_id", "item_pos", "snapshot_id"]

# Columns not listed here are stored unchanged.
_CAST_SQL = {
    "meter_id": "lower(rtrim(meter_id))",
    "effective_start_date": parse_date_sql("effective_start_date"),
    "is_primary_meter_region": "coalesce(is_primary_meter_region, false)",
    **{column: parse_number_sql(column) for column in DECIMAL_COLUMNS},
}


def _build_parse_rule(column: str, problem: str) -> ValidationRule:
    return ValidationRule(
        column, problem, f"{column} IS NOT NULL AND {_CAST_SQL[column]} IS NULL"
    )


ITEM_RULES = [
    ValidationRule("meter_id", "missing", "meter_id IS NULL"),
    ValidationRule("effective_start_date", "missing", "effective_start_date IS NULL"),
    _build_parse_rule("effective_start_date", "bad_date"),
    *(_build_parse_rule(column, "bad_number") for column in DECIMAL_COLUMNS),
    *(
        ValidationRule(name, "too_long", exceeds_length_sql(name, limit))
        for name, limit in ITEM_TEXT_LIMITS.items()
    ),
]


def is_valid() -> Column:
    """Return whether a raw item passes the price table's validation rules."""
    return passes_all_rules(ITEM_RULES)


def cast_items(raw_items: DataFrame) -> DataFrame:
    """Cast raw items to the price table's types. Unparseable values become null.

    The position columns come first and any extra columns of `raw_items` come last.
    """
    known_cols = [*ITEM_POSITION_COLUMNS, *PRICE_ITEM_SCHEMA.names]
    cast_exprs = [
        f"{_CAST_SQL[name]} AS {name}" if name in _CAST_SQL else name
        for name in known_cols
    ]
    return raw_items.selectExpr(
        *cast_exprs, *(name for name in raw_items.columns if name not in known_cols)
    )


def validate_items(raw_items: DataFrame) -> DataFrame:
    """Cast all items and add an `is_valid` flag."""
    return cast_items(raw_items.withColumn("is_valid", is_valid()))


def get_valid_items(raw_items: DataFrame) -> DataFrame:
    """Return typed valid items. Duplicates are kept because most downstream steps tolerate them."""
    return cast_items(raw_items.filter(is_valid()))


def normalized_items(raw_items: DataFrame) -> DataFrame:
    """Return deduplicated valid items with their feed position and typed price table columns."""
    return get_valid_items(
        raw_items.select(*ITEM_POSITION_COLUMNS, *PRICE_ITEM_SCHEMA.names).distinct()
    )


def rejected_items(raw_items: DataFrame) -> DataFrame:
    """Return invalid items in raw form, with a `problems` array of their rule violations."""
    invalid_items = raw_items.filter(~is_valid())
    return invalid_items.select(
        *FEED_ITEMS_SCHEMA.names, problems(ITEM_RULES).alias("problems")
    )


def list_item_violations(rejected: DataFrame) -> DataFrame:
    """Return one row per rejected item and invalid column."""
    return rejected.select("*", inline("problems")).select(
        "page_id", "item_pos", "column_name", "snapshot_id", "currency_code", "problem"
    )
