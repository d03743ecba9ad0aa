"""Audit the stored tables for violations of integrity constraints that a database would enforce."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, inline

from ratebook.functions.feed_values import exceeds_length_sql
from ratebook.functions.rules import ValidationRule, problems
from ratebook.schemas import (
    FAILED,
    PRICE_KEY,
    PULL_KEY,
    RUN_TEXT_LIMITS,
    RUNNING,
    SNAPSHOT_MAP_SCHEMA,
    SUCCEEDED,
)

_STATUSES = ", ".join(f"'{status.lower()}'" for status in (RUNNING, SUCCEEDED, FAILED))

RUN_RULES = [
    ValidationRule("started_utc", "missing", "started_utc IS NULL"),
    ValidationRule("status", "missing", "status IS NULL"),
    ValidationRule(
        "status", "unknown", f"(lower(rtrim(status)) IN ({_STATUSES})) IS FALSE"
    ),
    *(
        ValidationRule(name, "too_long", exceeds_length_sql(name, n))
        for name, n in RUN_TEXT_LIMITS.items()
    ),
]

_CANONICAL_KEY_SQL = {
    "meter_id": "lower(rtrim(meter_id))",
    "effective_start_date": "effective_start_date",
    "currency_code": "upper(rtrim(currency_code))",
    "snapshot_id": "lower(rtrim(snapshot_id))",
}


def find_run_violations(runs: DataFrame) -> DataFrame:
    """Return one row per run and column that violates the ledger's validation rules."""
    return runs.select(*PULL_KEY, inline(problems(RUN_RULES)))


def find_orphan_memberships(
    snapshot_map: DataFrame, prices: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return distinct snapshot map rows that reference a missing price, a missing run or both."""
    price_keys = prices.selectExpr(*PRICE_KEY, "false AS missing_price")
    run_keys = broadcast(runs.selectExpr(*PULL_KEY, "false AS missing_run"))
    flag_cols = ["missing_price", "missing_run"]
    return (
        snapshot_map.distinct()
        .join(price_keys, PRICE_KEY, "left")
        .join(run_keys, PULL_KEY, "left")
        .fillna(True, flag_cols)
        .filter("missing_price OR missing_run")
        .select(*SNAPSHOT_MAP_SCHEMA.names, *flag_cols)
    )


def find_duplicate_keys(
    prices: DataFrame, runs: DataFrame, snapshot_map: DataFrame
) -> DataFrame:
    """Return the duplicate keys in each table, ignoring case and trailing spaces."""
    duplicates = [
        _find_table_duplicates("snapshot_map", snapshot_map, SNAPSHOT_MAP_SCHEMA.names),
        _find_table_duplicates("retail_prices", prices, PRICE_KEY),
        _find_table_duplicates("snapshot_runs", runs, PULL_KEY),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        duplicates,
    )


def _find_table_duplicates(
    table_name: str, df: DataFrame, key_cols: list[str]
) -> DataFrame:
    return (
        df.selectExpr(*(f"{_CANONICAL_KEY_SQL[name]} AS {name}" for name in key_cols))
        .groupBy(key_cols)
        .count()
        .filter("count > 1")
        .selectExpr(f"'{table_name}' AS table_name", *key_cols, "count AS occurrences")
    )
