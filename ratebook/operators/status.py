"""Single-row reports on the size and freshness of the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from ratebook.functions.names import folded
from ratebook.operators.groups import combine_single_row_results
from ratebook.operators.ledger import has_status, get_latest_runs
from ratebook.schemas import PULL_KEY, SUCCEEDED


def summary_stats(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the dashboard's key metrics. A month with two currencies counts as two snapshots."""
    # Multiple distinct counts in one aggregation replicate every row once per count. Count meters
    # separately, and pre-aggregate the low-cardinality dimensions before counting them.
    meter_count = prices.agg(count_distinct("meter_id").alias("total_meters"))
    return combine_single_row_results(
        meter_count, compute_dimension_stats(prices), compute_ledger_stats(runs)
    )


def compute_dimension_stats(prices: DataFrame) -> DataFrame:
    """Return distinct service, region and currency counts, and the latest `last_seen_utc`."""
    return (
        prices.groupBy("service_name", "arm_region_name", "currency_code")
        .agg(F.max("last_seen_utc").alias("last_seen_utc"))
        .agg(
            count_distinct(folded("service_name")).alias("total_services"),
            count_distinct(folded("arm_region_name")).alias("total_regions"),
            count_distinct("currency_code").alias("total_currencies"),
            F.max("last_seen_utc").alias("last_update"),
        )
    )


def compute_ledger_stats(runs: DataFrame) -> DataFrame:
    """Return the total and successful run counts, and the latest start time."""
    return runs.agg(
        count("*").alias("total_snapshots"),
        F.sum(has_status(SUCCEEDED).cast("int")).alias("successful_snapshots"),
        F.max("started_utc").alias("last_snapshot_date"),
    )


def get_price_progress(prices: DataFrame) -> DataFrame:
    """Return the price table's row count, currency count and last update time."""
    return prices.selectExpr(
        "count(*) AS price_rows",
        "count(DISTINCT currency_code) AS currencies",
        "max(last_seen_utc) AS last_updated",
    )


def get_run_progress(runs: DataFrame) -> DataFrame:
    """Return the run ledger's row count and latest start time.

    `max_status` is the alphabetical maximum, not the most recent status.
    """
    return runs.selectExpr(
        "count(*) AS run_rows",
        "max(started_utc) AS latest_started_utc",
        "max(upper(rtrim(status))) AS max_status",
    )


def count_records(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the rows in the price table and the run ledger without reading any columns."""
    return combine_single_row_results(
        prices.selectExpr("count(*) AS price_rows"),
        runs.selectExpr("count(*) AS run_rows"),
    )


def build_progress_report(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Combine `get_price_progress`, `get_run_progress` and the latest run into one row."""
    run_columns = [*PULL_KEY, "finished_utc", "status", "item_count"]
    latest_run = get_latest_runs(runs).selectExpr(
        *(f"{name} AS latest_{name}" for name in run_columns)
    )
    return combine_single_row_results(
        get_price_progress(prices), get_run_progress(runs), latest_run
    )


def compute_price_checksums(prices: DataFrame) -> DataFrame:
    """Compute per-currency control totals for reconciling two copies of the price table."""
    return prices.groupBy("currency_code").agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT meter_id) AS meter_count"),
        expr("count_if(retail_price IS NULL) AS null_prices"),
        expr("sum(retail_price) AS price_sum"),
        expr("min(effective_start_date) AS first_start"),
        expr("max(effective_start_date) AS last_start"),
    )
