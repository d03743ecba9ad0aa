"""Run ledger updates and store health checks.

Reports cast item counts to `int` by default. For pulls of over two billion items, set `count_type`
to `bigint`, the type stored in the ledger.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratebook.operators import audits, ledger, status
from ratebook.operators.items import validate_items
from ratebook.operators.merge import compute_pull_totals
from ratebook.queries.defaults import DEFAULT_LOAD_TIME
from ratebook.schemas import CATALOG_CURRENCIES, PULL_KEY, SUCCEEDED
from ratebook.sources.inputs import read_table, read_tables
from ratebook.sources.store import PriceStore


def expire_hung_runs(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_LOAD_TIME,
    output: str | None = None,
    count_type: str = "int",
) -> DataFrame:
    """Mark timed-out RUNNING runs as failed and write the ledger."""
    runs = PriceStore(spark, output, seed_dir=data_dir).runs
    updated = ledger.expire_hung_runs(runs.read(), now)
    runs.replace(updated)
    return ledger.cast_count_column(updated, count_type)


def fail_running_runs(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: str = "202612",
    currency: str | None = None,
    now: datetime = DEFAULT_LOAD_TIME,
    output: str | None = None,
    count_type: str = "int",
) -> DataFrame:
    """Mark a snapshot's unfinished runs as failed after an aborted load and write the ledger."""
    runs = PriceStore(spark, output, seed_dir=data_dir).runs
    updated = ledger.fail_running_runs(runs.read(), snapshot_id, now, currency)
    runs.replace(updated)
    return ledger.cast_count_column(updated, count_type)


def start_runs(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Preview the ledger with a run started for each staged pull."""
    runs, items = read_tables(spark, data_dir, "snapshot_runs", "feed_items")
    return ledger.start_runs(runs, items.select(PULL_KEY).distinct(), now)


def finish_runs(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Preview the ledger with existing runs of staged pulls finished and their item counts set."""
    runs, items = read_tables(spark, data_dir, "snapshot_runs", "feed_items")
    outcomes = compute_pull_totals(validate_items(items)).withColumn(
        "status", lit(SUCCEEDED)
    )
    return ledger.finish_runs(runs, outcomes, now)


def snapshot_run_summary(
    spark: SparkSession, data_dir: str, count_type: str = "int"
) -> DataFrame:
    """Return the duration and throughput of each run."""
    runs = read_table(spark, data_dir, "snapshot_runs")
    return ledger.cast_count_column(ledger.summarize_runs(runs), count_type)


def snapshot_history(
    spark: SparkSession, data_dir: str, limit: int = 20, count_type: str = "int"
) -> DataFrame:
    """Return the most recently started runs."""
    runs = read_table(spark, data_dir, "snapshot_runs")
    return ledger.cast_count_column(ledger.get_run_history(runs, limit), count_type)


def missed_snapshots(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 1, 1),
    end_date: date = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Return the scheduled quarterly loads that never succeeded and need a backfill."""
    runs, diagnostics = read_tables(spark, data_dir, "snapshot_runs", "run_diagnostics")
    return ledger.find_missed_loads(
        runs, diagnostics, start_date, end_date, CATALOG_CURRENCIES
    )


def progress_check(
    spark: SparkSession, data_dir: str, count_type: str = "int"
) -> DataFrame:
    """Return table sizes, freshness and the latest run in a single row."""
    prices, runs = read_tables(spark, data_dir, "retail_prices", "snapshot_runs")
    report = status.build_progress_report(prices, runs)
    return ledger.cast_count_column(report, count_type, "latest_item_count")


def price_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and freshness of the price table."""
    return status.get_price_progress(read_table(spark, data_dir, "retail_prices"))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the price table and the ledger."""
    return status.count_records(
        *read_tables(spark, data_dir, "retail_prices", "snapshot_runs")
    )


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows with constraint violations."""
    return audits.find_run_violations(read_table(spark, data_dir, "snapshot_runs"))


def orphan_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot map rows that reference a missing price row or run."""
    tables = read_tables(
        spark, data_dir, "snapshot_map", "retail_prices", "snapshot_runs"
    )
    return audits.find_orphan_memberships(*tables)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate primary keys in the stored tables."""
    tables = read_tables(
        spark, data_dir, "retail_prices", "snapshot_runs", "snapshot_map"
    )
    return audits.find_duplicate_keys(*tables)
