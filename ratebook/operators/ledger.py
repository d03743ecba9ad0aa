"""Operations on the run ledger and the diagnostics log.

Updates are pure functions that return a new table and take the current time as an argument. The
ledger has one row per snapshot and currency, so it and any list of pulls are safe to broadcast.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    try_divide,
    when,
)

from ratebook.functions.names import matches_name
from ratebook.functions.times import (
    HOUR,
    SECOND,
    as_utc,
    count_time_boundaries,
    time_literal,
)
from ratebook.operators.groups import get_first_per_group
from ratebook.schemas import FAILED, PULL_KEY, RUNNING, SNAPSHOT_RUNS_SCHEMA, SUCCEEDED

MAX_RUN_HOURS = 2


def has_status(status: str) -> Column:
    """Return whether a run's status matches `status` after normalization."""
    return matches_name("status", status)


def upsert_runs(runs: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Upsert `new_runs` into the ledger, replacing rows whose key matches exactly."""
    updates = new_runs.withColumn("is_new", lit(True))
    combined = updates.select(*SNAPSHOT_RUNS_SCHEMA.names, "is_new").unionByName(
        runs, allowMissingColumns=True
    )
    return get_first_per_group(combined, PULL_KEY, [desc_nulls_last("is_new")]).drop(
        "is_new"
    )


def start_runs(runs: DataFrame, pulls: DataFrame, now: datetime) -> DataFrame:
    """Upsert a RUNNING run per pull, clearing any earlier attempt's finish time and item count."""
    initial_values = {
        "started_utc": time_literal(now),
        "finished_utc": lit(None),
        "status": lit(RUNNING),
        "item_count": lit(None),
    }
    return upsert_runs(runs, pulls.withColumns(initial_values))


def finish_runs(runs: DataFrame, outcomes: DataFrame, now: datetime) -> DataFrame:
    """Finish runs with the `status` and `item_count` from `outcomes`, ignoring unmatched keys."""
    updates = outcomes.select(
        *PULL_KEY, struct("status", "item_count").alias("outcome")
    )
    return _update_where(
        runs.join(broadcast(updates), PULL_KEY, "left"),
        isnotnull("outcome"),
        finished_utc=time_literal(now),
        status=col("outcome.status"),
        item_count=col("outcome.item_count"),
    ).drop("outcome")


def record_pulls(runs: DataFrame, pulls: DataFrame, is_complete: Column) -> DataFrame:
    """Record pulls using their fetch times: SUCCEEDED with `item_count` if complete, else RUNNING.

    This is idempotent because it does not depend on the current time. An incomplete pull never
    reopens a finished run.
    """
    finished_runs = runs.filter(has_status(SUCCEEDED) | has_status(FAILED))
    pulls = pulls.join(
        broadcast(finished_runs.selectExpr(*PULL_KEY, "true AS has_ended")),
        PULL_KEY,
        "left",
    ).filter(is_complete | isnull("has_ended"))
    run_values = {
        "started_utc": col("first_fetched_utc"),
        "finished_utc": when(is_complete, col("last_fetched_utc")),
        "status": when(is_complete, SUCCEEDED).otherwise(RUNNING),
        "item_count": when(is_complete, col("item_count")),
    }
    return upsert_runs(runs, pulls.withColumns(run_values))


def expire_hung_runs(
    runs: DataFrame, now: datetime, max_hours: int = MAX_RUN_HOURS
) -> DataFrame:
    """Fail RUNNING runs started over `max_hours` hour boundaries ago and flag them `expired`."""
    is_hung = has_status(RUNNING) & (
        count_time_boundaries("started_utc", "now", HOUR) > max_hours
    )
    return _mark_failed(
        runs.withColumn("now", time_literal(now)), is_hung, now, "expired"
    ).drop("now")


def fail_running_runs(
    runs: DataFrame, snapshot_id: str, now: datetime, currency: str | None = None
) -> DataFrame:
    """Fail a snapshot's RUNNING runs, optionally for one currency, and flag them `aborted`."""
    should_abort = has_status(RUNNING) & (col("snapshot_id") == snapshot_id)
    if currency:
        should_abort &= col("currency_code") == currency
    return _mark_failed(runs, should_abort, now, "aborted")


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Add `duration_seconds` and, for successful runs that loaded items, `items_per_second`."""
    duration = count_time_boundaries("started_utc", "finished_utc", SECOND)
    has_loaded_items = has_status(SUCCEEDED) & (col("item_count") > 0)
    throughput = when(has_loaded_items, try_divide("item_count", duration))
    return runs.withColumns(
        {"duration_seconds": duration, "items_per_second": throughput}
    )


def cast_count_column(
    report: DataFrame, count_type: str, count_col: str = "item_count"
) -> DataFrame:
    """Cast `count_col` to `int`, which dashboards expect, or to the ledger's `bigint`.

    On overflow the report fails instead of truncating. The ledger retains the full value.
    """
    if count_type not in ("int", "bigint"):
        raise ValueError(f"the count type must be int or bigint, not {count_type!r}")
    overflow_error = raise_error(
        f"{count_col} exceeds 32 bits; ask for the count type bigint"
    )
    checked_count = coalesce(
        col(count_col).try_cast(count_type), when(isnotnull(count_col), overflow_error)
    )
    return report.withColumn(count_col, checked_count)


def get_latest_runs(runs: DataFrame, limit: int = 1) -> DataFrame:
    """Return the most recently started runs, regardless of status."""
    return runs.orderBy(desc_nulls_last("started_utc"), *PULL_KEY).limit(limit)


def get_run_history(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Return summaries of the latest runs, with null throughput reported as 0."""
    return get_latest_runs(
        summarize_runs(runs).fillna(0.0, ["items_per_second"]), limit
    )


def get_load_times(runs: DataFrame) -> DataFrame:
    """Collect start times of SUCCEEDED runs per currency into `loads`, with a broadcast hint."""
    successful_runs = runs.filter(has_status(SUCCEEDED))
    load_times = successful_runs.groupBy("currency_code").agg(
        collect_list("started_utc").alias("loads")
    )
    return broadcast(load_times)


def find_missed_loads(
    runs: DataFrame,
    diagnostics: DataFrame,
    start_date: date,
    end_date: date,
    currencies: Sequence[str],
) -> DataFrame:
    """Find quarterly loads that never succeeded, from `start_date`'s month through `end_date`'s.

    `calls` counts that month's diagnostics, to distinguish a scheduler outage from a failing load.
    """
    months_sql = f"sequence(DATE '{start_date:%Y-%m-01}', DATE '{end_date:%Y-%m-01}', INTERVAL 3 MONTHS)"
    expected_loads = runs.sparkSession.sql(
        f"SELECT explode({months_sql}) AS month"
    ).select(
        _snapshot_id_expr("month"),
        explode(lit(list(currencies))).alias("currency_code"),
    )
    state = (
        when(has_status(SUCCEEDED), "succeeded")
        .when(has_status(FAILED), "failed")
        .when(has_status(RUNNING), "running")
        .otherwise("unknown")
    )
    run_states = runs.select(*PULL_KEY, state.alias("run_state"))
    call_counts = diagnostics.groupBy(_snapshot_id_expr("created_utc")).agg(
        count("*").alias("calls")
    )
    return (
        expected_loads.join(run_states, PULL_KEY, "left")
        .join(call_counts, "snapshot_id", "left")
        .fillna({"run_state": "never_started", "calls": 0})
        .filter("run_state != 'succeeded'")
    )


def log_call(diagnostics: DataFrame, function_name: str, now: datetime) -> DataFrame:
    """Append a function-start entry with the next ID to the diagnostics log."""
    entry = diagnostics.select(
        expr("coalesce(max(diagnostic_id), 0) + 1 AS diagnostic_id"),
        lit(function_name).alias("function_name"),
        lit(f"Function started at {as_utc(now).isoformat()}+00:00").alias("message"),
        time_literal(now).alias("created_utc"),
    )
    return diagnostics.unionByName(entry)


def _mark_failed(
    runs: DataFrame, condition: Column, now: datetime, flag_col: str
) -> DataFrame:
    flagged = runs.withColumn(flag_col, condition.eqNullSafe(True))
    return _update_where(
        flagged, col(flag_col), finished_utc=time_literal(now), status=lit(FAILED)
    )


def _update_where(df: DataFrame, condition: Column, **values: Column) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(df[name])
            for name, value in values.items()
        }
    )


def _snapshot_id_expr(time_col: str) -> Column:
    return expr(f"CAST(year({time_col}) * 100 + month({time_col}) AS STRING)").alias(
        "snapshot_id"
    )
