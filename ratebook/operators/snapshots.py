"""Snapshot history analysis: membership, diffs, presence spans and retired meters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    sort_array,
    struct,
    when,
)

from ratebook.operators.ledger import has_status, get_load_times
from ratebook.schemas import PRICE_KEY, PULL_KEY, SERIES_KEY, SUCCEEDED


def diff_snapshots(
    snapshot_map: DataFrame, prices: DataFrame, old_id: str, new_id: str
) -> DataFrame:
    """Return the series whose latest version differs between two snapshots, with both prices."""
    sides = {"old": old_id, "new": new_id}
    snapshot_id = col("snapshot_id")
    start_date = col("effective_start_date")
    latest_start_dates = (
        F.max(when(snapshot_id == snapshot, start_date)).alias(f"{side}_start_date")
        for side, snapshot in sides.items()
    )
    changes = (
        snapshot_map.filter(snapshot_id.isin(old_id, new_id))
        .groupBy(SERIES_KEY)
        .agg(*latest_start_dates)
        .filter("old_start_date IS DISTINCT FROM new_start_date")
    )
    versions = prices.select(*PRICE_KEY, "retail_price")
    for side in sides:
        renames = {
            "effective_start_date": f"{side}_start_date",
            "retail_price": f"{side}_price",
        }
        join_key = [*SERIES_KEY, f"{side}_start_date"]
        changes = changes.join(versions.withColumnsRenamed(renames), join_key, "left")
    return changes.selectExpr(
        *SERIES_KEY,
        """CASE WHEN old_start_date IS NULL THEN 'added'
                WHEN new_start_date IS NULL THEN 'removed'
                WHEN new_start_date > old_start_date THEN 'newer'
                ELSE 'older' END AS change_kind""",
        "old_start_date",
        "new_start_date",
        "old_price",
        "new_price",
    )


def compute_presence_spans(snapshot_map: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the spans of consecutive successful snapshots in which each series appears.

    Each array has at most one element per successful run of a single currency, so its size is
    bounded by the run ledger regardless of how many versions a meter has.
    """
    successful_runs = broadcast(runs.filter(has_status(SUCCEEDED)))
    listings = snapshot_map.join(successful_runs, PULL_KEY, "left_semi")
    snapshot_ids = sort_array(collect_set("snapshot_id"))
    run_keys = listings.select(PULL_KEY).distinct()
    timelines = run_keys.groupBy("currency_code").agg(snapshot_ids.alias("timeline"))
    span_starts = "filter(steps, step -> NOT array_contains(steps, step - 1))"
    span_ends = "filter(steps, step -> NOT array_contains(steps, step + 1))"
    return (
        listings.groupBy(SERIES_KEY)
        .agg(snapshot_ids.alias("seen"))
        .join(broadcast(timelines), "currency_code")
        .withColumn(
            "steps", expr("transform(seen, id -> int(array_position(timeline, id)))")
        )
        .selectExpr(
            "*", f"inline(arrays_zip({span_starts}, {span_ends})) AS (first, last)"
        )
        .selectExpr(
            *SERIES_KEY,
            "element_at(timeline, first) AS first_snapshot_id",
            "element_at(timeline, last) AS last_snapshot_id",
            "bigint(last - first + 1) AS snapshots",
            "last = size(timeline) AS still_listed",
        )
    )


def count_loads_after(time_col: str) -> Column:
    """Count the `loads` from `get_load_times` that started after `time_col`."""
    return expr(f"bigint(array_size(filter(loads, started -> started > {time_col})))")


def find_retired_meters(prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the series that no longer appear in successful loads, with their current version.

    The merge never deletes rows, so this is the only way to tell retired series from active ones.
    """
    version = struct("effective_start_date", "retail_price", "service_name")
    return (
        prices.groupBy(SERIES_KEY)
        .agg(
            F.max("last_seen_utc").alias("last_seen_utc"),
            F.max(version).alias("current"),
        )
        .join(get_load_times(runs), "currency_code")
        .withColumn("missed_runs", count_loads_after("last_seen_utc"))
        .filter("missed_runs > 0")
        .select(*SERIES_KEY, "last_seen_utc", "missed_runs", "current.*")
    )
