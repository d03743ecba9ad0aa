"""Load already-parsed items. Invalid items are skipped and do not fail the load.

Each merge is restricted to the currencies or pulls present in the items.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratebook.functions.times import time_literal
from ratebook.operators import ledger, merge
from ratebook.operators.items import (
    ITEM_POSITION_COLUMNS,
    validate_items,
    rejected_items,
    get_valid_items,
)
from ratebook.plans.load_counts import counted
from ratebook.schemas import PULL_KEY, SNAPSHOT_MAP_SCHEMA, STRING, build_schema
from ratebook.session import run_concurrently
from ratebook.sources.scratch import Scratch, materialize
from ratebook.sources.store import PriceStore


def upsert_snapshot(
    store: PriceStore, raw_items: DataFrame, snapshot_id: str, now: datetime
) -> DataFrame:
    """Upsert one snapshot into the price table and return the written table with `merge_action`."""
    validated_items = validate_items(
        raw_items.filter(col("snapshot_id") == snapshot_id)
    )
    with counted(store, "upsert", validated_items) as counted_items:
        deduplicated_items = merge.winners(counted_items.filter("is_valid"))
        updates = materialize(
            deduplicated_items.withColumn("last_seen_utc", time_literal(now))
        )
    prices, places = store.prices, store.places
    run_concurrently(
        store.spark,
        lambda: prices.merge(
            updates, prices.partitions_of(updates), merge.upsert_with_actions
        ),
        lambda: places.merge(updates, places.partitions_of(updates)),
    )
    merged = prices.read_with_notes(build_schema(merge_action=STRING))
    return merged.fillna("untouched", ["merge_action"])


def extend_snapshot_map(store: PriceStore, raw_items: DataFrame) -> None:
    """Add the distinct keys of each snapshot's valid items to the snapshot map."""
    snapshot_keys = (
        get_valid_items(raw_items).select(SNAPSHOT_MAP_SCHEMA.names).distinct()
    )
    store.snapshot_map.merge(snapshot_keys, store.snapshot_map.partitions_of(raw_items))


def backfill(store: PriceStore, raw_items: DataFrame) -> DataFrame:
    """Load any number of snapshots in one merge, as if in order, and return metrics per pull.

    All timestamps come from the feed, so the backfill is idempotent.
    """
    existing_prices = store.prices.read()
    with counted(store, "backfill", validate_items(raw_items)) as counted_items:
        typed_items, _ = run_concurrently(
            store.spark,
            lambda: Scratch(store.spark).keep(counted_items, compression="zstd"),
            lambda: store.rejected_items.add_missing(
                materialize(rejected_items(raw_items))
            ),
        )
    items, totals = run_concurrently(
        store.spark,
        lambda: merge.deduplicate_skewed_keys(typed_items.filter("is_valid")),
        lambda: materialize(merge.compute_pull_totals(typed_items)),
    )
    updates = items.withColumnRenamed("fetched_utc", "last_seen_utc")
    currency_filter = store.prices.partitions_of(totals)
    pull_filter = store.places.partitions_of(totals)
    run_concurrently(
        store.spark,
        lambda: store.prices.merge(
            updates, currency_filter, merge.latest_rows, ranked_by=ITEM_POSITION_COLUMNS
        ),
        lambda: store.snapshot_map.merge(items, pull_filter),
        lambda: store.places.merge(items, pull_filter),
    )
    store.runs.update(ledger.record_pulls, totals, lit(True))
    item_counts = totals.select(*PULL_KEY, "received", "rejected")
    merge_metrics = merge.compute_merge_metrics(
        existing_prices.filter(currency_filter), items
    )
    return item_counts.join(merge_metrics, PULL_KEY, "left").fillna(0)
