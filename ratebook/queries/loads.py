"""Jobs that load data into a price store seeded from the input tables.

`count_type` is the data type of a report's item counts: `int`, or `bigint` for very large pulls.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratebook.functions.times import snapshot_id_at
from ratebook.operators.ledger import cast_count_column
from ratebook.operators.status import compute_price_checksums
from ratebook.plans.load_counts import read_load_counts
from ratebook.plans.maintenance import maintain
from ratebook.plans.offer_archive import (
    read_archived_intervals,
    extend_archive,
    read_snapshot_offers,
)
from ratebook.plans.snapshot_load import SnapshotLoad, build_load_report, load_snapshot
from ratebook.plans.staged_load import backfill, extend_snapshot_map, upsert_snapshot
from ratebook.queries.defaults import DEFAULT_LOAD_TIME
from ratebook.schemas import BASE_CURRENCY, CATALOG_CURRENCIES, DEFAULT_CURRENCIES
from ratebook.sources.inputs import read_table
from ratebook.sources.store import PriceStore


def ingest_snapshot(
    spark: SparkSession,
    data_dir: str,
    currencies: Sequence[str] = CATALOG_CURRENCIES,
    now: datetime = DEFAULT_LOAD_TIME,
    output: str | None = None,
    count_type: str = "int",
) -> DataFrame:
    """Run the full quarterly load and return the updated run ledger."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    load_snapshot(
        store, read_table(spark, data_dir, "feed_pages"), currencies, clock=lambda: now
    )
    return cast_count_column(store.runs.read(), count_type)


def ingest_currency(
    spark: SparkSession,
    data_dir: str,
    currency: str = BASE_CURRENCY,
    now: datetime = DEFAULT_LOAD_TIME,
    output: str | None = None,
) -> DataFrame:
    """Load one currency from its JSON pages and return the written price table."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    load = SnapshotLoad(store, snapshot_id_at(now), clock=lambda: now)
    load.run(read_table(spark, data_dir, "feed_pages"), [currency])
    return store.prices.read()


def restart_ingest(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = DEFAULT_LOAD_TIME,
    now: datetime = datetime(2027, 1, 1, 5),
    output: str | None = None,
    count_type: str = "int",
) -> DataFrame:
    """Simulate a crash during a load's last currency, rerun the load and return the load report."""
    pages = read_table(spark, data_dir, "feed_pages")
    *completed_currencies, interrupted_currency = DEFAULT_CURRENCIES
    interrupted_store = PriceStore(spark, output, seed_dir=data_dir)
    attempt = SnapshotLoad(
        interrupted_store, snapshot_id_at(stopped_at), clock=lambda: stopped_at
    )
    attempt.prepare()
    if not attempt.run(pages, completed_currencies)[-1].problem:
        attempt.open_runs([interrupted_currency])

    reopened_store = PriceStore(spark, interrupted_store.path, seed_dir=data_dir)
    load_snapshot(reopened_store, pages, DEFAULT_CURRENCIES, clock=lambda: now)
    return cast_count_column(
        build_load_report(reopened_store, snapshot_id_at(now), now), count_type
    )


def backfill_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill all staged snapshots and return merge metrics per pull."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    return backfill(store, read_table(spark, data_dir, "feed_items"))


def load_counts(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_LOAD_TIME,
    output: str | None = None,
) -> DataFrame:
    """Load the staged and landed snapshots and return the counts recorded during each load."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    backfill(store, read_table(spark, data_dir, "feed_items"))
    pages = read_table(spark, data_dir, "feed_pages")
    load_snapshot(store, pages, CATALOG_CURRENCIES, clock=lambda: now)
    return read_load_counts(store)


def upsert_prices(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: str = "202601",
    now: datetime = datetime(2026, 1, 1, 3),
    output: str | None = None,
) -> DataFrame:
    """Upsert one staged snapshot and return the price table with each row's merge action."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    return upsert_snapshot(
        store, read_table(spark, data_dir, "feed_items"), snapshot_id, now
    )


def snapshot_membership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the staged snapshots' keys to the snapshot map and return the updated map."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    extend_snapshot_map(store, read_table(spark, data_dir, "feed_items"))
    return store.snapshot_map.read()


def write_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the prices, optimized for reads by currency and meter, and return their checksums."""
    store = PriceStore(spark, output)
    store.prices.replace(read_table(spark, data_dir, "retail_prices"))
    maintain(store)
    return compute_price_checksums(store.prices.read())


def archive_offers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every reservation, tier and regional offer with each price's snapshot intervals."""
    store = PriceStore(spark, output)
    extend_archive(store, read_table(spark, data_dir, "feed_items"))
    return read_archived_intervals(store)


def archived_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot_id: str = "202604",
    output: str | None = None,
) -> DataFrame:
    """Update the archive and reconstruct the offers and prices as of one snapshot."""
    store = PriceStore(spark, output)
    extend_archive(store, read_table(spark, data_dir, "feed_items"))
    return read_snapshot_offers(store, snapshot_id)
