"""Incrementally ingest pages into the price store as they arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from ratebook.operators import ledger
from ratebook.operators.bloom import BloomFilter
from ratebook.operators.items import rejected_items, cast_items
from ratebook.operators.merge import (
    count_chunk_items,
    deduplicate_skewed_keys,
    precedence_expr,
    winners,
)
from ratebook.operators.pages import (
    extract_page_metadata,
    extract_items,
    compute_latest_attempt_progress,
    unreadable_pages,
)
from ratebook.operators.pulls import validate_pages
from ratebook.plans.load_counts import counted
from ratebook.schemas import DOWNLOAD_METADATA, DOWNLOADED_PAGES, PRICE_KEY, PULL_KEY
from ratebook.session import run_concurrently
from ratebook.sources.scratch import Scratch
from ratebook.sources.store import PriceStore
from ratebook.streaming.job import StreamJob


class IncrementalIngest(StreamJob):
    """Ingests pages and keeps a store's prices, snapshot map, quarantine and ledger up to date.

    Unlike the snapshot load, it applies valid items immediately rather than waiting for a complete
    pull. A late page never overwrites data from a newer page, written by this job or another load.
    Each batch reads only the state partitions of its own pulls and of later snapshots, and it
    shuffles only the rows that match its keys. It rewrites the prices of its currencies, so batches
    should be large; all other tables are append-only.
    """

    def __init__(self, store: PriceStore):
        super().__init__(store.spark, f"{store.path}/incremental_ingest")
        self._store = store

    def add_batch(self, batch_df: DataFrame) -> None:
        store = self._store
        batch_df = batch_df.to(DOWNLOADED_PAGES)
        with Scratch(self.spark) as scratch:
            with counted(store, "stream", validate_pages(batch_df)) as validated_df:
                pages_df = scratch.keep(validated_df)
            pulls = pages_df.select(PULL_KEY).distinct().collect()
            if not pulls:
                return
            items_df = cast_items(extract_items(pages_df).filter("is_valid"))
            rejected_df = rejected_items(extract_items(pages_df).filter("NOT is_valid"))
            stored_positions_df = store.places.read().filter(_may_outrank(pulls))
            metadata_df = _with_ledger_counts(
                extract_page_metadata(pages_df, *DOWNLOAD_METADATA.names), items_df
            )
            new_positions_df = deduplicate_skewed_keys(items_df)
            run_concurrently(
                self.spark,
                lambda: store.prices.merge_batch(
                    _select_prices_to_upsert(items_df, stored_positions_df, scratch)
                ),
                lambda: store.places.add(new_positions_df),
                lambda: store.snapshot_map.add_missing(new_positions_df),
                lambda: store.rejected_items.add_missing(rejected_df),
                lambda: store.rejected_pages.add_missing(unreadable_pages(pages_df)),
                lambda: store.streamed_pages.add(metadata_df),
            )
            # Update the ledger last, so that no run is SUCCEEDED before its prices are readable.
            pull_filter = store.streamed_pages.partitions_of(pages_df)
            progress_df = compute_latest_attempt_progress(
                store.streamed_pages.read().filter(pull_filter)
            )
            store.runs.update(ledger.record_pulls, progress_df, col("is_complete"))

    def result(self) -> DataFrame:
        return self._store.prices.read()


def _select_prices_to_upsert(
    items_df: DataFrame, stored_positions_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the batch's top-ranked price per key, unless a stored item has higher precedence."""
    candidate_positions_df = BloomFilter(items_df, PRICE_KEY, scratch).concerned(
        stored_positions_df
    )
    return (
        winners(items_df)
        .join(
            candidate_positions_df.groupBy(PRICE_KEY).agg(
                F.max(precedence_expr()).alias("rival")
            ),
            PRICE_KEY,
            "left",
        )
        .filter(isnull("rival") | (precedence_expr() >= col("rival")))
        .withColumnRenamed("fetched_utc", "last_seen_utc")
    )


def _may_outrank(pulls: list[tuple[str, str]]) -> Column:
    """Build a predicate for the pulls whose items could take precedence over those in `pulls`."""
    snapshots, currencies = zip(*pulls)
    return (col("snapshot_id") >= min(snapshots)) & col("currency_code").isin(
        *set(currencies)
    )


def _with_ledger_counts(metadata_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Replace each page's `item_count` with its contribution to the run's count in the ledger."""
    counts_df = (
        count_chunk_items(items_df)
        .groupBy("page_id")
        .agg(expr("int(count(*)) AS item_count"))
    )
    return metadata_df.drop("item_count").join(counts_df, "page_id", "left")
