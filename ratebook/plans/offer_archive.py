"""Incrementally extend the store's offer archive with new snapshots.

The archive is partitioned by currency and closing snapshot. A new snapshot reads and rewrites
only the open intervals of its currencies, so its cost does not grow with the closed history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from ratebook.operators.archive import extend_price_intervals, get_offer_prices
from ratebook.operators.items import rejected_items, get_valid_items
from ratebook.schemas import OFFER, OFFER_INTERVALS, PULL_KEY, PULLS
from ratebook.session import run_concurrently
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.scratch import Scratch
from ratebook.sources.store import PriceStore

_OPEN = "open"
_OFFER_PRICE_COLUMNS = [*OFFER.names, "snapshot_id", "retail_price"]


def extend_archive(store: PriceStore, raw_items: DataFrame) -> None:
    """Archive the pulls in `raw_items` that are not yet archived, and quarantine invalid items.

    A pull must be complete and newer than all archived pulls of its currency. Late-arriving pulls
    are rejected because they would require changing closed intervals.
    """
    spark, archive = store.spark, store.offer_archive
    open_intervals = archive.read().filter(col("closed_in") == _OPEN)
    # Take the high-water marks from the archive itself: the pull list is written first, so it may
    # be ahead after an interruption. Neither collected result is larger than the run ledger.
    watermarks = dict(
        open_intervals.groupBy("currency_code").agg(F.max("last_snapshot_id")).collect()
    )

    def is_at_or_before_watermark(pull: tuple[str, str]) -> bool:
        snapshot_id, currency = pull
        return currency in watermarks and snapshot_id <= watermarks[currency]

    archived_pulls = set(
        filter(
            is_at_or_before_watermark, map(tuple, store.archived_pulls.read().collect())
        )
    )
    archived_pulls_df = broadcast(create_local_dataframe(spark, archived_pulls, PULLS))
    new_items = get_valid_items(
        raw_items.join(archived_pulls_df, PULL_KEY, "left_anti")
    )
    with Scratch(spark) as scratch:
        offer_prices, _ = run_concurrently(
            spark,
            lambda: scratch.keep(
                get_offer_prices(new_items).select(_OFFER_PRICE_COLUMNS)
            ),
            lambda: store.rejected_items.add_missing(
                scratch.keep(rejected_items(raw_items))
            ),
        )
        new_pulls = set(map(tuple, offer_prices.select(PULL_KEY).distinct().collect()))
        if late_pulls := sorted(filter(is_at_or_before_watermark, new_pulls)):
            raise ValueError(
                f"the archive has already gone past the pulls {late_pulls}"
            )
        if new_pulls:
            currencies = {currency for _, currency in new_pulls}
            timeline = create_local_dataframe(
                spark, new_pulls | {pull[::-1] for pull in watermarks.items()}, PULLS
            )
            affected_intervals = open_intervals.filter(
                col("currency_code").isin(*currencies)
            )
            intervals = extend_price_intervals(
                affected_intervals, offer_prices, timeline
            )
            store.archived_pulls.replace(
                create_local_dataframe(spark, archived_pulls | new_pulls, PULLS)
            )
            closed_in = coalesce("to_snapshot_id", lit(_OPEN))
            archive.replace_partitions(intervals.withColumn("closed_in", closed_in))


def read_archived_intervals(store: PriceStore) -> DataFrame:
    """Return all intervals. Open intervals have null `to_snapshot_id` and `end_reason`."""
    return store.offer_archive.read().select(OFFER_INTERVALS.names)


def read_snapshot_offers(store: PriceStore, snapshot_id: str) -> DataFrame:
    """Return offers with their prices as of an archived snapshot, regardless of restatements."""
    closed_in = col("closed_in")
    target_snapshot = lit(snapshot_id)
    pulls = store.archived_pulls.read().filter(col("snapshot_id") == target_snapshot)
    return (
        store.offer_archive.read()
        .filter((closed_in == _OPEN) | (closed_in > target_snapshot))
        .filter(
            target_snapshot.between(col("from_snapshot_id"), col("last_snapshot_id"))
        )
        .join(broadcast(pulls), "currency_code")
        .select(_OFFER_PRICE_COLUMNS)
    )
