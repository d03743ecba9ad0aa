"""Read, validate and profile the feed before it is merged."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators import items, links, merge, offers, pages, profiling, pulls
from ratebook.plans.download import scan_landing_zone
from ratebook.schemas import PRICE_ITEM_SCHEMA, PULL_KEY
from ratebook.sources.inputs import read_table
from ratebook.sources.landing import land_pages
from ratebook.sources.scratch import materialize
from ratebook.sources.store import PriceStore


def read_price_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to the landing zone, scan it and report every page, including corrupt ones."""
    store = PriceStore(spark, output)
    landing_dir = f"{store.path}/landing"
    land_pages(read_table(spark, data_dir, "feed_pages"), landing_dir)
    scanned_pages = scan_landing_zone(store, landing_dir)
    return scanned_pages.select(
        "page_id", *PULL_KEY, "readable", "item_count", "next_page_link"
    )


def paged_feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reachable via pagination links and how each chain continues or ends."""
    return links.follow_links(
        pages.get_page_metadata(read_table(spark, data_dir, "feed_pages"))
    )


def explode_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode readable pages into one typed row per item, including invalid items."""
    raw_items = pages.extract_items(
        pages.explode_pages(read_table(spark, data_dir, "feed_pages"))
    )
    return items.validate_items(raw_items.drop("fetched_utc").distinct())


def load_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load: validate every landed pull without stopping at the first failure."""
    validated_pages = pulls.validate_pages(read_table(spark, data_dir, "feed_pages"))
    return pulls.validate_pulls(materialize(validated_pages))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON fields and value types in each snapshot, whether or not they are stored."""
    return pages.count_json_field_types(read_table(spark, data_dir, "feed_pages"))


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staged items, cast to the price table's column types."""
    return items.normalized_items(read_table(spark, data_dir, "feed_items"))


def validate_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the staged items that the price table would reject and list their violations."""
    quarantine = PriceStore(spark, output).rejected_items
    quarantine.merge(items.rejected_items(read_table(spark, data_dir, "feed_items")))
    return items.list_item_violations(quarantine.read())


def dedup_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items by price key within each page chunk, keeping the first."""
    return merge.deduplicate_within_chunks(_read_valid_items(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the received, rejected, duplicate and ledger-reported items per pull."""
    return merge.compute_ingest_counts(
        items.validate_items(read_table(spark, data_dir, "feed_items"))
    )


def resolve_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item per price key that would remain after loading staged snapshots in order."""
    deduplicated_items = merge.winners(_read_valid_items(spark, data_dir))
    return deduplicated_items.select(
        *PRICE_ITEM_SCHEMA.names, "snapshot_id", "page_id", "item_pos"
    )


def restated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that a later snapshot changed under the same key."""
    return offers.find_restated_prices(_read_valid_items(spark, data_dir))


def collapsed_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price keys shared by multiple distinct offers, of which the merge keeps only one."""
    return offers.find_collapsed_offers(_read_valid_items(spark, data_dir))


def reservation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the savings from one- and three-year reservations compared with hourly pricing."""
    return offers.compute_reservation_savings(_read_valid_items(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, lengths and spellings in each staged snapshot's name columns."""
    return profiling.profile_columns(read_table(spark, data_dir, "feed_items"))


def approx_catalog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct meter and SKU counts per snapshot, per currency and overall."""
    return profiling.approx_catalog_counts(read_table(spark, data_dir, "feed_items"))


def approx_heavy_meters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: meters that account for a large share of a snapshot's items."""
    return profiling.find_approx_heavy_meters(
        read_table(spark, data_dir, "feed_items"), share
    )


def _read_valid_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.get_valid_items(read_table(spark, data_dir, "feed_items"))
