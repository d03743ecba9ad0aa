"""Streaming jobs that run until all available input has been processed.

When rerun with the same `output`, a job resumes from its checkpoint and reads only new files.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources import landing
from ratebook.sources.inputs import read_prices, read_table
from ratebook.sources.plain import stream_table
from ratebook.sources.store import PriceStore
from ratebook.streaming.alerts import PriceAlerts
from ratebook.streaming.current_prices import CurrentPrices
from ratebook.streaming.ingest import IncrementalIngest
from ratebook.streaming.progress import RunProgress
from ratebook.streaming.throughput import FeedThroughput


def incremental_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to the landing zone, ingest them in micro-batches and return the price table.

    Micro-batches have a fixed byte limit. Smaller inputs are still split into at least two files,
    and the limit is lowered so that the first batch cannot read them all.
    """
    store = PriceStore(spark, output, seed_dir=data_dir)
    pages = read_table(spark, data_dir, "feed_pages")
    landing_dir = f"{store.path}/landing"
    landing.land_pages(
        pages, landing_dir, min(landing.PAGES_PER_FILE, math.ceil(pages.count() / 2))
    )
    batch_bytes = min(
        landing.MAX_BATCH_BYTES,
        landing.get_landing_size_bytes(spark, landing_dir) * 3 // 4 + 1,
    )
    return IncrementalIngest(store).catch_up(
        landing.stream_landed_pages(spark, landing_dir, batch_bytes)
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the landing progress and completion status of each pull."""
    return RunProgress(spark, output).catch_up(
        stream_table(spark, data_dir, "feed_pages")
    )


def stream_current_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the staged items and return the current price of each meter."""
    job = CurrentPrices(spark, read_prices(spark, data_dir), output)
    return job.catch_up(stream_table(spark, data_dir, "feed_items"))


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Alert on each incoming price at least `threshold_pct` percent away from the stored price."""
    job = PriceAlerts(spark, read_prices(spark, data_dir), output, threshold_pct)
    return job.catch_up(stream_table(spark, data_dir, "feed_items"))


def stream_feed_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return item and invalid item counts per minute and currency."""
    return FeedThroughput(spark, output).catch_up(
        stream_table(spark, data_dir, "feed_items")
    )
