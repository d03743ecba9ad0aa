"""Monthly store operations: refresh, publishing and maintenance."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratebook.functions.times import snapshot_id_at
from ratebook.operators.merge import CHUNK_SIZE
from ratebook.plans import catalog, download
from ratebook.plans.maintenance import maintain, build_storage_report
from ratebook.plans.snapshot_load import (
    validate_currencies,
    build_load_report,
    load_snapshot,
)
from ratebook.plans.staged_load import backfill
from ratebook.queries.defaults import DEFAULT_LOAD_TIME
from ratebook.schemas import (
    CATALOG_CURRENCIES,
    DEFAULT_CURRENCIES,
    STRING,
    build_schema,
)
from ratebook.sources import feed
from ratebook.sources.attempts import PageSource
from ratebook.sources.inputs import read_table
from ratebook.sources.live_feed import LiveFeed
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.saved_pages import ResponseLog
from ratebook.sources.scratch import new_scratch_path
from ratebook.sources.store import PriceStore

_REFRESH_TIMES = (datetime(2027, 2, 1, 9), datetime(2027, 2, 1, 15))
_FETCH_COLUMNS = ["currency_code", "page_url", "page_no"]
_FETCH_RESULT_COLUMNS = ["item_count", "body_bytes", "run_status"]


def live_feed_download(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    currencies: Sequence[str] = CATALOG_CURRENCIES,
    now: datetime = _REFRESH_TIMES[0],
    api_version: str = feed.API_VERSION,
    timeout_seconds: float = feed.TIMEOUT_SECONDS,
    requests_per_fetch: int = feed.REQUESTS_PER_FETCH,
    output: str | None = None,
) -> DataFrame:
    """Download pages from the service at `url`, or its response log, and report every fetch."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    retry_options = {
        "timeout_seconds": timeout_seconds,
        "requests_per_fetch": requests_per_fetch,
    }
    source = _create_page_source(spark, data_dir, url, api_version, **retry_options)
    landing_dir = f"{store.path}/landing"
    attempt = download.download_snapshot(
        store, source, landing_dir, currencies, lambda: now
    )
    return download.build_fetch_report(store, attempt).selectExpr(
        *_FETCH_COLUMNS, "requests[1] AS requests", *_FETCH_RESULT_COLUMNS
    )


def resume_download(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    currencies: Sequence[str] = CATALOG_CURRENCIES,
    stopped_at: datetime = _REFRESH_TIMES[0],
    resumed_at: datetime = datetime(2027, 2, 1, 10),
    initial_requests_per_fetch: int = 2,
    requests_per_fetch: int = feed.REQUESTS_PER_FETCH,
    output: str | None = None,
) -> DataFrame:
    """Test recovery: download with a low retry limit, resume, and report the requests per pass."""
    path = output or new_scratch_path(spark, "store")
    passes = [
        (stopped_at, initial_requests_per_fetch, False),
        (resumed_at, requests_per_fetch, True),
    ]
    for now, max_requests, resume in passes:
        store = PriceStore(spark, path, seed_dir=data_dir)
        source = _create_page_source(
            spark, data_dir, url, requests_per_fetch=max_requests
        )
        attempt = download.download_snapshot(
            store, source, f"{path}/landing", currencies, lambda: now, resume
        )
    return download.build_fetch_report(store, attempt).selectExpr(
        *_FETCH_COLUMNS,
        "coalesce(requests[1], 0) AS first_requests",
        "coalesce(requests[2], 0) AS second_requests",
        "fetched_utc",
        *_FETCH_RESULT_COLUMNS,
    )


def download_and_load(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    currencies: Sequence[str] = CATALOG_CURRENCIES,
    times: Sequence[datetime] = _REFRESH_TIMES,
    api_version: str = feed.API_VERSION,
    timeout_seconds: float = feed.TIMEOUT_SECONDS,
    requests_per_fetch: int = feed.REQUESTS_PER_FETCH,
    chunk_size: int = CHUNK_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Download and load a snapshot at each of `times`, then summarize the store by currency."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    retry_options = {
        "timeout_seconds": timeout_seconds,
        "requests_per_fetch": requests_per_fetch,
    }
    source = _create_page_source(spark, data_dir, url, api_version, **retry_options)
    landing_dir = f"{store.path}/landing"
    for now in times:
        download.download_and_load(
            store,
            source,
            landing_dir,
            currencies,
            chunk_size=chunk_size,
            clock=lambda: now,
        )
    currencies_df = create_local_dataframe(
        spark, zip(validate_currencies(currencies)), build_schema(currency_code=STRING)
    )
    return build_load_report(
        store, snapshot_id_at(times[-1]), times[-1], currencies_df
    ).select(
        "currency_code",
        "status",
        "started_utc",
        "item_count",
        "price_rows",
        "refreshed_rows",
        "price_sum",
        "mapped_keys",
    )


def publish_store(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_LOAD_TIME,
    output: str | None = None,
) -> DataFrame:
    """Publish a store to the SQL catalog, load a snapshot, and query totals from a new session."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    database = catalog.get_database_name(store.path)
    catalog.publish(store, database)
    pages = read_table(spark, data_dir, "feed_pages")
    load_snapshot(store, pages, DEFAULT_CURRENCIES, clock=lambda: now)
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(database)
    totals = catalog.compute_totals_by_currency(reader_session, snapshot_id_at(now))
    return create_local_dataframe(spark, totals.collect(), totals.schema)


def maintain_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged snapshots sequentially, run maintenance, and report storage usage."""
    store = PriceStore(spark, output, seed_dir=data_dir)
    store.write_seeds("retail_prices", "snapshot_map")
    items = read_table(spark, data_dir, "feed_items")
    for (snapshot_id,) in sorted(items.select("snapshot_id").distinct().collect()):
        backfill(store, items.filter(col("snapshot_id") == snapshot_id))
    maintain(store)
    return build_storage_report(store)


def _create_page_source(
    spark: SparkSession,
    data_dir: str,
    url: str | None,
    api_version: str = feed.API_VERSION,
    **retry_options,
) -> PageSource:
    if url:
        return LiveFeed(feed.PriceService(url, api_version, **retry_options))
    return ResponseLog(
        read_table(spark, data_dir, "service_responses"), **retry_options
    )
