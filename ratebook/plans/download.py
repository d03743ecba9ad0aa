"""Download feed pages into the landing zone and audit its contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length

from ratebook.functions.times import snapshot_id_at, utc_now
from ratebook.operators.links import with_page_numbers
from ratebook.operators.merge import CHUNK_SIZE
from ratebook.operators.pages import scan_pages, unreadable_pages
from ratebook.plans.snapshot_load import (
    Clock,
    Outcome,
    SnapshotLoad,
    validate_currencies,
)
from ratebook.schemas import DEFAULT_CURRENCIES, FEED_PAGES_SCHEMA
from ratebook.sources.attempts import Attempt, PageSource
from ratebook.sources.landing import read_landed_pages
from ratebook.sources.scratch import materialize
from ratebook.sources.store import PriceStore

_URL_KEY = ["currency_code", "page_url"]


def download_and_load(
    store: PriceStore,
    source: PageSource,
    landing_dir: str,
    currencies: Sequence[str] = DEFAULT_CURRENCIES,
    *,
    chunk_size: int = CHUNK_SIZE,
    clock: Clock = utc_now,
    resume: bool = False,
) -> list[Outcome]:
    """Download and load under a single snapshot id, even if the run crosses a month boundary.

    Only pages landed by this attempt are loaded, so a rerun creates no duplicates and a clean
    download repairs a bad one. A currency whose download fails is also marked failed in the load.
    """
    currencies = validate_currencies(currencies)
    load = SnapshotLoad(store, snapshot_id_at(clock()), chunk_size, clock)
    load.prepare()
    attempt = Attempt.open(
        store.spark, landing_dir, load.snapshot_id, currencies, clock(), resume
    )
    # The load decides which other runs start, since it may fail a fully downloaded currency.
    load.open_runs(currencies[:1])
    _run_download(load, source, attempt)
    return load.run(
        read_landed_pages(store.spark, landing_dir, attempt.number), currencies
    )


def download_snapshot(
    store: PriceStore,
    source: PageSource,
    landing_dir: str,
    currencies: Sequence[str] = DEFAULT_CURRENCIES,
    clock: Clock = utc_now,
    resume: bool = False,
) -> Attempt:
    """Download this month's pages or, with `resume`, only those missing from the last attempt.

    The first incomplete currency is marked FAILED and later ones do not start; its landed pages are
    kept for resuming. A complete currency supersedes its earlier attempts and stays RUNNING:
    only the load that merges it may mark it SUCCEEDED.
    """
    currencies = validate_currencies(currencies)
    now = clock()
    load = SnapshotLoad(store, snapshot_id_at(now), clock=clock)
    attempt = Attempt.open(
        store.spark,
        landing_dir,
        load.snapshot_id,
        currencies,
        now,
        resume,
        load.open_runs,
    )
    _run_download(load, source, attempt)
    for failed_currency in attempt.unfinished()[:1]:
        load.close_runs([Outcome(failed_currency, problem="missing_pages")])
    return attempt


def build_fetch_report(store: PriceStore, attempt: Attempt) -> DataFrame:
    """Return every URL an attempt fetched, with its run status and any landed page's metadata.

    `requests` maps each pass to the requests it made. `page_no` is recomputed, since a resumed
    pagination chain can reveal a shorter path to a page.
    """
    fetched_urls = (
        attempt.fetches()
        .groupBy(_URL_KEY)
        .agg(
            expr(
                "map_from_entries(collect_list(struct(pass_no, requests))) AS requests"
            ),
            *(
                F.max(c).alias(c)
                for c in ("is_start", "readable", "item_count", "next_page_link")
            ),
        )
    )
    body_bytes = octet_length("body").cast("long").alias("body_bytes")
    runs = store.runs.read().filter(col("snapshot_id") == attempt.snapshot_id)
    run_statuses = broadcast(runs.selectExpr("currency_code", "status AS run_status"))
    return (
        with_page_numbers(fetched_urls)
        .join(
            attempt.pages().select(*_URL_KEY, "fetched_utc", body_bytes),
            _URL_KEY,
            "left",
        )
        .join(run_statuses, "currency_code")
    )


def scan_landing_zone(store: PriceStore, landing_dir: str) -> DataFrame:
    """Run `scan_and_quarantine_pages` on the files in a landing zone."""
    return scan_and_quarantine_pages(store, read_landed_pages(store.spark, landing_dir))


def scan_and_quarantine_pages(store: PriceStore, pages: DataFrame) -> DataFrame:
    """Return metadata for every page and write unreadable pages to the store's quarantine."""
    scanned_pages = materialize(scan_pages(pages))
    store.rejected_pages.add_missing(unreadable_pages(scanned_pages))
    return scanned_pages.drop("body")


def _run_download(load: SnapshotLoad, source: PageSource, attempt: Attempt) -> None:
    """Run the download and quarantine its failed fetches. On error, fail the unfinished runs."""
    try:
        source.download(attempt)
        if attempt.unfinished():
            failed_fetches = attempt.fetches().filter(
                f"pass_no = {attempt.pass_no} AND NOT readable"
            )
            scan_and_quarantine_pages(
                load.store, failed_fetches.select(FEED_PAGES_SCHEMA.names)
            )
    except Exception:
        load.abort()
        raise
