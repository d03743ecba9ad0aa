"""Download from the live service as a stream that commits after each page of each pagination chain.

An interruption or executor failure loses only in-flight pages. The driver handles one link per
chain and never collects page bodies.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from ratebook.schemas import LONG, STRING, build_schema
from ratebook.sources.attempts import Attempt
from ratebook.sources.feed import PriceService
from ratebook.sources.feed_stream import PageLink, PriceFeed
from ratebook.sources.folders import Folder
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.scratch import Scratch


@dataclass(frozen=True)
class LiveFeed:
    """A page source backed by the live price `service`.

    A higher `pages_per_commit` means fewer files and less waiting for the slowest chain. However,
    an interruption loses that many pages per chain, and up to that many are requested twice where
    links form a cycle or converge. No page is ever written twice.
    """

    service: PriceService
    pages_per_commit: int = 1

    def download(self, attempt: Attempt) -> None:
        """See `PageSource`."""
        attempt.spark.dataSource.register(PriceFeed)
        for currency in attempt.currencies:
            attempt.begin([currency])
            if not _CurrencyStream(self, attempt, currency).run():
                return
            attempt.complete([currency])


class _CurrencyStream:
    """A streaming download of one currency's pagination chains."""

    def __init__(self, feed: LiveFeed, attempt: Attempt, currency: str):
        self._feed = feed
        self._attempt = attempt
        self._currency = currency
        urls = sorted(set(feed.service.start_urls(currency)))
        first_chain = attempt.currencies.index(currency) * len(urls)
        self._starts = [
            PageLink(1, chain, url) for chain, url in enumerate(urls, first_chain)
        ]
        self._chains = len(attempt.currencies) * len(urls)
        self._has_failed = False

    def run(self) -> bool:
        """Follow all pending links to the last page and return whether every page was landed."""
        with Scratch(self._attempt.spark) as scratch:
            links_folder = Folder(self._attempt.spark, f"{scratch.path}/links")
            batch_ids = count(1)

            def enqueue_links(links: list[PageLink]) -> bool:
                if links:
                    links_folder.create_text(
                        f"{next(batch_ids)}.json", json.dumps(links)
                    )
                return bool(links)

            if enqueue_links(self._open_links()):
                query = (
                    self._stream(links_folder.uri())
                    .writeStream.foreachBatch(
                        lambda batch_df, _: enqueue_links(self._land(batch_df))
                    )
                    .start(checkpointLocation=f"{scratch.path}/checkpoint")
                )
                try:
                    query.processAllAvailable()
                finally:
                    query.stop()
        return not self._has_failed

    def _stream(self, links_uri: str) -> DataFrame:
        return self._attempt.spark.readStream.load(
            format=PriceFeed.name(),
            service=json.dumps(asdict(self._feed.service)),
            links=links_uri,
            pagesPerBatch=self._feed.pages_per_commit,
        )

    def _open_links(self) -> list[PageLink]:
        """Return each chain's next link: its start URL, or where an earlier pass stopped."""
        landed_df = self._fetches().filter("readable")
        chain = col("page_id") - self._attempt.page_id(lit(0), self._chains)
        links_df = landed_df.select(col("page_no") + 1, chain, "next_page_link").toDF(
            *PageLink._fields
        )
        pending_df = (
            links_df.dropna()
            .join(landed_df, "page_url", "left_anti")
            .select(*PageLink._fields)
        )
        processed_urls = self._settled({start.page_url for start in self._starts})
        return _get_pending_links(
            [*self._starts, *map(PageLink._make, pending_df.collect())], processed_urls
        )

    def _land(self, batch_df: DataFrame) -> list[PageLink]:
        """Commit the new pages in a micro-batch and return the links still to be fetched."""
        metadata_columns = {
            "page_id": self._attempt.page_id(col("chain"), self._chains),
            "currency_code": lit(self._currency),
            "start_urls": lit(len(self._starts)),
            "readable": isnotnull("item_count"),
        }
        with Scratch(self._attempt.spark) as scratch:
            # Materialize before any other action so that each page is requested only once.
            batch_df = scratch.keep(batch_df.withColumns(metadata_columns))
            metadata_rows = sorted(
                batch_df.drop("body").collect(), key=lambda row: -row.page_id
            )
            processed_urls = self._settled(
                {url for f in metadata_rows for url in (f.page_url, f.next_page_link)}
            )
            new_fetches = {
                fetch.page_url: fetch
                for fetch in metadata_rows
                if fetch.page_url not in processed_urls
            }
            ids_df = self._column_of(
                (fetch.page_id for fetch in new_fetches.values()), page_id=LONG
            )
            fetches_df = batch_df.join(ids_df, "page_id")
            self._attempt.commit(
                fetches_df.drop("body").coalesce(1), fetches_df.filter("readable")
            )
        self._has_failed |= not all(fetch.readable for fetch in new_fetches.values())
        links = (
            PageLink(f.page_no + 1, f.chain, f.next_page_link)
            for f in new_fetches.values()
        )
        return _get_pending_links(links, processed_urls | new_fetches.keys())

    def _settled(self, urls: Iterable[str | None]) -> set[str]:
        """Return the subset of `urls` that have already landed or have failed in this pass."""
        is_processed = col("readable") | (col("pass_no") == self._attempt.pass_no)
        matched_df = self._fetches().join(
            self._column_of(urls, page_url=STRING), "page_url"
        )
        return {
            url
            for (url,) in matched_df.filter(is_processed).select("page_url").collect()
        }

    def _fetches(self) -> DataFrame:
        return self._attempt.fetches().filter(col("currency_code") == self._currency)

    def _column_of(self, values: Iterable, **column) -> DataFrame:
        """Build a single-column broadcast DataFrame. Expects only a few values per chain."""
        return broadcast(
            create_local_dataframe(
                self._attempt.spark, zip(values), build_schema(**column)
            )
        )


def _get_pending_links(
    links: Iterable[PageLink], processed_urls: Collection[str]
) -> list[PageLink]:
    """Return the links to unprocessed URLs, deduplicated by URL.

    Chain numbers are reassigned within each `page_no` so that they, and the page ids derived from
    them, follow URL order.
    """
    pending = (
        link for link in links if link.page_url and link.page_url not in processed_urls
    )
    by_chain = sorted(
        {link.page_url: link for link in sorted(pending, reverse=True)}.values()
    )
    by_url = sorted(by_chain, key=lambda link: (link.page_no, link.page_url))
    return [link._replace(chain=other.chain) for link, other in zip(by_url, by_chain)]
