"""Replay externally captured price service pages from a response log or plain files.

All responses are already available, so links need not be fetched one by one. Metadata alone
determines which responses a client would have accepted. The bodies are then written straight from
the scan to the landing zone, in bounded batches of files and without a shuffle.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    every,
    expr,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from ratebook.operators.groups import get_first_per_group, get_top_n_per_group
from ratebook.operators.links import with_page_numbers
from ratebook.operators.pages import scan_pages
from ratebook.schemas import FEED_PAGES_SCHEMA, LONG, build_schema
from ratebook.sources.attempts import Attempt
from ratebook.sources.feed import REQUESTS_PER_FETCH, TIMEOUT_SECONDS
from ratebook.sources.scratch import Scratch

# Approximate number of pages per commit, or up to half a terabyte of bodies.
PAGES_PER_STEP = 1_000_000

_URL_KEY = ["currency_code", "page_url"]
# A response's file path hash and row index, which distinguish even exact duplicates.
_POSITION_COLUMNS = ["file", "row"]
_RESPONSE_SCHEMA = build_schema(FEED_PAGES_SCHEMA, file=LONG, row=LONG)


class SavedPages(ABC):
    """Base class for page sources that replay a download from saved responses."""

    requests_per_fetch: int

    @abstractmethod
    def answers(self, spark: SparkSession) -> DataFrame:
        """Return the responses with their `file` and `row`; `page_id` orders them within a URL."""

    def facts(self, responses_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return one metadata row per response, keeping the body only if it is unreadable."""
        return scratch.keep(
            get_first_per_group(
                scan_pages(responses_df), ["page_id"], _POSITION_COLUMNS
            )
        )

    def download(self, attempt: Attempt) -> None:
        """See `PageSource`."""
        responses_df = self.answers(attempt.spark)
        landed_df = attempt.fetches().filter("readable")
        responses_df = responses_df.to(_RESPONSE_SCHEMA).filter(
            col("currency_code").isin(attempt.currencies)
        )
        with Scratch(attempt.spark) as scratch:
            outcomes_df = self._outcomes(self.facts(responses_df, scratch), landed_df)
            reachable_df = scratch.keep(with_page_numbers(outcomes_df))
            by_currency = reachable_df.groupBy("currency_code")
            pull_stats = by_currency.agg(
                every("readable"), count_if("is_start")
            ).collect()
            readable_currencies = {
                currency for currency, all_readable, _ in pull_stats if all_readable
            }
            completed = list(
                takewhile(
                    lambda currency: currency in readable_currencies, attempt.currencies
                )
            )
            started = attempt.currencies[: len(completed) + 1]
            attempt.begin(started)
            is_started = col("currency_code").isin(started)
            num_chains = sum(n for *_, n in pull_stats)
            new_df = reachable_df.filter(is_started & (col("requests") > 0))
            fetches_df = scratch.keep(
                _with_page_ids(new_df, landed_df, attempt, num_chains)
            )
            start_counts = (
                when(col("currency_code") == code, n) for code, _, n in pull_stats
            )
            responses_df = responses_df.withColumn(
                "start_urls", coalesce(*start_counts, lit(0))
            )
            _commit_in_batches(attempt, fetches_df, responses_df.filter(is_started))
        attempt.complete(completed)

    def _outcomes(self, metadata_df: DataFrame, landed_df: DataFrame) -> DataFrame:
        """Return the simulated fetch outcome and the number of `requests` for each URL.

        Landed pages need no requests. A linked URL with no saved response fails in the same way as
        one whose responses are all unreadable.
        """
        max_requests = self.requests_per_fetch
        attempted_df = get_top_n_per_group(
            metadata_df, _URL_KEY, ["page_id"], max_requests, "requests"
        )
        known_df = attempted_df.drop("page_id", "is_start").unionByName(
            landed_df.selectExpr(
                *_URL_KEY, "readable", "next_page_link", "0 AS requests"
            ),
            allowMissingColumns=True,
        )
        linked_df = known_df.selectExpr(
            "currency_code", "next_page_link AS page_url"
        ).dropna()
        candidates_df = known_df.unionByName(linked_df, allowMissingColumns=True)
        best_df = get_first_per_group(
            candidates_df, _URL_KEY, [desc_nulls_last("readable"), "requests"]
        )
        start_urls_df = (
            metadata_df.filter("is_start").select(*_URL_KEY, "is_start").distinct()
        )
        return (
            best_df.withColumn(
                "requests", expr(f"if(readable, requests, {max_requests})")
            )
            .join(start_urls_df, _URL_KEY, "left")
            .fillna(False, ["is_start", "readable"])
        )


@dataclass(frozen=True)
class ResponseLog(SavedPages):
    """A Parquet log of the service's responses to successive requests for each URL.

    Simulates a client with the given timeout and request limit. For each reachable URL, it takes
    the first response within that limit that is on time, has no HTTP error and is a readable page.
    """

    responses: DataFrame
    timeout_seconds: float = TIMEOUT_SECONDS
    requests_per_fetch: int = REQUESTS_PER_FETCH

    def answers(self, spark: SparkSession) -> DataFrame:
        within_timeout = zeroifnull("wait_ms") <= 1000 * self.timeout_seconds
        return self.responses.select(
            *_URL_KEY,
            "is_start",
            col("response_id").alias("page_id"),
            when((col("http_status") < 400) & within_timeout, col("body")).alias(
                "body"
            ),
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.row_index").alias("row"),
        )


@dataclass(frozen=True)
class PageFiles(SavedPages):
    """A folder with one raw JSON response per page.

    Files are named `<currency>/<n>.json`, with an optional prefix before the number, and numbered
    from 1 in pagination order. A missing file leaves a dangling link and a corrupt file is an
    unreadable page; either fails only its own currency.
    """

    folder: str
    requests_per_fetch = 1

    def answers(self, spark: SparkSession) -> DataFrame:
        files_df = spark.read.text(
            self.folder,
            wholetext=True,
            recursiveFileLookup=True,
            pathGlobFilter="*.json",
        ).selectExpr("_metadata.file_path AS page_url", "value AS body")
        return files_df.selectExpr(
            "*",
            "split_part(page_url, '/', -2) AS currency_code",
            "xxhash64(page_url) AS page_id",
            "xxhash64(page_url) AS file",
            "0L AS row",
        )

    def facts(self, responses_df: DataFrame, scratch: Scratch) -> DataFrame:
        """Return page metadata, taking each URL from the previous page's link or the file path."""
        file_number = expr(
            r"try_cast(regexp_extract(page_url, r'(\d+)\.json$') AS INT)"
        )
        files_df = (
            super()
            .facts(responses_df, scratch)
            .withColumn("number", file_number)
            .dropna(subset="number")
        )
        links_df = files_df.selectExpr(
            "currency_code", "number + 1 AS number", "next_page_link AS link"
        )
        url_columns = {
            "page_url": coalesce("link", "page_url"),
            "is_start": col("number") == 1,
        }
        return files_df.join(links_df, ["currency_code", "number"], "left").withColumns(
            url_columns
        )


def _with_page_ids(
    new: DataFrame, landed_df: DataFrame, attempt: Attempt, num_chains: int
) -> DataFrame:
    """Assign new fetches the ids not used by landed pages, in URL order within each `page_no`.

    Each page has one next-page link, so no `page_no` has more pages than there are chains.
    """

    def with_rank(df: DataFrame, *order_by: str) -> DataFrame:
        window = Window.partitionBy("page_no").orderBy(*order_by)
        return df.withColumn("rank", row_number().over(window) - 1)

    slots_df = with_rank(
        new.select("page_no").union(landed_df.select("page_no")), "page_no"
    )
    ids_df = slots_df.select(
        "page_no", attempt.page_id(col("rank"), num_chains).alias("page_id")
    )
    unused_ids_df = with_rank(ids_df.join(landed_df, "page_id", "left_anti"), "page_id")
    return with_rank(new, *_URL_KEY).join(unused_ids_df, ["page_no", "rank"])


def _commit_in_batches(
    attempt: Attempt, fetches_df: DataFrame, responses_df: DataFrame
) -> None:
    """Commit in batches, each scanning only its own files and broadcasting its page positions."""
    num_batches = math.ceil(fetches_df.count() / PAGES_PER_STEP)
    for batch_index in range(num_batches):
        in_batch = pmod(zeroifnull("file"), num_batches) == batch_index
        batch_df = fetches_df.filter(in_batch)
        positions_df = batch_df.filter("readable").select(
            *_POSITION_COLUMNS, "page_id", "page_url", "page_no"
        )
        # A batch is too large to broadcast only if individual files hold millions of pages.
        if batch_df.count() <= 2 * PAGES_PER_STEP:
            positions_df = broadcast(positions_df)
        attempt.commit(
            batch_df,
            responses_df.filter(in_batch)
            .drop("page_id", "page_url")
            .join(positions_df, _POSITION_COLUMNS),
        )
