"""A snapshot download attempt that can be interrupted and resumed any number of times.

Pages are committed in steps. Each step is written to a staging directory with its fetch log, then
moved into the landing zone with one rename per currency. A page has therefore landed if and only
if the log says so, and the landing zone holds all the state needed to resume a download:

    _downloads/202702/1801472400-0001.json
    snapshot_id=202702/currency_code=USD/attempt=1801472400/step-5f0c1d2e/part-*.json
    snapshot_id=202702/currency_code=USD/attempt=1801472400/step-5f0c1d2e/_fetches/part-*.parquet
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ratebook.functions.times import as_utc, time_literal
from ratebook.schemas import BOOLEAN, INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from ratebook.session import run_concurrently
from ratebook.sources.folders import Folder, generate_run_scoped_name
from ratebook.sources.landing import (
    BEGUN,
    COMPLETE,
    land_pages,
    get_latest_attempt,
    read_attempts,
)
from ratebook.sources.local import create_local_dataframe

# `readable` means the page has landed. Only failed fetches may store a `body` here.
FETCHES = build_schema(
    page_id=LONG,
    currency_code=STRING,
    page_url=STRING,
    page_no=INT,
    start_urls=INT,
    fetched_utc=TIMESTAMP_NTZ,
    requests=INT,
    readable=BOOLEAN,
    item_count=INT,
    next_page_link=STRING,
    body=STRING,
)
_FETCH_LOG_SCHEMA = build_schema(
    FETCHES, snapshot_id=STRING, is_start=BOOLEAN, pass_no=INT
)
_PAGE_ID_BITS = 31


@dataclass(frozen=True)
class Attempt:
    """One pass of a download attempt, identified by the 1-based `pass_no`.

    The `on_begin` callback receives the currencies being started.
    """

    spark: SparkSession
    landing_dir: str
    snapshot_id: str
    currencies: list[str]
    number: int
    pass_no: int
    started: datetime
    on_begin: Callable[[Sequence[str]], None]

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        landing_dir: str,
        snapshot_id: str,
        currencies: list[str],
        now: datetime,
        resume: bool = False,
        on_begin: Callable[[Sequence[str]], None] = lambda currencies: None,
    ) -> "Attempt":
        """Start a new attempt or, with `resume`, continue the snapshot's latest attempt, if any."""
        passes_dir = Folder(spark, f"{landing_dir}/_downloads/{snapshot_id}")
        started = as_utc(now)
        latest_file = passes_dir.last_matching("*.json")
        number, pass_no = map(
            int, (latest_file or "0-0").removesuffix(".json").split("-")
        )
        if not (resume and latest_file):
            epoch_seconds = int((started - datetime(1970, 1, 1)).total_seconds())
            number = max(
                epoch_seconds, number + 1, get_latest_attempt(spark, landing_dir) + 1
            )
            pass_no = 0
        elif (
            original_currencies := json.loads(passes_dir.read_text(latest_file))
        ) != currencies:
            raise ValueError(
                f"this download can only be resumed for {original_currencies}"
            )
        passes_dir.create_text(
            f"{number:010d}-{pass_no + 1:04d}.json", json.dumps(currencies)
        )
        return cls(
            spark,
            landing_dir,
            snapshot_id,
            currencies,
            number,
            pass_no + 1,
            started,
            on_begin,
        )

    def page_id(self, chain: Column, num_chains: int) -> Column:
        """Build a page ID that sorts by attempt, then `page_no`, then the 0-based `chain` index."""
        return (
            (self.number << _PAGE_ID_BITS)
            + col("page_no").cast("long") * num_chains
            + chain
        )

    def begin(self, currencies: Sequence[str]) -> None:
        """Mark the currencies as in progress. Loads skip them until `complete` is called."""
        self._mark(currencies, BEGUN)
        self.on_begin(currencies)

    def complete(self, currencies: Sequence[str]) -> None:
        """Mark the currencies as fully downloaded."""
        self._mark(currencies, COMPLETE)

    def unfinished(self) -> list[str]:
        """Return the incomplete currencies in order. Only the first has been started."""
        return [
            code for code in self.currencies if not self._folder(code).exists(COMPLETE)
        ]

    def commit(self, fetches: DataFrame, pages: DataFrame) -> None:
        """Write `pages` to the landing zone and log all `fetches`.

        `pages` holds the readable `FETCHES` rows with their bodies. Each page includes its pull's
        `start_urls` count so that a stream can determine what is still pending.
        """
        step = generate_run_scoped_name("step")
        landing_zone = Folder(self.spark, self.landing_dir)
        staging_dir = f"_staging/{step}"
        log_writer = (
            self._stamped(fetches).withColumn("currency", col("currency_code")).write
        )
        run_concurrently(
            self.spark,
            lambda: log_writer.parquet(
                f"{self.landing_dir}/{staging_dir}/log", partitionBy="currency"
            ),
            lambda: land_pages(
                self._stamped(pages),
                f"{self.landing_dir}/{staging_dir}/pages",
                attempt=self.number,
            ),
        )
        for currency in self.currencies:
            log_dir = f"{staging_dir}/log/currency={currency}"
            partition_dir = self._name(currency)
            if landing_zone.exists(log_dir):
                landing_zone.rename(
                    log_dir, f"{staging_dir}/pages/{partition_dir}/_fetches"
                )
                landing_zone.rename(
                    f"{staging_dir}/pages/{partition_dir}", f"{partition_dir}/{step}"
                )
        landing_zone.remove_if_own(staging_dir)

    def fetches(self) -> DataFrame:
        """Return the committed `FETCHES` rows from all passes, each with its `pass_no`."""
        pattern = f"{self._name('*')}/step-*/_fetches/*.parquet"
        if not Folder(self.spark, self.landing_dir).last_matching(pattern):
            return create_local_dataframe(self.spark, [], _FETCH_LOG_SCHEMA)
        return self.spark.read.schema(_FETCH_LOG_SCHEMA).parquet(
            f"{self.landing_dir}/{pattern}"
        )

    def pages(self) -> DataFrame:
        """Return all landed pages, including those of incomplete currencies."""
        folders = Folder(self.spark, self.landing_dir).matching(self._name("*"))
        return read_attempts(self.spark, self.landing_dir, folders)

    def _stamped(self, fetches: DataFrame) -> DataFrame:
        metadata_columns = {
            "fetched_utc": coalesce("fetched_utc", time_literal(self.started)),
            "snapshot_id": lit(self.snapshot_id),
            "is_start": col("page_no") == 1,
            "pass_no": lit(self.pass_no),
        }
        return fetches.to(FETCHES).withColumns(metadata_columns)

    def _mark(self, currencies: Sequence[str], marker: str) -> None:
        for folder in map(self._folder, currencies):
            if not folder.exists(marker):
                folder.create_text(marker, "")

    def _folder(self, currency: str) -> Folder:
        return Folder(self.spark, f"{self.landing_dir}/{self._name(currency)}")

    def _name(self, currency: str) -> str:
        return f"snapshot_id={self.snapshot_id}/currency_code={currency}/attempt={self.number}"


class PageSource(Protocol):
    """Interface for downloading the pages of a monthly snapshot."""

    def download(self, attempt: Attempt) -> None:
        """Follow pagination links and fetch each page once, skipping pages already landed.

        Currencies are processed in order. A currency fails if it has no start page or any fetch
        fails; its remaining chains finish, but later currencies are not started.
        """
