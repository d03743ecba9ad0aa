"""Load a month's landed JSON pages into the price table, the snapshot map and the run ledger.

Every write is idempotent, and a run is closed only after its prices and keys are written. A load
that crashes at any point therefore leaves readable tables and RUNNING runs, and can be recovered
by rerunning it.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from ratebook.functions.times import snapshot_id_at, time_literal, utc_now
from ratebook.operators import ledger
from ratebook.operators.items import ITEM_POSITION_COLUMNS, rejected_items, cast_items
from ratebook.operators.merge import (
    CHUNK_SIZE,
    validate_chunk_size,
    deduplicate_skewed_keys,
    latest_rows,
)
from ratebook.operators.pages import extract_items, unreadable_pages
from ratebook.operators.pulls import validate_pages, validate_pulls
from ratebook.plans.load_counts import counted
from ratebook.schemas import (
    DEFAULT_CURRENCIES,
    FAILED,
    LONG,
    PULLS,
    SUCCEEDED,
    STRING,
    build_schema,
)
from ratebook.session import run_concurrently
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.scratch import Scratch
from ratebook.sources.store import PriceStore

log = logging.getLogger(__name__)

Clock = Callable[[], datetime]

_RUN_RESULT_SCHEMA = build_schema(PULLS, status=STRING, item_count=LONG)


class Outcome(NamedTuple):
    """The result of one currency's run. `problem` is None if it succeeded."""

    currency: str
    item_count: int = 0
    problem: str | None = None

    @property
    def status(self) -> str:
        """The status to record in the run ledger."""
        return FAILED if self.problem else SUCCEEDED

    def __str__(self) -> str:
        result = (
            f"{FAILED}, {self.problem}" if self.problem else f"{self.item_count} items"
        )
        return f"{self.currency}: {result}"


def load_snapshot(
    store: PriceStore,
    pages: DataFrame,
    currencies: Sequence[str] = DEFAULT_CURRENCIES,
    *,
    chunk_size: int = CHUNK_SIZE,
    clock: Clock = utc_now,
) -> list[Outcome]:
    """Load the snapshot for the clock's month. Entry point for scheduled and manual runs."""
    currencies = validate_currencies(currencies)
    load = SnapshotLoad(store, snapshot_id_at(clock()), chunk_size, clock)
    load.prepare()
    return load.run(pages, currencies)


def validate_currencies(currencies: Sequence[str]) -> list[str]:
    """Normalize and deduplicate currency codes, preserving order. At least one is required."""
    normalized = list(
        dict.fromkeys(currency.strip().upper() for currency in currencies)
    )
    if isinstance(currencies, str) or not normalized or "" in normalized:
        raise ValueError(
            f"expected a list of one or more currency codes, not {currencies!r}"
        )
    return normalized


@dataclass(frozen=True)
class SnapshotLoad:
    """The steps for loading one snapshot into a store."""

    store: PriceStore
    snapshot_id: str
    chunk_size: int = CHUNK_SIZE
    clock: Clock = utc_now

    def __post_init__(self) -> None:
        validate_chunk_size(self.chunk_size)

    def prepare(self) -> None:
        """Log the call to the diagnostics table and mark hung runs from earlier calls as failed.

        Neither step is required for the load, so errors are logged rather than raised.
        """
        store, now = self.store, self.clock()
        run_concurrently(
            store.spark,
            partial(
                _try_to,
                store.diagnostics.update,
                ledger.log_call,
                "price_snapshot",
                now,
            ),
            partial(_try_to, store.runs.update, ledger.expire_hung_runs, now),
        )

    def run(self, pages: DataFrame, currencies: Sequence[str]) -> list[Outcome]:
        """Load currencies in order, stopping at the first one with incomplete or invalid data.

        That currency is marked FAILED and is not merged, and later ones are never started. On an
        exception, all unfinished runs of the snapshot are marked FAILED before it is re-raised.
        """
        currencies = validate_currencies(currencies)
        try:
            # The first currency always starts. Which others start is known only after all are
            # validated, and they are then merged in a single job rather than sequentially.
            self.open_runs(currencies[:1])
            with Scratch(self.store.spark) as scratch:
                validated_pages = validate_pages(
                    pages.filter(self._is_pull_of(currencies))
                )
                with counted(self.store, "snapshot", validated_pages) as counted_pages:
                    parsed_pages = scratch.keep(counted_pages, compression="zstd")
                results = self._check(parsed_pages, currencies)
                self.open_runs([result.currency for result in results[1:]])
                self._write(parsed_pages, results)
            self.close_runs(results)
        except Exception:
            self.abort()
            raise
        return results

    def open_runs(self, currencies: Sequence[str]) -> None:
        """Mark the currencies' runs as RUNNING, replacing any earlier attempt."""
        if currencies:
            keys = [(self.snapshot_id, currency) for currency in currencies]
            pulls = create_local_dataframe(self.store.spark, keys, PULLS)
            self.store.runs.update(ledger.start_runs, pulls, self.clock())

    def close_runs(self, results: Sequence[Outcome]) -> None:
        """Record the final status and item count of open runs."""
        rows = [
            (self.snapshot_id, run.currency, run.status, run.item_count)
            for run in results
        ]
        results_df = create_local_dataframe(self.store.spark, rows, _RUN_RESULT_SCHEMA)
        self.store.runs.update(ledger.finish_runs, results_df, self.clock())
        log.info("Snapshot %s: %s", self.snapshot_id, "; ".join(map(str, results)))

    def abort(self) -> None:
        """Mark the snapshot's unfinished runs as FAILED without masking the original exception."""
        try:
            self.store.runs.update(
                ledger.fail_running_runs, self.snapshot_id, self.clock()
            )
        except Exception:
            log.exception(
                "Could not mark the runs of snapshot %s as failed", self.snapshot_id
            )

    def _is_pull_of(self, currencies: Sequence[str]) -> Column:
        return (col("snapshot_id") == self.snapshot_id) & col("currency_code").isin(
            currencies
        )

    def _check(
        self, parsed_pages: DataFrame, currencies: Sequence[str]
    ) -> list[Outcome]:
        """Collect one summary row per currency and return results through the first failure."""
        pulls = validate_pulls(parsed_pages, self.chunk_size).collect()
        summaries = {
            pull.currency_code: (pull.item_count, pull.problem) for pull in pulls
        }
        results = []
        for currency in currencies:
            item_count, problem = summaries.get(currency, (0, "no_pages"))
            if problem:
                return [*results, Outcome(currency, problem=problem)]
            results.append(Outcome(currency, item_count))
        return results

    def _write(self, parsed_pages: DataFrame, results: Sequence[Outcome]) -> None:
        """Merge the valid currencies and quarantine the failed one's invalid items and pages."""
        store, writes = self.store, []
        if valid_currencies := [
            result.currency for result in results if not result.problem
        ]:
            is_valid = col("currency_code").isin(valid_currencies)
            items = deduplicate_skewed_keys(
                cast_items(extract_items(parsed_pages.filter(is_valid))),
                self.chunk_size,
            )
            updates = items.withColumn("last_seen_utc", time_literal(self.clock()))
            merge_fn = partial(latest_rows, chunk_size=self.chunk_size)
            writes.append(
                partial(
                    store.prices.merge,
                    updates,
                    is_valid,
                    merge_fn,
                    ITEM_POSITION_COLUMNS,
                )
            )
            writes.append(
                partial(
                    store.snapshot_map.merge, items, self._is_pull_of(valid_currencies)
                )
            )
            writes.append(
                partial(store.places.merge, items, self._is_pull_of(valid_currencies))
            )
        if results[-1].problem:
            failed_run_pages = parsed_pages.filter(
                col("currency_code") == results[-1].currency
            )
            invalid_items = rejected_items(extract_items(failed_run_pages))
            writes.append(partial(store.rejected_items.add_missing, invalid_items))
            writes.append(
                partial(
                    store.rejected_pages.add_missing, unreadable_pages(failed_run_pages)
                )
            )
        run_concurrently(store.spark, *writes)


def build_load_report(
    store: PriceStore,
    snapshot_id: str,
    seen_at: datetime,
    currencies: DataFrame | None = None,
) -> DataFrame:
    """Summarize the store after the load at `seen_at`, for `currencies` or all that have prices."""
    in_snapshot = col("snapshot_id") == snapshot_id
    snapshot_keys = store.snapshot_map.read().filter(in_snapshot).distinct()
    key_counts = snapshot_keys.groupBy("currency_code").agg(
        count("*").alias("mapped_keys")
    )
    runs = store.runs.read().filter(in_snapshot)
    runs = runs.select("currency_code", "status", "started_utc", "item_count")
    price_stats = (
        store.prices.read()
        .groupBy("currency_code")
        .agg(
            count("*").alias("price_rows"),
            count_if(col("last_seen_utc") == time_literal(seen_at)).alias(
                "refreshed_rows"
            ),
            F.sum("retail_price").alias("price_sum"),
        )
    )
    return (
        (
            price_stats
            if currencies is None
            else currencies.join(price_stats, "currency_code", "left")
        )
        .join(key_counts, "currency_code", "left")
        .fillna(0, ["price_rows", "refreshed_rows", "mapped_keys"])
        .join(runs, "currency_code", "left")
    )


def _try_to(
    update: Callable[..., None], change: Callable[..., DataFrame], *arguments
) -> None:
    try:
        update(change, *arguments)
    except Exception:
        log.exception("%s failed; the load goes on", change.__name__)
