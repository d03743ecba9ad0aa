"""The store's search index, refreshed incrementally per currency.

Names are shared by all currencies and rarely change, so the trigram tables are append-only. A
currency's `name_holders` partition is overwritten after its prices change. Until then, searches in
that currency fall back to the price table, so results are never stale.
"""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratebook.operators import search
from ratebook.operators.trigrams import TrigramIndex
from ratebook.schemas import BASE_CURRENCY, PRICE_SEARCHES_SCHEMA, STRING, build_schema
from ratebook.session import run_concurrently
from ratebook.sources.copies import CopyState
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.store import PriceStore

# Maximum meter ids a search pushes down to the price scan. A higher limit scans the whole currency.
_MAX_LISTED_METERS = 1000


def refresh_search_index(store: PriceStore) -> None:
    """Index the currencies whose prices changed since the last refresh, without reading the others.

    A name is recorded after its trigrams, and a currency after both, so rerunning recovers from an
    interruption at any point.
    """
    store.write_seeds("retail_prices")
    state = _get_index_state(store)
    if not state.behind:
        return
    known_names = store.search_names.read()
    index_delta, name_holders = search.SearchIndex.of(
        state.other_prices(), known_names=known_names
    )
    # Add a null-name row per currency, so its partition is overwritten even if no names remain.
    placeholders = create_local_dataframe(
        store.spark, zip(state.behind), build_schema(currency_code=STRING)
    )
    name_holders = name_holders.unionByName(placeholders, allowMissingColumns=True)
    run_concurrently(
        store.spark,
        lambda: store.name_postings.add(index_delta.postings),
        lambda: store.trigram_counts.add(index_delta.counts),
        lambda: store.name_holders.replace_partitions(name_holders),
    )
    store.search_names.add(index_delta.names)
    state.record_refresh()


def batch_search(store: PriceStore, searches: DataFrame) -> DataFrame:
    """Return ranked hits for a batch of searches, indexing missing or stale data on the fly."""
    state, hit_dfs = _get_index_state(store), []
    if state.current:
        hit_dfs.append(_read_index(store, state.current).search(searches))
    if state.behind or not state.current:
        hit_dfs.append(search.batch_search(state.other_prices(), searches))
    return reduce(DataFrame.union, hit_dfs)


def search_prices(
    store: PriceStore,
    query: str | None,
    currency: str = BASE_CURRENCY,
    limit: int = search.DEFAULT_MAX_ROWS,
) -> DataFrame:
    """Run one search, using the index where possible to prune the scan to the matching meters."""
    state = _get_index_state(store)
    currency = currency.rstrip(" ").upper()
    prices = state.prices()
    if limit <= _MAX_LISTED_METERS and currency in state.current:
        searches = create_local_dataframe(
            store.spark, [(0, query, currency, limit)], PRICE_SEARCHES_SCHEMA
        )
        hits = _read_index(store, [currency]).search(searches).collect()
        prices = prices.filter(col("meter_id").isin([hit.meter_id for hit in hits]))
    return search.search_prices(prices, query, currency, limit)


def get_indexed_currencies(store: PriceStore) -> set[str]:
    """Return the currencies for which the index is up to date."""
    return _get_index_state(store).current


def _read_index(store: PriceStore, currencies: Collection[str]) -> search.SearchIndex:
    name_holders = store.name_holders.read().filter(
        col("currency_code").isin(*currencies)
    )
    trigram_counts = (
        store.trigram_counts.read()
        .groupBy("trigram")
        .agg(F.sum("holders").alias("holders"))
    )
    trigram_index = TrigramIndex(
        store.search_names.read(), store.name_postings.read(), trigram_counts
    )
    return search.SearchIndex(trigram_index, name_holders)


def _get_index_state(store: PriceStore) -> CopyState:
    return CopyState(store.name_holders, store.prices)
