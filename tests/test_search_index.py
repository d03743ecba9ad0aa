"""Test that indexed search matches a full scan, even after later loads make the index stale."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ratebook.operators import search
from ratebook.plans.maintenance import maintain
from ratebook.plans.search_index import (
    batch_search,
    get_indexed_currencies,
    refresh_search_index,
    search_prices,
)
from ratebook.sources.store import PriceStore
from tests.support import price, values, measure_work


@pytest.fixture
def disks(table, store):
    """Return a callable that searches the store for "D_sk" in USD (search 0) and EUR (search 1)."""
    search_rows = [
        {"search_id": search_id, "search_text": "D_sk", "currency_code": currency}
        for search_id, currency in enumerate(["usd ", "EUR"])
    ]
    searches_df = table("price_searches", *search_rows)
    return lambda: values(
        batch_search(store, searches_df), "search_id", "hit_rank", "meter_id"
    )


def test_search_reflects_merge_and_refresh_reads_only_stale_currency(
    prices, store, disks
):
    eur_row = price("a", currency="EUR", sku_name="Disk")
    store.prices.replace(
        prices(eur_row, price("a", sku_name="Disk"), price("b", sku_name="disk"))
    )
    refresh_search_index(store)
    updates_df = prices(
        price("a", sku_name="Tape"), price("c", amount=2, meter_name="Big desk")
    )
    store.prices.merge(updates_df, col("currency_code") == "USD")
    expected = [(0, 1, "c"), (0, 2, "b"), (1, 1, "a")]
    assert get_indexed_currencies(store) == {"EUR"} and disks() == expected
    assert values(search_prices(store, "d_sk"), "meter_id") == [("b",), ("c",)]

    for file in Path(store.prices.path).glob("*/currency_code=EUR/*.parquet"):
        file.write_text("corrupted for the test, so that any read of it fails")
    refresh_search_index(store)
    assert maintain(store) == []
    assert get_indexed_currencies(store) == {"EUR", "USD"} and disks() == expected
    assert values(store.search_names.read(), "name") == [
        ("big desk",),
        ("disk",),
        ("tape",),
    ]
    version_before = store.name_holders.version()
    refresh_search_index(store)
    assert store.name_holders.version() == version_before


def test_search_excludes_deleted_names_and_currencies(prices, store, disks):
    store.prices.replace(
        prices(price(sku_name="Disk"), price(currency="EUR", sku_name="Disk"))
    )
    refresh_search_index(store)
    store.prices.replace(prices(price(), price(currency="")))
    refresh_search_index(store)
    assert get_indexed_currencies(store) == {"USD", ""} and disks() == []


@pytest.mark.parametrize("stopped_at", ["name_postings", "search_names"])
def test_interrupted_refresh_recovers_on_retry(
    prices, store, disks, monkeypatch, stopped_at
):
    def fail_write(df):
        raise OSError("power cut")

    store.prices.replace(prices(price(sku_name="Disk")))
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(getattr(store, stopped_at), "add", fail_write)
        refresh_search_index(store)
    assert get_indexed_currencies(store) == set()
    refresh_search_index(store)
    assert get_indexed_currencies(store) == {"USD"} and disks() == [(0, 1, "m")]


def test_indexed_search_matches_full_scan_and_shuffles_fewer_rows(
    spark, data_root, tmp_path
):
    store = PriceStore(spark, str(tmp_path), f"{data_root}/sf0.01")
    refresh_search_index(store)
    assert search_prices(store, None).isEmpty()
    args = "K[48] g_", "eur ", 7
    indexed = search_prices(store, *args)
    scanned = search.search_prices(store.prices.read(), *args)
    rows_shuffled = [
        measure_work(spark, df.collect).rows_shuffled for df in (indexed, scanned)
    ]
    assert indexed.collect() == scanned.collect() and indexed.count() == 7
    assert rows_shuffled[0] < rows_shuffled[1] / 20
