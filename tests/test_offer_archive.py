"""Tests for full and incremental loads of the offer archive."""

import pytest
from pyspark.sql.functions import col

from ratebook.plans.offer_archive import (
    read_archived_intervals,
    extend_archive,
    read_snapshot_offers,
)
from ratebook.sources.inputs import read_table
from tests.support import assert_matches_duckdb, item, values


def test_intervals_close_when_offer_is_repriced_or_unlisted(table, store):
    hourly = [
        item(0, "m", rate, snapshot=n)
        for n, rate in zip("1234", ["1", "1.0", None, None])
    ]
    reserved = [item(1, "m", "9", snapshot=n, reservation_term="1 Year ") for n in "13"]
    # The invalid price is synthetic. Its snapshot has no valid items, so the timeline excludes it.
    extend_archive(
        store, table("feed_items", *hourly, *reserved, item(0, "m", "?", snapshot="5"))
    )
    columns = [
        "reservation_term",
        "from_snapshot_id",
        "to_snapshot_id",
        "retail_price",
        "end_reason",
    ]
    assert values(read_archived_intervals(store), *columns) == [
        (None, "1", "3", 1, "repriced"),
        (None, "3", None, None, None),
        ("1 year", "1", "2", 9, "unlisted"),
        ("1 year", "3", "4", 9, "unlisted"),
    ]
    assert values(read_snapshot_offers(store, "2"), "retail_price") == [(1,)]
    assert values(store.rejected_items.read(), "retail_price") == [("?",)]


def test_extend_archive_is_incremental_and_idempotent(spark, data_root, store):
    data_dir = f"{data_root}/sf0.01"
    items = read_table(spark, data_dir, "feed_items")
    snapshot_id = col("snapshot_id")
    extend_archive(store, items.filter(snapshot_id <= "202604"))
    closed_folders = [
        folder
        for folder in store.offer_archive.version().folders
        if "open" not in folder
    ]
    extend_archive(store, items.filter(snapshot_id > "202604"))
    version = store.offer_archive.version()
    extend_archive(store, items)
    assert (
        store.offer_archive.version() == version
        and {*version.folders} > {*closed_folders} != set()
    )
    assert_matches_duckdb(read_archived_intervals(store), "archive_offers", data_dir)


def test_failed_write_is_retryable_and_out_of_order_snapshot_is_rejected(
    table, store, monkeypatch
):
    def make_snapshot_items(snapshot: str):
        return table("feed_items", item(amount=snapshot, snapshot=snapshot))

    extend_archive(store, make_snapshot_items("1"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.offer_archive, "replace_partitions", lambda df: 1 / 0)
        extend_archive(store, make_snapshot_items("3"))
    extend_archive(store, make_snapshot_items("3"))
    with pytest.raises(ValueError, match="gone past"):
        extend_archive(store, make_snapshot_items("2"))
    assert values(read_archived_intervals(store), "retail_price") == [(1,), (3,)]
