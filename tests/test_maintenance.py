"""Tests for partition-scoped merges, compaction and store cleanup."""

from pathlib import Path

import pytest

from ratebook.plans.maintenance import maintain, build_storage_report
from ratebook.plans.staged_load import backfill, extend_snapshot_map, upsert_snapshot
from ratebook.sources.folders import Folder
from tests.support import (
    at,
    item,
    snapshot_map_row,
    collect_as_dict,
    plan_text,
    price,
    values,
    measure_work,
)


def list_data_files(table, substring: str) -> list[str]:
    return sorted(path for path in table.read().inputFiles() if substring in path)


def test_loads_do_not_rewrite_other_currencies_or_past_snapshots(table, prices, store):
    store.prices.replace(prices(price(), price("old")))
    store.snapshot_map.replace(table("snapshot_map", snapshot_map_row("m", "202512")))
    eur_items = table("feed_items", item(currency_code="EUR"))
    upsert_snapshot(store, eur_items, "202601", at("2026-01-01"))
    files_before = list_data_files(store.prices, "=EUR") + list_data_files(
        store.snapshot_map, "=202512"
    )

    items = table("feed_items", item(amount="2", start="2025-01-01"), item(1, "new"))
    merged = upsert_snapshot(store, items, "202601", at("2026-01-02"))
    assert values(merged, "currency_code", "meter_id", "merge_action") == [
        ("EUR", "m", "untouched"),
        ("USD", "m", "changed"),
        ("USD", "new", "inserted"),
        ("USD", "old", "untouched"),
    ]
    assert "Exchange" not in plan_text(merged)
    extend_snapshot_map(store, items)
    backfill(store, items)
    assert (
        list_data_files(store.prices, "=EUR")
        + list_data_files(store.snapshot_map, "=202512")
        == files_before
    )
    assert len(files_before) == 2


def test_maintenance_removes_superseded_rows_and_keeps_unrelated_files(prices, store):
    store.prices.replace(prices(price(), price(currency="EUR")))
    for amount in (2, 3):
        store.prices.merge_batch(prices(price(amount=amount)))
    unrelated_file = Path(store.prices.path) / "notes.txt"
    unrelated_file.write_text("not the store's")
    assert collect_as_dict(
        build_storage_report(store), "currency_code", "stored_rows"
    ) == {"EUR": 1, "USD": 3}
    for _ in range(2):
        assert maintain(store) == []
        assert values(
            build_storage_report(store), "currency_code", "stored_rows", "price_sum"
        ) == [
            ("EUR", 1, 1),
            ("USD", 1, 3),
        ]
    assert unrelated_file.exists()


def test_only_fragmented_partitions_are_compacted(table, store):
    for row in (
        snapshot_map_row("a", "202512"),
        snapshot_map_row("a", "202601"),
        snapshot_map_row("b", "202601"),
    ):
        store.snapshot_map.add_missing(table("snapshot_map", row))
    rows_before = values(store.snapshot_map.read())
    files_before = list_data_files(store.snapshot_map, "=202512")
    maintain(store)
    assert values(store.snapshot_map.read()) == rows_before
    assert list_data_files(store.snapshot_map, "=202512") == files_before
    assert len(store.snapshot_map.written_folders()) == 2


def test_writes_from_other_runs_are_reported_but_not_removed(
    prices, store, another_run
):
    with another_run():
        store.prices.replace(prices(price("old")))
    (superseded,) = map(str, Path(store.prices.path).glob("write=*"))
    store.prices.replace(prices(price("new")))
    assert maintain(store) == [superseded]
    assert Path(superseded).exists()


def test_interrupted_maintenance_preserves_table_contents(prices, store, monkeypatch):
    for amount in (1, 2, 3):
        store.prices.merge_batch(prices(price(amount=amount), price(f"m{amount}")))
    rows_before = values(store.prices.read())
    original_remove = Folder.remove_if_own

    def remove_and_exit(folder, name):
        original_remove(folder, name)
        raise SystemExit

    monkeypatch.setattr(Folder, "remove_if_own", remove_and_exit)
    with pytest.raises(SystemExit):
        maintain(store)
    assert values(store.prices.read()) == rows_before


def test_snapshot_map_write_uses_one_shuffle(spark, table, store):
    rows = [
        snapshot_map_row(f"m{n}", snapshot)
        for n in range(500)
        for snapshot in ("202510", "202512")
    ]
    df = table("snapshot_map", *rows, rows[0])
    assert (
        measure_work(spark, lambda: store.snapshot_map.replace(df)).rows_shuffled
        <= 1001
    )
    assert values(store.snapshot_map.read()) == values(df.distinct())
