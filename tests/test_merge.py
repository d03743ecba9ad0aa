"""Tests for the set-based merge, using a sequential chunked load as the reference."""

import random
from itertools import groupby

import pytest

from ratebook.operators import merge
from ratebook.operators.items import validate_items, get_valid_items
from ratebook.plans.staged_load import backfill, upsert_snapshot
from tests.support import (
    at,
    measure_shuffle_bytes,
    item,
    collect_as_dict,
    price,
    values,
    measure_work,
)


def reference_sequential_load(items: list[dict], chunk_size: int) -> tuple[dict, int]:
    stored_prices, count = {}, 0
    for _, chunk in groupby(
        items, lambda x: (x["page_id"], x["item_pos"] // chunk_size)
    ):
        first_prices = {}
        for row in chunk:
            first_prices.setdefault(row["meter_id"], int(row["retail_price"]))
        stored_prices |= first_prices
        count += len(first_prices)
    return stored_prices, count


@pytest.mark.parametrize("chunk_size", [1, 7, 64, 90, 95])
def test_merged_prices_and_counts_match_sequential_load(table, chunk_size):
    rng = random.Random(chunk_size)
    items = [
        item(
            pos,
            f"m{rng.randrange(25)}",
            str(rng.randrange(10**6)),
            page=page,
            snapshot=snapshot,
        )
        for snapshot, page in [("202601", 7), ("202601", 9), ("202604", 2)]
        for pos in range(rng.randrange(20, 220))
    ]
    duplicated_items = rng.sample(items * 2, 2 * len(items))
    raw_df = table("feed_items", *duplicated_items)
    expected_prices, expected_count = reference_sequential_load(items, chunk_size)
    assert (
        collect_as_dict(
            merge.winners(get_valid_items(raw_df), chunk_size),
            "meter_id",
            "retail_price",
        )
        == expected_prices
    )
    totals = (
        merge.compute_ingest_counts(validate_items(raw_df), chunk_size)
        .groupBy()
        .sum()
        .first()
    )
    assert totals["sum(item_count)"] == expected_count
    assert totals["sum(received)"] == totals["sum(copies)"] == len(items)


def test_deduplicates_keys_within_each_chunk(table):
    raw_df = table(
        "feed_items",
        item(0, amount="n/a"),
        item(1, "M ", None),
        item(89, start="2026-01-01T00:00:00Z"),
        item(89, start="2026-01-01T00:00:00Z"),
        item(90, amount="3"),
    )
    deduped_df = merge.deduplicate_within_chunks(get_valid_items(raw_df))
    assert values(deduped_df, "item_pos", "retail_price", "dropped") == [
        (1, None, 1),
        (90, 3, 0),
    ]


def test_upsert_overwrites_with_nulls_and_is_idempotent(table, prices, store):
    common_fields = {"start": "2026-01-01", "is_primary_meter_region": False}
    store.prices.replace(
        prices(
            *(
                price(meter_id, **common_fields)
                for meter_id in ["same", "nulled", "absent"]
            ),
            price("cased", sku_name="a", **common_fields),
        )
    )
    raw_df = table(
        "feed_items",
        item(0, "same"),
        item(1, "nulled", None),
        item(2, "cased", sku_name="A"),
        item(3, "new"),
        item(0, "absent", page=2, snapshot="202604"),
    )
    now = at("2026-03-08T02:30")
    merged = upsert_snapshot(store, raw_df, "202601", now)
    assert values(
        merged, "meter_id", "retail_price", "last_seen_utc", "merge_action"
    ) == [
        ("absent", 1, at("2025-12-19"), "untouched"),
        ("cased", 1, now, "changed"),
        ("new", 1, now, "inserted"),
        ("nulled", None, now, "changed"),
        ("same", 1, now, "refreshed"),
    ]
    upsert_snapshot(store, raw_df, "202601", now)
    assert values(store.prices.read()) == values(merged.drop("merge_action"))


def test_backfill_writes_all_tables_and_is_idempotent(table, prices, store):
    store.prices.replace(prices(price("held", "2026-01-01", None)))
    fetched_at = at("2026-04-01T01:31")
    raw_df = table(
        "feed_items",
        item(0, "held", None, page=5),
        item(1, "new", "1.5", page=5),
        item(0, "held", "2", snapshot="202604", fetched_utc=fetched_at),
        item(1, "new", "15E-1", snapshot="202604", fetched_utc=fetched_at),
        item(0, None, page=9, snapshot="202607"),
    )
    assert values(backfill(store, raw_df).drop("currency_code")) == [
        ("202601", 2, 0, 1, 1, 0),
        ("202604", 2, 0, 0, 2, 1),
        ("202607", 1, 1, 0, 0, 0),
    ]
    assert collect_as_dict(store.prices.read(), "meter_id", "last_seen_utc") == {
        "held": fetched_at,
        "new": fetched_at,
    }
    assert store.snapshot_map.read().count() == 4
    assert values(store.runs.read(), "status", "item_count") == [
        ("SUCCEEDED", n) for n in (0, 2, 2)
    ]
    assert store.rejected_items.read().first().problems == [("meter_id", "missing")]

    tables = [store.prices, store.snapshot_map, store.runs, store.rejected_items]
    rows_before = [values(output_table.read()) for output_table in tables]
    backfill(store, raw_df)
    assert [values(output_table.read()) for output_table in tables] == rows_before


def test_backfill_shuffles_product_names_once(spark, table, store):
    # Use synthetic, incompressible names so that they dominate the shuffle size.
    names = [random.Random(n).randbytes(250).hex() for n in range(1000)]
    raw_df = table(
        "feed_items", *(item(n, f"m{n}", product_name=x) for n, x in enumerate(names))
    )
    assert measure_shuffle_bytes(spark, lambda: backfill(store, raw_df)) < 1.6 * sum(
        map(len, names)
    )
    stored_names = collect_as_dict(store.prices.read(), "meter_id", "product_name")
    assert stored_names == {f"m{n}": name for n, name in enumerate(names)}


def test_skewed_key_is_deduplicated_before_merge(table, store, split_heavy_keys):
    skewed_items = [
        item(n, amount=str(n), snapshot=s)
        for s in ("202601", "202604")
        for n in range(200)
    ]
    raw_df = table(
        "feed_items", *skewed_items, item(200, "calm", "1"), item(201, "calm", "2")
    )
    deduped_rows = values(
        merge.deduplicate_skewed_keys(get_valid_items(raw_df)), "meter_id", "item_pos"
    )
    assert deduped_rows == [("calm", 200), ("calm", 201), ("m", 180), ("m", 180)]
    backfill(store, raw_df)
    assert collect_as_dict(store.prices.read(), "meter_id", "retail_price") == {
        "m": 180,
        "calm": 1,
    }
    assert values(store.places.read(), "item_pos") == [(180,), (180,), (200,)]


def test_merge_metrics_shuffle_each_key_once(spark, table, prices, store):
    store.prices.replace(prices(*(price(f"m{n}", "2026-01-01") for n in range(100))))
    raw_df = table("feed_items", *(item(n, f"m{n}", str(n % 2)) for n in range(500)))
    metrics = merge.compute_merge_metrics(
        store.prices.read(), get_valid_items(raw_df.union(raw_df))
    )

    def check_metrics():
        assert values(metrics, "inserted", "updated", "repriced") == [(400, 100, 50)]

    assert measure_work(spark, check_metrics).rows_shuffled < 1200
