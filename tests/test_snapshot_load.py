"""Test snapshot loading, failure handling and recovery. Malformed pages are synthetic."""

import json
import random

import pytest

from ratebook.cli import main
from ratebook.plans.snapshot_load import load_snapshot
from ratebook.queries import loads
from ratebook.sources.landing import land_pages
from ratebook.sources.store import PriceStore
from tests.support import (
    at,
    body,
    measure_shuffle_bytes,
    collect_as_dict,
    page,
    price,
    run,
    values,
    write_tables,
)

NOW = at("2027-01-01T01:30")

USD_PAGES = [
    page(1, body(("a", 1), ("a", 2), link="page/2"), start=True),
    page(2, body(("a", 3), ("b", None))),
    page(2, body(("a", 3), ("b", None))),
]
EUR_PAGE = page(3, body(("a", 5)), "EUR", start=True)
GBP_PAGE = page(4, body(("a", 7)), "GBP", start=True)


def load(store, pages, currencies=("USD", "EUR", "GBP"), **options):
    return load_snapshot(store, pages, currencies, clock=lambda: NOW, **options)


def collect_ledger_rows(store):
    return values(store.runs.read(), "currency_code", "status", "item_count")


def make_failing_stub(error):
    def fail(*args):
        raise error

    return fail


def test_valid_snapshot_is_merged_and_recorded(spark, table, tmp_path):
    seed_dir = write_tables(
        tmp_path,
        retail_prices=[price("b", amount=9), price("gone")],
        snapshot_runs=[run("202610", "CHF", "RUNNING", "2026-10-01")],
    )
    store = PriceStore(spark, seed_dir=seed_dir)
    empty_page = page(4, "{}", "GBP", start=True)
    outcomes = load(
        store,
        table("feed_pages", *USD_PAGES, EUR_PAGE, empty_page),
        [" usd", "EUR", "GBP"],
    )
    assert list(map(str, outcomes)) == ["USD: 3 items", "EUR: 1 items", "GBP: 0 items"]
    columns = ["currency_code", "meter_id", "retail_price", "last_seen_utc"]
    assert values(store.prices.read(), *columns) == [
        ("EUR", "a", 5, NOW),
        ("USD", "a", 3, NOW),
        ("USD", "b", None, NOW),
        ("USD", "gone", 1, at("2025-12-19")),
    ]
    assert store.snapshot_map.read().count() == 3
    assert collect_ledger_rows(store)[:2] == [
        ("CHF", "FAILED", None),
        ("EUR", "SUCCEEDED", 1),
    ]
    assert store.diagnostics.read().count() == 1


@pytest.mark.parametrize(
    "euro_pages, quarantined",
    [
        ([], (0, 0)),
        ([page(3, body(("a", 5), link="nowhere"), "EUR", start=True)], (0, 0)),
        ([page(3, body(("a", 5), ("b", "n/a")), "EUR", start=True)], (1, 0)),
        ([EUR_PAGE, page(5, "<html>", "EUR")], (0, 1)),
    ],
)
def test_load_stops_at_first_currency_that_fails_validation(
    table, store, euro_pages, quarantined
):
    load(store, table("feed_pages", *USD_PAGES, *euro_pages, GBP_PAGE))
    assert collect_ledger_rows(store) == [("EUR", "FAILED", 0), ("USD", "SUCCEEDED", 3)]
    for target_table in (store.prices, store.snapshot_map):
        assert values(target_table.read(), "currency_code") == [("USD",)] * 2
    assert (
        store.rejected_items.read().count(),
        store.rejected_pages.read().count(),
    ) == quarantined


@pytest.mark.parametrize(
    "options",
    [{"currencies": []}, {"currencies": "USD"}, {"chunk_size": 0}, {"chunk_size": 96}],
)
def test_invalid_options_are_rejected_before_any_write(table, store, options):
    with pytest.raises(ValueError):
        load(store, table("feed_pages"), **options)
    assert not store.runs.is_written()


def test_diagnostics_failure_does_not_abort_load(table, store, monkeypatch):
    monkeypatch.setattr(
        store.diagnostics, "update", make_failing_stub(OSError("no space"))
    )
    load(store, table("feed_pages", *USD_PAGES), ["USD"])
    assert collect_ledger_rows(store) == [("USD", "SUCCEEDED", 3)]


def test_run_expiration_failure_does_not_abort_load(table, store, monkeypatch):
    monkeypatch.setattr(
        "ratebook.operators.ledger.expire_hung_runs",
        make_failing_stub(OSError("no space")),
    )
    load(store, table("feed_pages", *USD_PAGES), ["USD"])
    assert collect_ledger_rows(store) == [("USD", "SUCCEEDED", 3)]


def test_merge_error_marks_active_runs_failed_and_propagates(table, store, monkeypatch):
    monkeypatch.setattr(store.prices, "merge", make_failing_stub(OSError("no space")))
    with pytest.raises(OSError):
        load(store, table("feed_pages", *USD_PAGES), ["USD"])
    assert collect_ledger_rows(store) == [("USD", "FAILED", None)]


def test_killed_load_recovers_on_restart(spark, table, store, monkeypatch):
    pages_df = table("feed_pages", *USD_PAGES, EUR_PAGE, GBP_PAGE)
    monkeypatch.setattr(store.snapshot_map, "merge", make_failing_stub(SystemExit()))
    with pytest.raises(SystemExit):
        load(store, pages_df)
    assert [status for _, status, _ in collect_ledger_rows(store)] == ["RUNNING"] * 3

    reopened_store = PriceStore(spark, store.path)
    reference_store = PriceStore(spark)
    load(reopened_store, pages_df)
    load(reference_store, pages_df)
    for name in ("retail_prices", "snapshot_map", "snapshot_runs"):
        assert values(reopened_store.table_named(name).read()) == values(
            reference_store.table_named(name).read()
        )
    assert reopened_store.diagnostics.read().count() == 2


def test_restart_ingest_recovers_from_partial_load(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "data", feed_pages=[*USD_PAGES, EUR_PAGE])
    output_dir = str(tmp_path / "store")
    states_at_restart = []

    def record_state_and_load(store, *args, **options):
        states_at_restart.append(
            (collect_ledger_rows(store), store.prices.read().count())
        )
        return load_snapshot(store, *args, **options)

    monkeypatch.setattr(loads, "load_snapshot", record_state_and_load)
    report_df = loads.restart_ingest(spark, data_dir, output=output_dir)
    assert states_at_restart == [
        ([("EUR", "RUNNING", None), ("USD", "SUCCEEDED", 3)], 2)
    ]
    assert collect_as_dict(report_df, "currency_code", "refreshed_rows") == {
        "USD": 2,
        "EUR": 1,
    }
    assert values(
        PriceStore(spark, output_dir).diagnostics.read(), "diagnostic_id"
    ) == [(1,), (2,)]


def test_cli_loads_and_queries_store(spark, table, store, tmp_path, capsys):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "saved")
    land_pages(table("feed_pages", *USD_PAGES), landing_dir)
    command = [
        "load",
        "--store",
        store.path,
        "--landing",
        landing_dir,
        "--now",
        NOW.isoformat(),
    ]
    assert main([*command, "--currencies", "USD"]) == 0
    assert main(command) == 1
    assert main(["query", "current_prices", store.path, "--save", output_dir]) == 0
    assert collect_as_dict(
        spark.read.parquet(output_dir), "meter_id", "retail_price"
    ) == {"a": 3, "b": None}
    assert main(["list"]) == 0
    assert "top_services" in capsys.readouterr().out


def test_load_shuffles_product_names_once(spark, table, store):
    # Use synthetic, incompressible names so that they dominate the shuffle size.
    names = {f"m{n}": random.Random(n).randbytes(250).hex() for n in range(1000)}
    items = [
        {"meterId": meter_id, "effectiveStartDate": "2025-01-01", "productName": name}
        for meter_id, name in names.items()
    ]
    pages_df = table("feed_pages", page(1, json.dumps({"Items": items}), start=True))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load_snapshot(store, pages_df, ["USD"], clock=lambda: NOW)
    )
    assert shuffle_bytes < 1.6 * sum(map(len, names.values()))
    assert collect_as_dict(store.prices.read(), "meter_id", "product_name") == names
