"""Tests for the run ledger, run diagnostics and integrity audits."""

from datetime import date, datetime, timedelta, timezone

import pytest

from ratebook.functions.times import snapshot_id_at
from ratebook.operators import audits, ledger, status
from ratebook.queries import runs as run_queries
from ratebook.sources.store import PriceStore
from tests.support import at, snapshot_map_row, collect_as_dict, price, run, values

NOW = at("2026-03-08T05:00")


def test_snapshot_id_uses_utc_month():
    assert (
        snapshot_id_at(datetime(2027, 1, 1, 0, 30, tzinfo=timezone(timedelta(hours=2))))
        == "202612"
    )


def test_runs_expire_by_hour_boundaries(table):
    runs = table(
        "snapshot_runs",
        run("a", status="running ", started="2026-03-08T02:59:59", count=4),
        run("b", status="RUNNING", started="2026-03-08T03:00"),
        run("c", status="RUNNING"),
        run("d", status=None, started="2020-01-01"),
    )
    expired = ledger.expire_hung_runs(runs, NOW)
    assert values(
        expired, "snapshot_id", "status", "finished_utc", "item_count", "expired"
    ) == [
        ("a", "FAILED", NOW, 4, True),
        ("b", "RUNNING", None, None, False),
        ("c", "RUNNING", None, None, False),
        ("d", None, None, None, False),
    ]


def test_fail_running_runs_filters_by_currency(table):
    runs = table(
        "snapshot_runs",
        run(status="RUNNING"),
        run(currency="EUR", status="RUNNING"),
        run(currency="GBP"),
        run("202604", "CHF", "RUNNING"),
    )

    def get_aborted_runs(currency):
        failed = ledger.fail_running_runs(runs, "202601", NOW, currency)
        return values(failed.filter("aborted"), "currency_code", "status")

    assert get_aborted_runs(None) == [("EUR", "FAILED"), ("USD", "FAILED")]
    assert get_aborted_runs("EUR") == [("EUR", "FAILED")]


def test_start_resets_run_and_finish_ignores_unknown_runs(spark, table):
    runs = table(
        "snapshot_runs", run(started="2026-01-01", finished="2026-01-02", count=9)
    )
    started = ledger.start_runs(runs, runs.select("snapshot_id", "currency_code"), NOW)
    assert values(started) == [("202601", "USD", NOW, None, "RUNNING", None)]
    outcomes = spark.createDataFrame(
        [("202601", "USD", "SUCCEEDED", 2**31), ("202601", "EUR", "FAILED", 0)],
        "snapshot_id string, currency_code string, status string, item_count long",
    )
    assert values(ledger.finish_runs(started, outcomes, NOW)) == [
        ("202601", "USD", NOW, NOW, "SUCCEEDED", 2**31)
    ]


def test_count_type_is_configurable_and_independent_of_value(spark, table, store):
    overflow_run = run(
        started="2026-01-01", finished="2026-01-01T00:00:02", count=2**31
    )
    store.runs.replace(table("snapshot_runs", overflow_run))
    summary = run_queries.snapshot_run_summary(spark, store.path, count_type="bigint")
    assert values(summary, "item_count", "items_per_second") == [(2**31, 2**30)]
    int_summary = run_queries.snapshot_run_summary(spark, store.path)
    assert ("item_count", "int") in int_summary.dtypes
    with pytest.raises(Exception, match="exceeds 32 bits"):
        int_summary.collect()


@pytest.mark.parametrize(
    "job", [run_queries.expire_hung_runs, run_queries.fail_running_runs]
)
def test_ledger_jobs_write_output_without_modifying_input(
    spark, table, store, tmp_path, job
):
    store.runs.replace(
        table("snapshot_runs", run("202612", "USD", "RUNNING", "2026-12-01"), run())
    )
    job(spark, store.path, output=str(tmp_path / "output"))
    output_df = PriceStore(spark, str(tmp_path / "output")).runs.read()
    assert collect_as_dict(output_df, "snapshot_id", "status") == {
        "202601": "SUCCEEDED",
        "202612": "FAILED",
    }
    assert (
        collect_as_dict(store.runs.read(), "snapshot_id", "status")["202612"]
        == "RUNNING"
    )


def test_durations_count_second_boundaries(table):
    runs = table(
        "snapshot_runs",
        run(
            "a",
            started="2026-03-08T02:59:59.9",
            finished="2026-03-08T03:00:00.1",
            count=5,
        ),
        run(
            "b",
            started="2026-01-01T00:00:00.1",
            finished="2026-01-01T00:00:00.9",
            count=5,
        ),
        run(
            "c",
            started="1970-01-01T00:00:00.5",
            finished="1969-12-31T23:59:58.5",
            count=5,
        ),
        run(
            "d",
            status="FAILED",
            started="2026-01-01",
            finished="2026-01-01T00:01",
            count=5,
        ),
        run("e", started="2026-01-01", count=5),
    )
    summary = ledger.summarize_runs(runs)
    assert values(summary, "snapshot_id", "duration_seconds", "items_per_second") == [
        ("a", 1, 5.0),
        ("b", 0, None),
        ("c", -2, -2.5),
        ("d", 60, None),
        ("e", None, None),
    ]


def test_missed_loads_include_reason(table):
    runs = table(
        "snapshot_runs",
        run(status="succeeded "),
        run("202604", status=None),
        run("202607", "usd"),
    )
    diagnostics = table(
        "run_diagnostics", {"diagnostic_id": 1, "created_utc": at("2026-04-30T23:59")}
    )
    missed = ledger.find_missed_loads(
        runs, diagnostics, date(2026, 1, 1), date(2026, 7, 1), ["USD"]
    )
    assert values(missed) == [
        ("202604", "USD", "unknown", 1),
        ("202607", "USD", "never_started", 0),
    ]


def test_log_call_increments_diagnostic_id(table):
    initial_df = ledger.log_call(table("run_diagnostics"), "load", NOW)
    assert values(initial_df) == [
        (1, "load", "Function started at 2026-03-08T05:00:00+00:00", NOW)
    ]
    appended_df = ledger.log_call(
        table("run_diagnostics", {"diagnostic_id": 40}), "load", NOW
    )
    assert values(appended_df, "diagnostic_id") == [(40,), (41,)]


def test_max_status_can_differ_from_latest_status(table, prices):
    runs = table(
        "snapshot_runs",
        run("a", status="succeeded "),
        run("c", status="RUNNING", started="2026-01-01"),
        run("b", status="failed", started="2026-01-01"),
    )
    report = status.build_progress_report(prices(), runs).first()
    assert (report.price_rows, report.max_status, report.latest_status) == (
        0,
        "SUCCEEDED",
        "failed",
    )


def test_audits_find_orphans_and_duplicate_normalized_keys(table, prices):
    prices_df = prices(price("m"), price("M "))
    runs = table("snapshot_runs", run("202601"))
    snapshot_map = table(
        "snapshot_map",
        snapshot_map_row("m", "202601"),
        snapshot_map_row("m", "202604"),
        *[snapshot_map_row("x", "202601")] * 3,
    )
    orphans = audits.find_orphan_memberships(snapshot_map, prices_df, runs)
    assert values(orphans, "meter_id", "missing_price", "missing_run") == [
        ("m", False, True),
        ("x", True, False),
    ]
    duplicates = audits.find_duplicate_keys(prices_df, runs, snapshot_map)
    assert collect_as_dict(duplicates, "table_name", "occurrences") == {
        "retail_prices": 2,
        "snapshot_map": 3,
    }
