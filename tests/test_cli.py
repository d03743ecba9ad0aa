"""Integration tests for the CLI against a real store."""

import json

from ratebook.cli import main
from ratebook.functions.times import utc_now
from ratebook.plans.maintenance import find_superseded_folders
from ratebook.plans.search_index import get_indexed_currencies
from tests.support import body, collect_as_dict, price, run, values


def test_query_command_accepts_arguments_and_saves_json(prices, store, tmp_path):
    def run_query(name: str, *args: str) -> list[dict]:
        options = ["--save", str(tmp_path / name), "--format", "json"]
        assert main(["query", name, store.path, *args, *options]) == 0
        files = (tmp_path / name).glob("*.json")
        return [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]

    store.prices.replace(
        prices(
            price("a", "2025-03-09T02:30", 5, "EUR", sku_name="Big disk"),
            price("b", "2025-01-01T00:00:00.25", 2, "EUR", sku_name="Small disk"),
            price("c", amount=9, sku_name="Big disk"),
        )
    )
    (hit,) = run_query(
        "search_prices", "--text", "DISK", "--currency", "EUR", "--limit", "1"
    )
    assert (hit["meter_id"], hit["effective_start_date"]) == (
        "a",
        "2025-03-09T02:30:00",
    )
    (version,) = run_query("meter_versions", "--meter-id", "b")
    assert version["effective_start_date"] == "2025-01-01T00:00:00.250000"
    assert [
        row["meter_id"] for row in run_query("sku_meters", "--sku", "big disk")
    ] == ["c"]


def test_expire_and_abort_update_runs_using_system_clock(table, store):
    start_time = utc_now()
    stale_run = run("1", "USD", "RUNNING", "2020-01-01")
    active_run = run("2", "USD", "RUNNING", str(start_time))
    store.runs.replace(table("snapshot_runs", stale_run, active_run))
    assert main(["expire", "--store", store.path]) == 0
    assert collect_as_dict(store.runs.read(), "snapshot_id", "status") == {
        "1": "FAILED",
        "2": "RUNNING",
    }
    assert main(["abort", "--store", store.path, "--snapshot-id", "2"]) == 0
    assert all(
        start_time <= end_time <= utc_now()
        for (end_time,) in values(store.runs.read(), "finished_utc")
    )


def test_refreshes_published_store_from_page_files(spark, store, tmp_path):
    (tmp_path / "pages/USD").mkdir(parents=True)
    (tmp_path / "pages/USD/1.json").write_text(body(("a", 4)))
    path_args = [
        "--landing",
        f"{tmp_path}/landing",
        "--page-files",
        f"{tmp_path}/pages",
    ]
    assert main(["publish", "--store", store.path, "--database", "refreshed"]) == 0
    assert (
        main(
            [
                "refresh",
                "--store",
                store.path,
                *path_args,
                "--currencies=USD",
                "--maintain",
            ]
        )
        == 0
    )
    assert main(["index", "--store", store.path, "--database", "refreshed"]) == 0
    for prefix in ("", "folded_", "bucketed_"):
        assert values(
            spark.table(f"refreshed.{prefix}current_prices"), "retail_price"
        ) == [(4,)]
    assert get_indexed_currencies(store) == {"USD"}
    assert main(["counts", "--store", store.path]) == 0
    assert find_superseded_folders(store.runs) == []
