"""Test streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratebook.operators.prices import current_prices
from ratebook.plans.snapshot_load import load_snapshot
from ratebook.queries import streams
from ratebook.sources.inputs import read_prices
from ratebook.sources.landing import land_pages, stream_landed_pages
from ratebook.sources.plain import stream_table
from ratebook.sources.store import PriceStore
from ratebook.streaming.alerts import PriceAlerts
from ratebook.streaming.current_prices import CurrentPrices
from ratebook.streaming.ingest import IncrementalIngest
from ratebook.streaming.progress import RunProgress
from ratebook.streaming.throughput import FeedThroughput
from tests.support import (
    arrow_table,
    assert_matches_duckdb,
    at,
    body,
    item,
    collect_as_dict,
    page,
    price,
    shuffled_columns,
    values,
    measure_work,
    write_tables,
)

JOBS = {
    "incremental_ingest": (
        "feed_pages",
        lambda spark, data, path: IncrementalIngest(PriceStore(spark, path, data)),
    ),
    "stream_run_progress": (
        "feed_pages",
        lambda spark, data, path: RunProgress(spark, path),
    ),
    "stream_feed_throughput": (
        "feed_items",
        lambda spark, data, path: FeedThroughput(spark, path),
    ),
    "stream_current_prices": (
        "feed_items",
        lambda spark, data, path: CurrentPrices(spark, read_prices(spark, data), path),
    ),
    "stream_price_alerts": (
        "feed_items",
        lambda spark, data, path: PriceAlerts(spark, read_prices(spark, data), path),
    ),
}


def wait_for(query) -> None:
    # The first call may return based on a file listing started before the latest file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_rows_duplicates_and_crash(
    spark, data_root, tmp_path, name
):
    source, build_job = JOBS[name]
    data_dir = f"{data_root}/sf0.001"
    state_dir = str(tmp_path / "state")
    rows = pq.read_table(f"{data_dir}/{source}.parquet")
    permutation = random.Random(0).sample(range(len(rows)), len(rows))
    input_dir = tmp_path / f"{source}.parquet"
    input_dir.mkdir()
    stream_df = stream_table(spark, str(tmp_path), source)

    pq.write_table(
        rows.take(permutation[: len(rows) // 2]), input_dir / "first.parquet"
    )
    build_job(spark, data_dir, state_dir).catch_up(stream_df)

    pq.write_table(
        rows.take(permutation[len(rows) // 3 :]), input_dir / "second.parquet"
    )
    failing_job = build_job(spark, data_dir, state_dir)
    add_batch = failing_job.add_batch

    def fail_before_checkpoint(batch_df):
        add_batch(batch_df)
        raise OSError("power cut")

    failing_job.add_batch = fail_before_checkpoint
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.catch_up(stream_df)

    assert_matches_duckdb(
        build_job(spark, data_dir, state_dir).catch_up(stream_df), name, data_dir
    )


def test_run_succeeds_when_last_missing_page_arrives(table, store):
    job = IncrementalIngest(store)
    # The invalid price and truncated page are synthetic.
    job.add_batch(
        table("feed_pages", page(2, body(("a", 2), ("b", "n/a"))), page(3, "{", "EUR"))
    )
    assert values(store.runs.read(), "status") == [("RUNNING",)] * 2
    job.add_batch(
        table(
            "feed_pages", page(1, body(("a", 1), ("a", 1), link="page/2"), start=True)
        )
    )
    assert values(store.runs.read(), "currency_code", "status", "item_count") == [
        ("EUR", "RUNNING", None),
        ("USD", "SUCCEEDED", 2),
    ]
    assert collect_as_dict(job.result(), "meter_id", "retail_price") == {"a": 2}
    assert values(store.snapshot_map.read(), "meter_id") == [("a",)]
    assert values(store.rejected_items.read(), "retail_price") == [("n/a",)]
    assert values(store.rejected_pages.read(), "body") == [("{",)]


def test_alerts_trigger_at_exactly_ten_percent_and_are_written_once(
    spark, table, prices, tmp_path
):
    batch_df = table(
        "feed_items",
        item(0, amount="1.1"),
        item(1, amount="1.0999999999"),
        item(2, amount="0.9"),
        item(3, amount="0.9000000001"),
        item(4, amount="5", start="2024-12-31"),
        item(5, amount="6", tier_minimum_units="10"),
        item(6, "unknown", "7"),
    ).fillna("consumption ", ["price_type"])
    for baseline_price in (1, 100):
        PriceAlerts(
            spark, prices(price(amount=baseline_price)), str(tmp_path)
        ).add_batch(batch_df)
    alerts_df = spark.read.parquet(str(tmp_path / "alerts"))
    assert values(alerts_df, "change_ratio") == [(-0.1,), (0.1,)]


def test_query_resumes_from_existing_output_directory(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", feed_items=[item(0), item(64, amount="x")]
    )
    for _ in range(2):
        counts_df = streams.stream_feed_throughput(
            spark, data_dir, str(tmp_path / "job")
        )
        assert values(counts_df, "item_count", "invalid_count") == [(2, 1)]
    assert len(list(tmp_path.glob("job/*/write=*"))) == 1


def test_incremental_ingest_processes_pages_in_multiple_batches(spark, tmp_path):
    pages = [
        page(1, body(("a", 1)), start=True),
        page(2, body(("a", 2)), "EUR", start=True),
    ]
    data_dir = write_tables(tmp_path / "data", feed_pages=pages)
    result_df = streams.incremental_ingest(
        spark, data_dir, output=str(tmp_path / "store")
    )
    assert collect_as_dict(result_df, "currency_code", "retail_price") == {
        "USD": 1,
        "EUR": 2,
    }
    assert len(list(tmp_path.glob("store/*/checkpoint/commits/[0-9]"))) == 2


def test_single_small_run_uses_multiple_batches_and_compacts_output(spark, tmp_path):
    pages = [page(page_number, body(("a", page_number))) for page_number in range(50)]
    data_dir = write_tables(tmp_path / "data", feed_pages=pages)
    result_df = streams.incremental_ingest(
        spark, data_dir, output=str(tmp_path / "store")
    )
    assert values(result_df, "retail_price") == [(49,)]
    assert len(list(tmp_path.glob("store/*/checkpoint/commits/[0-9]"))) > 1
    assert len(shuffled_columns(current_prices(result_df))) == 1


def test_late_pages_do_not_overwrite_batch_load_results(table, store):
    invalid = page(9, body(link="nowhere"), "EUR", start=True)
    first = page(5, body(("a", 1), link="page/6"), start=True)
    last = page(6, body(("a", 2)))
    load_snapshot(
        store, table("feed_pages", first, last, invalid), clock=lambda: at("2027-01-01")
    )
    late_page = page(77, body(("a", 7), ("b", 7)), snapshot="202612")
    IncrementalIngest(store).add_batch(table("feed_pages", late_page, first, invalid))
    assert collect_as_dict(store.prices.read(), "meter_id", "retail_price") == {
        "a": 2,
        "b": 7,
    }
    assert values(store.runs.read(), "snapshot_id", "currency_code", "status") == [
        ("202612", "USD", "RUNNING"),
        ("202701", "EUR", "FAILED"),
        ("202701", "USD", "SUCCEEDED"),
    ]


def test_batch_does_not_read_state_from_earlier_snapshots(table, store, tmp_path):
    job = IncrementalIngest(store)
    job.add_batch(
        table("feed_pages", page(1, body(("a", 1)), start=True, snapshot="202612"))
    )
    old_state_files = list(tmp_path.glob("store/**/snapshot_id=202612/*/*.parquet"))
    for file in old_state_files:
        file.write_text("corrupted for the test, so that any read of it fails")
    job.add_batch(table("feed_pages", page(2, body(("a", 2)), start=True)))
    assert len(old_state_files) == 3 and values(job.result(), "retail_price") == [(2,)]


def test_batch_shuffle_size_does_not_grow_with_history(spark, table, store, settings):
    def make_batch(batch_id: int, meter_count: int):
        payload = body(
            *((f"m{batch_id}-{n}", 1) for n in range(meter_count)), ("shared", batch_id)
        )
        return table("feed_pages", page(batch_id, payload))

    job, rows_shuffled = IncrementalIngest(store), []
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch_id, meter_count in enumerate([100, 100, 20_000, 100]):
            batch_df = make_batch(batch_id, meter_count)
            rows_shuffled.append(
                measure_work(spark, lambda: job.add_batch(batch_df)).rows_shuffled
            )
    assert 100 < rows_shuffled[3] < 1.2 * rows_shuffled[1]
    actual = collect_as_dict(job.result(), "meter_id", "retail_price")
    assert (
        len(actual) == store.snapshot_map.read().count() == 20_301
        and actual["shared"] == 3
    )


def test_alerts_do_not_shuffle_baseline_or_existing_alerts(
    spark, table, prices, settings
):
    def make_price_updates(meter_ids: range):
        items = (item(n, f"m{n}", "2", price_type="Consumption") for n in meter_ids)
        return table("feed_items", *items)

    job = PriceAlerts(spark, prices(*(price(f"m{n}") for n in range(20_000))))
    job.add_batch(make_price_updates(range(10_000)))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics = measure_work(
            spark, lambda: job.add_batch(make_price_updates(range(0, 20_000, 200)))
        )
    assert metrics.rows_shuffled < 1000 and job.result().count() == 10_050


def test_stream_counts_only_latest_download_attempt(spark, table, store, tmp_path):
    for attempt in (1, 2):
        pages_df = table(
            "feed_pages", page(attempt, body(("a", attempt), ("b", 1)), start=True)
        )
        land_pages(pages_df, f"{tmp_path}/landing", attempt=attempt)
    result_df = IncrementalIngest(store).catch_up(
        stream_landed_pages(spark, f"{tmp_path}/landing")
    )
    assert collect_as_dict(result_df, "meter_id", "retail_price") == {"a": 2, "b": 1}
    assert values(store.runs.read(), "status", "item_count") == [("SUCCEEDED", 2)]


def test_running_job_processes_new_files(spark, tmp_path):
    input_dir = tmp_path / "feed_items.parquet"
    input_dir.mkdir()
    job = FeedThroughput(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "feed_items"), "100 milliseconds"
    )
    try:
        for count in (1, 2):
            pq.write_table(arrow_table("feed_items", [item(count)]), tmp_path / "draft")
            (tmp_path / "draft").rename(input_dir / f"{count}.parquet")
            wait_for(query)
            assert values(job.result(), "item_count") == [(count,)]
    finally:
        query.stop()


def test_stream_can_start_with_empty_landing_directory(spark, table, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = RunProgress(spark, str(tmp_path / "job"))
    query = job.start(stream_landed_pages(spark, str(landing_dir)), "100 milliseconds")
    try:
        query.processAllAvailable()
        land_pages(
            table("feed_pages", page(1, body(("a", 1)), start=True)), str(landing_dir)
        )
        wait_for(query)
    finally:
        query.stop()
    assert values(job.result(), "snapshot_id", "currency_code", "item_count") == [
        ("202701", "USD", 1)
    ]
