"""Tests for the row count metrics collected during loads."""

from ratebook.operators.items import validate_items
from ratebook.plans.load_counts import counted, read_load_counts
from ratebook.plans.staged_load import upsert_snapshot
from ratebook.sources.folders import Folder
from ratebook.sources.scratch import materialize
from ratebook.streaming.ingest import IncrementalIngest
from tests.support import at, body, item, page, values, measure_work

# The invalid price is synthetic.
ITEMS = [item(0), item(0), item(1, amount="n/a"), item(2, snapshot="202604")]


def test_recording_counts_triggers_no_extra_job(spark, table, store):
    validated_df = validate_items(table("feed_items", *ITEMS))

    def write_and_count():
        with counted(store, "trial", validated_df) as df:
            materialize(df)

    assert measure_work(spark, write_and_count) == measure_work(
        spark, lambda: materialize(validated_df)
    )
    assert values(read_load_counts(store)) == [(1, "trial", "202601", "202604", 4, 1)]


def test_every_non_empty_load_records_counts(table, store):
    upsert_snapshot(store, table("feed_items", *ITEMS), "202601", at("2026-01-01"))
    upsert_snapshot(store, table("feed_items", *ITEMS), "190001", at("2026-01-01"))
    pages = table("feed_pages", page(1, body(("a", 1), ("b", "n/a"))), page(2, body()))
    IncrementalIngest(store).add_batch(pages)
    records = values(
        read_load_counts(store), "load_no", "job", "delivered_items", "invalid_items"
    )
    assert records == [(1, "upsert", 3, 1), (2, "stream", 2, 1)]


def test_metrics_write_failure_does_not_fail_load(table, store, monkeypatch, caplog):
    monkeypatch.setattr(Folder, "create_text", lambda *args: 1 / 0)
    with counted(store, "trial", validate_items(table("feed_items", *ITEMS))) as df:
        materialize(df)
    assert "not recorded" in caplog.text and read_load_counts(store).isEmpty()
