"""Tests for downloads from mocked HTTP responses, local page files and response logs."""

import io
import json
import time
from collections import defaultdict
from contextlib import suppress
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from urllib3 import HTTPConnectionPool, HTTPResponse
from urllib3.exceptions import ReadTimeoutError

from ratebook.plans.download import download_and_load, download_snapshot
from ratebook.plans.snapshot_load import load_snapshot
from ratebook.queries import operations
from ratebook.queries.duckdb_sql import build_query_sql
from ratebook.sources import saved_pages
from ratebook.sources.attempts import Attempt
from ratebook.sources.feed import FetchResult, PriceService
from ratebook.sources.inputs import read_table
from ratebook.sources.landing import read_landed_pages, stream_landed_pages
from ratebook.sources.live_feed import LiveFeed
from ratebook.sources.saved_pages import PageFiles, ResponseLog
from ratebook.streaming.ingest import IncrementalIngest
from ratebook.streaming.progress import RunProgress
from tests.support import (
    at,
    body,
    connect_duckdb,
    collect_as_dict,
    page,
    shuffled_columns,
    values,
    write_tables,
)

SERVICE = PriceService("https://catalog.example/prices", timeout_seconds=7)
NOW = at("2027-01-01T01:00")


@pytest.fixture
def answers(monkeypatch):
    """Mock HTTP requests with a response queue and record read timeouts and retry delays."""
    queue, timeouts, delays = [], [], []

    def mock_request(pool, connection, method, url, timeout, **options):
        timeouts.append(timeout.read_timeout)
        status, text, *headers = queue.pop(0)
        if status is None:
            raise ReadTimeoutError(pool, url, "timed out")
        return HTTPResponse(
            io.BytesIO(text.encode()), dict(headers), status, preload_content=False
        )

    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(HTTPConnectionPool, "_make_request", mock_request)
    monkeypatch.setattr(time, "sleep", delays.append)
    return queue, timeouts, delays


@pytest.fixture
def landing(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def recorded(spark, tmp_path):
    """Return a ResponseLog factory taking bodies by URL (`<currency>/<n>`; 1 is a start page)."""
    log_ids = count()

    def build_response_log(site: dict) -> ResponseLog:
        rows = [
            {"response_id": n, "page_url": url, "http_status": 200, "body": text}
            | {"currency_code": url[:3], "is_start": url.endswith("/1")}
            for n, (url, text) in enumerate(site.items())
        ]
        data_dir = write_tables(
            tmp_path / f"log{next(log_ids)}", service_responses=rows * 2
        )
        return ResponseLog(read_table(spark, data_dir, "service_responses"))

    return build_response_log


def write_site_files(site: dict) -> None:
    for url, text in site.items():
        Path(url.removeprefix("file://")).write_text(text)


def interrupt_after_commits(num_commits: int, monkeypatch) -> None:
    original_commit = Attempt.commit
    call_counter = count(1)

    def commit_or_fail(attempt, fetches, pages):
        if next(call_counter) == num_commits + 1:
            raise OSError("power cut")
        original_commit(attempt, fetches, pages)

    monkeypatch.setattr(Attempt, "commit", commit_or_fail)


def test_builds_one_start_url_per_slice():
    assert SERVICE.start_urls("EUR") == [
        "https://catalog.example/prices?api-version=2023-01-01-preview&currencyCode=EUR"
    ]
    sliced_service = PriceService(
        "https://catalog.example", "1", slices=["a eq 1", "a ne 1"]
    )
    assert [url.split("&")[-1] for url in sliced_service.start_urls("EUR")] == [
        "%24filter=a+eq+1",
        "%24filter=a+ne+1",
    ]


def test_retries_transient_errors_with_exponential_backoff(answers):
    queue, timeouts, delays = answers
    first = body(link="https://catalog.example/2")
    second = body(("é", 1), link=SERVICE.base_url)
    queue += [(429, ""), (None, ""), (503, ""), (200, first), (200, second)]
    fetches = [(fetch.requests, fetch.body) for fetch in SERVICE.walk(SERVICE.base_url)]
    assert fetches == [(4, first), (1, second)]
    assert delays == [2, 4, 8] and set(timeouts) == {7}


def test_retries_truncated_and_malformed_responses(answers):
    queue, _, delays = answers
    full_body = body(("a", 1))
    queue += [
        (200, full_body[:9], ("Content-Length", "99")),
        (200, "<html>"),
        (200, full_body[:-1]),
    ]
    queue += [(429, "", ("Retry-After", "50")), (200, full_body)]
    assert list(SERVICE.walk(SERVICE.base_url)) == [
        FetchResult(SERVICE.base_url, 5, full_body, 1)
    ]
    assert delays == [2, 4, 8, 50]


@pytest.mark.parametrize(
    "failures", [[(500, "")] * 5, [(404, "{}")] * 5, [(200, "[]")] * 5]
)
def test_pagination_stops_when_retries_are_exhausted(answers, failures):
    queue, _, _ = answers
    queue += failures
    assert list(SERVICE.walk(SERVICE.base_url)) == [FetchResult(SERVICE.base_url, 5)]
    assert not queue


def test_does_not_open_file_urls_from_http_responses(answers, tmp_path):
    write_site_files({f"file://{tmp_path}/private": "{}"})
    answers[0].append((200, body(link=f"file://{tmp_path}/private")))
    assert [fetch.body is None for fetch in SERVICE.walk(SERVICE.base_url)] == [
        False,
        True,
    ]


def test_interrupted_stream_resumes_without_refetching_pages(
    store, landing, tmp_path, monkeypatch
):
    service = PriceService(f"file://{tmp_path}/prices", backoff_seconds=0)
    urls = [*service.start_urls("USD"), *(f"file://{tmp_path}/{n}" for n in (2, 3))]
    site = {url: body(("a", n), link=urls[(n + 1) % 3]) for n, url in enumerate(urls)}
    write_site_files(site)
    interrupt_after_commits(1, monkeypatch)
    with pytest.raises(StreamingQueryException, match="power cut"):
        download_snapshot(store, LiveFeed(service), landing, clock=lambda: NOW)
    assert read_landed_pages(store.spark, landing).isEmpty()

    write_site_files(
        {urls[0]: "corrupted for the test, so that any further request for it fails"}
    )
    attempt = download_snapshot(
        store, LiveFeed(service), landing, clock=lambda: NOW, resume=True
    )
    landed_pages = values(
        read_landed_pages(store.spark, landing), "page_id", "page_url", "body"
    )
    assert [row[1:] for row in landed_pages] == list(site.items())
    assert values(
        attempt.fetches(), "currency_code", "page_no", "pass_no", "requests"
    ) == [
        ("EUR", 1, 2, 5),
        ("USD", 1, 1, 1),
        ("USD", 2, 2, 1),
        ("USD", 3, 2, 1),
    ]
    assert values(store.runs.read(), "status", "item_count") == [
        ("FAILED", 0),
        ("RUNNING", None),
    ]


@pytest.mark.parametrize("pages_per_commit", [1, 5])
def test_deduplicates_pages_shared_between_slices(
    store, landing, tmp_path, pages_per_commit
):
    service = PriceService(f"file://{tmp_path}/prices", slices=["z", "y"])
    write_site_files({f"file://{tmp_path}/last": body(("b", 3))})
    for amount, url in enumerate(service.start_urls("USD")):
        write_site_files(
            {url: body(("a", amount), ("b", amount), link=f"file://{tmp_path}/last")}
        )
    source = LiveFeed(service, pages_per_commit)
    (outcome,) = download_and_load(store, source, landing, ["USD"], clock=lambda: NOW)
    assert outcome.item_count == 5
    assert collect_as_dict(store.prices.read(), "meter_id", "retail_price") == {
        "a": 0,
        "b": 3,
    }


def test_streaming_run_completes_only_after_all_slices_start(
    spark, store, landing, tmp_path
):
    service = PriceService(
        f"file://{tmp_path}/prices", slices=["y", "z"], backoff_seconds=0
    )
    for url, expected_run in zip(
        service.start_urls("USD"), [("FAILED", 0), ("SUCCEEDED", 2)]
    ):
        write_site_files({url: body((url[-1], 1))})
        download_snapshot(
            store, LiveFeed(service), landing, ["USD"], lambda: NOW, resume=True
        )
        IncrementalIngest(store).catch_up(stream_landed_pages(spark, landing))
        assert values(store.runs.read(), "status", "item_count") == [expected_run]


def test_progress_tracks_latest_attempt_and_requires_all_start_pages(
    store, landing, recorded
):
    progress = RunProgress(store.spark)
    for second_start_body, expected in (("<html>", (1, False)), (body(), (2, True))):
        site = {"USD/y/1": body(("a", 1)), "USD/z/1": second_start_body}
        download_snapshot(store, recorded(site), landing, ["USD"], lambda: NOW)
        progress_df = progress.catch_up(stream_landed_pages(store.spark, landing))
        assert values(progress_df, "pages", "is_complete") == [expected]


def test_resuming_saved_pages_preserves_page_order(
    store, landing, tmp_path, monkeypatch
):
    (tmp_path / "saved/USD").mkdir(parents=True)
    bodies = [
        body(("a", n), link=f"page {n + 1}" if n < 30 else None) for n in range(1, 31)
    ]
    for page_no, text in enumerate(bodies, 1):
        (tmp_path / f"saved/USD/{page_no}.json").write_text(text)
    monkeypatch.setattr(saved_pages, "PAGES_PER_STEP", 15)
    interrupt_after_commits(1, monkeypatch)
    download_args = store, PageFiles(f"{tmp_path}/saved"), landing, ["USD"], lambda: NOW
    with pytest.raises(OSError, match="power cut"):
        download_snapshot(*download_args)
    attempt = download_snapshot(*download_args, resume=True)
    assert list(collect_as_dict(attempt.pages(), "page_id", "body").values()) == bodies
    assert set(collect_as_dict(attempt.fetches(), "page_no", "pass_no").values()) == {
        1,
        2,
    }
    progress_df = RunProgress(store.spark).catch_up(
        stream_landed_pages(store.spark, landing)
    )
    assert values(progress_df, "currency_code", "pages", "is_complete") == [
        ("USD", 30, True)
    ]
    with pytest.raises(ValueError, match="only be resumed for"):
        download_snapshot(*download_args[:3], ["EUR"], lambda: NOW, resume=True)


def test_page_bodies_are_written_once_without_shuffle(
    store, landing, recorded, settings, monkeypatch
):
    original_commit, violations = Attempt.commit, []

    def spy_commit(attempt, fetches, pages):
        violations.extend(
            [*shuffled_columns(pages), *fetches.dropna(subset="body").collect()]
        )
        original_commit(attempt, fetches, pages)

    monkeypatch.setattr(Attempt, "commit", spy_commit)
    site = {"USD/1": body(("a", 1), link="USD/2"), "USD/2": body()}
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        attempt = download_snapshot(
            store, recorded(site), landing, ["USD"], lambda: NOW
        )
    assert (
        collect_as_dict(attempt.pages(), "page_url", "body") == site
        and violations == []
    )


def test_load_uses_latest_complete_download(spark, store, landing, recorded):
    for amount, link in (("n/a", None), (2, None), (3, "USD/down")):
        site = {"USD/1": body(("a", 1), ("b", amount), link=link)}
        download_snapshot(store, recorded(site), landing, ["USD"], lambda: NOW)
    assert values(store.rejected_pages.read(), "page_url") == [("USD/down",)]
    (outcome,) = load_snapshot(
        store, read_landed_pages(spark, landing), ["USD"], clock=lambda: NOW
    )
    assert str(outcome) == "USD: 2 items"
    assert collect_as_dict(store.prices.read(), "meter_id", "retail_price") == {
        "a": 1,
        "b": 2,
    }


def test_download_and_load_pins_snapshot_month_and_ignores_prior_attempts(
    store, landing, recorded
):
    ticks = count()

    def clock():
        return at("2027-02-01") if next(ticks) else at("2027-01-31T23:59:59")

    download_and_load(
        store, recorded({"USD/1": body(("a", 1))}), landing, ["USD"], clock=clock
    )
    assert values(store.runs.read(), "snapshot_id", "status") == [
        ("202701", "SUCCEEDED")
    ]
    download_and_load(
        store, recorded({"EUR/1": body(("a", 1))}), landing, clock=lambda: NOW
    )
    assert values(store.runs.read(), "currency_code", "status") == [("USD", "FAILED")]


def test_truncated_or_missing_page_file_fails_only_its_currency(
    store, landing, tmp_path
):
    first = body(("a", 1), link="next").replace(", ", ",\n")
    last = body(("a", 2))
    file_contents = {
        "USD/page-1": first,
        "USD/page-2": last,
        "EUR/1": first,
        "EUR/2": last[:30],
    }
    for name, text in (file_contents | {"GBP/1": first, "GBP/3": last}).items():
        (tmp_path / "saved" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "saved" / f"{name}.json").write_text(text)
    source = PageFiles(str(tmp_path / "saved"))
    attempt = download_snapshot(
        store, source, landing, ["USD", "GBP", "EUR"], lambda: NOW
    )
    assert attempt.unfinished() == ["GBP", "EUR"] and attempt.pages().count() == 3
    download_and_load(store, source, landing, clock=lambda: NOW)
    assert values(store.rejected_pages.read(), "body") == [(None,), (last[:30],)]
    assert collect_as_dict(store.prices.read(), "currency_code", "retail_price") == {
        "USD": 2
    }


def test_response_log_replay_respects_timeout_and_retry_limit(spark, tmp_path):
    responses = [(200, 2001, "{}"), (None, None, None), (404, 5, "{}"), (200, 5, "{")]
    responses += [(200, 2000, body(("a", 1))), (200, 5, "{}")]
    rows = [
        {"response_id": n, "currency_code": "USD", "page_url": "u", "is_start": n == 5}
        | dict(zip(["http_status", "wait_ms", "body"], response))
        for n, response in enumerate(responses)
    ]
    data_dir = write_tables(tmp_path, service_responses=[*rows, rows[0]])
    for max_requests, expected in ((5, (5, 1, "RUNNING")), (4, (4, None, "FAILED"))):
        fetches_df = operations.live_feed_download(
            spark,
            data_dir,
            currencies=["USD"],
            timeout_seconds=2,
            requests_per_fetch=max_requests,
        )
        assert values(fetches_df, "requests", "item_count", "run_status") == [expected]


def test_download_and_load_matches_reference_client(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    responses = defaultdict(dict)

    def read_rows(table_name: str) -> list[dict]:
        return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()

    def fetch(request: tuple) -> str | None:
        for _, response in sorted(responses[request].items())[:5]:
            if (response["http_status"] or 500) < 400 and (
                response["wait_ms"] or 0
            ) <= 120_000:
                with suppress(TypeError, ValueError):
                    json.loads(response["body"])
                    return response["body"]

    for row in read_rows("service_responses"):
        responses[row["currency_code"], row["page_url"]][row["response_id"]] = row
    start_keys = {
        key
        for key, rows in responses.items()
        if any(r["is_start"] for r in rows.values())
    }
    pages, frontier = {}, start_keys
    while frontier:
        for currency, url in sorted(frontier):
            text, is_start = fetch((currency, url)), (currency, url) in start_keys
            pages[currency, url] = page(len(pages), text, currency, url, is_start)
        bodies = (
            (currency, pages[currency, url]["body"] or "{}")
            for currency, url in frontier
        )
        links = {
            (currency, json.loads(text).get("NextPageLink"))
            for currency, text in bodies
        }
        frontier = {link for link in links if link[1]} - pages.keys()
    stored_prices = read_rows("retail_prices")
    reference_dir = write_tables(
        tmp_path, feed_pages=pages.values(), retail_prices=stored_prices
    )

    columns = "currency_code, status, item_count, price_rows, refreshed_rows, price_sum, mapped_keys"
    predicate = "currency_code IN ('USD', 'EUR') AND status = 'SUCCEEDED'"
    expected = (
        connect_duckdb(reference_dir)
        .sql(build_query_sql("restart_ingest"))
        .filter(predicate)
        .select(columns)
        .fetchall()
    )
    report_df = operations.download_and_load(spark, data_dir).filter(predicate)
    assert values(report_df, *columns.split(", ")) == sorted(expected) != []
