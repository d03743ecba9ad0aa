"""The command line, for schedulers and for manual starts alike."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from ratebook import queries
from ratebook.functions.times import format_iso_timestamp, snapshot_id_at, utc_now
from ratebook.operators import ledger
from ratebook.operators.merge import CHUNK_SIZE
from ratebook.plans import catalog
from ratebook.plans.buckets import BucketedPrices
from ratebook.plans.download import download_and_load, download_snapshot
from ratebook.plans.folded_catalog import create_folded_objects
from ratebook.plans.load_counts import read_load_counts
from ratebook.plans.lookups import cluster_prices
from ratebook.plans.maintenance import maintain
from ratebook.plans.search_index import refresh_search_index
from ratebook.plans.snapshot_load import Clock, Outcome, load_snapshot
from ratebook.plans.summaries import refresh_summaries
from ratebook.schemas import DEFAULT_CURRENCIES
from ratebook.session import build_session
from ratebook.sources import feed
from ratebook.sources.attempts import PageSource
from ratebook.sources.landing import read_landed_pages, stream_landed_pages
from ratebook.sources.live_feed import LiveFeed
from ratebook.sources.saved_pages import PageFiles
from ratebook.sources.scratch import discard_scratch
from ratebook.sources.store import PriceStore
from ratebook.streaming.ingest import IncrementalIngest


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a pull failed."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratebook").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    return options.command(options)


def discover_queries() -> dict[str, Callable]:
    """The functions of `ratebook.queries` that take `(spark, data_dir)`, by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in (importlib.import_module(found.name) for found in modules)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _list(options: argparse.Namespace) -> int:
    """list the ready-made queries"""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _query(options: argparse.Namespace) -> int:
    """run a ready-made query and show or save its result"""
    query = discover_queries()[options.name]
    arguments = {
        parameter.name: vars(options)[parameter.name]
        for parameter in _get_query_parameters(query)
    }
    result = query(_get_spark_session(), options.data_dir, **arguments)
    if options.format == "json":
        times = (name for name, kind in result.dtypes if kind == "timestamp_ntz")
        result = result.withColumns(
            {name: format_iso_timestamp(name) for name in times}
        )
    if options.save:
        result.write.save(options.save, options.format)
    else:
        result.show(options.rows, truncate=40)
    discard_scratch(result.sparkSession)
    return 0


def _refresh(options: argparse.Namespace) -> int:
    """download this month's pages and load them into the store"""
    store = _store(options)
    outcomes = download_and_load(
        store,
        _build_page_source(options),
        options.landing,
        options.currencies,
        chunk_size=options.chunk_size,
        clock=_build_clock(options),
        resume=options.resume,
    )
    return _finish_runs(store, options, outcomes)


def _download(options: argparse.Namespace) -> int:
    """bring this month's pages from the price service, or from files, into the landing zone"""
    store = _store(options)
    source = _build_page_source(options)
    attempt = download_snapshot(
        store,
        source,
        options.landing,
        options.currencies,
        _build_clock(options),
        options.resume,
    )
    discard_scratch(store.spark)
    if unfinished := attempt.unfinished():
        print(
            f"Not complete: {', '.join(unfinished)}. Repeat with --resume to fetch the rest."
        )
    return 1 if unfinished else 0


def _load(options: argparse.Namespace) -> int:
    """load this month's landed pages into the store"""
    store = _store(options)
    outcomes = load_snapshot(
        store,
        read_landed_pages(store.spark, options.landing),
        options.currencies,
        chunk_size=options.chunk_size,
        clock=_build_clock(options),
    )
    return _finish_runs(store, options, outcomes)


def _follow(options: argparse.Namespace) -> int:
    """stream newly landed pages into the store"""
    store = _store(options)
    job = IncrementalIngest(store)
    pages = stream_landed_pages(store.spark, options.landing)
    if options.every:
        job.start(pages, options.every).awaitTermination()
    else:
        job.catch_up(pages)
    return _finish_runs(store, options)


def _expire(options: argparse.Namespace) -> int:
    """fail the store's runs that have been RUNNING for too long"""
    _store(options).runs.update(ledger.expire_hung_runs, _build_clock(options)())
    return 0


def _abort(options: argparse.Namespace) -> int:
    """fail the unfinished runs of a snapshot, by default this month's"""
    now = _build_clock(options)()
    snapshot_id = options.snapshot_id or snapshot_id_at(now)
    _store(options).runs.update(
        ledger.fail_running_runs, snapshot_id, now, options.currency
    )
    return 0


def _publish(options: argparse.Namespace) -> int:
    """open the store to SQL, in a database that follows every later load"""
    catalog.publish(_store(options), options.database)
    create_folded_objects(_get_spark_session(), options.database)
    return 0


def _index(options: argparse.Namespace) -> int:
    """after a load, bring the copies and summaries for cheap reads up to date"""
    store = _store(options)
    cluster_prices(store)
    refresh_summaries(store)
    refresh_search_index(store)
    if options.database:
        BucketedPrices(store.spark, options.database).refresh(store)
    return _finish_runs(store, options)


def _counts(options: argparse.Namespace) -> int:
    """show how many items the latest loads were handed, and how many were invalid"""
    read_load_counts(_store(options)).orderBy("load_no", ascending=False).show()
    return 0


def _maintain(options: argparse.Namespace) -> int:
    """compact the store, and list the superseded folders that may now be deleted"""
    for folder in maintain(_store(options)):
        print(folder)
    return 0


def _finish_runs(
    store: PriceStore, options: argparse.Namespace, runs: Sequence[Outcome] = ()
) -> int:
    discard_scratch(store.spark)
    if options.maintain:
        _maintain(options)
    return 1 if any(run.problem for run in runs) else 0


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _store(options: argparse.Namespace) -> PriceStore:
    return PriceStore(_get_spark_session(), options.store, options.seed)


def _build_clock(options: argparse.Namespace) -> Clock:
    return (lambda: options.now) if options.now else utc_now


def _build_page_source(options: argparse.Namespace) -> PageSource:
    if options.page_files:
        return PageFiles(options.page_files)
    service = feed.PriceService(
        options.url,
        options.api_version,
        options.slice,
        options.timeout,
        options.requests_per_fetch,
    )
    return LiveFeed(service, options.pages_per_commit)


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(query).parameters.values())[2:]


def _get_value_parser(kind: type) -> Callable[[str], object]:
    """How to read a value of this type: lists have commas, and a range is like 2023-2026."""
    if get_origin(kind) is Sequence:
        return lambda text: list(
            map(_get_value_parser(*get_args(kind)), text.split(","))
        )
    if kind is range:
        return lambda text: range(int(text.split("-")[0]), int(text.split("-")[-1]) + 1)
    kind, *_ = get_args(kind) or [kind]
    return kind.fromisoformat if issubclass(kind, date) else kind


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ratebook", description="Price catalog history on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[argparse.Namespace], int]) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add(_list)
    _add_query_subparsers(add(_query))
    refresh, download, load, follow = map(add, (_refresh, _download, _load, _follow))
    expire, abort, publish, upkeep = map(add, (_expire, _abort, _publish, _maintain))
    index, counts = map(add, (_index, _counts))
    for command in (
        refresh,
        download,
        load,
        follow,
        expire,
        abort,
        publish,
        upkeep,
        index,
        counts,
    ):
        command.add_argument(
            "--store", required=True, help="the folder of the price store"
        )
        command.add_argument(
            "--seed", help="the tables that unwritten ones of the store start as"
        )
    for command in (refresh, download, load, follow):
        command.add_argument(
            "--landing", required=True, help="the folder of the landed pages"
        )
    for command in (refresh, download, load, expire, abort):
        command.add_argument(
            "--now", type=_get_value_parser(datetime), help="act as if at this UTC time"
        )
    for command in (refresh, download, load):
        command.add_argument(
            "--currencies",
            type=_get_value_parser(Sequence[str]),
            default=DEFAULT_CURRENCIES,
            help="codes with commas between them, in the order of loading",
        )
    for command in (refresh, load):
        command.add_argument("--chunk-size", type=int, default=CHUNK_SIZE)
    for command in (refresh, load, follow, index):
        command.add_argument(
            "--maintain", action="store_true", help="then maintain the store"
        )
    for command in (refresh, download):
        _add_source_arguments(command)
    follow.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or so"
    )
    abort.add_argument("--snapshot-id")
    abort.add_argument("--currency")
    publish.add_argument("--database", required=True)
    index.add_argument(
        "--database", help="also write the bucketed copies, as objects of this one"
    )
    return parser


def _add_query_subparsers(command: argparse.ArgumentParser) -> None:
    """Each query takes its Python arguments as options. The time `now` is the real one."""
    names = command.add_subparsers(dest="name", required=True, metavar="name")
    for name, function in discover_queries().items():
        query = names.add_parser(name, description=inspect.getdoc(function))
        query.add_argument("data_dir", help="a folder of input tables, or a store")
        for parameter in _get_query_parameters(function):
            query.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_value_parser(parameter.annotation),
                default=utc_now() if parameter.name == "now" else parameter.default,
                help="by default %(default)s",
            )
        query.add_argument("--rows", type=int, default=20, help="how many rows to show")
        query.add_argument("--save", help="write all rows to this new folder instead")
        query.add_argument("--format", choices=["parquet", "json"], default="parquet")


def _add_source_arguments(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--url", help="the address of the price service")
    source.add_argument(
        "--page-files", help="a folder of pages saved as <currency>/<n>.json"
    )
    command.add_argument(
        "--slice",
        action="append",
        default=[],
        help="a filter for one part of the catalog; repeat",
    )
    command.add_argument("--api-version", default=feed.API_VERSION)
    command.add_argument(
        "--timeout", type=float, default=feed.TIMEOUT_SECONDS, help="in seconds"
    )
    command.add_argument(
        "--requests-per-fetch", type=int, default=feed.REQUESTS_PER_FETCH
    )
    command.add_argument(
        "--pages-per-commit", type=int, default=1, help="of each chain"
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="fetch only what this month's last attempt lacks",
    )
