"""Test helpers for building small tables and comparing results."""

import json
import math
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratebook.queries.duckdb_sql import build_query_sql
from ratebook.schemas import TABLE_SCHEMAS


class WorkMetrics(NamedTuple):
    jobs: int
    rows_read: int
    rows_shuffled: int


def at(timestamp: str | None) -> datetime | None:
    return timestamp and datetime.fromisoformat(timestamp)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def price(
    meter="m", start="2025-01-01", amount=1, currency="USD", seen="2025-12-19", **names
):
    return {
        "meter_id": meter,
        "effective_start_date": at(start),
        "currency_code": currency,
        "retail_price": money(amount),
        "last_seen_utc": at(seen),
        **names,
    }


def item(
    pos=0,
    meter="m",
    amount="1",
    start="2026-01-01",
    page=1,
    snapshot="202601",
    **fields,
):
    return {
        "page_id": page,
        "item_pos": pos,
        "snapshot_id": snapshot,
        "currency_code": "USD",
        "fetched_utc": at("2026-01-01T01:30"),
        "meter_id": meter,
        "effective_start_date": start,
        "retail_price": amount,
        **fields,
    }


def page(page_id, body, currency="USD", url=None, start=False, snapshot="202701"):
    return {
        "page_id": page_id,
        "snapshot_id": snapshot,
        "currency_code": currency,
        "page_url": url or f"page/{page_id}",
        "is_start": start,
        "fetched_utc": datetime(2027, 1, 1, 0, 10, page_id % 60),
        "body": body,
    }


def body(*prices, link=None) -> str:
    """Build a page's JSON body from `(meter, price)` pairs."""
    items = [
        {"meterId": meter, "effectiveStartDate": "2025-01-01", "retailPrice": amount}
        for meter, amount in prices
    ]
    return json.dumps({"Items": items, "NextPageLink": link})


def run(
    snapshot="202601",
    currency="USD",
    status="SUCCEEDED",
    started=None,
    finished=None,
    count=None,
):
    return {
        "snapshot_id": snapshot,
        "currency_code": currency,
        "started_utc": at(started),
        "finished_utc": at(finished),
        "status": status,
        "item_count": count,
    }


def snapshot_map_row(meter, snapshot, start="2025-01-01", currency="USD"):
    return {
        "meter_id": meter,
        "effective_start_date": at(start),
        "currency_code": currency,
        "snapshot_id": snapshot,
    }


def usage_row(
    usage_id, meter="m", used="2025-06-01", quantity=1, account=1, currency="USD"
):
    return {
        "usage_id": usage_id,
        "account_id": account,
        "meter_id": meter,
        "currency_code": currency,
        "used_utc": at(used),
        "quantity": money(quantity),
    }


def arrow_table(table_name: str, rows) -> pa.Table:
    """Build an Arrow table from dicts using an input table's schema; missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write every input table as Parquet, empty unless rows are given, and return the directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, df.select(*(columns or df.columns)).collect()), key=_sort_key
    )


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = values(df, key_col, value_col)
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def plan_text(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan_text(df), re.MULTILINE
    )


def measure_work(spark: SparkSession, action: Callable[[], object]) -> WorkMetrics:
    """Run the action and count its Spark jobs, rows read and rows shuffled."""
    events = capture_spark_events(spark, action)
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    return WorkMetrics(
        sum(event["Event"] == "SparkListenerJobStart" for event in events),
        sum(task["Input Metrics"]["Records Read"] for task in tasks),
        sum(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks),
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    tasks = (
        event["Task Metrics"]
        for event in capture_spark_events(spark, action)
        if "Task Metrics" in event
    )
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def capture_spark_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run the action and return the Spark events logged while it ran."""
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    sc.listenerBus().waitUntilEmpty()
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "work", jvm.scala.Option.empty(), jvm.java.net.URI(f"file:{log_dir}"), conf
        )
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        (log_file,) = Path(log_dir).glob("*/events_*")
        return list(map(json.loads, log_file.read_text().splitlines()))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_duckdb(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the named query's result in DuckDB."""
    assert_same_rows(
        df.toArrow(),
        connect_duckdb(data_dir).sql(build_query_sql(query_name)).to_arrow_table(),
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order and comparing floats with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sorted_tables = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: tuple) -> list:
    scalars = [value for value in row if not isinstance(value, (list, dict))]
    return [(value is not None, value) for value in scalars]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-13)
    if isinstance(got, dict) and isinstance(wanted, dict):
        return _values_match(list(got.items()), list(wanted.items()))
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
