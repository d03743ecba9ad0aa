"""Check each built-in query against its DuckDB SQL equivalent and verify its physical plan."""

import re
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from ratebook.cli import discover_queries
from ratebook.queries.duckdb_sql import list_sql_queries
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_duckdb, plan_text, write_tables

QUERIES = discover_queries()
EXPECTED_SCHEMAS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
EMPTY_INPUT_ROW_COUNTS = {"approx_catalog_counts": 1, "download_and_load": 6}

SPLITTING_QUERIES = [
    "currency_price_audit",
    "meter_versions",
    "price_change_impact",
    "price_changes",
    "price_history",
    "price_outliers",
    "price_periods",
    "product_lineage",
    "region_move_savings",
    "tiered_usage_cost",
    "usage_cost_estimate",
]

EXPECTED_SORT_ORDERS = {
    "family_current_prices": "-retail_price",
    "meter_price_history": "effective_start_date",
    "meter_price_trend": "-effective_start_date",
    "meter_versions": "-effective_start_date",
    "recently_seen_prices": "-last_seen_utc",
    "region_pricing": "-meter_count",
    "region_pricing_by_service": "-meter_count",
    "sample_current_prices": "meter_id",
    "service_price_trend": "-effective_start_date",
    "service_pricing_summary": "-meter_count",
    "sku_meters": "-price",
    "snapshot_history": "-started_utc",
    "top_services": "-meter_count",
}


def assert_expected_schema(df, name: str) -> None:
    assert (
        df.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[name]).simpleString()
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_duckdb(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan_text(result_df))
    assert_expected_schema(result_df, name)
    assert_matches_duckdb(result_df, name, data_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_duckdb_on_edge_cases(spark, odd_dir, split_heavy_keys, name):
    assert_matches_duckdb(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", SPLITTING_QUERIES)
def test_splitting_hot_keys_preserves_results(
    spark, data_root, split_heavy_keys, settings, name
):
    data_dir = f"{data_root}/sf0.01"
    with settings({"spark.sql.shuffle.partitions": "64"}):
        assert_matches_duckdb(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_expected_schema_and_rows_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    result_df = QUERIES[name](spark, data_dir)
    assert_expected_schema(result_df, name)
    if name in list_sql_queries():
        assert_matches_duckdb(result_df, name, data_dir)
    else:
        assert result_df.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name, order", EXPECTED_SORT_ORDERS.items())
def test_results_are_sorted_with_nulls_last(spark, data_root, name, order):
    column = (
        QUERIES[name](spark, f"{data_root}/sf0.01")
        .toArrow()[order.lstrip("-")]
        .to_pylist()
    )
    non_null = sorted(
        (value for value in column if value is not None), reverse=order[0] == "-"
    )
    assert non_null and column[: len(non_null)] == non_null


def test_filter_projection_and_window_limit_are_pushed_down(spark, data_root):
    plan = plan_text(QUERIES["top_services"](spark, f"{data_root}/sf0.001"))
    assert "EqualTo(currency_code,USD)" in plan
    assert "product_name" not in plan
    assert re.search(r"row_number\(\), 1, Partial", plan)


@pytest.mark.parametrize("name", ["resolve_winners", "dedup_items", "price_periods"])
def test_query_shuffles_once(spark, data_root, name):
    plan = plan_text(QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "name", ["batch_price_search", "top_price_movers", "resolve_winners"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_root, name):
    plan = plan_text(QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert re.search(r"(row_number|dense_rank)\(.*\), \d+, Partial", plan)


@pytest.mark.parametrize("name", ["price_periods", "price_outliers"])
def test_key_splitting_does_not_rescan_source(
    spark, data_root, split_heavy_keys, settings, name
):
    with settings({"spark.sql.shuffle.partitions": "64"}):
        files = QUERIES[name](spark, f"{data_root}/sf0.01").inputFiles()
    assert files and not any("retail_prices" in file for file in files)
