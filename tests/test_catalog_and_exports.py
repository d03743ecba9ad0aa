"""Tests for the SQL catalog and file exports."""

import json

import pytest
from pyspark.sql.functions import col

from ratebook.plans import catalog, exports
from ratebook.plans.maintenance import maintain
from ratebook.queries.prices import deploy_catalog
from ratebook.sources.inputs import read_tables
from ratebook.sources.store import PriceStore
from tests.support import (
    assert_matches_duckdb,
    snapshot_map_row,
    collect_as_dict,
    price,
    run,
    values,
)


def test_published_catalog_reflects_later_writes(spark, table, prices, store):
    def query_in_new_session(source: str) -> dict:
        session = spark.newSession()
        session.sql("USE published")
        return collect_as_dict(
            session.sql(f"SELECT * FROM {source}"), "currency_code", "retail_price"
        )

    store.prices.replace(
        prices(*(price(currency=code) for code in ("USD", "", "a/b 'c'")))
    )
    for _ in range(2):
        deploy_catalog(spark, store.path, "published")
    writer_store = PriceStore(spark.newSession(), store.path)
    writer_store.prices.merge(prices(price(amount=2)), col("currency_code") == "USD")
    assert query_in_new_session("retail_prices") == {"USD": 2, "": 1, "a/b 'c'": 1}

    writer_store.prices.merge_batch(prices(price(amount=3), price(currency="EUR")))
    writer_store.snapshot_map.add_missing(
        table("snapshot_map", snapshot_map_row("m", "202601"))
    )
    writer_store.runs.replace(table("snapshot_runs", run(count=2**40)))
    for _ in range(2):
        assert query_in_new_session("current_prices") == {
            "USD": 3,
            "EUR": 1,
            "": 1,
            "a/b 'c'": 1,
        }
        assert query_in_new_session("snapshot_prices('202601')") == {"USD": 3}
        assert values(spark.table("published.snapshot_runs"), "item_count") == [
            (2**40,)
        ]
        maintain(writer_store)


def test_registers_input_tables_as_temp_objects(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    catalog.register_temp_objects(*read_tables(spark, data_dir, *catalog.TABLES))
    assert_matches_duckdb(catalog.count_catalog_rows(spark), "deploy_catalog", data_dir)


def test_price_sheet_csv_round_trip(prices, tmp_path):
    names = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a,"b"',
        "\\",
        '\\"',
        "\\N",
        "null",
        "#x",
        "é🌱",
    ]
    names += ["a\nb", "a\r\nb", "\r", "\n", "\t", "a\\", ",", "\x00", "﻿"]
    df = prices(
        *(
            price(f"m{i}", amount="1e-10", service_name=name, unit_of_measure=name)
            for i, name in enumerate(names)
        ),
        *(
            price(name, amount="-1234567890123456789012345678.0123456789")
            for name in names[1:]
        ),
    )
    exports.export_price_sheet(prices(price("earlier")), str(tmp_path))
    exported_df = exports.export_price_sheet(df, str(tmp_path))
    assert values(exported_df) == values(exports.price_sheet(df))


def test_price_sheet_takes_names_from_one_row_and_ignores_older_prices(prices):
    df = prices(
        price(start="2024-01-01", amount=9, sku_name="old"),
        price(amount=None, sku_name="usd", service_name="usd"),
        price(amount=2, currency="EUR", sku_name="eur"),
    )
    columns = ["service_name", "sku_name", "price_usd", "price_eur"]
    assert values(exports.price_sheet(df), *columns) == [(None, "eur", None, 2)]


def test_dashboard_refresh_overwrites_published_panels(prices, tmp_path):
    exports.refresh_dashboard(
        prices(price(currency="EUR", service_name="Old")), str(tmp_path)
    )
    published_df = exports.refresh_dashboard(
        prices(price(arm_region_name="")), str(tmp_path)
    )
    assert values(published_df, "currency_code", "panel", "name") == [
        ("USD", "category", "Other"),
        ("USD", "region", ""),
    ]
    (file,) = tmp_path.glob("current/currency_code=USD/panel=region/*.json")
    assert json.loads(file.read_text()) == {
        "name": "",
        "meter_count": 1,
        "avg_price": 1.0,
    }
    assert len(list(tmp_path.rglob("*.json"))) == 2


def test_csv_reader_returns_only_latest_export(spark, prices, tmp_path, another_run):
    with another_run():
        exports.export_price_sheet(prices(price("first")), str(tmp_path))
    for meter in ("second", "third"):
        exports.export_price_sheet(prices(price(meter)), str(tmp_path))
    assert values(spark.read.csv(f"{tmp_path}/current", header=True), "meter_id") == [
        ("third",)
    ]
    (retained_file,) = tmp_path.glob("_*/*.csv")
    assert "first" in retained_file.read_text()


def test_export_refuses_to_overwrite_unmanaged_directory(prices, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        exports.export_price_sheet(prices(price()), str(tmp_path))
