"""Test versioned tables and the shared scratch directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, raise_error

from ratebook.operators.bloom import BloomFilter
from ratebook.plans.maintenance import find_superseded_folders
from ratebook.sources.folders import Folder
from ratebook.sources.inputs import read_prices
from ratebook.sources.scratch import (
    Scratch,
    discard_scratch,
    materialize,
    shared_folder,
)
from ratebook.sources.store import PriceStore
from tests.support import (
    snapshot_map_row,
    collect_as_dict,
    plan_text,
    price,
    run,
    values,
    write_tables,
)


def test_replace_overwrites_table_without_affecting_existing_readers(prices, store):
    store.prices.replace(prices(price("old")))
    previous_df = store.prices.read()
    store.prices.replace(
        prices(price("new", currency="EUR"), price("odd", currency=""))
    )
    assert collect_as_dict(store.prices.read(), "meter_id", "currency_code") == {
        "new": "EUR",
        "odd": "",
    }
    assert values(previous_df, "meter_id") == [("old",)]
    (superseded_dir,) = find_superseded_folders(store.prices)
    assert superseded_dir in previous_df.inputFiles()[0]


def test_failed_write_preserves_previous_version(prices, store):
    store.prices.replace(prices(price("kept")))
    failing_df = (
        prices(price("lost"))
        .repartition(2)
        .withColumn("sku_name", raise_error("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        store.prices.merge(failing_df)
    assert values(store.prices.read(), "meter_id") == [("kept",)]


def test_merge_with_partition_filter_rewrites_only_matching_partitions(
    spark, prices, tmp_path
):
    seed_dir = write_tables(
        tmp_path / "seed", retail_prices=[price(), price(currency="EUR")]
    )
    table = PriceStore(spark, str(tmp_path / "a store"), seed_dir).prices
    usd_filter = col("currency_code") == "USD"

    def list_eur_files():
        return [path for path in table.read().inputFiles() if "=EUR" in path]

    table.merge(prices(price(amount=2), price(amount=9, currency="EUR")), usd_filter)
    eur_files_before = list_eur_files()
    for amount in (3, 4):
        table.merge(prices(price(amount=amount)), usd_filter)
    assert collect_as_dict(table.read(), "currency_code", "retail_price") == {
        "USD": 4,
        "EUR": 1,
    }
    assert list_eur_files() == eur_files_before != []


@pytest.mark.parametrize(
    "keys, max_blocks, most", [(0, 9, 0), (3000, 99, 3500), (3000, 9, 10**5)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, keys, max_blocks, most
):
    df = spark.range(10**5).selectExpr(
        "id", "nullif(id, 0) AS number", "string(id % 7) AS name"
    )
    with Scratch(spark) as scratch:
        bloom = BloomFilter(
            df.filter(f"id < {keys}"), ["number", "name"], scratch, max_blocks
        )
        match_counts = (
            bloom.concerned(df).selectExpr("count(*)", f"count_if(id < {keys})").first()
        )
        assert match_counts[0] <= most and match_counts[1] == keys
        assert bloom.unconcerned(df).count() == 10**5 - match_counts[0]


def test_merge_batch_upserts_rows_and_reads_require_no_shuffle(prices, store):
    table = store.prices
    for amount in range(4):
        table.merge_batch(
            prices(price(amount=amount), price(f"m{amount}", currency="EUR"))
        )
        assert collect_as_dict(table.read(), "meter_id", "retail_price")["m"] == amount
    table.merge_batch(prices(price("m0", amount=7, currency="EUR")))
    assert "Exchange" not in plan_text(table.read())
    table.merge(prices(price(amount=8)), col("currency_code") == "USD")
    assert collect_as_dict(table.read(), "meter_id", "retail_price") == {
        "m": 8,
        "m0": 7,
        "m1": 1,
        "m2": 1,
        "m3": 1,
    }


def test_empty_merges_can_be_interleaved_with_nonempty_merges(prices, store):
    for rows in ([], [price()], []):
        store.prices.merge_batch(prices(*rows))
    store.prices.merge(prices(), col("currency_code") == "EUR")
    assert values(store.prices.read(), "meter_id", "currency_code") == [("m", "USD")]


def test_prices_round_trip_partitioned_by_currency_and_sorted_by_key(
    spark, data_root, store
):
    source_df = read_prices(spark, f"{data_root}/sf0.01")
    store.prices.replace(source_df)
    assert values(read_prices(spark, store.path)) == values(source_df)
    files = list(Path(store.prices.path).glob("write=*/currency_code=*/*.parquet"))
    assert len({file.parent for file in files}) == 6
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [(row["meter_id"], row["effective_start_date"]) for row in rows]
        assert keys == sorted(keys)


def test_snapshot_map_read_prunes_snapshot_and_currency_partitions(
    table, store, capsys
):
    map_rows = [
        snapshot_map_row("a", "202601"),
        snapshot_map_row("b", "202604"),
        snapshot_map_row("c", "202604", currency="EUR"),
    ]
    store.snapshot_map.merge(table("snapshot_map", *map_rows))
    result_df = store.snapshot_map.read().filter(
        "snapshot_id = '202604' AND currency_code = 'USD'"
    )
    result_df.explain("formatted")
    assert re.search("PartitionFilters: .*202604.*USD", capsys.readouterr().out)
    assert values(result_df, "meter_id") == [("b",)]


def test_missing_table_reads_as_empty_only_in_initialized_store(spark, table, store):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_prices(spark, store.path)
    store.runs.replace(table("snapshot_runs", run(status="RUNNING")))
    assert read_prices(spark, store.path).isEmpty()


def test_version_file_cannot_be_created_twice(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_files_use_checkpoint_directory_and_are_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        file = Path(scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_discard_scratch_preserves_results(spark, prices):
    result_table = PriceStore(spark).prices
    intermediate_df = materialize(prices(price()))
    result_table.replace(intermediate_df)
    discard_scratch(spark)
    assert not Path(intermediate_df.inputFiles()[0].removeprefix("file:")).exists()
    assert result_table.read().count() == 1


def test_shared_folder_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
