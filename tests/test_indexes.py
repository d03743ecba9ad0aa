"""Tests that materialized copies and summaries match the base queries with less I/O."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratebook.functions.wildcards import contains_sql
from ratebook.functions.z_order import z_value
from ratebook.operators import prices as price_views
from ratebook.operators import status, summaries
from ratebook.operators.trigrams import TrigramIndex
from ratebook.plans.buckets import BucketedPrices
from ratebook.plans.lookups import (
    PriceFilter,
    cluster_prices,
    find_prices,
    is_clustered,
)
from ratebook.plans.maintenance import maintain
from ratebook.plans.summaries import refresh_summaries
from ratebook.queries.dashboard import service_price_trend
from ratebook.queries.indexes import index_prices
from ratebook.sources.inputs import read_prices
from ratebook.sources.store import PriceStore
from tests.support import (
    at,
    snapshot_map_row,
    plan_text,
    price,
    run,
    values,
    measure_work,
)


def test_bucketed_reads_avoid_shuffle_and_reflect_overwrites(
    spark, table, prices, tmp_path
):
    bucketed = BucketedPrices(spark, "bucketed")
    snapshot_map_df = table(
        "snapshot_map",
        *[snapshot_map_row("m", "202601")] * 2,
        snapshot_map_row("gone", "202601"),
    )
    for amount in (1, 2):
        prices_df = prices(
            price(amount=amount), price(start="2024-01-01"), price(currency="")
        )
        bucketed.write(prices_df, snapshot_map_df, str(tmp_path), buckets=3)
    session = spark.newSession()
    session.sql("USE bucketed")
    snapshot_df = price_views.snapshot_prices(prices_df, snapshot_map_df, "202601")
    for bucketed_df, expected_df in [
        (
            session.table("bucketed_current_prices"),
            price_views.current_prices(prices_df),
        ),
        (session.sql("SELECT * FROM bucketed_snapshot_prices('202601')"), snapshot_df),
        (bucketed.snapshot_prices("202601", "usd "), snapshot_df),
    ]:
        assert values(bucketed_df) == values(expected_df) != []
        assert "Exchange" not in plan_text(bucketed_df)


def test_bucketed_objects_return_fresh_data_after_load(spark, table, prices, store):
    def query_bucketed_objects() -> list[tuple]:
        session = spark.newSession()
        session.sql("USE following")
        objects = ["bucketed_current_prices", "bucketed_snapshot_prices('202601')"]
        result_dfs = (
            session.sql(f"SELECT meter_id, retail_price FROM {name}")
            for name in objects
        )
        return [(dict(values(df)), "Exchange" in plan_text(df)) for df in result_dfs]

    bucketed = BucketedPrices(spark, "following")
    store.prices.replace(prices(price()))
    store.snapshot_map.replace(table("snapshot_map", snapshot_map_row("m", "202601")))
    bucketed.refresh(store, buckets=3)
    maintain(store)
    bucketed.refresh(store, buckets=3)
    assert query_bucketed_objects() == [({"m": 1}, False)] * 2
    assert len(list(Path(store.path).glob("buckets/map_by_key*"))) == 1

    store.prices.merge(prices(price(amount=2), price("new")))
    store.snapshot_map.add_missing(
        table("snapshot_map", snapshot_map_row("new", "202601"))
    )
    assert query_bucketed_objects() == [({"m": 2, "new": 1}, True)] * 2
    bucketed.refresh(store, buckets=3)
    assert query_bucketed_objects() == [({"m": 2, "new": 1}, False)] * 2


def test_skewed_series_is_distributed_across_buckets(
    spark, table, prices, tmp_path, split_heavy_keys
):
    versions = [price("hot", f"2025-01-01T00:00:00.{n:06d}", n) for n in range(3000)]
    prices_df = prices(*versions, *(price(f"m{n}") for n in range(1000)))
    bucketed = BucketedPrices(spark, "sliced")
    bucketed.write(prices_df, table("snapshot_map"), str(tmp_path), buckets=4)
    files = tmp_path.glob("prices_by_series*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 1500
    assert values(bucketed.current_prices()) == values(
        price_views.current_prices(prices_df)
    )
    assert measure_work(spark, bucketed.current_prices().collect).rows_shuffled <= 64


def test_z_value_interleaves_bits(spark):
    point_df = spark.sql("SELECT 3 AS x, 0 AS y, 2 AS z")
    assert point_df.select(z_value(["x", "y", "z"], 2)).first()[0] == 0b101_100


def test_clustered_lookups_use_data_skipping(spark, data_root, tmp_path, settings):
    data_dir = f"{data_root}/sf0.1"
    store = PriceStore(spark, str(tmp_path), data_dir)
    baseline_store = PriceStore(spark, None, data_dir)
    # Cap records per file so the sample has as many files as a large table.
    with settings({"spark.sql.files.maxRecordsPerFile": "400"}):
        cluster_prices(store)
    total_rows = baseline_store.prices.read().count()
    march_bounds = [at("2025-03-01"), at("2025-04-01")]
    # Map each filter to the maximum fraction of non-matching rows it may scan.
    for price_filter, max_scan_fraction in {
        PriceFilter(arm_region_name="BRISNANORTH "): 0.7,
        PriceFilter(service_family="compute", service_name="Virtual Machines"): 0.7,
        PriceFilter(product_name="Virtual Machines Spare Capacity"): 0.7,
        PriceFilter(sku_name="k4 G2"): 0.7,
        PriceFilter(starts_from=march_bounds[0], starts_before=march_bounds[1]): 0.7,
        PriceFilter(
            "brisnanorth", None, "virtual machines", None, "K4 g2", currency="usd"
        ): 0.2,
        PriceFilter(
            meter_id=baseline_store.prices.read().agg(F.max("meter_id")).first()[0]
        ): 0.05,
    }.items():
        actual, expected = [], values(find_prices(baseline_store, price_filter))
        metrics = measure_work(
            spark, lambda: actual.extend(values(find_prices(store, price_filter)))
        )
        assert actual == expected != []
        assert metrics.rows_read - len(actual) < max_scan_fraction * (
            total_rows - len(actual)
        ), price_filter
    trend_df = service_price_trend(spark, store.path)
    assert values(trend_df) == values(service_price_trend(spark, data_dir))
    assert all("clustered_prices" in file for file in trend_df.inputFiles())


def test_stale_clustered_copy_is_bypassed_until_rebuilt(prices, store):
    store.prices.replace(prices(price(sku_name="A")))
    cluster_prices(store)
    store.prices.merge(
        prices(price(amount=2, sku_name="a "), price("new", sku_name="A"))
    )
    for is_rebuilt in (False, True):
        assert is_clustered(store) == is_rebuilt
        result_df = find_prices(store, PriceFilter(sku_name="a"))
        assert values(result_df, "meter_id", "retail_price") == [("m", 2), ("new", 1)]
        cluster_prices(store)


def test_load_does_not_invalidate_clustered_copy_of_other_currencies(prices, store):
    def lookup_prices() -> list[tuple]:
        return values(
            find_prices(store, PriceFilter(sku_name="a")),
            "currency_code",
            "retail_price",
        )

    store.prices.replace(
        prices(*(price(currency=code, sku_name="A") for code in ("", "EUR", "USD")))
    )
    cluster_prices(store)
    store.prices.merge(
        prices(price(amount=2, sku_name="a ")), expr("currency_code = 'USD'")
    )
    for file in Path(store.prices.path).glob("*/currency_code=EUR/*.parquet"):
        file.write_text("corrupted for the test, so that any read of it fails")
    assert lookup_prices() == [("", 1), ("EUR", 1), ("USD", 2)] and not is_clustered(
        store
    )

    store.prices.replace(prices(price(amount=3, sku_name="A")))
    assert lookup_prices() == [("USD", 3)]
    cluster_prices(store)
    assert (
        values(store.clustered_prices.read(), "currency_code", "retail_price")
        == lookup_prices()
    )


def test_reindexing_reflects_input_changes_and_preserves_loaded_rows(
    spark, prices, store, tmp_path
):
    def reindex_and_get_meters() -> list:
        return values(
            index_prices(spark, store.path, output=f"{tmp_path}/index"), "meter_id"
        )

    for meter in "ab":
        store.prices.replace(prices(price(meter, sku_name="k4 g2")))
        assert reindex_and_get_meters() == [(meter,)]
    PriceStore(spark, f"{tmp_path}/index").prices.merge(
        prices(price("c", sku_name="K4 G2"))
    )
    assert reindex_and_get_meters() == [("b",), ("c",)]


def test_incremental_summaries_match_full_recompute_and_skip_unchanged_currencies(
    table, prices, store
):
    eur_rows = [price(f"m{n}", currency="EUR", service_name="A") for n in range(33_000)]
    store.prices.replace(
        prices(*eur_rows, price("m0", service_name="a "), price("free", amount=0))
    )
    refresh_summaries(store)
    new_version = price("m0", "2026-01-01", 3, service_name="B")
    store.prices.merge(
        prices(new_version, price("new", service_name="A")), expr("currency_code='USD'")
    )
    prices_df = store.prices.read()
    runs_df = table("snapshot_runs", run())
    expected_summary = values(price_views.service_pricing_summary(prices_df))
    expected_stats = values(status.summary_stats(prices_df, runs_df))
    for file in Path(store.prices.path).glob("*/currency_code=EUR/*.parquet"):
        file.write_text("corrupted for the test, so that any read of it fails")
    partial_aggs_df = refresh_summaries(store)
    assert (
        values(summaries.service_pricing_summary(partial_aggs_df)) == expected_summary
    )
    assert values(summaries.summary_stats(partial_aggs_df, runs_df)) == expected_stats

    store.prices.replace(prices(new_version))
    assert values(refresh_summaries(store), "currency_code", "versions") == [("USD", 1)]
    version_before_refresh = store.summary_parts.version()
    refresh_summaries(store)
    assert store.summary_parts.version() == version_before_refresh


def test_trigram_index_matches_full_scan_for_all_wildcard_forms(spark):
    rng = random.Random(0)
    chars = [*"ab c%é\n🌱[\\"]
    wildcards = ["%", "_", "[ab]", "[^a-c]", "[%]", "[[]", "[]", "]"]
    names = [("".join(rng.choices(chars, k=n % 9)),) for n in range(400)] + [(None,)]
    patterns = {"".join(rng.choices(chars + wildcards, k=1 + n % 4)) for n in range(90)}
    patterns = sorted(
        patterns | {name[1:] for (name,) in names[4:9]} | {"a  ", "%", "_"}
    )
    names_df = spark.createDataFrame(names, "name string").distinct()
    scan_rows = names_df.selectExpr(
        "name", *(contains_sql("name", pattern) for pattern in patterns)
    ).collect()
    expected = [
        (pattern, name)
        for name, *hits in scan_rows
        for pattern, hit in zip(patterns, hits)
        if hit
    ]
    patterns_df = spark.createDataFrame(zip(patterns * 2), "pattern string")
    assert values(TrigramIndex.of(names_df).matches(patterns_df)) == sorted(expected)


def test_search_prunes_candidates_by_rarest_trigram(spark, data_root):
    names_df = read_prices(spark, f"{data_root}/sf0.01").selectExpr(
        "lower(meter_name) AS name"
    )
    index = TrigramIndex.of(names_df)
    patterns_df = spark.sql("SELECT 'k4 g_%' AS pattern")
    assert 0 < index.candidates(patterns_df).count() < index.names.count() / 10
