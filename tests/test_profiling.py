"""Tests comparing approximate, sketch-based profiling with exact results."""

import random
from collections import Counter, defaultdict

from ratebook.operators import profiling
from ratebook.sources.inputs import read_table
from tests.support import connect_duckdb, item, money, price, values


def test_distinct_counts_are_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact_counts = connect_duckdb(data_dir).sql(
        "SELECT snapshot_id, currency_code, count(DISTINCT lower(rtrim(meter_id))), "
        "count(DISTINCT sku_id) FROM feed_items GROUP BY CUBE (1, 2) ORDER BY ALL NULLS FIRST"
    )
    estimates = values(
        profiling.approx_catalog_counts(read_table(spark, data_dir, "feed_items"))
    )
    for estimate, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimate[:2] == expected[:2]
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(estimate[2:], expected[2:]))


def test_distinct_counts_exclude_nulls_but_include_empty_strings(table):
    raw_df = table(
        "feed_items", item(0, "A "), item(1, "a"), item(2, ""), item(3, None)
    )
    assert set(
        values(profiling.approx_catalog_counts(raw_df), "approx_meters", "approx_skus")
    ) == {(2, 0)}


def test_heavy_hitters_are_detected_regardless_of_row_order(table):
    meters = (
        ["SCATTERED "] * 400
        + ["nearly"] * 199
        + [f"m{n % 9000}" for n in range(39_001)]
    )
    random.Random(0).shuffle(meters)
    meters += ["bunched"] * 400
    rows = [item(i, meter) for i, meter in enumerate([*meters, None])] + [
        item(snapshot="alone", page=2)
    ]
    heavy_hitters = values(
        profiling.find_approx_heavy_meters(table("feed_items", *rows))
    )
    exact_counts = Counter(meter.lower().rstrip() for meter in meters) + Counter(["m"])
    assert [(meter, total) for _, meter, _, total in heavy_hitters] == [
        ("bunched", 40_000),
        ("scattered", 40_000),
        ("m", 1),
    ]
    assert all(
        abs(count - exact_counts[meter]) <= 0.001 * total
        for _, meter, count, total in heavy_hitters
    )


def test_quantiles_are_input_prices_within_rank_tolerance(prices):
    rng = random.Random(0)
    prices_by_service = defaultdict(list)
    for service, size in {"a": 1, "b": 2, "c": 37, "d": 6000}.items():
        prices_by_service[service] = [
            money(f"{rng.choice([5, rng.randrange(10**22)])}e-10") for _ in range(size)
        ]
    rows = [
        price(
            f"{service}{i}",
            amount=amount,
            service_name=rng.choice([service, f"{service.upper()} "]),
        )
        for service, amounts in prices_by_service.items()
        for i, amount in enumerate(amounts)
    ]
    excluded_rows = [price("free", amount=0, service_name="a"), price("nameless")]
    quantiles = profiling.compute_approx_price_quantiles(
        prices(*rows, *excluded_rows)
    ).collect()
    assert {row.service: row.meter_count for row in quantiles} == {
        k: len(v) for k, v in prices_by_service.items()
    }
    for row in quantiles:
        amounts = prices_by_service[row.service]
        for probability, estimate in {
            0.5: row.p50,
            0.9: row.p90,
            0.99: row.p99,
        }.items():
            assert estimate in amounts
            assert sum(amount < estimate for amount in amounts) <= (
                probability + 0.01
            ) * len(amounts)
            assert sum(amount <= estimate for amount in amounts) >= (
                probability - 0.01
            ) * len(amounts)
