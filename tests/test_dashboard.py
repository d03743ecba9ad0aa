"""Tests for dashboard metrics and price search."""

import re

from ratebook.operators import dashboard, search
from tests.support import collect_as_dict, plan_text, price, values


def test_top_services_does_not_fall_back_to_older_versions(prices):
    df = prices(
        price("free", "2024-01-01", 5, service_name="S"),
        price("free", "2099-01-01", 0, service_name="S"),
        price("paid", amount=2, service_name="S"),
    )
    assert values(dashboard.top_services(df, "usd ")) == [("S", 1, 2.0, 2.0, 2.0)]


def test_name_grouping_ignores_only_case_and_trailing_spaces(prices):
    names = ["Café", "CAFÉ  ", "cafe", " café", "café\t", "", " ", None]
    df = prices(*(price(f"m{i}", arm_region_name=name) for i, name in enumerate(names)))
    assert collect_as_dict(
        dashboard.region_pricing(df, service=""), "region", "meter_count"
    ) == {
        "CAFÉ  ": 2,
        "cafe": 1,
        " café": 1,
        "café\t": 1,
        "": 2,
    }


def test_cheapest_region_uses_exact_mean(prices):
    base = "1000000000"
    higher = "1000000000.0000000001"
    regions = {
        "a": [base, base, higher],
        "b": [base, base, base, higher],
        "c": [1, "3000000000"],
    }
    regions["d"] = regions["b"] * 2
    df = prices(
        *(
            price(f"{region}{i}", amount=amount, sku_name="K", arm_region_name=region)
            for region, amounts in regions.items()
            for i, amount in enumerate(amounts)
        )
    )
    assert dashboard.cheapest_region(df, "k ").first().region == "b"
    assert values(
        dashboard.build_sku_drill_down(df), "cheapest_region", "dearest_meter_id"
    ) == [("b", "c1")]
    assert dashboard.cheapest_region(df, "unknown").isEmpty()


def test_price_tree_labels_nulls_after_grouping_and_averages_means(prices):
    df = prices(
        *(price(f"m{i}", service_family="other", sku_name="unknown") for i in range(3)),
        price("x", amount=5, service_family="other"),
        price("y", amount=9, sku_name="Unknown"),
    )
    (family,) = dashboard.build_price_tree(df).collect()
    assert (family.name, family.total_meters, family.avg_price) == ("Other", 5, 5.0)
    assert [(leaf.name, leaf.avg_price) for leaf in family.sku_families] == [
        ("unknown", 1.0),
        ("Unknown", 5.0),
        ("Unknown", 9.0),
    ]
    assert values(dashboard.build_panels(df)) == [("USD", "category", "Other", 5, 5.0)]


def test_zero_and_null_prices_appear_in_trend_but_not_history(prices):
    df = prices(
        price(start="2023-01-01", amount=2),
        price(start="2024-01-01", amount=0),
        price(amount=None),
    )
    trend = dashboard.get_price_trend(df, meter_id="M ", service="ignored")
    assert [row.price for row in trend.collect()] == [0, 0, 2]
    assert values(dashboard.meter_price_history(df, "m"), "price") == [(2,)]


NAMES = [
    "K4 g2",
    "k8\ng2",
    "100%",
    "a_b",
    "A\\B [old]",
    "Café 🌱",
    "it's",
    "a-c",
    "a" * 300,
]
EXPECTED_MATCHES = {
    "K_ G2": [0],
    "k8_g": [1],
    "k%2": [0, 1],
    "k[48]": [0, 1],
    "k[^4]": [1],
    "[j-l][5-9]": [1],
    "0[%]": [2],
    "a[_]": [3],
    "a\\b": [4],
    "a\\_": [4],
    "[[]old]": [4],
    "[old": [],
    "É _": [5],
    "cafe": [],
    "t's": [6],
    "_'_": [6],
    "a[x-]c": [7],
    "[z-a]": [],
    "[]": [],
    "g.": [],
    "[a&&b]f": [5],
    "%a" * 40 + "b": [],
    "%": list(range(len(NAMES))),
    "": [],
    None: [],
}


def test_search_matches_wildcard_patterns(table, prices):
    df = prices(
        *(price(str(i), meter_name=name) for i, name in enumerate(NAMES)),
        price("nameless"),
    )
    searches = table(
        "price_searches",
        *({"search_id": i, "search_text": t} for i, t in enumerate(EXPECTED_MATCHES)),
    )
    assert values(search.batch_search(df, searches), "search_id", "meter_id") == [
        (i, str(meter))
        for i, meters in enumerate(EXPECTED_MATCHES.values())
        for meter in meters
    ]


def test_null_price_ranks_last_and_is_returned_as_zero(prices):
    df = prices(
        *(
            price(meter, amount=n, sku_name="x")
            for meter, n in [("a", None), ("b", -1), ("c", 1)]
        )
    )
    hits = search.search_prices(df, "X").collect()
    assert [(hit.meter_id, hit.price) for hit in hits] == [
        ("c", 1),
        ("b", -1),
        ("a", 0),
    ]
    assert search.search_prices(df, "").isEmpty()


def test_batch_search_handles_many_searches_and_large_limits(table, prices):
    df = prices(*(price(f"{i:04}", amount=i // 2, sku_name="x") for i in range(1500)))
    limits = [1200, 0, *[2] * 120]
    searches = table(
        "price_searches",
        *(
            {"search_id": i, "search_text": "x", "max_rows": n}
            for i, n in enumerate(limits)
        ),
    )
    expected_order = sorted(range(1500), key=lambda i: (-(i // 2), i))
    assert values(
        search.batch_search(df, searches), "search_id", "hit_rank", "meter_id"
    ) == [
        (i, rank, f"{meter:04}")
        for i, limit in enumerate(limits)
        for rank, meter in enumerate(expected_order[:limit], 1)
    ]


def test_large_search_is_ranked_in_partitions_and_small_search_keeps_limit_pushdown(
    table, prices, split_heavy_keys
):
    amounts = [None, -1, *range(40)] * 5
    df = prices(
        *(price(f"m{i:03}", amount=n, sku_name="a") for i, n in enumerate(amounts))
    )
    searches = ({"search_id": n, "search_text": "a", "max_rows": n} for n in (2, 10**6))
    hits = search.batch_search(df, table("price_searches", *searches))
    expected_order = sorted(
        range(len(amounts)), key=lambda i: (amounts[i] is None, -(amounts[i] or 0), i)
    )
    assert values(hits, "search_id", "hit_rank", "meter_id") == [
        (n, rank, f"m{i:03}")
        for n in (2, 10**6)
        for rank, i in enumerate(expected_order[:n], 1)
    ]
    assert re.search(r"dense_rank\(.*\), 2, Partial", plan_text(hits))
