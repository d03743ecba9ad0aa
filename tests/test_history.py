"""Tests for price history, snapshots, offers, comparisons and usage on synthetic rows."""

from datetime import date

import pytest

from ratebook.operators import anomalies, history, offers, regions, snapshots, usage
from ratebook.operators.items import get_valid_items
from tests.support import (
    at,
    item,
    snapshot_map_row,
    collect_as_dict,
    money,
    price,
    run,
    usage_row,
    values,
    measure_work,
)

YEAR_2025 = history.QuarterRange(date(2025, 1, 1), date(2025, 10, 1))


def test_price_changes_and_periods_use_null_safe_equality(prices):
    amounts = [2, 2, None, None, 0, 2, "2.0000000001"]
    prices_df = prices(
        *(price(start=f"202{year}-01-01", amount=n) for year, n in enumerate(amounts))
    )
    changes = collect_as_dict(
        history.price_changes(prices_df), "effective_start_date", "change_ratio"
    )
    assert {start.year: ratio for start, ratio in changes.items()} == {
        2022: None,
        2024: None,
        2025: None,
        2026: 5e-11,
    }
    periods = values(
        history.price_periods(prices_df), "valid_from", "valid_to", "versions"
    )
    assert [(start.year, end and end.year, n) for start, end, n in periods] == [
        (2020, 2022, 2),
        (2022, 2024, 2),
        (2024, 2025, 1),
        (2025, 2026, 1),
        (2026, None, 1),
    ]


def test_as_of_lookup_uses_inclusive_start_with_microsecond_precision(prices):
    prices_df = prices(
        price(start="2025-01-01T00:00:00.000001", amount=1),
        price(start="2025-07-01", amount=None),
        price(start="2025-10-01T00:00:00.000001", amount=3),
    )
    assert collect_as_dict(
        history.get_prices_as_of(prices_df, YEAR_2025), "as_of_date", "retail_price"
    ) == {
        date(2025, 4, 1): 1,
        date(2025, 7, 1): None,
        date(2025, 10, 1): None,
    }


def test_new_meters_do_not_affect_price_index(prices):
    prices_df = prices(
        price("a", "2024-01-01", 1, service_name="old name"),
        price("a", "2025-02-01", 4, service_name="old name"),
        price("a", "2030-01-01", 9, service_name="S "),
        price("b", "2024-01-01", 7, service_name="s"),
        price("new", "2025-05-01", 1000, service_name="s"),
    )
    index_df = history.compute_service_price_index(prices_df, YEAR_2025)
    assert values(index_df, "service", "matched_meters", "price_index") == [
        ("s", matched, pytest.approx(200)) for matched in (2, 2, 3)
    ]


def test_failed_load_does_not_split_presence_span(table):
    runs_df = table(
        "snapshot_runs",
        *(run(n, status="FAILED" if n == "2" else "succeeded") for n in "123456"),
    )
    snapshot_map_df = table(
        "snapshot_map",
        *(snapshot_map_row("a", n) for n in "1335"),
        *(snapshot_map_row("b", n) for n in "24"),
    )
    assert values(
        snapshots.compute_presence_spans(snapshot_map_df, runs_df).drop("currency_code")
    ) == [
        ("a", "1", "3", 2, False),
        ("a", "5", "5", 1, True),
        ("b", "4", "4", 1, False),
    ]


def test_offers_are_compared_by_normalized_names_and_parsed_tiers(table):
    raw_df = table(
        "feed_items",
        item(0, "same", price_type="Trial", tier_minimum_units="1"),
        item(1, "same", price_type="TRIAL ", tier_minimum_units="1.0"),
        *[item(2, "several", None, price_type="x")] * 2,
        item(3, "several", "5", reservation_term="x"),
    )
    columns = ["meter_id", "item_count", "offer_count", "max_price", "kept_price"]
    assert values(offers.find_collapsed_offers(get_valid_items(raw_df)), *columns) == [
        ("several", 2, 2, 5, None)
    ]


def test_outliers_differ_from_median_by_more_than_factor_of_five(prices):
    amounts = ["0.1999999999", "0.2", 1, 1, "5", "5.0000000001"]
    prices_df = prices(
        *(price(f"m{i}", amount=n, sku_id="s") for i, n in enumerate(amounts))
    )
    assert collect_as_dict(
        anomalies.price_outliers(prices_df), "meter_id", "direction"
    ) == {
        "m0": "low",
        "m5": "high",
    }


def test_region_comparison_uses_shared_skus_and_exact_prices(prices):
    sku_prices = [
        ("x", "A", "1e20"),
        ("x", "", "100000000000000000000.0000000001"),
        ("y", "a ", 8),
    ]
    sku_prices += [("y", "a", 4), ("y", "", 1), ("z", "a", 1), ("w", "b", 1)]
    prices_df = prices(
        *(
            price(f"m{i}", amount=n, sku_id=sku, arm_region_name=region)
            for i, (sku, region, n) in enumerate(sku_prices)
        )
    )
    assert values(regions.compare_region_pairs(prices_df)) == [
        ("USD", "", "a", 2, 1, 1, pytest.approx(2))
    ]


def test_usage_costs_apply_effective_price_or_report_unpriced_reason(table, prices):
    prices_df = prices(
        price(start="2025-03-09T02:30", amount="0.0000005"),
        price(start="2025-07-01", amount=None),
    )
    usage_df = table(
        "meter_usage",
        *[usage_row(1, used="2025-03-09T02:30", quantity=-1)] * 2,
        usage_row(2, used="2025-03-09T02:29:59.999999"),
        usage_row(3, used="2025-08-01"),
        usage_row(4, quantity=None),
        usage_row(5, meter=None),
        usage_row(6, currency="EUR"),
    )
    assert values(
        usage.compute_usage_costs(usage_df, prices_df), "usage_id", "cost", "outcome"
    ) == [
        (1, money("-0.000001"), "priced"),
        (2, None, "too_early"),
        (3, None, "no_price"),
        (4, None, "no_quantity"),
        (5, None, "no_series"),
        (6, None, "no_series"),
    ]


def test_tiers_charge_only_units_within_their_bounds(table):
    tiers = [("10", "3"), ("10", "2"), ("100", "1")]
    raw_df = table(
        "feed_items",
        *(
            item(i, amount=amount, tier_minimum_units=min_units)
            for i, (min_units, amount) in enumerate(tiers)
        ),
        item(7, amount="99", start="2020-01-01"),
        item(8, amount=None, start="2030-01-01"),
    ).fillna("Consumption", ["price_type"])
    usage_df = table(
        "meter_usage", *(usage_row(n, quantity=n, account=n) for n in (-4, 5, 100, 150))
    )
    costs_df = usage.compute_tiered_costs(
        usage_df, offers.build_price_tiers(get_valid_items(raw_df), "202601")
    )
    assert values(costs_df, "account_id", "tiers_used", "cost") == [
        (5, 0, 0),
        (100, 1, 180),
        (150, 2, 230),
    ]


def make_tariff(table, tiers: dict[str, str]):
    """Build the price tiers for one series from a mapping of minimum units to price."""
    indexed_tiers = enumerate(tiers.items())
    items = (
        item(n, amount=amount, tier_minimum_units=min_units)
        for n, (min_units, amount) in indexed_tiers
    )
    raw_df = table("feed_items", *items).fillna("Consumption", ["price_type"])
    return offers.build_price_tiers(get_valid_items(raw_df), "202601")


def test_tier_bounds_can_have_more_decimals_than_quantities(table):
    tiers_df = make_tariff(
        table, {"0.9999999999": "10000000000", "1": "20000", "1.00005": "40000"}
    )
    quantities = enumerate(["0.9999", "1", "1.0001"])
    usage_df = table(
        "meter_usage",
        *(usage_row(n, quantity=quantity, account=n) for n, quantity in quantities),
    )
    costs = values(
        usage.compute_tiered_costs(usage_df, tiers_df),
        "account_id",
        "tiers_used",
        "cost",
    )
    assert costs == [(0, 0, 0), (1, 1, pytest.approx(1)), (2, 3, pytest.approx(4))]


def test_tiered_costs_avoid_join_fanout_with_many_tiers(spark, table, split_heavy_keys):
    tiers_df = make_tariff(
        table, {str(min_units): str(min_units % 7) for min_units in range(1000)}
    )
    # Skew the input: half of the accounts share one quantity, which is also a tier boundary.
    quantities = [500 if account % 2 else account + 1 for account in range(1200)]
    usage_df = table(
        "meter_usage",
        *(usage_row(n, quantity=quantities[n], account=n) for n in range(1200)),
    )
    actual = []
    columns = ["account_id", "tiers_used", "cost"]
    metrics = measure_work(
        spark,
        lambda: actual.extend(
            values(usage.compute_tiered_costs(usage_df, tiers_df), *columns)
        ),
    )
    assert actual == [
        (account, min(units, 1000), sum(min(unit, 999) % 7 for unit in range(units)))
        for account, units in enumerate(quantities)
    ]
    assert metrics.rows_shuffled < 5 * (1000 + 1200)


@pytest.mark.parametrize(
    "second_start, cost", [("0.99996", 99.99604), ("0.0009765625", 1.0966796875)]
)
def test_tier_bounds_preserve_decimal_precision(table, second_start, cost):
    tier_items = [
        item(0, amount="100"),
        item(1, amount="1", tier_minimum_units=second_start),
    ]
    tier_items.append(item(2, amount="5", tier_minimum_units="9e27"))
    raw_df = table("feed_items", *tier_items).fillna("Consumption", ["price_type"])
    tiers_df = offers.build_price_tiers(get_valid_items(raw_df), "202601")
    costs_df = usage.compute_tiered_costs(table("meter_usage", usage_row(1)), tiers_df)
    assert values(costs_df, "tiers_used", "cost") == [
        (2, pytest.approx(cost, rel=1e-14))
    ]


def test_exchange_rates_use_median_and_audit_flags_outliers(prices):
    eur_prices = {"a": 8, "b": 9, "c": "9.2", "d": "9.555"}
    prices_df = prices(
        *(price(meter, amount=10) for meter in "abcde"),
        *(
            price(meter, amount=amount, currency="EUR")
            for meter, amount in eur_prices.items()
        ),
        price("e", "2025-01-02", 99, "EUR"),
    )
    rates_df = anomalies.compute_implied_exchange_rates(prices_df)
    assert values(rates_df, "pair_count", "min_rate", "median_rate", "max_rate") == [
        pytest.approx((4, 0.8, 0.91, 0.9555))
    ]
    outliers = collect_as_dict(
        anomalies.currency_price_audit(prices_df), "meter_id", "deviation"
    )
    assert outliers == {"a": pytest.approx(-11 / 91)}


def test_top_movers_are_ranked_by_price_ratio(prices):
    price_history = {"a": (2, 3), "b": (1, 4), "c": (3, 1), "d": (4, 3), "free": (0, 9)}
    prices_df = prices(
        *(
            price(meter, f"{year}-01-01", amount, service_name="Disks ")
            for meter, amounts in price_history.items()
            for year, amount in enumerate(amounts, 2024)
        )
    )
    assert values(
        history.top_price_movers(prices_df, 1), "direction", "meter_id", "price_ratio"
    ) == [
        ("cut", "c", money("0.333333")),
        ("rise", "b", 4),
    ]


def test_snapshot_diff_compares_latest_version_in_each_snapshot(table, prices):
    old, new = "2024-01-01", "2025-01-01"
    map_rows = [
        ("same", "1", old),
        ("same", "2", old),
        ("gone", "1", old),
        ("came", "2", new),
    ]
    map_rows += [("up", "1", old), ("up", "2", old), ("up", "2", new)]
    map_rows += [("back", "1", new), ("back", "2", old)]
    snapshot_map_df = table(
        "snapshot_map", *(snapshot_map_row(*row) for row in map_rows)
    )
    prices_df = prices(price("up", old, 1), price("up", new, 2), price("gone", old, 3))
    diff_df = snapshots.diff_snapshots(snapshot_map_df, prices_df, "1", "2")
    assert values(diff_df, "meter_id", "change_kind", "old_price", "new_price") == [
        ("back", "older", None, None),
        ("came", "added", None, None),
        ("gone", "removed", 3, None),
        ("up", "newer", 1, 2),
    ]


def test_only_successful_later_loads_retire_a_meter(table, prices):
    runs_df = table(
        "snapshot_runs",
        run("1", started="2025-04-01"),
        run("2", started="2025-07-01"),
        run("3", status="FAILED", started="2025-10-01"),
        run("3", "EUR", started="2025-10-01"),
    )
    prices_df = prices(
        price("gone", "2024-01-01", 1, seen="2025-01-01"),
        price("gone", "2024-06-01", 2, seen="2024-07-01"),
        price("sold", seen="2025-07-01"),
    )
    retired_df = snapshots.find_retired_meters(prices_df, runs_df)
    assert values(
        retired_df, "meter_id", "last_seen_utc", "missed_runs", "retail_price"
    ) == [("gone", at("2025-01-01"), 2, 2)]


def test_restated_prices_are_compared_with_previous_snapshot(table):
    amounts = {"202601": "1", "202604": "1.0", "202607": "2", "202610": None}
    raw_df = table(
        "feed_items", *(item(snapshot=month, amount=n) for month, n in amounts.items())
    )
    columns = ["snapshot_id", "previous_snapshot_id", "old_price", "new_price"]
    assert values(offers.find_restated_prices(get_valid_items(raw_df)), *columns) == [
        ("202607", "202604", 1, 2),
        ("202610", "202607", 2, None),
    ]


def test_reservation_savings_assume_full_term_utilization(table):
    hourly_fields = {"price_type": "Consumption", "unit_of_measure": "1 Hour"}
    raw_df = table(
        "feed_items",
        item(0, amount="1", **hourly_fields),
        item(1, amount="0.1", tier_minimum_units="100", **hourly_fields),
        item(2, amount="6570", price_type="Reservation", reservation_term="1 Year"),
        item(3, amount="13140", price_type="reservation", reservation_term="3 years "),
    )
    savings_df = offers.compute_reservation_savings(get_valid_items(raw_df))
    assert collect_as_dict(savings_df, "term_years", "saving_ratio") == {
        1: 0.25,
        3: 0.5,
    }


def test_price_change_impact_excludes_meters_without_base_price(table, prices):
    prices_df = prices(
        price(amount=2), price(start="2025-06-10", amount=3), price("new", "2025-02-01")
    )
    usage_df = table(
        "meter_usage",
        usage_row(1, quantity=10),
        usage_row(2, used="2025-06-20", quantity=5),
        usage_row(3, "new"),
    )
    impact_df = usage.price_change_impact(usage_df, prices_df, at("2025-01-01"))
    columns = ["usage_month", "line_count", "actual_cost", "base_cost", "price_effect"]
    assert values(impact_df, *columns) == [(date(2025, 6, 1), 2, 35, 30, 5)]


def test_region_move_targets_cheapest_paid_meter_of_same_sku(table, prices):
    region_prices = {"dear": 5, "cheap": 2, "free": 0}
    prices_df = prices(
        *(
            price(name, amount=n, sku_id="s", arm_region_name=name)
            for name, n in region_prices.items()
        ),
        price("other", sku_id="t", arm_region_name="x"),
    )
    usage_df = table(
        "meter_usage", *[usage_row(1, "dear", quantity=4)] * 2, usage_row(2, "cheap")
    )
    savings_df = usage.region_move_savings(usage_df, prices_df)
    assert values(savings_df, "meter_id", "target_region", "saving") == [
        ("dear", "cheap", 12)
    ]
