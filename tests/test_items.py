"""Tests for feed item parsing and validation. The malformed values are synthetic."""

from ratebook.operators.items import (
    validate_items,
    list_item_violations,
    normalized_items,
    rejected_items,
)
from tests.support import at, item, collect_as_dict, money, values

DATE_CASES = {
    "2026-03-08": "2026-03-08",
    "2026-03-08T02:30:00": "2026-03-08T02:30:00",
    "2026-03-08T02:30:00Z": "2026-03-08T02:30:00",
    "2026-03-08T02:30:00-05:00": "2026-03-08T02:30:00",
    "2026-03-08T02:30:00.9999999+02:00": "2026-03-08T02:30:00.999999",
    "2024-02-29": "2024-02-29",
    "2026-02-29": None,
    "0000-01-01": None,
    "2026-3-8": None,
    "2026": None,
    "2026-03-08Z": None,
    "2026-03-08 02:30:00": None,
    "2026-03-08T02:30": None,
    "2026-03-08T24:00:00": None,
    "2026-03-08T02:30:00.": None,
    "2026-03-08\n": None,
    " 2026-03-08": None,
    "": None,
}

NUMBER_CASES = {
    "1.5": "1.5",
    "15E-1": "1.5",
    "007": "7",
    "-0": "0",
    "1e+2": "100",
    "0.00000000005": "1e-10",
    "-0.00000000005": "-1e-10",
    "0.000000000049999999999999999999999999999999999999": "0",
    "9" * 28: "9" * 28,
    "0e400": "0",
    "1e-999999999": "0",
    "1e28": None,
    "1e2147483647": None,
    "+1": None,
    ".5": None,
    "1.": None,
    "1,25": None,
    " 1": None,
    "1\n": None,
    "١": None,
    "NaN": None,
    "": None,
}


def test_parses_and_validates_dates(table):
    validated_df = validate_items(
        table("feed_items", *(item(i, start=text) for i, text in enumerate(DATE_CASES)))
    )
    assert values(validated_df, "item_pos", "effective_start_date", "is_valid") == [
        (i, at(parsed), parsed is not None)
        for i, parsed in enumerate(DATE_CASES.values())
    ]


def test_parses_and_validates_numbers(table):
    raw_df = table(
        "feed_items", *(item(i, amount=text) for i, text in enumerate(NUMBER_CASES))
    )
    assert values(validate_items(raw_df), "item_pos", "retail_price", "is_valid") == [
        (i, money(parsed), parsed is not None)
        for i, parsed in enumerate(NUMBER_CASES.values())
    ]


def test_length_check_counts_code_points_and_ignores_trailing_spaces(table):
    names = ["🌱" * 50, "x" * 50 + "   ", "x" * 50 + "\t", " " + "x" * 50]
    raw_df = table(
        "feed_items", *(item(i, price_type=name) for i, name in enumerate(names))
    )
    assert collect_as_dict(validate_items(raw_df), "item_pos", "is_valid") == {
        0: True,
        1: True,
        2: False,
        3: False,
    }


def test_reports_all_violations_per_item(table):
    raw_df = table(
        "feed_items",
        item(0, meter=None, start="soon", unit_price="", sku_name="s" * 201),
        item(1, start=None),
        item(2, amount=None),
    )
    assert values(
        list_item_violations(rejected_items(raw_df)),
        "item_pos",
        "column_name",
        "problem",
    ) == [
        (0, "effective_start_date", "bad_date"),
        (0, "meter_id", "missing"),
        (0, "sku_name", "too_long"),
        (0, "unit_price", "bad_number"),
        (1, "effective_start_date", "missing"),
    ]


def test_normalizes_only_meter_id_and_primary_region_flag(table):
    raw_item = item(0, meter=" AB ", sku_name="K4 G2 ")
    normalized_df = normalized_items(
        table("feed_items", raw_item, raw_item, item(1, meter=None))
    )
    assert values(normalized_df, "meter_id", "sku_name", "is_primary_meter_region") == [
        (" ab", "K4 G2 ", False)
    ]
