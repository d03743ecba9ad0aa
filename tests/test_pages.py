"""Tests for feed page parsing. The malformed bodies are synthetic."""

from ratebook.operators import pages
from ratebook.operators.items import validate_items
from ratebook.plans.download import scan_landing_zone
from ratebook.sources.landing import land_pages, read_landed_pages
from tests.support import body, collect_as_dict, money, page, shuffled_columns, values

UNREADABLE_BODIES = [
    None,
    "",
    "  ",
    "null",
    "[]",
    '[{"Items": []}]',
    "<html></html>",
    '{"Items": [{"meterId": "a"}',
    '{"Items": [{"meterId": "a"}], "NextPageLink": "x"',
    '{"Items": []} trailing',
    '{"Items": []}{"Items": []}',
    '{"Items": []},{"Items": []}',
    '{"Items": []}]}',
    "{'Items': []}",
    '{"Items": [{"retailPrice": NaN}]}',
    '{"Items": [{"retailPrice": 01.2345678901234567}]}',
    '{"Items": null, "NextPageLink": "x"}',
    '{"Items": "[]", "NextPageLink": "x"}',
    '{"Items": ""}',
    '{"Items": {}}',
]

READABLE_BODIES = {
    "{}": (0, None),
    '\n {"Items": [],\r\n "NextPageLink": ""}\n': (0, None),
    '{"items": [{}], "nextPageLink": "x"}': (0, None),
    '{"Note": {"Items": 1}, "NextPageLink": "a\\u0026b"}': (0, "a&b"),
    '{"Items": [{"retailPrice": {"a": [1]}}, {}], "NextPageLink": null}': (2, None),
    '{"Items": [1, null, "x", [], {"meterId": "a"}], "NextPageLink": "x"}': (5, "x"),
}


def make_feed_pages(table, bodies):
    return table("feed_pages", *(page(i, text) for i, text in enumerate(bodies)))


def test_metadata_scan_and_explode_agree_on_readable_pages(table):
    df = make_feed_pages(table, [*UNREADABLE_BODIES, *READABLE_BODIES])
    expected = [(False, None, None)] * len(UNREADABLE_BODIES) + [
        (True, *rest) for rest in READABLE_BODIES.values()
    ]
    for metadata_df in (
        pages.get_page_metadata(df.union(df)),
        pages.extract_page_metadata(pages.explode_pages(df)),
    ):
        assert values(
            metadata_df, "page_id", "readable", "item_count", "next_page_link"
        ) == [(i, *metadata) for i, metadata in enumerate(expected)]


def test_invalid_value_does_not_affect_other_fields_or_items(table):
    text = """{"Items": [
        {"meterId": "A ", "effectiveStartDate": "2026-01-01", "retailPrice": "n/a", "unitPrice": 2},
        7,
        {"meterId": "b", "effectiveStartDate": "2026-01-01", "currencyCode": "EUR",
         "location": "Caf\\u00e9\\n", "isPrimaryMeterRegion": true, "MeterName": "ignored"}]}"""
    items = validate_items(
        pages.extract_items(pages.explode_pages(make_feed_pages(table, [text])))
    )
    columns = [
        "item_pos",
        "meter_id",
        "unit_price",
        "location_name",
        "is_primary_meter_region",
    ]
    assert values(items, *columns, "meter_name", "currency_code", "is_valid") == [
        (0, "a", 2, None, False, None, "USD", False),
        (1, None, None, None, False, None, "USD", False),
        (2, "b", None, "Café\n", True, None, "USD", True),
    ]


def test_json_numbers_preserve_decimal_precision(table):
    numbers = {
        "123456789012345678901234567.12345678915": "123456789012345678901234567.1234567892",
        "0.00000000004999999999999999999": "0",
        "1234567890123456789e-10": "123456789.0123456789",
        "2e23": "2e23",
        "-7.5e-7": "-0.00000075",
        "12345678.9": "12345678.9",
        "1e400": None,
    }
    escaped_json = '\\"retailPrice\\": 1e5'
    bodies = [
        f'{{"Items": [{{"retailPrice" :\n {n}, "skuName": "{escaped_json}"}}]}}'
        for n in numbers
    ]
    items = validate_items(
        pages.extract_items(pages.explode_pages(make_feed_pages(table, bodies)))
    )
    assert values(items, "page_id", "retail_price", "sku_name") == [
        (i, money(expected), '"retailPrice": 1e5')
        for i, expected in enumerate(numbers.values())
    ]


def test_complete_pull_requires_start_page_and_all_linked_pages(table):
    df = table(
        "feed_pages",
        page(1, body(link="page/2"), "USD", start=True),
        page(2, body(link="page/1"), "USD"),
        page(3, body(link="page/2"), "EUR", start=True),
        page(4, body(), "GBP"),
        page(5, body(), "CHF", start=True),
        page(6, "{", "CHF"),
    )
    progress = pages.compute_pull_progress(pages.get_page_metadata(df))
    columns = [
        "currency_code",
        "pages",
        "unreadable_pages",
        "open_links",
        "is_complete",
    ]
    assert values(progress, *columns) == [
        ("CHF", 2, 1, 0, False),
        ("EUR", 1, 0, 1, False),
        ("GBP", 1, 0, 0, False),
        ("USD", 2, 0, 0, True),
    ]


def test_json_field_type_counts_ignore_nested_fields(table):
    text = """{"Items": [{"type": "1", "x": {"skuId": 1}}, {"type": 1e3, "x": [1]}, 5,
                         {"type": null, "Type": false}, {"type": 1, "type": 2}]}"""
    assert values(
        pages.count_json_field_types(make_feed_pages(table, [text, text[:-1]])).drop(
            "snapshot_id"
        )
    ) == [
        ("Type", "boolean", 1, False),
        ("type", "null", 1, True),
        ("type", "number", 2, True),
        ("type", "string", 1, True),
        ("x", "array", 1, False),
        ("x", "object", 1, False),
    ]


def test_landing_zone_round_trip_preserves_pages(spark, table, tmp_path):
    df = make_feed_pages(
        table, [*UNREADABLE_BODIES, *READABLE_BODIES, " \x00🌱\r"]
    ).union(
        table(
            "feed_pages",
            page(98, "{}", "", snapshot="007"),
            page(99, "{}", "u/d ", snapshot="1e3"),
        )
    )
    land_pages(df, str(tmp_path))
    assert values(read_landed_pages(spark, str(tmp_path))) == values(df)


def test_unreadable_pages_are_quarantined_once_with_raw_body(table, store, tmp_path):
    land_pages(
        make_feed_pages(table, ["{}", "<html>", None]), str(tmp_path / "landing")
    )
    for _ in range(2):
        assert scan_landing_zone(store, str(tmp_path / "landing")).count() == 3
    assert collect_as_dict(store.rejected_pages.read(), "problem", "body") == {
        "malformed": "<html>",
        "no_body": None,
    }


def test_bodies_are_never_shuffled_and_duplicate_pages_count_once(table):
    df = make_feed_pages(table, [body(("a", 1), ("b", 2))])
    df = df.union(df)
    assert shuffled_columns(pages.explode_pages(df)) == []
    assert pages.extract_page_metadata(pages.explode_pages(df)).count() == 1
    field_types = pages.count_json_field_types(df)
    assert shuffled_columns(field_types) and "body" not in str(
        shuffled_columns(field_types)
    )
    assert values(field_types, "item_count") == [(2,)] * 3


def test_truncated_page_is_quarantined_unmodified(table):
    text = '{"Items": [{"retailPrice": 1.5e-3}, {"met'
    exploded_df = pages.explode_pages(make_feed_pages(table, [text]))
    assert values(pages.unreadable_pages(exploded_df), "body") == [(text,)]


def test_truncated_json_line_counts_as_one_unreadable_page(table, store, tmp_path):
    land_pages(make_feed_pages(table, ["{}"]), str(tmp_path / "landing"))
    (folder,) = tmp_path.glob("landing/*/*/attempt=0")
    (folder / "torn.json").write_text('{"page_id":7,"body":"{}"')
    scanned = scan_landing_zone(store, str(tmp_path / "landing"))
    assert values(scanned, "currency_code", "readable") == [
        ("USD", False),
        ("USD", True),
    ]
