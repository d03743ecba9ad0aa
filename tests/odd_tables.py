"""Small synthetic tables sampled from a few edge-case values to force ties and key collisions."""

import json
import random
from itertools import product
from pathlib import Path

from ratebook.operators.pages import ITEM_JSON_FIELDS
from ratebook.queries.defaults import DEFAULT_METER_ID
from tests.support import (
    at,
    item,
    snapshot_map_row,
    page,
    price,
    run,
    usage_row,
    write_tables,
)

METERS = [DEFAULT_METER_ID, "", " m", *(f"m{number}" for number in range(24))]
CURRENCIES = ["USD", "USD", "USD", "EUR", "EUR", "GBP", "usd", "XTS "]
SNAPSHOTS = [
    "202504",
    "202507",
    "202510",
    "202512",
    "202601",
    "202604",
    "202610",
    "202701",
]
TIMES = [
    "1969-12-31T23:59:59.5",
    "2022-01-01",
    "2022-12-31T23:59:59.999999",
    "2024-04-01T00:00:00.000001",
    "2025-01-01",
    "2025-03-09T02:30",
    "2025-11-02T01:30",
    "2026-01-01",
    "2026-12-31T22:59:59.9",
    "2026-12-31T23:00",
]
AMOUNTS = [
    None,
    "0",
    "-1",
    "0.0000000001",
    "0.25",
    "1",
    "1",
    "1.125",
    "2",
    "5",
    "1048576.5",
]
NAMES = {
    "unit_of_measure": ["1 Hour", "1 HOUR ", "1 GB"],
    "arm_region_name": ["north", "North ", " north", "nörth", "🌱", "ｚ", "", " "],
    "product_id": [f"{letter}{number}" for letter in "pP" for number in range(40)],
    "product_name": ["Line\nBreak", 'K4-g2, "plus"', "a\\b [old]", ""],
    "sku_id": ["s1", "s1", "S1", "s1 ", ""],
    "sku_name": ["K4 g2", "k4 G2 ", "K4 g20", "Unknown", "unknown "],
    "service_name": ["Virtual Machines", "VIRTUAL MACHINES ", "Café", "CAFÉ", ""],
    "service_family": ["Compute", "compute ", " Compute", "OTHER", "other"],
    "meter_name": ["k4\ng2", "100%"],
    "reservation_term": ["1 Year", "3 years ", "5 Years"],
    "price_type": [
        "Consumption",
        "consumption ",
        "CONSUMPTION",
        "Reservation",
        "Trial",
    ],
}
TIERS = [None, "0", "0", "-3", "1", "2.5"]


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    pick = rng.choice

    def sample_attributes() -> dict:
        return {column: pick([None, *options]) for column, options in NAMES.items()}

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_raw_item(is_invalid: bool, **metadata) -> dict:
        meter = pick(METERS[:8])
        payload = {
            "meter": pick([meter, meter.upper(), f"{meter} "]),
            "start": at(pick(TIMES[-4:])).isoformat() + pick(["", "Z", "-05:00"]),
            "amount": pick([*AMOUNTS, "25e-2", "1.00000000004"]),
            "tier_minimum_units": pick(TIERS),
            "is_primary_meter_region": pick([None, True, False]),
        }
        invalid_fields = [
            {"meter": None},
            {"start": "2026-02-30"},
            {"amount": ""},
            {"sku_id": "x" * 201},
        ]
        return item(
            **(
                metadata
                | sample_attributes()
                | payload
                | (pick(invalid_fields) if is_invalid else {})
            )
        )

    items = [
        make_raw_item(
            rng.random() < 0.1,
            pos=pos,
            page=page_id,
            snapshot=snapshot,
            currency_code=currency,
            fetched_utc=at(fetched_at),
        )
        for page_id in range(30)
        for snapshot, currency, fetched_at in [
            (pick(SNAPSHOTS[4:7]), pick(CURRENCIES), pick(TIMES))
        ]
        for pos in rng.sample(range(200), rng.randrange(90))
    ]

    pages = []
    for snapshot, currency in product(
        ["202612", "202701"], ["USD", "EUR", "GBP", "usd"]
    ):
        inject_errors = currency != "USD" and rng.random() < 0.5
        for page_num in range(4):
            raw_items = [
                make_raw_item(inject_errors and rng.random() < 0.02)
                for _ in range(pick([0, 3, 120]))
            ]
            json_items = [
                {
                    ITEM_JSON_FIELDS[k]: v
                    for k, v in row.items()
                    if k in ITEM_JSON_FIELDS
                }
                for row in raw_items
            ]
            next_link = pick(
                [None, "", "u0", "u1", "u2", "u2", "gone" if inject_errors else "u1"]
            )
            body = json.dumps(
                {"Items": json_items, "NextPageLink": next_link}, indent=pick([None, 1])
            )
            body = pick([body, body, body[:-1], None]) if inject_errors else body
            url = f"u{min(page_num, pick([2, 3]))}"
            is_start = page_num == 0 or rng.random() < 0.1
            pages.append(page(len(pages), body, currency, url, is_start, snapshot))

    price_keys = sorted(
        {(pick(METERS), pick(TIMES), pick(CURRENCIES)) for _ in range(450)}
    )
    run_keys = sorted(
        {
            (pick([*SNAPSHOTS, "202612", "by hand 1"]), pick(CURRENCIES))
            for _ in range(50)
        }
    )
    statuses = [
        "SUCCEEDED",
        "succeeded ",
        "SUCCEEDED",
        "RUNNING",
        "running",
        "FAILED",
        " x",
        None,
    ]
    search_texts = [
        None,
        "",
        "K4_g2",
        "%",
        "[a-k]4",
        "é",
        "\\",
        "[[]",
        "[",
        "0[%]",
        "e%k",
    ]
    return write_tables(
        data_dir,
        feed_items=add_duplicates(items),
        feed_pages=add_duplicates(pages),
        retail_prices=[
            price(
                meter,
                start,
                pick(AMOUNTS),
                currency,
                pick(TIMES),
                **sample_attributes(),
            )
            for meter, start, currency in price_keys
        ],
        snapshot_map=add_duplicates(
            [
                snapshot_map_row(
                    pick([*METERS, "M1 "]),
                    pick(SNAPSHOTS),
                    pick(TIMES),
                    pick(CURRENCIES),
                )
                for _ in range(600)
            ]
        ),
        snapshot_runs=[
            run(
                *run_key,
                pick(statuses),
                pick([None, *TIMES]),
                pick([None, *TIMES]),
                pick([None, 0, -1, 7]),
            )
            for run_key in run_keys
        ],
        run_diagnostics=[
            {"diagnostic_id": i, "created_utc": at(pick([None, *TIMES]))}
            for i in range(20)
        ],
        price_searches=[
            {
                "search_id": i - 3,
                "search_text": pick(search_texts),
                "currency_code": pick([None, "", *CURRENCIES]),
                "max_rows": pick([None, -1, 0, 1, 3, 2**31 - 1]),
            }
            for i in range(40)
        ],
        meter_usage=add_duplicates(
            [
                usage_row(
                    i,
                    pick([None, "x", *METERS[:12]]),
                    pick(TIMES),
                    pick([None, 0, -1, 1, 2.5, 0.0002]),
                    pick([1, 2]),
                    pick(CURRENCIES),
                )
                for i in range(500)
            ]
        ),
        service_responses=add_duplicates(_generate_responses(rng)),
        reissued_prices=[
            price(
                meter,
                start,
                pick(AMOUNTS),
                currency,
                pick(TIMES[4:7]),
                **sample_attributes(),
            )
            | {
                "service_name": pick([None, ""]),
                "arm_region_name": pick(["north", "North "]),
            }
            for meter, start, currency in sorted(
                {
                    (f"r{rng.randrange(200)}", pick(TIMES), pick(CURRENCIES))
                    for _ in range(700)
                }
            )
        ],
    )


def _generate_responses(rng: random.Random) -> list[dict]:
    """Generate page chains that merge and cycle. USD completes after retries; EUR does not."""
    rows = []
    failures = [(None, 5, None), (404, 5, "{}"), (200, 120_001, "{}"), (200, 5, "[]")]
    for currency, page_num in product(["USD", "EUR", "GBP", "usd"], range(12)):
        next_link = (
            f"u{min(page_num + rng.choice([1, 1, 3]), 11) if page_num < 11 else 4}"
        )
        next_link = "gone" if (currency, page_num) == ("EUR", 11) else next_link
        body = json.dumps(
            {"Items": [{"skuName": "é"}] * page_num, "NextPageLink": next_link}
        )
        failed_attempts = rng.choices(failures, k=rng.choice([0, 0, 1, 2, 4]))
        for attempt in [
            *failed_attempts,
            (399, rng.choice([None, 120_000]), body),
            (200, 5, "{}"),
        ]:
            request = {
                "currency_code": currency,
                "page_url": f"u{page_num}",
                "is_start": page_num < 3,
            }
            response = dict(zip(["http_status", "wait_ms", "body"], attempt))
            rows.append({"response_id": 3 * len(rows), **request, **response})
    return rows
