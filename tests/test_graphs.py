"""Tests for link traversal (against a reference BFS), connected components and lineage."""

import random

import pytest

from ratebook.operators.graphs import find_connected_components
from ratebook.operators.lineage import product_lineage
from ratebook.operators.links import follow_links
from ratebook.operators.pages import get_page_metadata
from tests.support import body, collect_as_dict, page, price, values

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_traversal(links: dict, urls: dict, start_ids: set) -> list[tuple]:
    def get_successors(page_id):
        return [next_id for next_id, url in urls.items() if url == links[page_id]]

    depths = dict.fromkeys(start_ids, 1)
    queue = list(start_ids)
    for page_id in queue:
        for next_id in get_successors(page_id):
            if next_id not in depths:
                depths[next_id] = depths[page_id] + 1
                queue.append(next_id)

    def get_outcome(page_id):
        if not get_successors(page_id):
            return "broken" if links[page_id] else "last"
        return (
            "linked"
            if max(map(depths.get, get_successors(page_id))) > depths[page_id]
            else "loop"
        )

    return sorted(
        (page_id, depth, get_outcome(page_id)) for page_id, depth in depths.items()
    )


def assert_traversal_matches_reference(table, links, urls, start_ids):
    rows = [
        page(i, body(link=links[i]), url=urls[i], start=i in start_ids) for i in urls
    ]
    traversal_df = follow_links(get_page_metadata(table("feed_pages", *rows)))
    assert values(traversal_df, "page_id", "page_no", "outcome") == reference_traversal(
        links, urls, start_ids
    )


@pytest.mark.parametrize("seed", range(4))
def test_traversal_handles_branches_merges_and_cycles(table, settings, seed):
    rng = random.Random(seed)
    urls = {i: f"u{rng.randrange(40)}" for i in range(90)}
    links = {i: rng.choice([None, *(f"u{n}" for n in range(44))]) for i in urls}
    with settings(NO_COALESCE_SETTINGS if seed % 2 else {}):
        assert_traversal_matches_reference(
            table, links, urls, set(rng.sample(list(urls), 3))
        )


@pytest.mark.parametrize("conf", [{}, NO_COALESCE_SETTINGS])
def test_traversal_handles_long_unordered_chain_ending_in_cycle(
    table, settings, split_heavy_keys, conf
):
    ids = random.Random(0).sample(range(300), 300)
    urls = {page_id: f"u{n}" for n, page_id in enumerate(ids)}
    targets = [*range(1, 290), 100, *range(291, 300), 290]
    with settings(conf):
        assert_traversal_matches_reference(
            table, {i: f"u{n}" for i, n in zip(ids, targets)}, urls, {ids[0]}
        )


def test_traversal_stays_within_currency_and_stops_at_unreadable_pages(table):
    pages_df = table(
        "feed_pages",
        page(1, body(link="page/2"), start=True),
        page(2, None),
        page(3, body(("m", 1), link="page/2"), "EUR", start=True),
    )
    assert values(
        follow_links(get_page_metadata(pages_df)), "page_id", "item_count", "outcome"
    ) == [
        (1, 0, "linked"),
        (2, 0, "unreadable"),
        (3, 1, "broken"),
    ]


def test_finds_connected_components_across_partitions(
    spark, settings, split_heavy_keys
):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(120)]
    star = [("hub", f"h{n}") for n in range(200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, ("x", "xx"), ("xx", "x")], "a string, b string"
    )
    with settings(NO_COALESCE_SETTINGS):
        components = collect_as_dict(
            find_connected_components(edges_df), "node", "component"
        )
    assert len(components) == 121 + 201 + 2
    assert len(set(components.values())) == 3
    assert all(node[0] == component[0] for node, component in components.items())


def test_lineage_follows_meters_across_versions_and_currencies(prices):
    prices_df = prices(
        price("m1", "2024-01-01", product_id="B"),
        price("m1", "2025-01-01", product_id="C"),
        price("m2", product_id="C"),
        price("m2", currency="EUR", product_id="A"),
        price("m3", product_id="a"),
        price("m3", "2024-01-01"),
        price("m4", product_id="B"),
    )
    assert values(product_lineage(prices_df)) == [
        ("A", "A", 3, 3),
        ("B", "A", 3, 3),
        ("C", "A", 3, 3),
        ("a", "a", 1, 1),
    ]
