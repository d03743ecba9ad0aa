"""Reconstruct the pagination order of landed pages from their next-page links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import every, expr, lit, monotonically_increasing_id

from ratebook.operators.graphs import compute_shortest_distances
from ratebook.operators.skew import SkewedKeys
from ratebook.schemas import PAGE_LOG, PULL_KEY
from ratebook.sources.scratch import materialize


def follow_links(page_log: DataFrame) -> DataFrame:
    """Return every page reachable from a start page, with its `page_no` and link `outcome`.

    Graph nodes are URLs, because a link points to all pages with that URL in the same pull.
    """
    page_log = materialize(page_log)
    page_count = page_log.count()
    pages = materialize(_with_node_ids(page_log, page_count))
    distances = compute_shortest_distances(
        pages.filter("target IS NOT NULL")
        .selectExpr(
            *PULL_KEY, "if(is_start, NULL, node) AS source", "target", "1 AS length"
        )
        .hint("rebalance", *PULL_KEY)
    )
    reachable_pages = (
        SkewedKeys(pages, ["node"], total=page_count)
        .join(pages, distances, "left")
        .withColumn("distance", expr("if(is_start, 0, distance)"))
        .filter("distance IS NOT NULL")
    )
    return (
        SkewedKeys(pages, ["target"], total=page_count)
        .join(reachable_pages, distances.toDF("target", "target_distance"), "left")
        .selectExpr(
            "page_id",
            *PULL_KEY,
            "int(distance + 1) AS page_no",
            "coalesce(item_count, 0) AS item_count",
            """CASE WHEN NOT readable THEN 'unreadable'
                    WHEN next_page_link IS NULL THEN 'last'
                    WHEN target IS NULL THEN 'broken'
                    WHEN only_starts OR target_distance <= distance THEN 'loop'
                    ELSE 'linked' END AS outcome""",
        )
    )


def with_page_numbers(pages: DataFrame) -> DataFrame:
    """Return reachable pages with `page_no`, given metadata for one snapshot's distinct URLs."""
    pages = materialize(pages.withColumn("page_id", monotonically_increasing_id()))
    page_numbers = follow_links(pages.withColumn("snapshot_id", lit("")).to(PAGE_LOG))
    return pages.join(page_numbers.select("page_id", "page_no"), "page_id").drop(
        "page_id"
    )


def _with_node_ids(page_log: DataFrame, page_count: int) -> DataFrame:
    """Add numeric IDs for each page's own URL (`node`) and its next-page URL (`target`)."""
    url_keys = [*PULL_KEY, "page_url"]
    link_keys = [*PULL_KEY, "next_page_link"]
    nodes = page_log.groupBy(url_keys).agg(
        F.min("page_id").alias("node"), every("is_start").alias("only_starts")
    )
    targets = nodes.withColumnsRenamed({"page_url": "next_page_link", "node": "target"})
    with_nodes = SkewedKeys(page_log, url_keys, total=page_count).join(
        page_log, nodes.drop("only_starts")
    )
    return SkewedKeys(page_log, link_keys, total=page_count).join(
        with_nodes, targets, "left"
    )
