"""Validate landed pulls before loading."""

from pyspark.sql import DataFrame

from ratebook.operators.items import is_valid, cast_items
from ratebook.operators.merge import CHUNK_SIZE, compute_pull_totals
from ratebook.operators.pages import (
    extract_page_metadata,
    extract_items,
    compute_pull_progress,
    explode_pages,
)
from ratebook.schemas import PULL_KEY


def validate_pages(pages: DataFrame) -> DataFrame:
    """Explode pages and add `is_valid`. Worth materializing, as several steps reuse the result."""
    return explode_pages(pages).withColumn("is_valid", is_valid())


def validate_pulls(
    validated_pages: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return each pull's validation counts and the first `problem` that would fail its load.

    `problem` is null for a valid pull. `item_count` is the ledger's count of its valid items.
    """
    progress = compute_pull_progress(extract_page_metadata(validated_pages)).drop(
        "item_count"
    )
    totals = compute_pull_totals(cast_items(extract_items(validated_pages)), chunk_size)
    return progress.join(totals, PULL_KEY, "left").selectExpr(
        *PULL_KEY,
        "pages",
        "unreadable_pages",
        "open_links",
        "coalesce(rejected, 0) AS invalid_items",
        "coalesce(item_count, 0) AS item_count",
        """CASE WHEN unreadable_pages > 0 THEN 'unreadable_pages'
                WHEN open_links > 0 THEN 'missing_pages'
                WHEN NOT is_complete THEN 'no_start_page'
                WHEN rejected > 0 THEN 'invalid_items' END AS problem""",
    )
