"""Deduplicate feed items by price key, upsert them into the price table and compute merge metrics.

Each page is applied in chunks of consecutive items. Within a chunk, the first item per key is kept;
a later chunk, page or snapshot overwrites an earlier one. These rules define a sort order, so
merging all pages in one batch gives the same result as applying them sequentially.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from ratebook.operators.groups import get_first_per_group
from ratebook.operators.skew import SkewedKeys
from ratebook.schemas import PRICE_ITEM_SCHEMA, PRICE_KEY, PULL_KEY

CHUNK_SIZE = 90
MAX_CHUNK_SIZE = 95

_NON_KEY_COLUMNS = [name for name in PRICE_ITEM_SCHEMA.names if name not in PRICE_KEY]


def validate_chunk_size(chunk_size: int) -> None:
    """Raise `ValueError` if the chunk size is outside the supported range."""
    if not 1 <= chunk_size <= MAX_CHUNK_SIZE:
        raise ValueError(
            f"the chunk size must be from 1 to {MAX_CHUNK_SIZE}, not {chunk_size}"
        )


def chunk(chunk_size: int = CHUNK_SIZE) -> Column:
    """Return an item's zero-based chunk index within its page."""
    return F.expr(f"CAST(item_pos DIV {chunk_size} AS INT)")


def precedence_expr(chunk_size: int = CHUNK_SIZE) -> Column:
    """Return a struct that orders items with the same key; the greatest takes precedence."""
    return F.expr(f"struct({', '.join(_precedence_sql(chunk_size))})")


def precedence_sort_keys(chunk_size: int = CHUNK_SIZE) -> list[Column]:
    """Split `precedence_expr` into descending sort keys, which compare faster than a struct."""
    return [desc(F.expr(expr)) for expr in _precedence_sql(chunk_size)]


def winners(items: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Deduplicate `items` by price key, keeping the item a sequential load would retain."""
    return get_first_per_group(items, PRICE_KEY, precedence_sort_keys(chunk_size))


def snapshot_winners(items: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return the highest-precedence item per price key and snapshot."""
    return get_first_per_group(
        items, [*PRICE_KEY, "snapshot_id"], precedence_sort_keys(chunk_size)
    )


def deduplicate_skewed_keys(
    items: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Reduce keys with too many items for one task to their `snapshot_winners`.

    All other items pass through, so they are shuffled only by the downstream merge.
    """
    skewed_keys = SkewedKeys(items, PRICE_KEY)
    return skewed_keys.reduced(items, lambda rows: snapshot_winners(rows, chunk_size))


def latest_rows(rows: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Resolve a price table upsert: the highest-precedence incoming item replaces the stored row.

    Incoming items must still have their snapshot, page and position columns.
    """
    return get_first_per_group(
        rows, PRICE_KEY, [desc("is_incoming"), *precedence_sort_keys(chunk_size)]
    )


def deduplicate_within_chunks(
    items: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Keep the first item per key in each chunk and count the dropped duplicates."""
    return (
        items.groupBy(
            "page_id", "snapshot_id", chunk(chunk_size).alias("chunk"), *PRICE_KEY
        )
        .agg(
            F.min("item_pos").alias("item_pos"),
            min_by("retail_price", "item_pos").alias("retail_price"),
            (_count_distinct_positions(chunk_size) - 1).alias("dropped"),
        )
        .select(
            "page_id",
            "item_pos",
            "snapshot_id",
            "chunk",
            *PRICE_KEY,
            "retail_price",
            "dropped",
        )
    )


def count_chunk_items(
    validated_items: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Count `deliveries` and `items` (excluding redeliveries) per chunk, key and `is_valid`.

    The number of valid rows in the result is the item count that a run reports to the ledger.
    """
    chunk_key = ["snapshot_id", "page_id", chunk(chunk_size).alias("chunk")]
    return validated_items.groupBy(*chunk_key, *PRICE_KEY, "is_valid").agg(
        count("*").alias("deliveries"),
        _count_distinct_positions(chunk_size).alias("items"),
        F.min("fetched_utc").alias("first_fetched_utc"),
        F.max("fetched_utc").alias("last_fetched_utc"),
    )


def compute_pull_totals(
    validated_items: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Compute `received`, `rejected`, the ledger's `item_count` and fetch times per pull."""
    return (
        count_chunk_items(validated_items, chunk_size)
        .groupBy(PULL_KEY)
        .agg(
            *_item_count_exprs(),
            F.min("first_fetched_utc").alias("first_fetched_utc"),
            F.max("last_fetched_utc").alias("last_fetched_utc"),
        )
    )


def compute_ingest_counts(
    validated_items: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Reconcile each pull's rows as redelivered, rejected, duplicate within a chunk or accepted."""
    totals = (
        count_chunk_items(validated_items, chunk_size)
        .groupBy(PULL_KEY)
        .agg(
            *_item_count_exprs(),
            F.sum("deliveries").alias("deliveries"),
            count_distinct("page_id").alias("pages"),
            F.expr(
                "count(DISTINCT meter_id, effective_start_date) FILTER (WHERE is_valid) AS keys"
            ),
        )
    )
    return totals.selectExpr(
        *PULL_KEY,
        "pages",
        "deliveries - received AS copies",
        "received",
        "rejected",
        "received - rejected - item_count AS duplicates",
        "item_count",
        "keys AS distinct_keys",
    )


def upsert_with_actions(rows: DataFrame) -> DataFrame:
    """Resolve a price table upsert and record each row's outcome in `merge_action`."""
    values = F.expr(f"struct({', '.join(_NON_KEY_COLUMNS)})")
    key_window = Window.partitionBy(PRICE_KEY).orderBy(desc("is_incoming"))
    stored_values = lead(values).over(key_window)
    action = (
        when(~col("is_incoming"), "untouched")
        .when(stored_values.isNull(), "inserted")
        .when(stored_values == values, "refreshed")
        .otherwise("changed")
    )
    labelled = rows.withColumns(
        {"merge_action": action, "_age": row_number().over(key_window)}
    )
    return labelled.filter("_age = 1").drop("_age")


def with_previous_snapshot_values(
    snapshot_items: DataFrame, *columns: str
) -> DataFrame:
    """Add an `overwritten` struct holding `columns` from the key's previous snapshot.

    Expects one row per key and snapshot, so the number of snapshots bounds the window size.
    """
    key_window = Window.partitionBy(PRICE_KEY).orderBy(asc_nulls_first("snapshot_id"))
    return snapshot_items.withColumn(
        "overwritten", lag(struct(*columns)).over(key_window)
    )


def compute_merge_metrics(stored_prices: DataFrame, items: DataFrame) -> DataFrame:
    """Count the keys each pull inserts, updates and reprices when snapshots load in order.

    All rows of a key are shuffled to one partition, so `items` should be deduplicated first,
    either fully or with `deduplicate_skewed_keys`.
    """
    existing = stored_prices.select(*PRICE_KEY, "retail_price")
    incoming = items.select(
        *PRICE_KEY, "retail_price", "snapshot_id", "page_id", "item_pos"
    )
    combined = incoming.unionByName(existing, allowMissingColumns=True).repartition(
        *PRICE_KEY
    )
    return (
        with_previous_snapshot_values(snapshot_winners(combined), "retail_price")
        .filter("snapshot_id IS NOT NULL")
        .groupBy(PULL_KEY)
        .agg(
            F.expr("count_if(overwritten IS NULL) AS inserted"),
            F.expr("count(overwritten) AS updated"),
            F.expr("count_if(overwritten != struct(retail_price)) AS repriced"),
        )
    )


def _precedence_sql(chunk_size: int) -> list[str]:
    return ["snapshot_id", "page_id", f"item_pos DIV {chunk_size}", "-item_pos"]


def _item_count_exprs() -> list[Column]:
    return [
        F.expr("sum(items) AS received"),
        F.expr("sum(if(is_valid, 0, items)) AS rejected"),
        F.expr("count_if(is_valid) AS item_count"),
    ]


def _count_distinct_positions(chunk_size: int) -> Column:
    """Count the distinct item positions in a group that lies within one chunk.

    Positions are aggregated into a bitmap, which deduplicates them without an extra shuffle.
    """
    offset = f"(item_pos % {chunk_size})"
    bit_counts = (
        f"bit_count(bit_or(if({offset} DIV 64 = {word}, shiftleft(1L, {offset} % 64), 0L)))"
        for word in range((chunk_size + 63) // 64)
    )
    return F.expr(f"CAST({' + '.join(bit_counts)} AS BIGINT)")
