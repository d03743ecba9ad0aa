"""Compaction and cleanup to keep a store small and fast to read.

Maintenance does not change query results. Each table is compacted and committed before any of its
superseded folders is deleted, so an interruption leaves all tables consistent. Maintenance acts as
the store's single writer, and a reader that started before the last write may lose its files.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ratebook.sources.folders import Folder
from ratebook.sources.store import PriceStore
from ratebook.sources.tables import Table, partition_of


def maintain(store: PriceStore) -> list[str]:
    """Compact every table and delete the superseded folders written by this run.

    Superseded folders from other runs are returned instead, because only the operator knows whether
    a reader still uses them.
    """
    for table in store.tables():
        compact(table)
    store.update_views()
    return [
        f"{table.path}/{folder}"
        for table in store.tables()
        for folder in find_superseded_folders(table)
        if not Folder(store.spark, table.path).remove_if_own(folder)
    ]


def compact(table: Table) -> None:
    """Rewrite partitions fragmented across multiple folders, such as by streaming writes."""
    folders = table.version().folders
    folder_counts = Counter(map(partition_of, folders))
    if fragmented := [
        folder for folder in folders if folder_counts[partition_of(folder)] > 1
    ]:
        table.replace_partitions(table.scan(fragmented))


def find_superseded_folders(table: Table) -> list[str]:
    """List unreferenced old or failed writes, or only their unused partitions if partly in use."""
    version, active_folders = table.version()
    active_writes = {folder.partition("/")[0] for folder in active_folders}
    pending_write = f"write={version + 1:08d}"
    return [
        folder
        for write in Folder(table.spark, table.path).matching("write=*")
        if write < pending_write
        for folder in (
            table.written_folders(write) if write in active_writes else [write]
        )
        if folder not in active_folders
    ]


def build_storage_report(store: PriceStore) -> DataFrame:
    """Compare live row counts with the total rows stored on disk, per table and currency."""

    def build_table_report(name: str, table: Table, *agg_exprs: str) -> DataFrame:
        stored_groups = table.scan(table.written_folders()).groupBy("currency_code")
        live_groups = table.read().groupBy(
            lit(name).alias("table_name"), "currency_code"
        )
        live_stats = live_groups.agg(*map(expr, ["count(*) AS row_count", *agg_exprs]))
        return live_stats.join(
            stored_groups.agg(expr("count(*) AS stored_rows")), "currency_code"
        )

    price_aggs = [
        "sum(retail_price) AS price_sum",
        "max(last_seen_utc) AS last_seen_utc",
    ]
    report = build_table_report("retail_prices", store.prices, *price_aggs).unionByName(
        build_table_report("snapshot_map", store.snapshot_map), allowMissingColumns=True
    )
    return report.select(
        "table_name",
        "currency_code",
        "row_count",
        "stored_rows",
        "price_sum",
        "last_seen_utc",
    )
