"""Publish a versioned table as a persistent view in a SQL database.

An external table covers all of the table's folders, and the view selects the current version's.
Replacing the view is atomic, so SQL users never see a partial write.
"""

from pyspark.sql import SparkSession

from ratebook.functions.wildcards import text_sql
from ratebook.operators.prices import CURRENT_COLUMNS
from ratebook.sources.folders import Folder
from ratebook.sources.tables import Table, parse_partition_values

# Views that may be backed by a table copy, mapped to their source table and fallback select list.
COPY_VIEWS = {
    "prices_by_series": ("retail_prices", f"{', '.join(CURRENT_COLUMNS)}, 0 AS slice"),
    "prices_by_key": ("retail_prices", "*"),
    "map_by_key": ("snapshot_map", "DISTINCT *"),
}


def refresh_table_view(
    spark: SparkSession, table: Table, database: str, name: str
) -> None:
    """Point the view `name`, and any views of stale copies, at the current version of `table`."""
    view = f"{quote_identifier(database)}.{name}"
    for copy_view, (source, select_list) in COPY_VIEWS.items():
        if source == name and get_copy_view_comment(spark, database, copy_view) not in (
            None,
            build_view_comment(table),
        ):
            create_clause = (
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{copy_view}"
            )
            spark.sql(f"{create_clause} AS SELECT {select_list} FROM {view}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {view}_files ({table.schema.toDDL()}, write STRING) "
        f"USING parquet PARTITIONED BY ({', '.join(['write', *table.partition_by])}) "
        f"LOCATION {quote_literal(Folder(spark, table.path).uri())}"
    )
    spark.sql(f"REPAIR TABLE {view}_files SYNC PARTITIONS")
    source_sql = f"{view}_files WHERE {' OR '.join(map(_build_partition_predicate, table.version().folders)) or 'false'}"
    columns = (
        (
            f"coalesce({column}, '') AS {column}"
            if column in table.partition_by
            else column
        )
        for column in table.schema.names
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(columns)} FROM {source_sql}"
    )


def build_view_comment(table: Table) -> str:
    """Build the comment that marks a view as a copy of the current version of `table`."""
    return f"A copy of version {table.version().number}"


def get_copy_view_comment(spark: SparkSession, database: str, name: str) -> str | None:
    """Return a `COPY_VIEWS` view's comment, or None if it is missing or not backed by a copy."""
    view = f"{quote_identifier(database)}.{name}"
    return (
        spark.catalog.getTable(view).description
        if spark.catalog.tableExists(view)
        else None
    )


def quote_identifier(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, for clauses that do not accept expressions."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_partition_predicate(folder: str) -> str:
    return " AND ".join(
        f"{name} = {text_sql(value)}" if value else f"{name} IS NULL"
        for name, value in parse_partition_values(folder).items()
    )
