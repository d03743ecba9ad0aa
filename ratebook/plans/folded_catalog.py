"""A parallel set of SQL objects whose name columns ignore case and trailing spaces in comparisons.

`folded_current_prices` exposes the rows of `current_prices`, and so on. Values are unchanged, but
every name column has a collation, which Spark applies to `=`, `IN`, joins, grouping, `DISTINCT`
and ordering. Accents and leading spaces remain significant, and ids and codes compare exactly.

These are views over the base objects, so they copy no data and reflect later loads. Spark
rejects `LIKE` and `BETWEEN` on this collation; use `name_like(name, pattern)`, `>=` and `<=`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ratebook.functions.names import CASE_INSENSITIVE_COLLATION, is_name_column
from ratebook.plans.catalog import (
    SNAPSHOT_ARGUMENTS,
    VIEWS,
    build_create_clause,
    render_sql_template,
    get_database_prefix,
)
from ratebook.schemas import RETAIL_PRICES_SCHEMA

# The snapshot map has no name columns, so it needs no collated view.
FOLDED_OBJECTS = ("retail_prices", "snapshot_runs", *VIEWS)


def create_folded_objects(spark: SparkSession, database: str | None = None) -> None:
    """Create or replace collated versions of `catalog` objects, temporary without a database."""
    for name in FOLDED_OBJECTS:
        source = f"{get_database_prefix(database)}{name}"
        query = _build_folded_select(source, spark.table(source).columns)
        spark.sql(
            f"{build_create_clause('VIEW', f'folded_{name}', database)} AS {query}"
        )
    # A persistent table function cannot call another from outside its database, so inline the SQL.
    subquery = f"({render_sql_template('snapshot_prices', database)})"
    spark.sql(
        f"{build_create_clause('FUNCTION', 'folded_snapshot_prices', database)}({SNAPSHOT_ARGUMENTS}) "
        f"RETURNS TABLE RETURN {_build_folded_select(subquery, [*RETAIL_PRICES_SCHEMA.names, 'snapshot_id'])}"
    )
    spark.sql(
        f"{build_create_clause('FUNCTION', 'name_like', database)}(name STRING, pattern STRING) "
        "RETURNS BOOLEAN RETURN rtrim(name COLLATE UTF8_BINARY) ILIKE pattern"
    )


def spelling_report(
    spark: SparkSession,
    columns_by_object: Mapping[str, Sequence[str]],
    database: str | None = None,
) -> DataFrame:
    """Report each spelling, the rows it matches and the distinct names for the given name columns.

    The query does no normalization itself, so the counts match those of an analyst's own queries.
    Each object is scanned once, regardless of how many of its columns are requested.
    """
    names_query = " UNION ALL ".join(
        f"SELECT '{name}' AS object_name, column_name, name "
        f"FROM {get_database_prefix(database)}folded_{name} "
        f"UNPIVOT (name FOR column_name IN ({', '.join(columns)}))"
        for name, columns in columns_by_object.items()
    )
    return spark.sql(
        render_sql_template("spelling_report", database, names=names_query)
    )


def _build_folded_select(source: str, columns: Sequence[str]) -> str:
    select_exprs = (
        (
            f"{name} COLLATE {CASE_INSENSITIVE_COLLATION} AS {name}"
            if is_name_column(name)
            else name
        )
        for name in columns
    )
    return f"SELECT {', '.join(select_exprs)} FROM {source}"
