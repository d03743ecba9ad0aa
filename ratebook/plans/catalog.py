"""Catalog objects for ad-hoc SQL: three tables, four views and table function `snapshot_prices`."""

from collections.abc import Sequence
from hashlib import sha256
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from ratebook.schemas import TABLE_SCHEMAS
from ratebook.sources.folders import Folder
from ratebook.sources.plain import table_path
from ratebook.sources.scratch import new_scratch_path
from ratebook.sources.store import PriceStore
from ratebook.sources.table_views import quote_identifier, quote_literal

TABLES = ("retail_prices", "snapshot_runs", "snapshot_map")
VIEWS = (
    "current_prices",
    "price_history",
    "snapshot_run_summary",
    "service_pricing_summary",
)
SNAPSHOT_ARGUMENTS = "snapshot STRING, currency STRING DEFAULT NULL"


def get_database_name(data_dir: str) -> str:
    """Derive a database name from the path of a data folder or store."""
    return f"ratebook_{sha256(str(data_dir).encode()).hexdigest()[:12]}"


def deploy(spark: SparkSession, data_dir: str, database: str, location: str) -> None:
    """Register the plain tables in `data_dir`, the views and the table function in a database.

    The database (at `location`) and tables are created only if missing. The tables are external, so
    no data is copied or modified and deployment is idempotent. Spark does not accept a
    database-qualified table function name, so `USE` the database before calling the function.
    """
    quoted_database = create_database(spark, database, location)
    for table in TABLES:
        path = Folder(spark, table_path(data_dir, table)).uri()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted_database}.{table} ({TABLE_SCHEMAS[table].toDDL()}) "
            f"USING parquet LOCATION {quote_literal(path)}"
        )
        spark.catalog.refreshTable(f"{quoted_database}.{table}")
    create_views(spark, database)
    create_snapshot_function(spark, database)


def publish(store: PriceStore, database: str) -> None:
    """Register persistent catalog objects over a store that reflect every later write.

    The store records the database, and any job that writes a table also updates its view.
    Writers must therefore use the same catalog as the analysts.
    """
    create_database(
        store.spark, database, Folder(store.spark, f"{store.path}/_database").uri()
    )
    store.publish_tables(database)
    create_views(store.spark, database)
    create_snapshot_function(store.spark, database)


def deploy_folder(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> str:
    """`publish` a store or `deploy` plain tables; return the database (path-derived by default)."""
    database = database or get_database_name(data_dir)
    if PriceStore(spark, str(data_dir)).is_written():
        publish(PriceStore(spark, str(data_dir), seed_dir=data_dir), database)
    else:
        deploy(spark, data_dir, database, new_scratch_path(spark, "database"))
    return database


def register_temp_objects(
    prices: DataFrame, runs: DataFrame, snapshot_map: DataFrame
) -> None:
    """Register session-scoped catalog objects over any DataFrames, such as a store's tables."""
    for name, df in zip(TABLES, (prices, runs, snapshot_map)):
        df.createOrReplaceTempView(name)
    create_views(prices.sparkSession)
    create_snapshot_function(prices.sparkSession)


def create_views(
    spark: SparkSession,
    database: str | None = None,
    views: Sequence[str] = VIEWS,
    **params,
) -> None:
    """Create or replace views in a database, or as temporary views if none is given."""
    for view in views:
        spark.sql(
            f"{build_create_clause('VIEW', view, database)} AS {render_sql_template(view, database, **params)}"
        )


def create_snapshot_function(
    spark: SparkSession, database: str | None = None, name: str = "snapshot_prices"
) -> None:
    """Create or replace `snapshot_prices(snapshot [, currency])`, temporary without a database."""
    create_clause = (
        f"{build_create_clause('FUNCTION', name, database)}({SNAPSHOT_ARGUMENTS})"
    )
    query = render_sql_template(
        name, database, snapshot="snapshot", currency="currency"
    )
    spark.sql(f"{create_clause} RETURNS TABLE RETURN {query}")


def count_catalog_rows(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Count the rows of each table and view through SQL, verifying that all are queryable."""
    count_queries = (
        f"SELECT '{name}' AS object_name, '{kind}' AS object_kind, count(*) AS row_count "
        f"FROM {get_database_prefix(database)}{name}"
        for kind, names in {"table": TABLES, "view": VIEWS}.items()
        for name in names
    )
    return spark.sql(" UNION ALL ".join(count_queries))


def compute_totals_by_currency(spark: SparkSession, snapshot_id: str) -> DataFrame:
    """Return the row count and price sum per currency for each object in the current database."""
    price_sources = (
        "retail_prices",
        "current_prices",
        "price_history",
        "snapshot_prices(:snapshot)",
    )
    totals_queries = (
        f"SELECT '{source.partition('(')[0]}' AS object_name, currency_code, count(*) AS row_count,"
        f" {'sum(retail_price)' if source in price_sources else 'NULL'} AS price_sum"
        f" FROM {source} GROUP BY currency_code"
        for source in dict.fromkeys([*price_sources, *TABLES, *VIEWS])
    )
    return spark.sql(" UNION ALL ".join(totals_queries), {"snapshot": snapshot_id})


def create_database(spark: SparkSession, database: str, location: str) -> str:
    """Create a database if it does not exist and return its quoted identifier."""
    quoted_database = quote_identifier(database)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_database} LOCATION {quote_literal(location)}"
    )
    return quoted_database


def build_create_clause(kind: str, name: str, database: str | None) -> str:
    """Build the `CREATE OR REPLACE` clause for a view or function."""
    return f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} {kind} {get_database_prefix(database)}{name}"


def render_sql_template(name: str, database: str | None, **params) -> str:
    """Render `sql/<name>.sql`, substituting the database prefix and `params`."""
    template = (files(__package__) / "sql" / f"{name}.sql").read_text()
    return template.format(prefix=get_database_prefix(database), **params)


def get_database_prefix(database: str | None) -> str:
    """Return the prefix that qualifies object names, or an empty string if there is no database."""
    return f"{quote_identifier(database)}." if database else ""
