"""Read tables from a data directory containing plain Parquet tables, a price store or both."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.store import read_table


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `retail_prices` table, which most queries use."""
    return read_table(spark, data_dir, "retail_prices")
