"""Read-only plain tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_plain_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    # Spark moves partition columns to the end, so restore the declared order.
    return df if df.columns == schema.names else df.select(schema.names)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 2**40
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    # A file stream requires a directory or a glob, and a glob also matches a single file.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)
