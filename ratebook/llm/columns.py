"""Helpers for adding result columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, struct, transform


def unique_column_name(rows: DataFrame, name: str = "_result") -> str:
    """Return a column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` as a top-level column, replacing any with the same name."""
    temp_col = unique_column_name(rows)
    rows = rows.withColumn(temp_col, struct_col)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left join `table` to `rows` as a struct column, returning the result and that column's name.

    `join_keys` maps each key column of `table` to the expression it must match, using null-safe
    equality. The struct is null for unmatched rows.
    """
    name = unique_column_name(rows)
    conditions = [value.eqNullSafe(col(name)[key]) for key, value in join_keys.items()]
    return rows.join(table.select(struct("*").alias(name)), conditions, "left"), name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would re-evaluate it inside a lambda."""
    return transform(array(value), body)[0]
