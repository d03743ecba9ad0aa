"""Per-group ranking and statistics that never require a whole group in one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, spark_partition_id

from ratebook.operators.skew import OrderedGroups, group_aggregate, running_sum
from ratebook.sources.scratch import Scratch

Columns = Sequence[Column | str]


def get_top_n_per_group(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark limits each group to `n` rows per task before the shuffle (a
    partial `WindowGroupLimit`), so skewed groups add no extra cost.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {n}"
    )


def get_first_per_group(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return each group's first row, limited before the shuffle as in `get_top_n_per_group`."""
    return get_top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def compute_order_statistics(
    groups: OrderedGroups, df: DataFrame, value_col: str
) -> DataFrame:
    """Compute exact order statistics of a non-null `value_col`. `groups` must be ordered by it.

    Returns one row per group with `row_count`, `least`, `lower_middle`, `upper_middle` and
    `greatest`. The two middle values are equal for an odd count. Spark's built-in exact `median`
    would hold all of a group's values in one task's memory.
    """
    value_counts = df.groupBy(*groups.keys, value_col).agg(F.count("*").alias("tally"))
    count = col("tally")
    cumulative = groups.with_columns(
        value_counts, up_to=running_sum(count), total=group_aggregate(F.sum, count)
    )
    return cumulative.groupBy(groups.keys).agg(
        F.sum(count).alias("row_count"),
        F.min(value_col).alias("least"),
        expr(f"min({value_col}) FILTER (WHERE 2 * up_to >= total) AS lower_middle"),
        expr(f"min({value_col}) FILTER (WHERE 2 * up_to > total) AS upper_middle"),
        F.max(value_col).alias("greatest"),
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, scratch: Scratch
) -> DataFrame:
    """Add a 1-based row number via range partitioning. Only partition sizes go to a single task."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = scratch.keep(partitioned)
    offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("_range").count().select("_range", offset.alias(output_col))
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    with_offsets = partitioned.join(broadcast(partition_offsets), "_range")
    return with_offsets.withColumn(output_col, col(output_col) + local_row_number).drop(
        "_range"
    )


def combine_single_row_results(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of DataFrames that each have at most one row into a single row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
