"""Joins and ordered window functions that stay parallel under data skew.

Aggregations and top-k windows need no special handling because Spark reduces them before the
shuffle. However, Spark sends a whole window partition to one task, and it cannot split a skewed
join whose other side has just been aggregated. For these two cases, a bounded sample detects the
skewed keys and only their rows are redistributed. Sampling affects partitioning, never results.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from ratebook.schemas import INT, LONG, build_schema
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.scratch import materialize

# A key with fewer rows than this is never worth splitting.
MIN_HEAVY_ROWS_SETTING = "spark.ratebook.skew.minHeavyRows"
_DEFAULT_MIN_HEAVY_ROWS = 100_000

# With these values, a key is skewed once it fills about a quarter of an average shuffle partition.
_SAMPLES_PER_PARTITION = 32
_MIN_HEAVY_SAMPLES = 8
_MAX_SAMPLES = 200_000

_MAX_BROADCAST_SLICES = 100_000
_NUM_SALT_BUCKETS = 1024
_MAX_EXACT_DOUBLE_INT = 2**53
_NON_SKEWED_MARKER = -1.0


class SkewedKeys:
    """Detects and handles keys that have too many rows for a single task.

    `rows` is counted and sampled eagerly, so pass a DataFrame that is cheap to scan and has the
    same skewed keys as the data to be processed. Pass `total` to skip the count if it is known.
    `row_weight` is the relative cost of a row; higher values lower the skew threshold.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        position: Column | None = None,
        total: int | None = None,
        row_weight: int = 1,
    ):
        self.keys = list(keys)
        self._row_weight = row_weight
        self._key_hash = f"xxhash64({', '.join(keys)})"
        self._sample = self._sample_heavy_rows(rows, position, total)
        self._shares = Counter(key for key, _ in self._sample)

    def __bool__(self) -> bool:
        """Return whether any key is skewed."""
        return bool(self._shares)

    def slice(self, column: str, num_slices: int) -> Column:
        """Hash `column` to a slice from 1 to `num_slices` for skewed keys; other keys get 0."""
        if not self:
            return lit(0)
        return when(self._is_heavy(), 1 + pmod(F.hash(column), num_slices)).otherwise(0)

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join `rows` to a `lookup` table that has few rows per key.

        Rows with a skewed key are salted, and their lookup rows are replicated once per salt.
        """
        if not self._shares:
            return rows.join(lookup, self.keys, how)
        schema = build_schema(_key_hash=LONG, _salts=INT)
        salt_counts = broadcast(
            create_local_dataframe(rows.sparkSession, self._shares.items(), schema)
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            df = df.join(salt_counts, expr(f"{self._key_hash} = _key_hash"), "left")
            return df.withColumn("_salt", salt).drop(*schema.names)

        num_salts = expr("coalesce(_salts, 1L)")
        rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
        lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
        return rows.join(lookup, [*self.keys, "_salt"], how).drop("_salt")

    def reduced(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `reduce_fn` to rows with skewed keys and pass other rows through unchanged."""
        if not self._shares:
            return rows
        return rows.filter(~self._is_heavy()).unionByName(
            reduce_fn(rows.filter(self._is_heavy()))
        )

    def computed_once(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive `rows` if any key is skewed, as splitting reads its input twice."""
        return materialize(rows) if self._shares else rows

    def _is_heavy(self) -> Column:
        return _is_in(self._key_hash, (f"{key}L" for key in self._shares))

    def _sample_heavy_rows(
        self, rows: DataFrame, position: Column | None, total: int | None
    ) -> list[tuple[int, float | None]]:
        """Return the key hash and position of each sampled row that has a skewed key."""
        spark = rows.sparkSession
        min_rows = int(
            spark.conf.get(MIN_HEAVY_ROWS_SETTING, str(_DEFAULT_MIN_HEAVY_ROWS))
        )
        min_rows /= self._row_weight
        total = rows.count() if total is None else total
        if total <= min_rows:
            return []
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        fraction = (
            min(_SAMPLES_PER_PARTITION * num_partitions, _MAX_SAMPLES, total) / total
        )
        position = lit(None) if position is None else position
        sample_df = rows.sample(fraction, seed=1).select(
            expr(self._key_hash), position.cast("double")
        )
        sample = [tuple(row) for row in sample_df.collect()]
        counts = Counter(key for key, _ in sample)
        threshold = max(_MIN_HEAVY_SAMPLES, min_rows * fraction)
        return [(key, pos) for key, pos in sample if counts[key] >= threshold]


class SlicedWindowFunction(NamedTuple):
    """A window function split into three steps so that a group can be processed in slices."""

    within: Callable[[WindowSpec], Column]  # Evaluates the function within one slice
    summary: Callable[
        [Column], Column
    ]  # Aggregates a slice for other slices, given the row order
    across: Callable[
        [str, WindowSpec], Column
    ]  # Derives a slice's carry-over from the summaries
    combine: Callable[[Column, Column], Column] = coalesce


class OrderedGroups(SkewedKeys):
    """Evaluates window functions over possibly skewed groups sorted by the `order` columns.

    Skewed groups are range-partitioned into slices at sampled values of `position`, a number that
    must be non-decreasing in the sort order. Each slice is a window partition, and one summary row
    per slice propagates results across slice boundaries. Other groups are not split. Rows with a
    skewed null key are also sliced, but no results propagate between their slices.

    Range partitioning cannot split rows with the same position. If there can be many, `position`
    must be an integer and `spread_by` must name a column to salt on. Rows where that column is null
    come first, and the rest follow in arbitrary order.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        position: Column,
        spread_by: str | None = None,
    ):
        super().__init__(rows, keys, position)
        self._order = list(order)
        self._position = position
        self._spread_by = spread_by

    def with_columns(
        self, rows: DataFrame, **functions: SlicedWindowFunction
    ) -> DataFrame:
        """Return `rows` with a column for each named window function."""
        if not self._shares:
            window = Window.partitionBy(self.keys).orderBy(self._order)
            return rows.withColumns(
                {name: fn.within(window) for name, fn in functions.items()}
            )
        slice_key = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(slice_key).orderBy(self._order)
        summary_window = Window.partitionBy(self.keys).orderBy("_slice")
        carry_fns = {f"_carried_{name}": fn for name, fn in functions.items()}
        sliced, max_slices = self._sliced(rows)
        carry_over = (
            sliced.filter(self._is_heavy())
            .groupBy(slice_key)
            .agg(
                *(
                    fn.summary(struct(*self._order)).alias(name)
                    for name, fn in carry_fns.items()
                )
            )
            .withColumns(
                {
                    name: fn.across(name, summary_window)
                    for name, fn in carry_fns.items()
                }
            )
        )
        if max_slices * len(self._shares) <= _MAX_BROADCAST_SLICES:
            carry_over = broadcast(carry_over)
        results = {
            name: fn.combine(fn.within(slice_window), col(f"_carried_{name}"))
            for name, fn in functions.items()
        }
        return (
            sliced.join(carry_over, slice_key, "left")
            .withColumns(results)
            .drop("_slice", *carry_fns)
        )

    def _sliced(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Return `rows` with a `_slice` column, and an upper bound on the slices per group."""
        boundaries = {pos for _, pos in self._sample}
        slice_id = col("_range")
        if hot_positions := self._crowded_positions():
            # Isolate each hot position in its own range, then salt that range.
            boundaries |= {math.nextafter(pos, math.inf) for pos in hot_positions}
            is_hot = _is_in("_position", (f"{pos!r}D" for pos in hot_positions))
            salt = (
                1 + pmod(xxhash64(self._spread_by), _NUM_SALT_BUCKETS - 1)
            ) / _NUM_SALT_BUCKETS
            slice_id += when(is_hot & isnotnull(self._spread_by), salt).otherwise(0)
        splits = [-math.inf, *sorted(boundaries), math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_range")
        sliced = (
            bucketizer.transform(
                rows.withColumn("_position", self._position.cast("double"))
            )
            .withColumn(
                "_slice", when(self._is_heavy(), slice_id).otherwise(_NON_SKEWED_MARKER)
            )
            .drop("_position", "_range")
        )
        return sliced, len(splits) + _NUM_SALT_BUCKETS * len(hot_positions)

    def _crowded_positions(self) -> set[float]:
        if self._spread_by is None:
            return set()
        return {
            pos
            for (_, pos), num_samples in Counter(self._sample).items()
            if num_samples >= _MIN_HEAVY_SAMPLES and abs(pos) < _MAX_EXACT_DOUBLE_INT
        }


def running_sum(value: Column) -> SlicedWindowFunction:
    """Sum `value` up to and including the current row. Summing 1 gives row numbers."""
    return SlicedWindowFunction(
        within=lambda rows: F.sum(value).over(_frame_up_to(rows, 0)),
        summary=lambda order: F.sum(value),
        across=lambda summary, slices: F.sum(summary).over(_frame_up_to(slices, -1)),
        combine=lambda slice_sum, offset: slice_sum + zeroifnull(offset),
    )


def group_aggregate(
    agg_fn: Callable[[Column | str], Column], value: Column
) -> SlicedWindowFunction:
    """Aggregate `value` over the whole group with `F.sum`, `F.min` or `F.max`."""
    return SlicedWindowFunction(
        within=lambda rows: agg_fn(value).over(
            _frame_up_to(rows, Window.unboundedFollowing)
        ),
        summary=lambda order: agg_fn(value),
        across=lambda summary, slices: agg_fn(summary).over(
            _frame_up_to(slices, Window.unboundedFollowing)
        ),
        combine=lambda slice_value, group_value: coalesce(group_value, slice_value),
    )


def previous_row(*columns: str) -> SlicedWindowFunction:
    """Get a struct of `columns` from the previous row, or null for the first row."""
    value = struct(*columns)
    return SlicedWindowFunction(
        within=lambda rows: lag(value).over(rows),
        summary=lambda order: max_by(value, order),
        across=lambda summary, slices: lag(summary).over(slices),
    )


def following(*columns: str) -> SlicedWindowFunction:
    """Get a struct of `columns` from the next row, or null for the last row."""
    value = struct(*columns)
    return SlicedWindowFunction(
        within=lambda rows: lead(value).over(rows),
        summary=lambda order: min_by(value, order),
        across=lambda summary, slices: lead(summary).over(slices),
    )


def last_non_null(column: str) -> SlicedWindowFunction:
    """Forward-fill `column` with its last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        within=lambda rows: last(column, ignorenulls=True).over(_frame_up_to(rows, 0)),
        summary=lambda order: max_by(column, when(isnotnull(column), order)),
        across=lambda summary, slices: last(summary, ignorenulls=True).over(
            _frame_up_to(slices, -1)
        ),
    )


def next_non_null(column: str) -> SlicedWindowFunction:
    """Get the first non-null value of `column` after the current row."""
    return SlicedWindowFunction(
        within=lambda rows: expr(f"lead({column}) IGNORE NULLS").over(rows),
        summary=lambda order: min_by(column, when(isnotnull(column), order)),
        across=lambda summary, slices: expr(f"lead({summary}) IGNORE NULLS").over(
            slices
        ),
    )


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _is_in(value_sql: str, literals: Iterable[str]) -> Column:
    """Build the equivalent of `isin` with a single JVM call, regardless of the number of values."""
    return expr(f"{value_sql} IN ({', '.join(literals)})")
