"""Merge rows into a table by key, using Spark jobs that rewrite the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when
from pyspark.sql.types import StructType

from ratebook.operators.bloom import BloomFilter
from ratebook.operators.groups import get_first_per_group
from ratebook.schemas import build_schema
from ratebook.sources.scratch import Scratch
from ratebook.sources.tables import Table, Transform


class KeyedTable(Table):
    """A table with one row per `key`. The key must include the partition columns.

    `fold` is a reducer that returns one row per key; it can use `is_incoming` to prefer new rows.
    It must be idempotent, so that every write is safe to retry.

    With `is_sorted`, each file holds a sorted key range. The reducer reuses the range
    partitioning, so a merge shuffles the data only once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold: Transform,
        *,
        is_sorted: bool = False,
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self._key = list(key)
        self._fold = fold
        self._is_sorted = is_sorted

    def merge(
        self,
        df: DataFrame,
        partitions: Column | None = None,
        fold: Transform | None = None,
        ranked_by: Sequence[str] = (),
    ) -> None:
        """Merge `df` with the existing rows in a single shuffle. Best suited to large loads.

        `partitions` is a partition filter that limits the merge: other partitions are neither read
        nor rewritten, and incoming rows for them are ignored. `fold` overrides the table's reducer
        and may add columns, which only `read_with_notes` exposes. It also receives the `ranked_by`
        columns of `df`, which are not stored.
        """
        version = self.version()
        existing_df = self.read(version)
        if partitions is not None:
            df = df.filter(partitions)
            # Seed rows are stored outside the table, so the first write must copy all of them.
            existing_df = (
                existing_df.filter(partitions) if version.number else existing_df
            )
        self._commit(self._laid_out(df, existing_df, fold, ranked_by), version)

    def merge_batch(self, df: DataFrame) -> None:
        """Merge a small batch, shuffling only the existing rows whose keys may match it.

        Other rows in the affected partitions are copied to the new files without a shuffle.
        """
        version = self.version()
        if version.number == 0:
            return self.merge(df)
        with Scratch(self.spark) as scratch:
            df = scratch.keep(df.select(self.schema.names))
            bloom = BloomFilter(df, self._key, scratch)
            if bloom.batch_rows:
                existing_df = self.read(version).filter(self.partitions_of(df))
                merged_df = self._laid_out(
                    df, scratch.keep(bloom.concerned(existing_df))
                )
                self._commit(
                    merged_df.union(self._in_order(bloom.unconcerned(existing_df))),
                    version,
                )

    def add_missing(self, df: DataFrame) -> None:
        """Append missing rows without rewriting files. The table must be keyed on all columns."""
        if not self.is_written():
            return self.merge(df)
        with Scratch(self.spark) as scratch:
            bloom = BloomFilter(df, self._key, scratch)
            if bloom.batch_rows:
                existing_df = bloom.concerned(
                    self.read().filter(self.partitions_of(df))
                )
                self.add(df.select(self.schema.names).distinct().subtract(existing_df))

    def read_with_notes(self, extra_schema: StructType) -> DataFrame:
        """Read the table with the columns the last merge added, null in rows it did not write."""
        version_number, folders = self.version()
        df = self.scan(folders, build_schema(self.schema, extra_schema))
        is_latest_write = col("write").startswith(f"{version_number:08d}")
        extra_columns = {
            name: when(is_latest_write, col(name)) for name in extra_schema.names
        }
        return df.withColumns(extra_columns).drop("write")

    def _laid_out(
        self,
        df: DataFrame,
        existing_df: DataFrame | None = None,
        fold: Transform | None = None,
        ranked_by: Sequence[str] = (),
    ) -> DataFrame:
        df = df.selectExpr(*self.schema.names, "true AS is_incoming", *ranked_by)
        if existing_df is not None:
            existing_df = existing_df.selectExpr("*", "false AS is_incoming")
            df = existing_df.unionByName(df, allowMissingColumns=True)
        if self._is_sorted:
            df = df.repartitionByRange(*self._key)
        reduced_df = (fold or self._fold)(df).drop("is_incoming", *ranked_by)
        return (
            self._in_order(reduced_df) if self._is_sorted else self._layout(reduced_df)
        )

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._key) if self._is_sorted else df


def create_distinct_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    order: Sequence[str] = (),
    **options,
) -> KeyedTable:
    """Create a table of distinct rows. The optional sort `order` must list every column."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.drop("is_incoming").distinct()

    key = order or schema.names
    return KeyedTable(
        spark, path, schema, key, deduplicate, is_sorted=bool(order), **options
    )


def make_upsert_reducer(key: Sequence[str]) -> Transform:
    """Return a reducer in which an incoming row fully replaces its match, including with nulls."""
    return lambda df: get_first_per_group(df, key, [desc("is_incoming")])
