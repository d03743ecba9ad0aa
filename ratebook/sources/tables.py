"""Versioned Parquet tables that can be overwritten while they are being read.

Spark cannot overwrite a folder that it reads from, and a failed overwrite loses the existing data.
Every write therefore goes to a new folder and then commits a small version file that lists the
folders which now make up the table:

    retail_prices/_versions/00000002.json
    retail_prices/write=00000001-5f0c1d2e/currency_code=EUR/part-*.parquet
    retail_prices/write=00000002-9a41b7c3/currency_code=USD/part-*.parquet

A read is a plain scan of those folders. A failed write creates no version, and a DataFrame stays
pinned to the version it was read from. Tables are single-writer: a concurrent one fails on commit.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ratebook.functions.wildcards import text_sql
from ratebook.schemas import STRING, build_schema
from ratebook.sources.folders import Folder, generate_run_scoped_name
from ratebook.sources.local import create_local_dataframe

Transform = Callable[[DataFrame], DataFrame]

# The folder name that Spark gives to an empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableVersion(NamedTuple):
    """A table's data folders, one or more per partition. Version 0 precedes the first write."""

    number: int = 0
    folders: Sequence[str] = ()


def partition_of(folder: str) -> str:
    """Return the partition path of a data folder, such as `currency_code=USD`."""
    return folder.partition("/")[2]


def parse_partition_values(folder: str) -> dict[str, str]:
    """Parse the `write` ID and the partition column values from a data folder's path."""
    segments = (segment.split("=") for segment in folder.split("/"))
    return {
        name: "" if value == _EMPTY_PARTITION else unquote(value)
        for name, value in segments
    }


class Table:
    """A versioned table that supports full overwrite, partition overwrite and append.

    `layout` distributes rows across files; by default a partitioned table gets evenly sized files
    per partition. Before the first write, reads return `initial`, or no rows if it is not set.
    `on_commit` is called after every write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        partition_by: Sequence[str] = (),
        layout: Transform | None = None,
        initial: DataFrame | None = None,
        on_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._layout = layout or self._rebalanced
        self._on_commit = on_commit
        self._initial = initial
        self._folder = Folder(spark, path)

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        version_file = self._folder.last_matching("_versions/*.json")
        return (
            TableVersion(**json.loads(self._folder.read_text(version_file)))
            if version_file
            else TableVersion()
        )

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest."""
        version = version or self.version()
        if version.number == 0 and self._initial is not None:
            return self._initial.select(self.schema.names)
        return self.scan(version.folders).drop("write")

    def scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given data folders, with a `write` column that identifies each row's write."""
        schema = build_schema(schema or self.schema, write=STRING)
        if not folders:
            return create_local_dataframe(self.spark, [], schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = self.spark.read.load(paths, "parquet", schema, basePath=self.path)
        # Spark reads an empty partition value back as null, but partition columns are never null.
        coalesce_exprs = {
            name: f"coalesce({name}, '') AS {name}" for name in self.partition_by
        }
        return df.selectExpr(*(coalesce_exprs.get(name, name) for name in schema.names))

    def written_folders(self, write_pattern: str = "write=*") -> list[str]:
        """List the data folders of one write, or of all retained writes, even superseded ones."""
        partition_globs = (f"{name}=*" for name in self.partition_by)
        return self._folder.matching("/".join([write_pattern, *partition_globs]))

    def partitions_of(self, df: DataFrame) -> Column:
        """Build a partition-pruning predicate that matches only the partitions present in `df`."""
        partition_values = (
            df.select(self.partition_by).distinct().collect()
            if self.partition_by
            else [()]
        )
        conditions = (
            " AND ".join(
                [
                    "true",
                    *map("{} = {}".format, self.partition_by, map(text_sql, values)),
                ]
            )
            for values in partition_values
        )
        return expr(" OR ".join(conditions) or "false")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`."""
        self._commit(self._laid_out(df), self.version()._replace(folders=()))

    def update(self, transform: Callable[..., DataFrame], *args) -> None:
        """Overwrite the table with `transform(table, *args)`."""
        version = self.version()
        updated_df = transform(self.read(version), *args)
        self._commit(self._laid_out(updated_df), version._replace(folders=()))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, keeping all other committed partitions."""
        self._commit(self._laid_out(df), self.version())

    def add(self, df: DataFrame) -> None:
        """Append `df` to the committed rows."""
        self._commit(self._laid_out(df), self.version(), replacing=False)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self._layout(df.select(self.schema.names))

    def _commit(
        self, df: DataFrame, base_version: TableVersion, replacing: bool = True
    ) -> None:
        """Write `df` as is and commit it in the version that follows `base_version`."""
        version_number = base_version.number + 1
        write_folder = generate_run_scoped_name(f"write={version_number:08d}")
        df.write.parquet(
            f"{self.path}/{write_folder}",
            partitionBy=self.partition_by or None,
            compression="zstd",
        )
        new_folders = self.written_folders(write_folder)
        replaced_partitions = set(map(partition_of, new_folders)) if replacing else ()
        retained_folders = [
            folder
            for folder in base_version.folders
            if partition_of(folder) not in replaced_partitions
        ]
        version_json = json.dumps(
            TableVersion(version_number, retained_folders + new_folders)._asdict()
        )
        self._folder.create_text(f"_versions/{version_number:08d}.json", version_json)
        self._on_commit()

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df
