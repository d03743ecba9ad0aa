"""Bucketed copies of the price table, for querying current and snapshot prices without a shuffle.

Both are queried far more often than a load changes them, so the shuffle runs once, at write time:

- `prices_by_series` co-locates all versions of a series in one bucket, for the window that selects
  the current version. A skewed series too large for one task is sliced across all buckets.
- `prices_by_key` and `map_by_key` are co-bucketed on the full price key, which is their join key.
  The key is unique, so these buckets stay balanced regardless of meter skew.

Spark reads bucketing metadata only from its catalog, so the copies are registered in a database. A
store's copies are never stale: between a load and the next `refresh`, they read its base tables.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratebook.operators.prices import CURRENT_COLUMNS
from ratebook.operators.skew import SkewedKeys
from ratebook.plans import catalog
from ratebook.schemas import PRICE_KEY, SERIES_KEY
from ratebook.session import run_concurrently
from ratebook.sources.folders import Folder, generate_run_scoped_name
from ratebook.sources.store import PriceStore
from ratebook.sources.table_views import (
    COPY_VIEWS,
    get_copy_view_comment,
    build_view_comment,
    quote_literal,
)

ROWS_PER_BUCKET = 4_000_000
# Spark's upper limit, unless `spark.sql.sources.bucketing.maxBuckets` is raised.
_MAX_BUCKETS = 100_000
# Slices are hashed into buckets; this many per bucket keeps the distribution even.
_SLICES_PER_BUCKET = 16
_SORT_COLUMNS = ["currency_code", "meter_id", "effective_start_date"]


@dataclass(frozen=True)
class BucketedPrices:
    """A database's bucketed copies, `bucketed_current_prices` and `bucketed_snapshot_prices`."""

    spark: SparkSession
    database: str

    def refresh(self, store: PriceStore, buckets: int | None = None) -> None:
        """Publish a store to the database and write its bucketed copies if missing or stale."""
        catalog.publish(store, self.database)
        comments = {
            name: build_view_comment(store.table_named(source))
            for name, (source, _) in COPY_VIEWS.items()
        }
        if any(
            get_copy_view_comment(self.spark, self.database, name) != comments[name]
            for name in comments
        ):
            source_dfs = store.prices.read(), store.snapshot_map.read()
            self.write(*source_dfs, f"{store.path}/buckets", buckets, comments)

    def write(
        self,
        prices: DataFrame,
        snapshot_map: DataFrame,
        output_dir: str,
        buckets: int | None = None,
        comments: Mapping[str, str] | None = None,
    ) -> None:
        """Write new copies under `output_dir`, and only then point the SQL objects at them.

        Each bucket maps to one file and one task. The default bucket count keeps all cores busy and
        grows with the table. Previous copies are retained for active readers. `comments` holds the
        view comment for each copy, recording the source it was written from.
        """
        spark = self.spark
        database = self.database
        row_count = prices.count()
        target_buckets = max(
            math.ceil(row_count / ROWS_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
        buckets = buckets or min(target_buckets, _MAX_BUCKETS)
        location = Folder(spark, output_dir).uri()
        catalog.create_database(spark, database, f"{location}/_database")
        skewed_series = SkewedKeys(prices, SERIES_KEY, total=row_count)
        slice_col = skewed_series.slice(
            "effective_start_date", _SLICES_PER_BUCKET * buckets
        )
        sliced_prices = prices.select(*CURRENT_COLUMNS, slice_col.alias("slice"))
        table_specs = {
            "prices_by_series": (
                sliced_prices,
                [*SERIES_KEY, "slice"],
                ["slice", *_SORT_COLUMNS],
            ),
            "prices_by_key": (prices, PRICE_KEY, _SORT_COLUMNS),
            "map_by_key": (
                snapshot_map.distinct(),
                PRICE_KEY,
                ["snapshot_id", *_SORT_COLUMNS],
            ),
        }
        save = partial(self._save, location, buckets)
        tables = run_concurrently(
            spark, *(partial(save, name, *spec) for name, spec in table_specs.items())
        )
        for name, table in zip(table_specs, tables):
            comment = quote_literal(comments[name] if comments else "A copy")
            create_clause = catalog.build_create_clause("VIEW", name, database)
            spark.sql(f"{create_clause} COMMENT {comment} AS SELECT * FROM {table}")
        catalog.create_views(
            spark, database, ["bucketed_current_prices"], is_sliced=bool(skewed_series)
        )
        catalog.create_snapshot_function(spark, database, "bucketed_snapshot_prices")

    def current_prices(self) -> DataFrame:
        """Return the current prices, shuffling only one candidate per slice of a skewed series."""
        return self.spark.table(
            f"{catalog.get_database_prefix(self.database)}bucketed_current_prices"
        )

    def snapshot_prices(
        self, snapshot_id: str, currency: str | None = None
    ) -> DataFrame:
        """Return the price rows whose keys appear in a snapshot, using a bucketed join."""
        query = catalog.render_sql_template(
            "bucketed_snapshot_prices",
            self.database,
            snapshot=":snapshot",
            currency=":currency",
        )
        normalized_currency = lit(currency and currency.rstrip(" ").upper())
        return self.spark.sql(
            query, {"snapshot": snapshot_id, "currency": normalized_currency}
        )

    def _save(
        self,
        location: str,
        buckets: int,
        name: str,
        df: DataFrame,
        bucket_cols: Sequence[str],
        sort_cols: Sequence[str],
    ) -> str:
        """Write a new bucketed table, sorted so filters on `sort_cols` skip most of each file."""
        table_name = generate_run_scoped_name(name).replace("-", "_")
        qualified_name = f"{catalog.get_database_prefix(self.database)}{table_name}"
        # Repartition to match the buckets, so each task writes one file instead of one per bucket.
        writer = (
            df.repartition(buckets, *bucket_cols)
            .write.bucketBy(buckets, *bucket_cols)
            .sortBy(*sort_cols)
        )
        writer.saveAsTable(qualified_name, "parquet", path=f"{location}/{table_name}")
        return qualified_name
