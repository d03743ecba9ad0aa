"""The price store: all tables maintained by loads, under one root folder."""

import logging
from functools import cached_property, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratebook.operators.merge import snapshot_winners
from ratebook.schemas import (
    CLUSTERED_PRICES,
    METER_NUMBERS,
    PRICES_BY_NAME,
    NAME_POSTINGS,
    OFFER_INTERVALS,
    PULL_KEY,
    PULLS,
    REJECTED_ITEMS,
    REJECTED_PAGES,
    RETAIL_PRICES_SCHEMA,
    SEARCH_NAMES,
    SNAPSHOT_MAP_SCHEMA,
    STREAMED_PAGES,
    PARTIAL_SUMMARIES,
    TABLE_SCHEMAS,
    STRING,
    TRIGRAM_COUNTS,
    WINNING_ITEM_POSITIONS,
    build_schema,
)
from ratebook.sources.folders import Folder
from ratebook.sources.keyed_tables import (
    KeyedTable,
    make_upsert_reducer,
    create_distinct_table,
)
from ratebook.sources.plain import read_plain_table
from ratebook.sources.scratch import new_scratch_path
from ratebook.sources.table_views import refresh_table_view
from ratebook.sources.tables import Table

log = logging.getLogger(__name__)

# Tables exposed to SQL users.
_PUBLISHED_TABLES = ("retail_prices", "snapshot_map", "snapshot_runs")

_PULL_SORT_COLUMNS = [*PULL_KEY, "meter_id", "effective_start_date"]

_TABLE_ATTRIBUTES = {
    "retail_prices": "prices",
    "snapshot_map": "snapshot_map",
    "snapshot_runs": "runs",
    "run_diagnostics": "diagnostics",
}


class PriceStore:
    """The price store at `path`, which defaults to a new path in the cluster's shared folder.

    Until its first write, a table is seeded from the table of the same name in `seed_dir`, or is
    empty if there is no seed. `seed_dir` may hold plain tables or a store, and is never modified.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, seed_dir: str | None = None
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "store")
        self._seed_dir = seed_dir

    @cached_property
    def prices(self) -> KeyedTable:
        """One row per price key, partitioned by currency.

        Each file holds a sorted range of meters, so a lookup skips nearly all row groups. A meter
        with very many versions is split by date like any other range.
        """
        key = ["currency_code", "meter_id", "effective_start_date"]
        return KeyedTable(
            self.spark,
            f"{self.path}/retail_prices",
            RETAIL_PRICES_SCHEMA,
            key,
            make_upsert_reducer(key),
            partition_by=["currency_code"],
            is_sorted=True,
            **self._options("retail_prices"),
        )

    @cached_property
    def snapshot_map(self) -> KeyedTable:
        """The price keys in each snapshot, partitioned by snapshot and currency."""
        path = f"{self.path}/snapshot_map"
        options = {"partition_by": PULL_KEY, **self._options("snapshot_map")}
        return create_distinct_table(
            self.spark, path, SNAPSHOT_MAP_SCHEMA, _PULL_SORT_COLUMNS, **options
        )

    @cached_property
    def places(self) -> KeyedTable:
        """The position of each price key's winning item within its pull, partitioned by pull.

        Every load records these so that late-arriving streamed pages can be ranked against them.
        A stream only appends each batch's winning items; the next merge drops superseded ones.
        """
        path = f"{self.path}/winning_places"
        options = {"partition_by": PULL_KEY, "is_sorted": True}
        return KeyedTable(
            self.spark,
            path,
            WINNING_ITEM_POSITIONS,
            _PULL_SORT_COLUMNS,
            snapshot_winners,
            **options,
        )

    @cached_property
    def streamed_pages(self) -> Table:
        """Metadata for every streamed page, partitioned by pull. May contain duplicates."""
        path = f"{self.path}/streamed_pages"
        return Table(self.spark, path, STREAMED_PAGES, partition_by=PULL_KEY)

    @cached_property
    def runs(self) -> Table:
        """The run ledger: one row per snapshot and currency."""
        return self._single_file_table("snapshot_runs")

    @cached_property
    def diagnostics(self) -> Table:
        """Run diagnostics: one row per load invocation."""
        return self._single_file_table("run_diagnostics")

    @cached_property
    def rejected_items(self) -> KeyedTable:
        """The quarantine table for invalid items, with their raw data and validation errors."""
        return create_distinct_table(
            self.spark, f"{self.path}/rejected_items", REJECTED_ITEMS
        )

    @cached_property
    def rejected_pages(self) -> KeyedTable:
        """The quarantine table for unreadable pages, with their raw text and error."""
        return create_distinct_table(
            self.spark, f"{self.path}/rejected_pages", REJECTED_PAGES
        )

    @cached_property
    def clustered_prices(self) -> Table:
        """A copy of the prices clustered for lookups by name and date; see `plans.lookups`."""
        return Table(self.spark, f"{self.path}/clustered_prices", CLUSTERED_PRICES)

    @cached_property
    def search_names(self) -> Table:
        """All names in the search index; see `plans.search_index`."""
        return Table(self.spark, f"{self.path}/search_names", SEARCH_NAMES)

    @cached_property
    def name_postings(self) -> Table:
        """The inverted index from trigrams to name ids."""
        return self._sorted_table("name_postings", NAME_POSTINGS, "trigram")

    @cached_property
    def trigram_counts(self) -> Table:
        """The number of names added per trigram by each index refresh."""
        return Table(self.spark, f"{self.path}/trigram_counts", TRIGRAM_COUNTS)

    @cached_property
    def name_holders(self) -> Table:
        """The meters for each name, sorted by rank so a search reads only the highest-priced."""
        return self._sorted_table(
            "name_holders", PRICES_BY_NAME, "place", "currency_code"
        )

    @cached_property
    def meter_numbers(self) -> Table:
        """A stable surrogate key for every meter ever summarized, consecutive from 1."""
        return Table(self.spark, f"{self.path}/meter_numbers", METER_NUMBERS)

    @cached_property
    def summary_parts(self) -> Table:
        """Mergeable partial summaries of the prices; see `plans.summaries`."""
        path = f"{self.path}/summary_parts"
        return Table(
            self.spark, path, PARTIAL_SUMMARIES, partition_by=["currency_code"]
        )

    @cached_property
    def offer_archive(self) -> Table:
        """The full price history of every offer; see `plans.offer_archive`."""
        path = f"{self.path}/offer_archive"
        schema = build_schema(
            OFFER_INTERVALS, last_snapshot_id=STRING, closed_in=STRING
        )
        return Table(
            self.spark, path, schema, partition_by=["currency_code", "closed_in"]
        )

    @cached_property
    def archived_pulls(self) -> Table:
        """The pulls included in the offer archive."""
        return Table(self.spark, f"{self.path}/archived_pulls", PULLS)

    def tables(self) -> list[Table]:
        """Return all tables in the store, including those not yet written."""
        members = vars(PriceStore).items()
        return [
            getattr(self, name)
            for name, member in members
            if isinstance(member, cached_property)
        ]

    def is_written(self) -> bool:
        """Return whether any load has written to the store."""
        return any(self.table_named(name).is_written() for name in _TABLE_ATTRIBUTES)

    def table_named(self, name: str) -> Table | None:
        """Return the store table for an input table name, or None if there is none."""
        attribute = _TABLE_ATTRIBUTES.get(name)
        return getattr(self, attribute) if attribute else None

    def write_seeds(self, *names: str) -> None:
        """Write the seed data of each named table that has not been written yet."""
        for table in map(self.table_named, names):
            if not table.is_written():
                table.replace(table.read())

    def publish_tables(self, database: str) -> None:
        """Publish the prices, snapshot map and run ledger as views that refresh on each commit."""
        self.write_seeds(*_PUBLISHED_TABLES)
        if database not in self._databases():
            Folder(self.spark, self.path).create_text(f"_published/{database}", "")
        self.update_views()

    def update_views(self, *names: str) -> None:
        """Point the published views of the named tables (default: all) at the current files."""
        for database in self._databases():
            if not self.spark.catalog.databaseExists(database):
                log.warning(
                    "This catalog has no database %s; its views fall behind", database
                )
                continue
            for name in set(_PUBLISHED_TABLES).intersection(names or _PUBLISHED_TABLES):
                refresh_table_view(self.spark, self.table_named(name), database, name)

    def _databases(self) -> list[str]:
        names = Folder(self.spark, f"{self.path}/_published").matching("*")
        return [name for name in names if not name.endswith(".draft")]

    def _single_file_table(self, name: str) -> Table:
        """Create a single-file table for data that gains few rows per load at any catalog size."""
        return Table(
            self.spark,
            f"{self.path}/{name}",
            TABLE_SCHEMAS[name],
            layout=lambda df: df.coalesce(1),
            **self._options(name),
        )

    def _sorted_table(
        self, name: str, schema: StructType, sort_column: str, *partition_by: str
    ) -> Table:
        """Create a table whose files are each sorted by `sort_column`, without a shuffle."""
        return Table(
            self.spark,
            f"{self.path}/{name}",
            schema,
            partition_by=partition_by,
            layout=lambda df: df.sortWithinPartitions(*partition_by, sort_column),
        )

    def _options(self, name: str) -> dict:
        seed_df = (
            read_table(self.spark, self._seed_dir, name) if self._seed_dir else None
        )
        return {"initial": seed_df, "on_commit": partial(self.update_views, name)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's latest version from the store in `data_dir`, falling back to the plain table.

    The result is empty if the store's first load has not written this table yet.
    """
    store = PriceStore(spark, str(data_dir))
    table = store.table_named(name)
    if table is not None and table.is_written():
        return table.read()
    try:
        return read_plain_table(spark, data_dir, name)
    except AnalysisException as error:
        if (
            error.getCondition() == "PATH_NOT_FOUND"
            and table is not None
            and store.is_written()
        ):
            return table.read()
        raise
