"""Track which currencies of a derived table are in sync with the price table.

Each write to the price table replaces the currency partitions it contains, and its directories are
immutable. A derived table therefore only needs one empty marker file per processed directory.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratebook.sources.folders import Folder
from ratebook.sources.tables import Table, parse_partition_values


class CopyState:
    """Track which currencies in `copy` are up to date (`current`) or stale (`behind`)."""

    def __init__(self, copy: Table, prices: Table):
        self._copy = copy
        self._prices = prices
        self._version = prices.version()
        self._notes = Folder(copy.spark, f"{copy.path}/_copy_of")
        self._uncopied = [
            name for name in self._version.folders if not self._notes.exists(name)
        ]
        self.behind = _get_partition_currencies(self._uncopied)
        self.current = _get_partition_currencies(self._version.folders) - self.behind

    def current_rows(self) -> DataFrame:
        """Return the derived table's rows for up-to-date currencies."""
        return self._copy.read().filter(col("currency_code").isin(*self.current))

    def prices(self) -> DataFrame:
        """Return all prices at the table version used for the staleness check."""
        return self._prices.read(self._version)

    def other_prices(self) -> DataFrame:
        """Return prices not covered by `current_rows`, scanning only their currency partitions."""
        return self.prices().filter(~col("currency_code").isin(*self.current))

    def record_refresh(self) -> None:
        """Mark `other_prices` as copied. Until this is called, the refresh can be retried."""
        for name in self._uncopied:
            self._notes.create_text(name, "")


def _get_partition_currencies(folders: Iterable[str]) -> set[str]:
    return {parse_partition_values(folder)["currency_code"] for folder in folders}
