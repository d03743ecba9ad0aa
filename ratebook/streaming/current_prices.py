"""Maintain the current price of each series from feed items that may be late or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ratebook.operators.groups import get_first_per_group
from ratebook.operators.items import get_valid_items
from ratebook.operators.merge import precedence_sort_keys
from ratebook.schemas import (
    INT,
    LONG,
    MONEY,
    SERIES_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ratebook.sources.keyed_tables import KeyedTable
from ratebook.streaming.job import StreamJob

_CURRENT_PRICE_SCHEMA = build_schema(
    meter_id=STRING,
    currency_code=STRING,
    effective_start_date=TIMESTAMP_NTZ,
    retail_price=MONEY,
    snapshot_id=STRING,
    page_id=LONG,
    item_pos=INT,
)


class CurrentPrices(StreamJob):
    """Upserts raw feed items into a table of current prices, seeded with the stored prices.

    Each row records its position in the feed, so that a late item can be ranked against it. Seed
    rows have no position and are superseded by any item with the same start date.
    """

    def __init__(
        self, spark: SparkSession, prices_df: DataFrame, path: str | None = None
    ):
        super().__init__(spark, path)
        path = f"{self.path}/current_prices"
        initial_df = prices_df.to(_CURRENT_PRICE_SCHEMA)
        self._table = KeyedTable(
            spark,
            path,
            _CURRENT_PRICE_SCHEMA,
            SERIES_KEY,
            _get_latest_prices,
            initial=initial_df,
        )

    def add_batch(self, batch_df: DataFrame) -> None:
        self._table.merge_batch(get_valid_items(batch_df))

    def result(self) -> DataFrame:
        df = self._table.read()
        return (df if self._table.is_written() else _get_latest_prices(df)).drop(
            "page_id", "item_pos"
        )


def _get_latest_prices(candidates: DataFrame) -> DataFrame:
    sort_keys = [desc("effective_start_date"), *precedence_sort_keys()]
    return get_first_per_group(candidates, SERIES_KEY, sort_keys)
