"""Count total and invalid items per minute and currency while a load runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, shiftright, when

from ratebook.functions.times import minute_start
from ratebook.operators.items import is_valid
from ratebook.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from ratebook.sources.keyed_tables import KeyedTable
from ratebook.streaming.job import StreamJob

_MINUTE_KEY = ["currency_code", "minute_start"]
_BLOCK_KEY = [*_MINUTE_KEY, "page_id", "block"]
_BLOCK_SCHEMA = build_schema(
    currency_code=STRING,
    minute_start=TIMESTAMP_NTZ,
    page_id=LONG,
    block=INT,
    arrived=LONG,
    invalid=LONG,
    fetched_utc=TIMESTAMP_NTZ,
)


class FeedThroughput(StreamJob):
    """Counts each raw feed item exactly once, however far apart its duplicates arrive.

    This requires tracking every item indefinitely. Each page's item positions are stored as 64-bit
    bitmap blocks, so an item costs two bits of state rather than a row.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self._blocks = KeyedTable(
            spark,
            f"{self.path}/seen_positions",
            _BLOCK_SCHEMA,
            _BLOCK_KEY,
            _merge_block_bitmaps,
        )

    def add_batch(self, batch_df: DataFrame) -> None:
        position_mask = expr("shiftleft(1L, item_pos & 63)")
        block_columns = {
            "minute_start": minute_start("fetched_utc"),
            "block": shiftright("item_pos", 6),
            "arrived": position_mask,
            "invalid": when(is_valid(), 0).otherwise(position_mask),
        }
        self._blocks.merge_batch(
            _merge_block_bitmaps(batch_df.withColumns(block_columns))
        )

    def result(self) -> DataFrame:
        return (
            self._blocks.read()
            .groupBy(_MINUTE_KEY)
            .agg(
                expr("sum(bit_count(arrived)) AS item_count"),
                expr("sum(bit_count(invalid)) AS invalid_count"),
                expr("max(fetched_utc) AS last_fetched_utc"),
            )
        )


def _merge_block_bitmaps(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(_BLOCK_KEY).agg(
        expr("bit_or(arrived) AS arrived"),
        expr("bit_or(invalid) AS invalid"),
        expr("max(fetched_utc) AS fetched_utc"),
    )
