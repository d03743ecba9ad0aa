"""Alerts for incoming prices that deviate significantly from the stored current price."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.bloom import BloomFilter
from ratebook.operators.items import get_valid_items
from ratebook.operators.offers import get_base_rates, find_price_alerts
from ratebook.operators.prices import current_rows
from ratebook.schemas import (
    DOUBLE,
    MONEY,
    SERIES_KEY,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ratebook.sources.keyed_tables import create_distinct_table
from ratebook.sources.scratch import Scratch
from ratebook.sources.tables import Table
from ratebook.streaming.job import StreamJob

_VERSION_KEY_SCHEMA = build_schema(
    meter_id=STRING, effective_start_date=TIMESTAMP_NTZ, currency_code=STRING
)
_BASELINE_SCHEMA = build_schema(_VERSION_KEY_SCHEMA, retail_price=MONEY)
_ALERT_SCHEMA = build_schema(
    _VERSION_KEY_SCHEMA, new_price=MONEY, stored_price=MONEY, change_ratio=DOUBLE
)


class PriceAlerts(StreamJob):
    """Compares raw feed items with a baseline of the current `prices` taken on the first run.

    The baseline is written once, so batches do not recompute it and a restart does not change it.
    Each batch reads only its currencies' baseline and alert partitions, and shuffles only its own
    series.
    """

    def __init__(
        self,
        spark: SparkSession,
        prices_df: DataFrame,
        path: str | None = None,
        threshold_percent: int = 10,
    ):
        super().__init__(spark, path)
        self._percent = threshold_percent
        partition_options = {"partition_by": ["currency_code"]}
        self._alerts = create_distinct_table(
            spark, f"{self.path}/alerts", _ALERT_SCHEMA, **partition_options
        )
        self._baseline = Table(
            spark, f"{self.path}/baseline", _BASELINE_SCHEMA, **partition_options
        )
        if not self._baseline.is_written():
            self._baseline.replace(current_rows(prices_df))

    def add_batch(self, batch_df: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            rates_df = scratch.keep(get_base_rates(get_valid_items(batch_df)))
            baseline_df = self._baseline.read().filter(
                self._baseline.partitions_of(rates_df)
            )
            baseline_df = BloomFilter(rates_df, SERIES_KEY, scratch).concerned(
                baseline_df
            )
            self._alerts.add_missing(
                scratch.keep(find_price_alerts(rates_df, baseline_df, self._percent))
            )

    def result(self) -> DataFrame:
        return self._alerts.read()
