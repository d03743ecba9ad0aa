"""Track the progress of each pull as its pages arrive."""

from pyspark.sql import DataFrame, SparkSession

from ratebook.operators.pages import compute_latest_attempt_progress, get_page_metadata
from ratebook.schemas import (
    DOWNLOAD_METADATA,
    DOWNLOADED_PAGES,
    BOOLEAN,
    LONG,
    PULL_KEY,
    STREAMED_PAGES,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ratebook.sources.scratch import Scratch
from ratebook.sources.tables import Table
from ratebook.streaming.job import StreamJob

_PROGRESS_SCHEMA = build_schema(
    snapshot_id=STRING,
    currency_code=STRING,
    pages=LONG,
    unreadable_pages=LONG,
    item_count=LONG,
    open_links=LONG,
    is_complete=BOOLEAN,
    last_fetched_utc=TIMESTAMP_NTZ,
)


class RunProgress(StreamJob):
    """Logs the metadata of incoming pages and recomputes progress for the pulls in each batch."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        super().__init__(spark, path)
        self._pages = Table(
            spark, f"{self.path}/page_log", STREAMED_PAGES, partition_by=PULL_KEY
        )
        self._progress = Table(spark, f"{self.path}/progress", _PROGRESS_SCHEMA)

    def add_batch(self, batch_df: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            metadata_df = scratch.keep(
                get_page_metadata(
                    batch_df.to(DOWNLOADED_PAGES), *DOWNLOAD_METADATA.names
                )
            )
            self._pages.add(metadata_df)
            pull_filter = self._pages.partitions_of(metadata_df)
            recomputed_df = compute_latest_attempt_progress(
                self._pages.read().filter(pull_filter)
            )
            unchanged_df = self._progress.read().filter(~pull_filter)
            self._progress.replace(
                unchanged_df.unionByName(recomputed_df.select(_PROGRESS_SCHEMA.names))
            )

    def result(self) -> DataFrame:
        return self._progress.read()
