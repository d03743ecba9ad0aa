"""Base class for streaming jobs.

Feed data must be processed however late it arrives, so no watermark could ever evict streaming
state. The jobs therefore keep their state in tables. Merging a batch into them is idempotent and
order-independent, which makes late rows, duplicates and a batch replayed after a crash all safe.
A Bloom filter on the batch's keys selects the relevant state, so shuffle volume is roughly the
size of the batch, however long the history is.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratebook.sources.scratch import new_scratch_path


class StreamJob(ABC):
    """A job that stores its checkpoint and state under `path` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "stream")

    @abstractmethod
    def add_batch(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch into the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last batch."""

    def start(self, stream_df: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process the stream every `interval` until the returned query is stopped."""
        return self._start(stream_df, processingTime=interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process the data that has arrived since the last run, stop, and return the `result`."""
        self._start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: self.add_batch(batch_df)
            )
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger_options)
            .start()
        )
