"""The `price_feed` streaming source, which uses the price service's next-page links as offsets.

Spark requests an offset before reading, but a link is only known once the previous page has been
fetched. The batch writer therefore publishes the pending links as `<n>.json` in the `links`
directory, and these become the next offset. Each link is then followed in a separate task, so no
page passes through the driver.
"""

import json
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratebook.functions.times import utc_now
from ratebook.schemas import INT, STRING, TIMESTAMP_NTZ, build_schema
from ratebook.sources.feed import PriceService

_FEED_SCHEMA = build_schema(
    page_no=INT,
    chain=INT,
    fetched_utc=TIMESTAMP_NTZ,
    page_url=STRING,
    requests=INT,
    body=STRING,
    item_count=INT,
    next_page_link=STRING,
)


class PageLink(NamedTuple):
    """A link to a pending page at position `page_no` in a `chain`."""

    page_no: int
    chain: int
    page_url: str


class PriceFeed(DataSource):
    """Streaming data source for the price service.

    Options: `service` (a `PriceService` as JSON), `links` (a directory URI) and `pagesPerBatch`.
    """

    @classmethod
    def name(cls) -> str:
        return "price_feed"

    def schema(self) -> StructType:
        return _FEED_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        service = PriceService(**json.loads(self.options["service"]))
        return _FeedReader(
            service, self.options["links"], int(self.options["pagesPerBatch"])
        )


class _FeedReader(DataSourceStreamReader):
    def __init__(self, service: PriceService, links_uri: str, pages_per_batch: int):
        self._service = service
        self._links_uri = links_uri
        self._pages_per_batch = pages_per_batch
        self._latest = self.initialOffset()

    def initialOffset(self) -> dict:
        return {"batch": 0, "links": []}

    def latestOffset(self) -> dict:
        fs, links_dir = FileSystem.from_uri(quote(self._links_uri, safe=":/@"))
        batch = self._latest["batch"] + 1
        while fs.get_file_info(f"{links_dir}/{batch}.json").type == FileType.File:
            with fs.open_input_stream(f"{links_dir}/{batch}.json") as links_file:
                self._latest = {"batch": batch, "links": json.load(links_file)}
            batch += 1
        return self._latest

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(link) for link in end["links"]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        link = PageLink(*partition.value)
        schema = to_arrow_schema(_FEED_SCHEMA)
        fetches = islice(self._service.walk(link.page_url), self._pages_per_batch)
        for page_no, fetch in enumerate(fetches, link.page_no):
            row = [page_no, link.chain, utc_now(), *fetch]
            yield pa.record_batch([[value] for value in row], schema=schema)
