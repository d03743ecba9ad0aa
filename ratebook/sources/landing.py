"""The landing zone: fetched pages stored as JSON Lines, partitioned by pull and attempt.

Each line holds one page plus where and when it was fetched. The body is stored as a raw string, so
malformed pages are preserved exactly and many pages share one splittable file. Each download is a
separate attempt, and a load reads only the latest finished attempt of each pull.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64
from pyspark.sql.types import StructType

from ratebook.schemas import (
    DOWNLOADED_PAGES,
    FEED_PAGES_SCHEMA,
    PULL_KEY,
    STRING,
    build_schema,
)
from ratebook.sources.folders import Folder
from ratebook.sources.local import create_local_dataframe

PAGES_PER_FILE = 500
# About 60 million items, few enough keys for a Bloom filter to stay effective.
MAX_BATCH_BYTES = 2**35

# Marker files in a pull's attempt folder. An attempt with only BEGUN is unfinished.
BEGUN, COMPLETE = "_begun", "_complete"

# By default, Spark writes JSON timestamps with only millisecond precision.
_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_PARTITION_COLUMNS = [*PULL_KEY, "attempt"]
_JSON_LINE_SCHEMA = build_schema(DOWNLOADED_PAGES, _corrupt_record=STRING)
# Partition columns go last. A stream started on an empty landing zone cannot infer this.
_LANDING_SCHEMA = StructType(
    sorted(_JSON_LINE_SCHEMA, key=lambda field: field.name in _PARTITION_COLUMNS)
)


def land_pages(
    pages_df: DataFrame,
    landing_dir: str,
    pages_per_file: int = PAGES_PER_FILE,
    attempt: int = 0,
) -> None:
    """Append pages to a landing zone attempt. Writing a page twice leaves a harmless duplicate."""
    pages_df.withColumn("attempt", lit(attempt)).to(DOWNLOADED_PAGES).write.save(
        landing_dir,
        format="json",
        mode="append",
        partitionBy=_PARTITION_COLUMNS,
        maxRecordsPerFile=pages_per_file,
        timestampNTZFormat=_JSON_TIME_FORMAT,
    )


def get_latest_attempt(spark: SparkSession, landing_dir: str) -> int:
    """Return the highest attempt number in the landing zone, or 0 if there is none."""
    return max(
        (attempt for attempt, _ in _list_attempts(spark, landing_dir)), default=0
    )


def get_landing_size_bytes(spark: SparkSession, landing_dir: str) -> int:
    """Return the size of the landing zone in bytes."""
    landing_folder = Folder(spark, landing_dir)
    return landing_folder.size_of(landing_folder.matching("snapshot_id=*"))


def read_landed_pages(
    spark: SparkSession, landing_dir: str, attempt: int | None = None
) -> DataFrame:
    """Read the pages of `attempt` (default: each pull's latest), skipping unfinished attempts."""
    begun, complete = (
        _list_attempts(spark, landing_dir, f"/{marker}") for marker in (BEGUN, COMPLETE)
    )
    finished = sorted(_list_attempts(spark, landing_dir) - (begun - complete))
    attempt_by_pull = {
        pull: number for number, pull in finished if attempt in (None, number)
    }
    return read_attempts(
        spark,
        landing_dir,
        [f"{pull}/attempt={n}" for pull, n in attempt_by_pull.items()],
    )


def read_attempts(
    spark: SparkSession, landing_dir: str, folders: Sequence[str]
) -> DataFrame:
    """Read the pages in the given attempt folders."""
    if not folders:
        return create_local_dataframe(spark, [], FEED_PAGES_SCHEMA)
    paths = [f"{landing_dir}/{folder}" for folder in folders]
    lines_df = spark.read.load(paths, "json", _LANDING_SCHEMA, basePath=landing_dir)
    return _lines_to_pages(lines_df).select(FEED_PAGES_SCHEMA.names)


def stream_landed_pages(
    spark: SparkSession, landing_dir: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream existing and newly landed pages with the `DOWNLOADED_PAGES` schema."""
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return _lines_to_pages(reader.json(landing_dir, _LANDING_SCHEMA))


def _list_attempts(
    spark: SparkSession, landing_dir: str, marker_suffix: str = ""
) -> set[tuple[int, str]]:
    """Return (attempt number, pull folder) pairs, optionally only those with a marker file."""
    pattern = "/".join(f"{name}=*" for name in _PARTITION_COLUMNS) + marker_suffix
    folders = (
        name.removesuffix(marker_suffix)
        for name in Folder(spark, landing_dir).matching(pattern)
    )
    return {
        (int(n), pull)
        for pull, _, n in (name.rpartition("/attempt=") for name in folders)
    }


def _lines_to_pages(lines_df: DataFrame) -> DataFrame:
    """Convert each corrupt record to an unreadable page of its pull, with the raw line as body."""
    corrupt_record = col("_corrupt_record")
    fallbacks = {
        "page_id": -1
        - shiftrightunsigned(xxhash64(corrupt_record, *_PARTITION_COLUMNS), 1),
        "page_url": lit("(torn line)"),
        "is_start": lit(False),
        "body": corrupt_record,
    }
    pages_df = lines_df.withColumns(
        {
            name: when(corrupt_record.isNull(), col(name)).otherwise(value)
            for name, value in fallbacks.items()
        }
    )
    # Spark reads empty partition values back as null.
    return pages_df.fillna("", PULL_KEY).select(DOWNLOADED_PAGES.names)
