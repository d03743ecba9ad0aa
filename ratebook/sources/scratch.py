"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import atexit
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ratebook.sources.folders import THIS_RUN, hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER_NAME = f"ratebook-{THIS_RUN}"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = TemporaryDirectory(prefix="ratebook-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, grouped by run and purpose."""
    return f"{shared_folder(spark)}/{_RUN_FOLDER_NAME}/{purpose}/{uuid4().hex}"


class Scratch:
    """A new folder for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.path = new_scratch_path(spark, "scratch")

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write `df` to Parquet and read it back, with truncated lineage and a known size."""
        path = f"{self.path}/{uuid4().hex}"
        df.write.parquet(path, compression=compression)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        _delete_scratch_folder(self._spark, self.path)


def materialize(df: DataFrame) -> DataFrame:
    """Apply `Scratch.keep` to data that a lazy result still needs after the caller returns."""
    return Scratch(df.sparkSession).keep(df)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this run's intermediate tables. Call only after all results are consumed or saved."""
    _delete_scratch_folder(spark, f"{shared_folder(spark)}/{_RUN_FOLDER_NAME}/scratch")


def _delete_scratch_folder(spark: SparkSession, scratch_dir: str) -> None:
    fs, path = hadoop_path(spark, scratch_dir)
    fs.delete(path, True)
