"""Hadoop file system helpers for local, HDFS and object store paths."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession

# Run ID embedded in the names of files and directories that this run is allowed to delete.
THIS_RUN = uuid4().hex[:16]


def generate_run_scoped_name(prefix: str) -> str:
    """Generate a unique file or directory name that identifies this run as its owner."""
    return f"{prefix}-{THIS_RUN}{uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop FileSystem and Path for `path`, using Spark's Hadoop configuration."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


class Folder:
    """A directory that may not exist yet. All names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._root = hadoop_path(spark, path)

    def uri(self) -> str:
        """Return the fully qualified URI of the directory."""
        return self._files.makeQualified(self._root).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the names matching a glob pattern, in sorted order."""
        return [self._name(status, pattern) for status in self._glob(pattern)]

    def last_matching(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return self._name(matches[len(matches) - 1], pattern) if matches else None

    def size_of(self, names: Iterable[str]) -> int:
        """Return the total size of the given paths in bytes, including subdirectories."""
        return sum(
            self._files.getContentSummary(self._child(name)).getLength()
            for name in names
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{target.toString()} was created by another writer")

    def remove_if_own(self, name: str) -> bool:
        """Delete a directory only if this run created it, and return whether it was deleted.

        Ownership requires a name from `generate_run_scoped_name`, either in the relative path or
        as a marker directly inside the directory.
        """
        is_owned = THIS_RUN in name or bool(self._glob(f"{name}/_*{THIS_RUN}*"))
        return is_owned and self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._child(pattern)) or []

    @staticmethod
    def _name(status, pattern: str) -> str:
        depth = pattern.count("/") + 1
        return "/".join(status.getPath().toString().split("/")[-depth:])
