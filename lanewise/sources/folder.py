"""File system utilities for any storage accessible to the Spark session."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class Folder:
    """A folder on a Hadoop file system. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._streams = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        root = self._new_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(root)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The folder's percent-encoded URI, for libraries other than Spark."""
        return self._root.toUri().toASCIIString()

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._child(pattern)) or []

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._system.exists(self._child(name))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def usage(self, name: str) -> tuple[int, int]:
        """Return a subfolder's total size in bytes and its file count."""
        summary = self._system.getContentSummary(self._child(name))
        return summary.getLength(), summary.getFileCount()

    def remove(self, name: str) -> None:
        """Delete a subfolder recursively. Use only on folders the caller created in this run."""
        self._system.delete(self._child(name), True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits. Use only on a folder the caller just created."""
        self._system.deleteOnExit(self._root)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._system.open(self._child(name))
        try:
            return self._streams.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another job wrote {self.path}/{name} first.")


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer. Hex IDs and payloads are twice as large with Spark's default codec."""
    return df.write.option("compression", "zstd")
