"""Small-file I/O and directory listings on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        file_system, path = self._resolve()
        stream = file_system.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4()}")
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
