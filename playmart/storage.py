"""Small-file I/O and directory listing on any file system that Spark supports."""

from __future__ import annotations

from contextlib import closing
from functools import cache
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A path or URI accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._jvm = spark._jvm
        self.path = _get_hadoop_class(self._jvm, "Path")(uri)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self.file_system.exists(self.path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory doesn't exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(pattern))

    def sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file directly under the directory."""
        return [entry.getLen() for entry in self._entries("*.parquet")]

    def read_bytes(self) -> bytes:
        """Read the entire file."""
        with closing(self.file_system.open(self.path)) as stream:
            return bytes(stream.readAllBytes())

    def publish(self, content: bytes) -> None:
        """Write a new file atomically, so that readers never see a partial write."""
        temp_path = self.path.suffix(".draft")
        with closing(self.file_system.create(temp_path)) as stream:
            stream.write(content)
        if self.exists() or not self.file_system.rename(temp_path, self.path):
            raise FileExistsError(self.path.toString())

    def _entries(self, pattern: str) -> list[Any]:
        glob_filter = _get_hadoop_class(self._jvm, "GlobFilter")(pattern)
        return (
            list(self.file_system.listStatus(self.path, glob_filter))
            if self.exists()
            else []
        )


@cache
def _get_hadoop_class(jvm: Any, name: str) -> Any:
    return getattr(jvm, f"org.apache.hadoop.fs.{name}")
