"""File utilities for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory in local, distributed or object storage, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        base_path = self._hadoop_path(str(path))
        self._files = base_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(base_path).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def is_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._locate(name))

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None``."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str = ".") -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._locate(f"{name}.{uuid4().hex}.draft")
        target_path = self._locate(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self.child(name))

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._locate(pattern)) or []
