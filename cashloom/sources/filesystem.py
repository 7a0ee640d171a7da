"""File operations for the commit protocol, on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def join(base: str, *segments: str) -> str:
    return "/".join([str(base).rstrip("/"), *segments])


class FileSystem:
    """A wrapper around the Hadoop file system for ``location`` that never overwrites files."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(str(path))).toString()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, if any."""
        matches = self._files.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def names(self, path: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(path))
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Write a small file atomically. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._files.rename(temp_path, self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory in ``parent`` and delete only that one on exit."""
        temp_dir = join(parent, f"scratch-{uuid4().hex}")
        hadoop_path = self._path(temp_dir)
        self._files.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            self._files.delete(hadoop_path, True)
