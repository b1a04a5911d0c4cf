"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystemClient:
    """Wrapper around the Hadoop `FileSystem` that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def matching_descending(self, pattern: str) -> Iterator[str]:
        """Yield the paths that match a glob pattern, in descending lexicographic order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._path(path), False).close()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named temporary directory under the root and delete it on exit."""
        temp_dir = self._path(f"{self._root}/work-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)
