"""Directory operations on any file system Spark supports: local, HDFS or an object store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, location: str) -> bool:
        return self._system.exists(self._path(location))

    def names_in(self, directory: str) -> list[str]:
        """List the names of a directory's immediate children, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def rename(self, source: str, target: str) -> None:
        """Rename a directory. The target must not exist, or Hadoop would nest the source inside it."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    @contextmanager
    def pending_folder(self, parent: str) -> Iterator[str]:
        """Yield a staging path under ``parent``, hidden from readers. Anything left there is deleted on exit."""
        staging_dir = f"{parent}/.pending-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self.remove(staging_dir)

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on directories that the caller created in this run."""
        self._system.delete(self._path(directory), True)
