"""Basic file operations for any file system accessible from the cluster."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, including scheme and host, as Spark resolves it."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        folder, _, _ = path.rpartition("/")
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def new_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique path starting with ``prefix`` and delete it if the block raises."""
        path = prefix + uuid.uuid4().hex
        try:
            yield path
        except Exception:
            self._fs.delete(self._path(path), True)
            raise

    @contextmanager
    def passing_folder(self, prefix: str) -> Iterator[str]:
        """Create a temporary directory that is deleted when the block or application exits."""
        path = self.session_folder(prefix)
        try:
            yield path
        finally:
            self._fs.delete(self._path(path), True)
            self._fs.cancelDeleteOnExit(self._path(path))

    def session_folder(self, prefix: str) -> str:
        """Create a temporary directory that is deleted when the Spark application exits."""
        path = prefix + uuid.uuid4().hex
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))
        return path
