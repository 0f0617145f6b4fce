"""Helpers for small files and folders on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. All names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = root
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._hadoop_path(f"{self._root}/{name}")

    def location(self, name: str) -> str:
        """Return the fully qualified URI of a file or folder, even if the root is a relative path."""
        return self._system.makeQualified(self._path(name)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        return self._system.exists(self._path(name))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(subfolder))
        ]

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self._root}/{name} was written by another run")


class FolderAllocator(Folder):
    """Allocates uniquely named subfolders, and can delete only those it allocated."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._owned: set[str] = set()

    def new(self, prefix: str) -> str:
        """Allocate and return a unique subfolder name."""
        name = f"{prefix}-{uuid4().hex}"
        self._owned.add(name)
        return name

    def remove_own(self, keep: frozenset[str] = frozenset()) -> None:
        """Delete the subfolders allocated by this instance, except those in `keep`."""
        for name in self._owned - keep:
            self._system.delete(self._path(name), True)
            self._owned.remove(name)
