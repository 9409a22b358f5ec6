"""Directory operations that Spark's writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists(folder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self, folder: str) -> None:
        if not self._system.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a temporary directory and delete it on exit. Nothing else is ever deleted."""
        temp_dir = f"{parent_dir}/run-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def rename(self, src: str, dst: str) -> None:
        """Rename a directory. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(dst):
            raise FileExistsError(dst)
        if not self._system.rename(self._path(src), self._path(dst)):
            raise OSError(f"Could not rename {src} to {dst}")
