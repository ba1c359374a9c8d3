"""Small-file I/O on any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_of(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_of(self._root, name)

    def uri(self) -> str:
        """Return the directory's fully qualified URI, for use by non-Spark readers."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def path_of(self, name: str) -> str:
        """Return an entry's fully qualified path, independent of the working directory."""
        return self._system.makeQualified(self._child(name)).toString()

    def has(self, name: str) -> bool:
        """Return whether `name` exists in the directory."""
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def size(self, name: str) -> int:
        """Return the total size of a file or subdirectory in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"{self._child(name).toString()} was written by another job"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory."""
        self._system.delete(self._child(name), True)
