"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on application exit. Raise if it already exists."""
        if self._files.exists(self._path):
            raise FileExistsError(self.absolute())
        self.create()
        self._files.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete the directory now, but only if this application created it with :meth:`create_temporary`."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def exists(self) -> bool:
        """Return whether a directory or file exists at this path."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at this path, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def empty_files(self) -> list[tuple[str, int]]:
        """Return the name and modification time (epoch milliseconds) of each zero-byte file."""
        statuses = self._files.listStatus(self._path)
        empty_statuses = (
            status for status in statuses if not status.getLen() and status.isFile()
        )
        return [
            (status.getPath().getName(), status.getModificationTime())
            for status in empty_statuses
        ]

    def read_text(self, file_name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path_class(self._path, file_name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, file_name: str, text: str) -> None:
        """Write a small text file atomically. An existing file is never overwritten."""
        temp_path = self._path_class(self._path, f"_draft-{uuid4().hex}")
        target_path = self._path_class(self._path, file_name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
