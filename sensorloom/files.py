"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    name: str
    modified_ms: int


class Folder:
    """A directory on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def create_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        temp_dir = self._system.makeQualified(self._child(f"{prefix}-{uuid4().hex}"))
        if not self._system.mkdirs(temp_dir):
            raise OSError(f"cannot create {temp_dir.toString()}")
        self._system.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._system.delete(self._path, True)

    def data_files(self) -> Iterator[DataFile]:
        """Yield the files that a Spark reader would read, in no particular order."""
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if status.isFile() and not name.startswith(("_", ".")):
                yield DataFile(name, status.getModificationTime())

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self._system.exists(self._child(name)):
            return None
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._child(name)):
            raise OSError(f"cannot create {self._child(name).toString()}")
