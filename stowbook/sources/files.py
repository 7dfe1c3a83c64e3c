"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on every file system that the session can read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local or shared file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(location))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(root_path).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Resolve a name to a fully qualified path. A qualified path is returned unchanged."""
        return name if ":/" in name else f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def make(self, subfolder: str) -> str:
        """Create a subfolder and return its path."""
        self._fs.mkdirs(self._locate(subfolder))
        return self.path(subfolder)

    def make_temporary(self) -> str:
        """Create a randomly named subfolder that is deleted when the JVM exits."""
        subfolder = uuid.uuid4().hex
        path = self.make(subfolder)
        self._fs.deleteOnExit(self._locate(subfolder))
        return path

    @contextmanager
    def made_for_now(self) -> Iterator[str]:
        """Yield the path of a new temporary subfolder, and delete it when the context exits."""
        subfolder = uuid.uuid4().hex
        path = self.make(subfolder)
        try:
            yield path
        finally:
            self._fs.delete(self._locate(subfolder), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raise ``FileExistsError`` if the target exists."""
        target = self._locate(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._locate(name), target):
            raise FileExistsError(f"{self.path(new_name)} was written by someone else")

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's non-hidden names, sorted; the list is empty if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._fs.listStatus(self._locate(subfolder))
        names = [entry.getPath().getName() for entry in entries]
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
