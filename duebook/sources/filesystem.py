"""File operations used by the jobs, backed by the Hadoop file system that Spark is configured for."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

from duebook.errors import JobError


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise JobError(
                f"could not move {self} to {target}; is another run writing here?"
            )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self, glob_pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if this isn't a folder."""
        if not self._files.isDirectory(self._path):
            return []
        statuses = self._files.listStatus(
            self._path, self.spark._jvm.org.apache.hadoop.fs.GlobFilter(glob_pattern)
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise JobError(f"could not create {self}; is another run writing here?")


class NewFolder(Location):
    """A uniquely named folder created by this run. It is the only kind of location that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent}/{self.name}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
