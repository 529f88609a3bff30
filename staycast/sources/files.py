"""Hadoop FileSystem helpers for file operations that have no DataFrame API."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage shared across the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for status in statuses
            if (name := status.getPath().getName()).startswith(prefix)
        )

    def rename(self, target: SharedPath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot rename {self} to {target}")

    def supersede(self, write_fn: Callable[[str], None]) -> None:
        """Replace this directory with one staged by ``write_fn``, keeping the old one as a ``.superseded`` sibling."""
        write_id = uuid.uuid4().hex
        staging_path = SharedPath(self._spark, f"{self._location}.{write_id}.draft")
        write_fn(str(staging_path))
        if self.exists():
            self.rename(
                SharedPath(self._spark, f"{self._location}.{write_id}.superseded")
            )
        staging_path.rename(self)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        staging_path = SharedPath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(staging_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        staging_path.rename(self)


class TemporaryFolder(SharedPath):
    """A temporary directory that is deleted by :meth:`discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/staycast-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
