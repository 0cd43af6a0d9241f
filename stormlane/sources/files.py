"""Directory listings, marker files and renames on the Hadoop file system Spark is configured for."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = self._jvm_class("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())
        self._published_here = False

    def _jvm_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, using Spark's default file system if the path has no scheme."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def in_arrow(self) -> tuple[FileSystem, str]:
        """Return the PyArrow file system and path for accessing this location from Python tasks."""
        scheme, _, rest = self.uri.partition(":")
        return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the paths from the JVM as one string, because a Py4J call per entry is slow for thousands of entries.
        paths = self._jvm_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._handle)
        )
        listing = self._jvm_class("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._files.getContentSummary(self._handle).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when a file at this path is added, removed or rewritten."""
        summary = self._files.getContentSummary(self._handle)
        last_modified = max(
            (
                status.getModificationTime()
                for status in self._files.listStatus(self._handle)
            ),
            default=0,
        )
        return f"{self.path}:{summary.getFileCount()}:{summary.getLength()}:{last_modified}"

    def make_folder(self) -> None:
        self._files.mkdirs(self._handle)

    def make_temporary_folder(self) -> None:
        """Create a new folder at this path that is deleted when the application exits."""
        self.make_new_folder()
        self._files.deleteOnExit(self._handle)

    @contextlib.contextmanager
    def made_for_block(self) -> Iterator[StoragePath]:
        """Create a new folder at this path that is deleted when the ``with`` block exits."""
        self.make_new_folder()
        try:
            yield self
        finally:
            self._files.delete(self._handle, True)

    def make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} exists already.")
        self.make_folder()

    def read_text(self) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._handle, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    @contextlib.contextmanager
    def draft(self) -> Iterator[StoragePath]:
        """Yield a unique, hidden staging path in this folder. Anything left unpublished is deleted on exit."""
        with (self / f"_draft-{uuid.uuid4().hex}").made_for_block() as staging_folder:
            yield staging_folder / "draft"

    def publish(self, staging_path: StoragePath) -> None:
        """Atomically rename ``staging_path`` to this path, so readers never see partial output."""
        if self.exists() or not self._files.rename(staging_path._handle, self._handle):
            raise FileExistsError(
                f"Cannot publish {self.path}: another writer was there first."
            )
        self._published_here = True

    def withdraw(self) -> None:
        """Delete this path. Raise ``PermissionError`` unless this instance published it."""
        if not self._published_here:
            raise PermissionError(f"{self.path} was not published by this run.")
        self._files.delete(self._handle, True)
