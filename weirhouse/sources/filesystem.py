"""Paths on any file system that Spark can write to: local, HDFS or an object store."""

from __future__ import annotations

from functools import cached_property
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import SparkSession

HIDDEN_PREFIXES = (".", "_")
# Write option that skips the _SUCCESS marker, for folders only exposed to readers once complete.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def resolve_task_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use in Python tasks.

    Hadoop paths are not percent-encoded and may use the s3a scheme.
    """
    scheme, _, rest = uri.partition(":")
    host = urlsplit(uri).netloc
    path = rest.removeprefix(f"//{host}")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, unquote(root).rstrip("/") + path


class StoragePath:
    """A file or folder accessed through the session's Hadoop configuration.

    Intended for folder listings and small metadata files. Table data always goes through Spark.
    """

    def __init__(
        self, spark: SparkSession, uri: str, root: StoragePath | None = None
    ) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")
        # JVM calls are slow, so child paths reuse the root path's cached JVM objects.
        self._top = root

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri}/{name}", self._top or self)

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _path(self):
        return (self._top or self)._path_class(self.uri)

    @cached_property
    def _filesystem(self):
        if self._top:
            return self._top._filesystem
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> StoragePath:
        return StoragePath(
            self.spark, self._filesystem.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._filesystem.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each non-hidden file in this folder."""
        entries = self._filesystem.listStatus(self._path)
        return [
            e.getLen()
            for e in entries
            if not e.getPath().getName().startswith(HIDDEN_PREFIXES)
        ]

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text_file(self, name: str, text: str) -> None:
        """Atomically create a text file in this folder."""
        temp_file = self / f".{name}.{uuid4().hex}"
        stream = self._filesystem.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def remove(self) -> None:
        """Recursively delete this path. Only use on paths the caller created in this run."""
        self._filesystem.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this folder on application exit. Only use on folders the caller just created."""
        self._filesystem.deleteOnExit(self._path)
