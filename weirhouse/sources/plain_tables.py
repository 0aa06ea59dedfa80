"""Tables that any Parquet reader can open directly by path.

The table folder contains only the current version's data files and a hidden manifest. New versions
are written to a staging folder and swapped in once complete:

    raw/orders/part-*.parquet
    raw/orders/_version.json
    raw/_aside/orders/          staged and superseded versions

The trade-off is that only full overwrites are supported, and a query reading the table during the
swap fails and must be retried. On an object store the swap copies files, so it can be slow.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from weirhouse.sources.filesystem import StoragePath
from weirhouse.sources.tables import Partitioning, StoredTable, Tags, TableVersion

VERSION_FILE = "_version.json"
# Renaming a staged folder to this name publishes it. The next write completes an interrupted swap.
INCOMING_DIR = "incoming"


class PlainTable(StoredTable):
    """A plain Parquet folder at `path`, with staged and superseded versions under `aside`."""

    def __init__(self, path: StoragePath, aside: StoragePath) -> None:
        super().__init__(path)
        self._aside = aside
        self._incoming = aside / INCOMING_DIR
        self._own_copies: set[str] = set()

    def version(self) -> TableVersion | None:
        return _read_version(self._current_folder())

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.published().schema).parquet(
            self._current_folder().uri
        )

    def stage(
        self, df: DataFrame, partition_by: Partitioning = None, tags: Tags | None = None
    ) -> TableVersion:
        if partition_by:
            raise ValueError(
                f"{self.path.uri} is a plain folder and cannot be partitioned"
            )
        self._swap_in()
        name = f"copy-{uuid4().hex[:16]}"
        self._own_copies.add(name)
        self._write_new_folder(df, self._aside / name, ())
        return TableVersion(
            self._next_number(), df.schema.toNullable(), (), [name], dict(tags or {})
        )

    def publish(self, version: TableVersion) -> None:
        self._predecessor_of(version)
        staged_folder = self._aside / version.folders[0]
        staged_folder.add_text_file(VERSION_FILE, version.to_json())
        staged_folder.move_to(self._incoming)
        self._swap_in()

    def discard(self, version: TableVersion) -> None:
        for name in self._own_copies.intersection(version.folders):
            (self._aside / name).remove()

    def unused_folders(self) -> list[str]:
        return [
            (self._aside / name).uri
            for name in self._aside.names()
            if name != INCOMING_DIR
        ]

    def _current_folder(self) -> StoragePath:
        return self._incoming if self._incoming.exists() else self.path

    def _swap_in(self) -> None:
        """Move the published version into place, retaining the old one unless this run wrote it."""
        if not self._incoming.exists():
            return
        previous = _read_version(self.path)
        if self.path.exists():
            backup_name = (
                previous.folders[0] if previous else f"found-{uuid4().hex[:16]}"
            )
            self.path.move_to(self._aside / backup_name)
        self._incoming.move_to(self.path)
        if previous:
            self.discard(previous)


def _read_version(folder: StoragePath) -> TableVersion | None:
    manifest = folder / VERSION_FILE
    return TableVersion.from_json(manifest.read_text()) if manifest.exists() else None
