"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes the old data before writing the new data. Here, each write goes to
a new subfolder and is committed by adding a small manifest that lists the table's current folders:

    orders/write_id=000007-5f3a/purchase_year=2018/part-*.parquet
    orders/_versions/0000000007.json

Readers therefore see a consistent snapshot, never a partial write. Each table supports one writer
at a time. A writer deletes its own superseded folders; those from earlier runs are left to the
storage retention policy and are listed by `unused_folders`.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from urllib.parse import unquote
from uuid import NAMESPACE_OID, uuid4, uuid5

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weirhouse.operators.frames import as_schema, inline_table, tasks_for
from weirhouse.sources.filesystem import NO_SUCCESS_MARKER, StoragePath

Tags = Mapping[str, str]
# Zero or more partition columns, coarsest first. The last column alone identifies a partition.
Partitioning = str | Sequence[str] | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
WRITE_COLUMN = "write_id"


class MissingTable(LookupError):
    """Raised when a table has no published version."""


def get_write_id(folder: str) -> str:
    """Return the leading `write_id=...` segment of a table folder."""
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    """Return a table folder's partition value as a string, or an empty string if unpartitioned."""
    return unquote(folder.partition("/")[2].rpartition("=")[2])


def _normalize_partition_columns(partition_by: Partitioning) -> tuple[str, ...]:
    return (
        (partition_by,) if isinstance(partition_by, str) else tuple(partition_by or ())
    )


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `tags` record the lineage of its data."""

    number: int
    schema: StructType
    partition_by: tuple[str, ...]
    folders: Sequence[str]
    tags: Tags

    @property
    def writes(self) -> set[str]:
        return {get_write_id(folder) for folder in self.folders}

    def folders_of(self, partition_values: Iterable) -> list[str]:
        """Return the folders for the given partition values. None selects the null partition."""
        names = {
            NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        return [folder for folder in self.folders if partition_of(folder) in names]

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        fields = json.loads(text)
        schema = StructType.fromJson(fields["schema"])
        partition_cols = _normalize_partition_columns(fields["partition_by"])
        return cls(**{**fields, "schema": schema, "partition_by": partition_cols})


class StoredTable(ABC):
    """Base class for tables that support atomic overwrites."""

    def __init__(self, path: StoragePath) -> None:
        self.path = path
        self.spark = path.spark
        self._counted: tuple[TableVersion | None, int | None] = None, None

    @abstractmethod
    def version(self) -> TableVersion | None:
        """Read the published version from storage, or return None if there is none."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the published data, or raise `MissingTable`."""

    @abstractmethod
    def stage(
        self, df: DataFrame, partition_by: Partitioning = None, tags: Tags | None = None
    ) -> TableVersion:
        """Stage a full overwrite that is not visible to readers until published."""

    @abstractmethod
    def publish(self, version: TableVersion) -> None:
        """Commit a staged version. Fails if another version was published since it was staged."""

    @abstractmethod
    def discard(self, version: TableVersion) -> None:
        """Delete the files of an unpublished version staged by this writer."""

    @abstractmethod
    def unused_folders(self) -> list[str]:
        """List the folders of superseded or abandoned writes for a retention job to expire."""

    def exists(self) -> bool:
        return self.version() is not None

    def tags(self) -> Tags:
        version = self.version()
        return version.tags if version else {}

    def row_count(self) -> int | None:
        """Return the stored row count, cached per version, or None if the table does not exist."""
        if (version := self.version()) != self._counted[0]:
            df = self.read()
            self._counted = version, df.coalesce(tasks_for(df)).count()
        return self._counted[1]

    def replace(
        self, df: DataFrame, partition_by: Partitioning = None, tags: Tags | None = None
    ) -> None:
        """Replace all rows, creating the table if needed."""
        self.publish(self.stage(df, partition_by, tags))

    def published(self) -> TableVersion:
        """Return the published version, or raise `MissingTable` if there is none."""
        if (version := self.version()) is None:
            raise MissingTable(f"no table has been written to {self.path.uri}")
        return version

    def _next_number(self) -> int:
        current = self.version()
        return current.number + 1 if current else 1

    def _predecessor_of(self, version: TableVersion) -> TableVersion | None:
        previous = self.version()
        if previous and previous.number >= version.number:
            raise FileExistsError(f"{self.path.uri} was changed by another writer")
        return previous

    @staticmethod
    def _write_new_folder(
        df: DataFrame, folder: StoragePath, partition_cols: Sequence[str]
    ) -> None:
        try:
            df.write.options(**NO_SUCCESS_MARKER).partitionBy(*partition_cols).parquet(
                folder.uri
            )
        except BaseException:
            folder.remove()
            raise


class Table(StoredTable):
    """A table with one folder per write that also supports appends and partition overwrites."""

    def __init__(self, path: StoragePath) -> None:
        super().__init__(path)
        self._notes = path / "_versions"
        self._own_writes: set[str] = set()
        self._own_notes: list[str] = []
        self._last_read: tuple[str, TableVersion | None] = "", None

    def version(self) -> TableVersion | None:
        if not (manifests := self._notes.names()):
            return None
        cached_manifest, version = self._last_read
        if cached_manifest != manifests[-1]:
            version = TableVersion.from_json((self._notes / manifests[-1]).read_text())
            self._last_read = manifests[-1], version
        return version

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read the published data, optionally limited to `folders`. Other folders are not listed."""
        version = self.published()
        paths = [
            (self.path / f).uri
            for f in (version.folders if folders is None else folders)
        ]
        if not paths:
            return inline_table(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema).option(
            "basePath", self.path.uri
        )
        return reader.parquet(*paths).drop(WRITE_COLUMN)

    def read_partitions(self, partition_values: Iterable) -> DataFrame:
        return self.read(self.published().folders_of(partition_values))

    def create_if_missing(
        self,
        schema: StructType | str,
        partition_by: Partitioning = None,
        tags: Tags | None = None,
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            partition_cols = _normalize_partition_columns(partition_by)
            table_schema = _move_partition_columns_last(
                as_schema(schema).toNullable(), partition_cols
            )
            self.publish(
                TableVersion(1, table_schema, partition_cols, [], dict(tags or {}))
            )

    def append(
        self, df: DataFrame, partition_by: Partitioning = None, tags: Tags | None = None
    ) -> None:
        """Append rows, merging schemas by column name. Missing columns are read as null."""
        self.replace_partitions(df, partition_by, (), tags)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Partitioning,
        partition_values: Iterable,
        tags: Tags | None = None,
    ) -> None:
        """Drop the given partitions and append `df`, leaving all other files unchanged."""
        current = self.version()
        if current is None:
            self.replace(df, partition_by, tags)
        elif (
            partition_by
            and _normalize_partition_columns(partition_by)[-1:]
            != current.partition_by[-1:]
        ):
            raise ValueError(f"{self.path.uri} is not partitioned by {partition_by}")
        else:
            self.replace_folders(df, current.folders_of(partition_values), tags)

    def replace_folders(
        self, df: DataFrame, folders: Collection[str], tags: Tags | None = None
    ) -> None:
        """Remove `folders` from the table and append `df` in a single commit."""
        current = self.published()
        schema = self._schema_after_adding(current, df.schema.toNullable())
        retained = sorted(set(current.folders) - set(folders))
        version_number = current.number + 1
        added = self._write(df, current.partition_by, version_number)
        all_tags = {**current.tags, **(tags or {})}
        self.publish(
            TableVersion(
                version_number, schema, current.partition_by, retained + added, all_tags
            )
        )

    def stage(
        self,
        df: DataFrame,
        partition_by: Partitioning = None,
        tags: Tags | None = None,
        run_id: str | None = None,
    ) -> TableVersion:
        """Stage a full overwrite that is not visible to readers until published.

        Pass the same `run_id` for every attempt of a run. A retry then deletes any partial or
        complete output staged by the interrupted attempt and rewrites it from the current input.
        """
        version_number = self._next_number()
        partition_cols = _normalize_partition_columns(partition_by)
        folders = self._write(df, partition_cols, version_number, run_id)
        schema = _move_partition_columns_last(df.schema.toNullable(), partition_cols)
        return TableVersion(
            version_number, schema, partition_cols, folders, dict(tags or {})
        )

    def publish(self, version: TableVersion) -> None:
        previous = self._predecessor_of(version)
        manifest = f"{version.number:010d}.json"
        self._notes.add_text_file(manifest, version.to_json())
        self._own_notes.append(manifest)
        # Retain the previous version's files for queries that are still reading them.
        self._remove_own_files(
            keep=version.writes | (previous.writes if previous else set())
        )

    def discard(self, version: TableVersion) -> None:
        self._predecessor_of(version)
        self._remove_own_files(keep=self._own_writes - version.writes)

    def unused_folders(self) -> list[str]:
        version = self.version()
        active_write_ids = version.writes if version else set()
        write_ids = (
            name for name in self.path.names() if name.startswith(f"{WRITE_COLUMN}=")
        )
        return [
            (self.path / name).uri for name in write_ids if name not in active_write_ids
        ]

    def _write(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        version_number: int,
        run_id: str | None = None,
    ) -> list[str]:
        """Write `df` to a new folder and return its leaf folders, relative to the table path."""
        if WRITE_COLUMN in map(str.lower, df.columns):
            raise ValueError(f"the column name {WRITE_COLUMN} is reserved")
        write_uuid = uuid5(NAMESPACE_OID, run_id) if run_id else uuid4()
        write_id = f"{WRITE_COLUMN}={version_number:06d}-{write_uuid.hex[:16]}"
        if run_id:
            # Safe to delete: the folder name is unique to this run and its version is unpublished.
            (self.path / write_id).remove()
        self._own_writes.add(write_id)
        self._write_new_folder(df, self.path / write_id, partition_cols)
        folders = [write_id]
        for _ in partition_cols:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in (self.path / parent).names()
            ]
        return folders

    def _schema_after_adding(
        self, current: TableVersion, incoming_schema: StructType
    ) -> StructType:
        fields = {field.name.lower(): field for field in current.schema}
        for field in incoming_schema:
            stored_type = fields.setdefault(field.name.lower(), field).dataType
            if stored_type != field.dataType:
                raise ValueError(
                    f"column {field.name} is stored as {stored_type.simpleString()}"
                )
        return _move_partition_columns_last(
            StructType(list(fields.values())), current.partition_by
        )

    def _remove_own_files(self, keep: set[str]) -> None:
        for write_id in self._own_writes - keep:
            (self.path / write_id).remove()
        self._own_writes &= keep
        while len(self._own_notes) > 2:
            (self._notes / self._own_notes.pop(0)).remove()


def _move_partition_columns_last(
    schema: StructType, partition_cols: Sequence[str]
) -> StructType:
    """Move partition columns to the end of the schema to match Spark's column order on read."""
    data_fields = [field for field in schema if field.name not in partition_cols]
    return StructType(data_fields + [schema[name] for name in partition_cols])


class WriteDisposition(Enum):
    """How a copy handles existing data in the destination table."""

    REPLACE = "replace"
    APPEND = "append"
    IF_EMPTY = "if-empty"


class CopyPreconditionError(RuntimeError):
    """Raised when the destination fails a copy precondition. No data is modified."""


def copy_table(
    source: DataFrame,
    destination: Table,
    disposition: WriteDisposition = WriteDisposition.REPLACE,
    create: bool = True,
    tags: Tags | None = None,
) -> None:
    """Copy all rows of `source`. An existing destination keeps its partitioning."""
    current = destination.version()
    if current is None and not create:
        raise CopyPreconditionError(f"{destination.path.uri} does not exist")
    if (
        current
        and disposition is WriteDisposition.IF_EMPTY
        and not destination.read().isEmpty()
    ):
        raise CopyPreconditionError(f"{destination.path.uri} already has rows")
    write = (
        destination.append
        if disposition is WriteDisposition.APPEND
        else destination.replace
    )
    write(source, current.partition_by if current else None, tags)
