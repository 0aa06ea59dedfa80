"""Table collections: folder-based zones, and namespaces whose tables can be queried by name."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, IntegralType, StructType

from weirhouse.functions.columns import quoted, string_literal
from weirhouse.sources.filesystem import StoragePath
from weirhouse.sources.plain_tables import PlainTable
from weirhouse.sources.tables import (
    NULL_PARTITION,
    MissingTable,
    Table,
    TableVersion,
    partition_of,
    get_write_id,
)
from weirhouse.sources.workspace import temporary_folder, allocate_temp_folder


class Zone:
    """A folder with one sub-folder per table."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.path = StoragePath(spark, location).absolute()
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        if not (name.isascii() and name.isidentifier()) or name.startswith("_"):
            raise ValueError(f"{name!r} is not a valid table name")
        return self._tables.setdefault(name, self._open(name))

    def table_names(self) -> list[str]:
        return [name for name in self.path.names() if self._open(name).exists()]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def _open(self, name: str) -> Table:
        return Table(self.path / name)


class RawZone(Zone):
    """A zone of plain Parquet folders that other tools can read directly by path."""

    def _open(self, name: str) -> PlainTable:
        return PlainTable(self.path / name, aside=self.path / "_aside" / name)


class Namespace(Zone):
    """A zone that is also a catalog database, so that SQL can read `namespace.table`.

    Opening a namespace registers the tables found in its folder, so jobs can resume from
    storage alone, with or without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        super().__init__(spark, location)
        self.name = name
        location_sql = string_literal(self.path.uri)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {location_sql}"
        )
        for table_name in self.table_names():
            self._open(table_name).register()

    def read(self, name: str) -> DataFrame:
        if not self.spark.catalog.tableExists(self._qualified(name)):
            raise MissingTable(f"there is no table {self.name}.{name}")
        return self.spark.table(self._qualified(name))

    def attach(self, name: str, location: str, schema: StructType) -> None:
        """Register Parquet files as an external table. Dropping the table keeps the files."""
        path = StoragePath(self.spark, location).absolute()
        if not path.exists():
            raise MissingTable(f"{path.uri} does not exist")
        columns = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        self.spark.sql(
            f"CREATE TABLE {self._qualified(name)} ({columns}) "
            f"USING parquet LOCATION {string_literal(path.uri)}"
        )

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"

    def _open(self, name: str) -> CatalogTable:
        return CatalogTable(self.path / name, self._qualified(name))


class CatalogTable(Table):
    """A table exposed as a catalog view, which is repointed at the new files after every write."""

    def __init__(self, path: StoragePath, name: str) -> None:
        super().__init__(path)
        self.name = name

    def publish(self, version: TableVersion) -> None:
        super().publish(version)
        self.register()

    def register(self) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS {self._view_text(self.version())}"
        )

    def _schema_after_adding(
        self, current: TableVersion, added: StructType
    ) -> StructType:
        if set(added.names) != set(current.schema.names):
            raise ValueError(
                f"{self.name} has the columns {', '.join(current.schema.names)}"
            )
        return super()._schema_after_adding(current, added)

    def _view_text(self, version: TableVersion) -> str:
        types = {
            quoted(field.name): field.dataType.simpleString()
            for field in version.schema
        }
        if not version.folders:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()
            )
            return f"SELECT {nulls} WHERE false"
        fields = zip(
            (_stored_column_sql(version, name) for name in version.schema.names),
            types.items(),
        )
        columns = ", ".join(
            f"CAST({expr} AS {dtype}) AS {name}" for expr, (name, dtype) in fields
        )
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{quoted((self.path / write_id).uri)} "
            f"WHERE {_live_partition_predicate(version, write_id)}"
            for write_id in sorted(version.writes)
        )


def _stored_column_sql(version: TableVersion, name: str) -> str:
    """Return the SQL expression for a column of files read by path, without the table schema.

    In that case Spark infers partition column types, reading 01234 as 1234. Unless inference is
    known to be safe, the value is parsed from the file URI, where it is URL-encoded twice.
    """
    is_inference_safe = isinstance(
        version.schema[name].dataType, (IntegralType, DateType)
    )
    if name not in version.partition_by or is_inference_safe:
        return quoted(name)
    segment_index = version.partition_by.index(name) - len(version.partition_by) - 1
    encoded = (
        f"split_part(split_part(_metadata.file_path, '/', {segment_index}), '=', 2)"
    )
    return f"nullif(url_decode(url_decode(replace({encoded}, '+', '%252B'))), '{NULL_PARTITION}')"


def _live_partition_predicate(version: TableVersion, write_id: str) -> str:
    """Return a SQL predicate for the partitions of a write that have not been overwritten."""
    if not version.partition_by:
        return "true"
    partitions = (
        partition_of(folder)
        for folder in version.folders
        if get_write_id(folder) == write_id
    )
    value = f"CAST({_stored_column_sql(version, version.partition_by[-1])} AS string)"
    return f"coalesce({value}, '{NULL_PARTITION}') IN ({', '.join(map(string_literal, partitions))})"


def create_temp_table(spark: SparkSession, name: str) -> Table:
    """Create a temporary table that lasts until the application ends."""
    return Table(allocate_temp_folder(spark, "zone") / name)


def create_temp_zone(spark: SparkSession, name: str) -> Zone:
    """Create a temporary zone that lasts until the application ends."""
    return Zone(spark, (allocate_temp_folder(spark, "zone") / name).uri)


def create_temp_raw_zone(spark: SparkSession) -> RawZone:
    """Create a temporary raw zone that lasts until the application ends."""
    return RawZone(spark, (allocate_temp_folder(spark, "zone") / "raw").uri)


@contextmanager
def _open_temp_namespace(
    spark: SparkSession, purpose: str, folder: StoragePath
) -> Iterator[Namespace]:
    name = f"{purpose}_{uuid4().hex[:16]}"
    # Give the database its own location so that dropping it does not delete the table files.
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {string_literal((folder / 'catalog').uri)}"
    )
    try:
        yield Namespace(spark, name, (folder / purpose).uri)
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


@contextmanager
def work_namespace(spark: SparkSession, purpose: str) -> Iterator[Namespace]:
    """Yield a temporary namespace that is dropped from the catalog on exit.

    Its files last until the application ends, so DataFrames read from it stay usable.
    """
    with _open_temp_namespace(
        spark, purpose, allocate_temp_folder(spark, "zone")
    ) as namespace:
        yield namespace


@contextmanager
def scratch_namespace(spark: SparkSession) -> Iterator[Namespace]:
    """Yield a temporary namespace that is dropped with all its files on exit, even on failure."""
    with temporary_folder(spark, "scratch") as folder:
        with _open_temp_namespace(spark, "scratch", folder) as namespace:
            yield namespace
