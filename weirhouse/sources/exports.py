"""Extract exports once and read them table by table.

An export consists of all archives with the same `export_date`. Jobs read each table several times,
so the records are staged as Parquet in a temporary folder to avoid unzipping on every read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.columns import quoted
from weirhouse.operators.frames import is_broadcastable
from weirhouse.sources.archives import (
    is_header,
    is_record,
    is_well_formed,
    read_records,
)
from weirhouse.sources.tables import WRITE_COLUMN
from weirhouse.sources.workspace import temporary_folder

MIN_RECORDS_PER_TASK = 50_000


class InvalidExportError(ValueError):
    """Raised when an export's files cannot be read as a valid table."""


@dataclass(frozen=True)
class ExportedTable:
    """Metadata for one table in one export. `headers` maps each layout ID to its file header."""

    export_date: date
    name: str
    headers: Mapping[int, Sequence[str]]
    file_count: int
    record_count: int
    malformed_count: int

    @property
    def columns(self) -> list[str]:
        return list(
            dict.fromkeys(name for header in self.headers.values() for name in header)
        )

    @property
    def has_usable_header(self) -> bool:
        """Whether there is at least one column and no column name is duplicated or reserved."""
        has_duplicates = any(
            len(set(header)) < len(header) for header in self.headers.values()
        )
        valid_names = {name.lower() for name in self.columns} - {WRITE_COLUMN}
        return not has_duplicates and 0 < len(self.columns) == len(valid_names)

    @property
    def problem(self) -> str | None:
        if not self.has_usable_header:
            return "the header is empty, or has a repeated or reserved name"
        return (
            f"{self.malformed_count} malformed records"
            if self.malformed_count
            else None
        )

    def holds_row(self) -> Column:
        return (F.col("table_name") == self.name) & (
            F.col("export_date") == self.export_date
        )


class Exports:
    """Records from a set of exports, with metadata indexed by export date and table name."""

    def __init__(self, records_df: DataFrame) -> None:
        self.records = records_df
        stats_df = records_df.groupBy(
            "export_date", "table_name", "layout", "file_header"
        ).agg(
            F.count_if(is_header()).alias("files"),
            F.count_if(is_record()).alias("records"),
            F.count_if("malformed").alias("malformed"),
            F.count("problem").alias("bad_archives"),
        )
        stats_by_table = defaultdict(list)
        self.bad_archive_count = 0
        for row in stats_df.collect():
            stats_by_table[row.export_date, row.table_name].append(row)
            self.bad_archive_count += row.bad_archives
        self.dates: list[date] = sorted(
            {export_date for export_date, _ in stats_by_table}
        )
        self._tables = {
            (export_date, name): ExportedTable(
                export_date,
                name,
                headers=dict(
                    sorted(
                        (row.layout, row.file_header)
                        for row in stats
                        if row.file_header
                    )
                ),
                file_count=sum(row.files for row in stats),
                record_count=sum(row.records for row in stats),
                malformed_count=sum(row.malformed for row in stats),
            )
            for (export_date, name), stats in stats_by_table.items()
            if name is not None
        }

    @property
    def tables(self) -> list[ExportedTable]:
        return list(self._tables.values())

    @property
    def table_names(self) -> list[str]:
        return sorted({name for _, name in self._tables})

    def of_table(self, name: str) -> list[ExportedTable]:
        """Return the table's metadata from each export that contains it, oldest first."""
        return [
            self._tables[day, name] for day in self.dates if (day, name) in self._tables
        ]

    def of_date(self, export_date: date) -> list[ExportedTable]:
        """Return metadata for each table that has a file in the given export."""
        return [table for table in self.tables if table.export_date == export_date]

    def read(self, export_date: date, name: str) -> DataFrame:
        """Read a table's records as string columns in source order, or raise `InvalidExportError`."""
        table = self._tables.get((export_date, name))
        error_message = table.problem if table else "there is no file"
        if error_message:
            raise InvalidExportError(error_message)
        return self.well_formed([table])

    def well_formed(
        self, tables: Sequence[ExportedTable], *metadata_cols: str
    ) -> DataFrame:
        """Return one table's well-formed records across exports, as string columns matched by name.

        Columns missing from a file are null. `metadata_cols` adds columns such as export_date.
        """
        dates = [table.export_date for table in tables]
        records_df = self.records.filter(F.col("table_name") == tables[0].name).filter(
            F.col("export_date").isin(dates) & is_well_formed()
        )
        headers = {
            layout: header
            for table in tables
            for layout, header in table.headers.items()
        }

        def build_column_sql(name: str) -> str:
            positions = {
                layout: h.index(name) for layout, h in headers.items() if name in h
            }
            cases = (
                f"WHEN {layout}L THEN fields[{index}]"
                for layout, index in positions.items()
            )
            return f"CASE layout {' '.join(cases)} END AS {quoted(name)}"

        columns = dict.fromkeys(name for table in tables for name in table.columns)
        # Even a small table is spread across all extraction tasks. Coalesce to avoid small files.
        num_partitions = (
            sum(table.record_count for table in tables) // MIN_RECORDS_PER_TASK + 1
        )
        return records_df.selectExpr(
            *map(build_column_sql, columns), *metadata_cols
        ).coalesce(num_partitions)


@contextmanager
def unpacked(archives: DataFrame, members: Mapping[str, str]) -> Iterator[Exports]:
    """Extract archives to a folder deleted on exit. `members` maps file names to table names."""
    spark = archives.sparkSession
    # Store the header once per file instead of on every record.
    records_df = (
        read_records(archives, members)
        .withColumn("file_header", F.when(is_header(), F.col("header")))
        .drop("header")
    )
    # Also partition by export date, unless the input is so small that this would create tiny files.
    sort_cols = ["table_name", "export_date"]
    partition_cols = sort_cols[:1] if is_broadcastable(archives) else sort_cols
    with temporary_folder(spark, "records") as folder:
        records_df.sortWithinPartitions(*sort_cols).write.partitionBy(
            *partition_cols
        ).parquet(folder.uri)
        yield Exports(spark.read.schema(records_df.schema).parquet(folder.uri))
