"""Tables partitioned by the year, month or day of a time column."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirhouse.functions.calendar import time_bucket, timestamp_ntz_lit
from weirhouse.operators.frames import repartition_for_write, inline_table
from weirhouse.sources.tables import Table, Tags, TableVersion, partition_of

# A partition value is its start date (yyyy-MM-dd) truncated to this many characters.
LABEL_LENGTHS = {"year": 4, "month": 7, "day": 10}


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by `unit` of `time_column`, with the partition value appended as `column`."""

    time_column: str
    column: str
    unit: str = "year"

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column. Rows with a null timestamp go to the null partition."""
        return df.withColumn(self.column, time_bucket(self.time_column, self.unit))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column, repartition if needed, and sort for writing.

        Yearly partitions are few, so each task writes to them directly without a shuffle.
        Monthly and daily data is repartitioned first to avoid small files.
        """
        labelled_df = self.label(df)
        output_df = (
            labelled_df
            if self.unit == "year"
            else repartition_for_write(labelled_df, self.column)
        )
        # The writer sorts by partition anyway. Sorting by time too enables data skipping in range reads.
        return output_df.sortWithinPartitions(self.column, self.time_column)

    def create_if_missing(self, table: Table, schema: StructType | str) -> None:
        """Create an empty table with `schema` plus the partition column if it does not exist."""
        empty_df = self.label(inline_table(table.spark, [], schema))
        table.create_if_missing(empty_df.schema, self.column)

    def stage(
        self,
        table: Table,
        df: DataFrame,
        tags: Tags | None = None,
        run_id: str | None = None,
    ) -> TableVersion:
        """Stage a full overwrite without publishing it; see `Table.stage`."""
        return table.stage(self.arrange(df), self.column, tags, run_id)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        tags: Tags | None = None,
        run_id: str | None = None,
    ) -> None:
        """Overwrite the whole table, dropping any partitions not present in `df`."""
        table.publish(self.stage(table, df, tags, run_id))

    def read_range(self, df: DataFrame, start: datetime, end: datetime) -> DataFrame:
        """Return rows from `start` (inclusive) to `end` (exclusive), without the partition column.

        The range is also applied to the partition column, which Spark needs for partition pruning.
        """
        min_ts = timestamp_ntz_lit(start)
        max_ts = timestamp_ntz_lit(end - timedelta(microseconds=1))
        partition_bounds = time_bucket(min_ts, self.unit), time_bucket(
            max_ts, self.unit
        )
        return (
            df.filter(F.col(self.column).between(*partition_bounds))
            .filter(F.col(self.time_column).between(min_ts, max_ts))
            .drop(self.column)
        )

    def read_since(self, table: Table, start: datetime) -> DataFrame:
        """Read rows at or after `start`. Earlier partitions are pruned before file listing."""
        min_partition = start.date().isoformat()[: LABEL_LENGTHS[self.unit]]
        folders = [
            f
            for f in table.published().folders
            if partition_of(f).zfill(4) >= min_partition
        ]
        return table.read(folders).filter(
            F.col(self.time_column) >= timestamp_ntz_lit(start)
        )
