"""Reconcile the raw zone against its CSV source using control totals.

The same metrics are computed from the CSV records and from each table directory. Directories are
read directly by path, as any other Parquet reader would, so stale or missing files are detected.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import isclose
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from weirhouse.functions.columns import quoted
from weirhouse.functions.csv_values import is_missing_sql, parse_sql
from weirhouse.operators.frames import inline_table
from weirhouse.plans.landing import land_exports
from weirhouse.session import run_concurrently
from weirhouse.shop import SCHEMAS, ShopDataset
from weirhouse.sources.archives import build_csv_member_map
from weirhouse.sources.exports import ExportedTable, Exports, unpacked
from weirhouse.sources.filesystem import StoragePath
from weirhouse.sources.zones import create_temp_raw_zone

# Floating-point sums vary slightly with summation order.
SUM_TOLERANCE = {"rel_tol": 1e-9, "abs_tol": 1e-6}
REPORT_SCHEMA = (
    "table_name string, column_name string, raw_export_date date, source_rows bigint, "
    "stored_rows bigint, missing_count bigint, text_length bigint, number_total double, "
    "agrees boolean"
)


class ColumnTotals(NamedTuple):
    """Control totals for one column. All fields are None if the column does not exist."""

    rows: int | None = None
    missing_count: int | None = None
    text_length: int | None = None
    number_total: float | None = None

    def agree_with(self, other: ColumnTotals) -> bool:
        if None in (self.number_total, other.number_total):
            return self == other
        is_close = isclose(self.number_total, other.number_total, **SUM_TOLERANCE)
        return is_close and self[:-1] == other[:-1]


def _totals_sql(field: StructField, declared_schema: StructType) -> str:
    column_sql = quoted(field.name)
    string_sql = f"CAST({quoted(field.name)} AS string)"
    declared_type = (
        declared_schema[field.name].dataType
        if field.name in declared_schema.names
        else None
    )
    missing_sql = (
        is_missing_sql(column_sql)
        if isinstance(field.dataType, StringType)
        else f"{column_sql} IS NULL"
    )
    length_sql = sum_sql = "NULL"
    if isinstance(declared_type, StringType):
        length_sql = f"sum(length({string_sql})) FILTER (WHERE NOT {missing_sql})"
    elif isinstance(declared_type, NumericType) and isinstance(
        field.dataType, NumericType
    ):
        sum_sql = f"sum(CAST({column_sql} AS double))"
    elif isinstance(declared_type, NumericType):
        double_sql = parse_sql(string_sql, "double")
        sum_sql = f"if(count({double_sql}) = count_if(NOT {missing_sql}), sum({double_sql}), NULL)"
    return f"struct(count(*), count_if({missing_sql}), {length_sql}, {sum_sql})"


def compute_control_totals(
    df: DataFrame, declared_schema: StructType
) -> dict[str, ColumnTotals]:
    """Compute control totals for every column in one pass, from CSV strings or typed values.

    Null, empty strings and NA count as missing and are excluded from sums. Declared string columns
    sum their lengths. Declared numeric columns sum their values, provided all parse as numbers.
    """
    [totals] = df.selectExpr(
        *(_totals_sql(field, declared_schema) for field in df.schema)
    ).collect()
    return {name: ColumnTotals(*metrics) for name, metrics in zip(df.columns, totals)}


def _compare_control_totals(exports: Exports, raw_dir: str) -> DataFrame:
    spark = exports.records.sparkSession

    def compare_table(exported: ExportedTable) -> list[tuple]:
        name = exported.name
        export_date = exported.export_date
        table_dir = StoragePath(spark, raw_dir) / name
        schema = SCHEMAS.get(name, StructType())
        source = compute_control_totals(exports.read(export_date, name), schema)
        target = (
            compute_control_totals(spark.read.parquet(table_dir.uri), schema)
            if table_dir.names()
            else {}
        )
        comparisons = (
            (c, source.get(c, ColumnTotals()), target.get(c, ColumnTotals()))
            for c in source | target
        )
        return [
            (
                name,
                column,
                export_date,
                exported.record_count,
                *actual,
                actual.agree_with(expected),
            )
            for column, expected, actual in comparisons
        ]

    valid_exports = (
        [t for t in exports.of_table(name) if not t.problem]
        for name in exports.table_names
    )
    table_reports = run_concurrently(
        spark, compare_table, [versions[-1] for versions in valid_exports if versions]
    )
    return inline_table(
        spark, [row for rows in table_reports for row in rows], REPORT_SCHEMA
    )


def reconcile(
    archives: DataFrame, raw_dir: str, members: Mapping[str, str] | None = None
) -> DataFrame:
    """Compare a raw zone with each table's latest valid export, returning one row per column.

    The reported metrics describe the stored data. A column missing from either side is a mismatch.
    """
    with unpacked(archives, members or build_csv_member_map(SCHEMAS)) as exports:
        return _compare_control_totals(exports, raw_dir)


def reconcile_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all exports into a new raw zone, and check each stored column against its source."""
    raw = create_temp_raw_zone(spark)
    with unpacked(
        ShopDataset(spark, data_dir).archives, build_csv_member_map(SCHEMAS)
    ) as exports:
        land_exports(exports, raw)
        return _compare_control_totals(exports, raw.path.uri)
