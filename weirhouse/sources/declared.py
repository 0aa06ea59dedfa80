"""Load data with strict enforcement of a declared schema.

Spark does not enforce a schema on files: it allows nulls in non-nullable fields, fills missing
columns with nulls and casts 1.5 to 1. This module applies stricter rules:

- Columns match by exact name. Undeclared columns are rejected; missing nullable columns are null.
- Required (non-nullable) columns must be present and contain no nulls.
- Strings must match the CSV format of the declared type. Other types may only be widened.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weirhouse.functions.columns import quoted
from weirhouse.functions.csv_values import parse_sql, is_invalid_sql
from weirhouse.sources.tables import StoredTable, Tags

# Source types that can be widened to each declared type. Exact matches and strings are also accepted.
NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
}


class SchemaViolationError(ValueError):
    """Raised when data violates its declared schema. The message lists every violation."""

    def __init__(self, violations: Sequence[str], row_count: int) -> None:
        super().__init__("; ".join(violations))
        self.row_count = row_count


@dataclass(frozen=True)
class _Conversion:
    """SQL expressions that convert a column (`value`) and flag unconvertible values (`unfit`)."""

    value: str
    unfit: str = "false"


def _build_conversion(field: StructField, source_type: str | None) -> _Conversion:
    name = quoted(field.name)
    declared_type = field.dataType.simpleString()
    if source_type is None:
        return _Conversion(f"CAST(NULL AS {declared_type})")
    if source_type == declared_type or source_type in NARROWER_TYPES.get(
        declared_type, ()
    ):
        return _Conversion(f"CAST({name} AS {declared_type})")
    if source_type == "string":
        return _Conversion(
            parse_sql(name, declared_type), is_invalid_sql(name, declared_type)
        )
    return _Conversion(f"CAST(NULL AS {declared_type})", f"({name} IS NOT NULL)")


def _build_conversions(rows: DataFrame, schema: StructType) -> dict[str, _Conversion]:
    source_types = dict(rows.dtypes)
    return {
        field.name: _build_conversion(field, source_types.get(field.name))
        for field in schema
    }


def get_string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the declared columns in schema order. Invalid values silently become null."""
    conversions = _build_conversions(rows, schema).items()
    return rows.selectExpr(
        *(f"{conv.value} AS {quoted(name)}" for name, conv in conversions)
    )


class _SchemaChecks:
    """Column-level violations (`problems`) and row-level checks to evaluate on a DataFrame."""

    def __init__(self, rows: DataFrame, schema: StructType) -> None:
        undeclared_cols = (name for name in rows.columns if name not in schema.names)
        self.problems = [f"undeclared column {name}" for name in undeclared_cols]
        self._conditions = {}
        for name, conv in _build_conversions(rows, schema).items():
            field = schema[name]
            self._conditions[
                f"values of {name} are not {field.dataType.simpleString()}"
            ] = conv.unfit
            if not field.nullable and name in rows.columns:
                is_null = f"{conv.value} IS NULL AND NOT {conv.unfit}"
                self._conditions[f"nulls in required column {name}"] = is_null
            elif not field.nullable:
                self.problems.append(f"required column {name} is absent")

    def tallies(self) -> list[Column]:
        """Return aggregates for the row count and each check's violations, aliased by check index."""
        conditions = {"rows": "true", **dict(enumerate(self._conditions.values()))}
        return [
            F.expr(f"count_if({cond}) AS `{name}`") for name, cond in conditions.items()
        ]

    def judge(self, metrics: Mapping[str, int]) -> int:
        counts = (
            (metrics[str(index)], message)
            for index, message in enumerate(self._conditions)
        )
        if violations := self.problems + [
            f"{count} {message}" for count, message in counts if count
        ]:
            raise SchemaViolationError(violations, metrics["rows"])
        return metrics["rows"]


def enforce_schema(rows: DataFrame, schema: StructType) -> int:
    """Validate `rows` against `schema` and return the row count, or raise `SchemaViolationError`.

    Runs in a single pass, reading only required columns and those whose source type differs.
    """
    checks = _SchemaChecks(rows, schema)
    [metrics] = rows.select(*checks.tallies()).collect()
    return checks.judge(metrics.asDict())


def read_parquet_with_schema(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files with a declared schema, raising `SchemaViolationError` on invalid data."""
    df = spark.read.option("mergeSchema", True).parquet(*paths)
    enforce_schema(df, schema)
    return cast_to_schema(df, schema)


def load_table(
    rows: DataFrame, table: StoredTable, schema: StructType, tags: Tags | None = None
) -> int:
    """Create or overwrite a table and return the number of rows written.

    Violations are counted during the write, so the input is read only once. If any are found, the
    staged write is discarded and `SchemaViolationError` is raised.
    """
    checks = _SchemaChecks(rows, schema)
    observation = Observation()
    if checks.problems:
        return enforce_schema(rows, schema)
    staged = table.stage(
        cast_to_schema(rows.observe(observation, *checks.tallies()), schema), tags=tags
    )
    try:
        row_count = checks.judge(observation.get)
    except SchemaViolationError:
        table.discard(staged)
        raise
    table.publish(staged)
    return row_count


def count_required_nulls(rows: DataFrame, schema: StructType) -> DataFrame:
    """Return row_count and null_count per required column; table_loads is true if none has nulls."""
    null_counts = {
        f.name: F.count_if(F.col(quoted(f.name)).isNull())
        for f in schema
        if not f.nullable
    }
    stats = F.array(
        *(F.struct(F.lit(name), F.count("*"), n) for name, n in null_counts.items())
    )
    stats_type = (
        "array<struct<column_name string, row_count bigint, null_count bigint>>"
    )
    return (
        cast_to_schema(rows, schema)
        .agg(stats.cast(stats_type).alias("columns"))
        .select(
            F.inline("columns"),
            F.forall("columns", lambda column: column.null_count == 0).alias(
                "table_loads"
            ),
        )
    )
