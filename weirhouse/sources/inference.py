"""Infer CSV column types from all values, without sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.columns import quoted
from weirhouse.functions.csv_values import VALUE_PATTERNS, is_missing_sql, parse_sql
from weirhouse.sources.archives import is_header, is_record

_TYPE_BITS = {name: 1 << index for index, name in enumerate(VALUE_PATTERNS)}


def _compatible_types_sql(value_sql: str) -> str:
    """Build SQL for a bitmask of the types a string can be parsed as (null for a missing value).

    Only integers match two types. Checks on length and first character rule out most candidates,
    so a value is rarely tested against more than one pattern.
    """

    def build_branch(*type_names: str) -> str:
        mask = sum(_TYPE_BITS[name] for name in type_names)
        return f"{parse_sql(value_sql, type_names[0])} IS NOT NULL THEN {mask}"

    return f"""CASE
        WHEN {is_missing_sql(value_sql)} THEN NULL
        WHEN {value_sql} IN ('true', 'false') THEN {_TYPE_BITS["boolean"]}
        WHEN {value_sql} < '-' OR {value_sql} >= ':' THEN 0
        WHEN octet_length({value_sql}) = 19 AND {build_branch("timestamp_ntz")}
        WHEN octet_length({value_sql}) = 10 AND {build_branch("date")}
        WHEN {build_branch("bigint", "double")}
        WHEN {build_branch("double")}
        ELSE 0 END"""


def _select_preferred_type(fitting: Column) -> Column:
    candidates = (
        F.when(fitting.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the type of each CSV string column. Columns with no values default to string."""
    masks_sql = ", ".join(
        f"bit_and({_compatible_types_sql(quoted(name))})" for name in df.columns
    )
    [(types,)] = df.select(
        F.transform(F.expr(f"array({masks_sql})"), _select_preferred_type)
    ).collect()
    return dict(zip(df.columns, types))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast CSV string columns to the given types. Columns not in `types` remain strings."""
    cast_exprs = {
        name: parse_sql(quoted(name), types.get(name, "string")) for name in df.columns
    }
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in cast_exprs.items())
    )


def infer_record_types(records_df: DataFrame) -> DataFrame:
    """Infer column types for all tables and exports in one pass over the `read_records` output.

    Returns one row per export_date, table_name and column_name, with inferred_type, value_count
    and missing_count. Malformed records are skipped. Values are aggregated by position first, and
    column names are then resolved from the header row.
    """
    group_cols = ["export_date", "table_name", "layout", "position"]
    values_df = records_df.filter(~F.col("malformed")).select(
        *group_cols[:-1],
        "record_number",
        F.posexplode("fields").alias("position", "text"),
    )
    type_counts_df = values_df.groupBy(
        *group_cols,
        F.when(is_header(), F.col("text")).alias("column_name"),
        F.when(is_record(), F.expr(_compatible_types_sql("text"))).alias("fitting"),
    ).agg(F.count_if(is_record()).alias("records"))
    is_missing = F.col("fitting").isNull()
    return (
        type_counts_df.withColumn(
            "column_name", F.max("column_name").over(Window.partitionBy(*group_cols))
        )
        .groupBy("export_date", "table_name", "column_name")
        .agg(
            _select_preferred_type(F.bit_and("fitting")).alias("inferred_type"),
            F.sum(F.when(is_missing, 0).otherwise(F.col("records"))).alias(
                "value_count"
            ),
            F.sum(F.when(is_missing, F.col("records")).otherwise(0)).alias(
                "missing_count"
            ),
        )
    )
