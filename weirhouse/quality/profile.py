"""Data profiling to inform checks: column statistics, duplicate keys and unexpected values."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from weirhouse.functions.columns import quoted, sum_or_zero
from weirhouse.operators.checks import DistinctInSet
from weirhouse.operators.frames import inline_table, union_all, union_labelled
from weirhouse.shop import (
    SCHEMAS,
    PAYMENT_TYPE_CHECK,
    ORDER_STATUS_CHECK,
    ShopDataset,
    get_full_table_name,
)

# Expected primary key columns of each audited table.
EXPECTED_KEYS = {
    "orders": ("order_id",),
    "customers": ("customer_id",),
    "payments": ("order_id", "payment_sequential"),
}

# Columns are unpivoted into one value column per type group. Unlisted types are cast to string.
_TYPE_GROUPS = {
    "whole": ("bigint", IntegralType),
    "fraction": ("double", FractionalType),
    "time": ("timestamp_ntz", (DateType, TimestampNTZType)),
    "text": ("string", DataType),
}


def _cell(position: int, field: StructField) -> str:
    field_group = next(
        group
        for group, (_, types) in _TYPE_GROUPS.items()
        if isinstance(field.dataType, types)
    )
    cast_exprs = (
        f"CAST({quoted(field.name) if group == field_group else 'NULL'} AS {type_name}) AS {group}"
        for group, (type_name, _) in _TYPE_GROUPS.items()
    )
    return f"struct({position} AS position, {', '.join(cast_exprs)})"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact counts and type-specific statistics.

    The table is scanned once. All metrics are derived from per-column value counts.
    """
    structs_sql = ", ".join(
        _cell(position, field) for position, field in enumerate(df.schema)
    )
    counts = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("position", *_TYPE_GROUPS)
        .count()
    )
    # Add a zero count per column so an empty table's columns still appear in the profile.
    zero_counts = [(position, 0) for position in range(len(df.columns))]
    counts = union_all(
        [counts, inline_table(df.sparkSession, zero_counts, "position int, count long")]
    )

    count = F.col("count")
    number = F.coalesce("fraction", F.col("whole").cast("double"))
    is_null = number.isNull() & F.col("time").isNull() & F.col("text").isNull()
    position = F.col("position")
    is_string = F.lit([isinstance(field.dataType, StringType) for field in df.schema])[
        position
    ]
    return (
        counts.groupBy("position")
        .agg(
            F.lit(df.columns)[position].alias("column_name"),
            F.sum(count).alias("row_count"),
            sum_or_zero(F.when(is_null, count)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            (F.sum(number * count) / F.sum(F.when(number.isNotNull(), count))).alias(
                "mean_number"
            ),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.when(is_string, sum_or_zero(F.when(F.col("text") == "", count))).alias(
                "empty_count"
            ),
            F.when(is_string, F.max(F.length("text"))).alias("max_length"),
        )
        .drop("position")
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate key values and whether their rows are exact duplicates or conflict."""
    return (
        df.dropna(subset=list(key))
        .groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*key)
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
        .select(
            F.concat_ws(":", *key).alias("key_value"),
            "row_count",
            "distinct_rows",
            (F.col("distinct_rows") > 1).alias("conflicting"),
        )
    )


def find_unexpected_values(df: DataFrame, check: DistinctInSet) -> DataFrame:
    """Return values outside the check's allowed set, with counts and suggested corrections.

    `likely_value` is set only if trimming and lowercasing produces an allowed value.
    """
    non_null_count = df.agg(F.count(check.value)).scalar()
    normalized = F.translate(
        F.trim("unexpected_value"), ascii_uppercase, ascii_lowercase
    )
    return (
        df.filter(check.broken())
        .groupBy(check.value.alias("unexpected_value"))
        .agg(F.count("*").alias("row_count"))
        .select(
            F.lit(check.column).alias("column_name"),
            "*",
            (F.col("row_count") * 100 / non_null_count).alias("row_percent"),
            F.when(normalized.isin(*check.value_set), normalized).alias("likely_value"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the nine raw tables."""
    shop = ShopDataset(spark, data_dir)
    profiles = {
        get_full_table_name(name): profile_columns(shop[name]) for name in SCHEMAS
    }
    return union_labelled("table_name", profiles)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in orders, customers and payments."""
    shop = ShopDataset(spark, data_dir)
    duplicates = {
        get_full_table_name(name): find_duplicate_keys(shop[name], key)
        for name, key in EXPECTED_KEYS.items()
    }
    return union_labelled("table_name", duplicates)


def unexpected_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order statuses and payment types outside their allowed sets."""
    shop = ShopDataset(spark, data_dir)
    checks = {"orders": ORDER_STATUS_CHECK, "payments": PAYMENT_TYPE_CHECK}
    return union_all(
        find_unexpected_values(shop[name], check) for name, check in checks.items()
    )
