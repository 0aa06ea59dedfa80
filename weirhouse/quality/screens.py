"""Cheap approximate profiling to run before exact checks. Each estimate scans once and shuffles only sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.columns import quoted
from weirhouse.functions.sketches import distinct_sketch
from weirhouse.operators.frames import union_labelled
from weirhouse.shop import AUDITED_TABLES, ShopDataset, get_full_table_name

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# With this many counters, the frequent-items sketch's error is under 0.2% of the row count.
MAX_TRACKED_KEYS = 1500
HOT_KEY_THRESHOLD = 0.015
JOIN_KEYS = {
    "orders": ("customer_id",),
    "payments": ("order_id",),
    "order_items": ("seller_id", "product_id"),
}


def _aggregate_per_column(df: DataFrame, agg_exprs: dict[str, Column]) -> DataFrame:
    """Return one row per column with its name, non-null count and the given aggregate."""
    structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(quoted(name)).alias("non_null_rows"),
            agg_expr,
        )
        for name, agg_expr in agg_exprs.items()
    )
    return df.agg(F.array(*structs).alias("columns")).select(F.inline("columns"))


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values in each column."""

    def approx_distinct(name: str) -> Column:
        return F.least(F.hll_sketch_estimate(distinct_sketch(name)), F.count(name))

    return _aggregate_per_column(
        df,
        {
            name: approx_distinct(quoted(name)).alias("approx_distinct")
            for name in df.columns
        },
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return values estimated to occur in at least `min_share` of their column's non-null rows."""

    def approx_top_k(name: str) -> Column:
        top_k_sql = f"approx_top_k(CAST({name} AS string), {MAX_TRACKED_KEYS}, {MAX_TRACKED_KEYS})"
        return F.expr(f"{top_k_sql} FILTER (WHERE {name} IS NOT NULL)").alias("top")

    return (
        _aggregate_per_column(
            df, {name: approx_top_k(quoted(name)) for name in columns}
        )
        .select(
            "column_name",
            "non_null_rows",
            F.inline("top").alias("key_value", "approx_rows"),
        )
        .filter(F.col("approx_rows") >= F.col("non_null_rows") * min_share)
        .select("column_name", "key_value", "non_null_rows", "approx_rows")
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percent_points: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles per group, returning observed values without interpolation."""
    fractions = [point / 100 for point in percent_points]
    return (
        df.dropna(subset=value_col)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        .select(
            group_col,
            "value_count",
            F.posexplode("values").alias("index", "approx_value"),
        )
        .withColumn("percent_point", F.lit(list(percent_points))[F.col("index")])
        .select(group_col, "percent_point", "value_count", "approx_value")
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each audited column's cardinality to find candidate keys and categorical columns."""
    shop = ShopDataset(spark, data_dir)
    estimates = {
        get_full_table_name(name): estimate_cardinalities(shop[name])
        for name in AUDITED_TABLES
    }
    return union_labelled("table_name", estimates)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that skew joins and reports: all with at least 2% of rows, none with under 1%."""
    shop = ShopDataset(spark, data_dir)
    hot_keys = {
        get_full_table_name(name): estimate_frequent_values(shop[name], keys)
        for name, keys in JOIN_KEYS.items()
    }
    return union_labelled("table_name", hot_keys)


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of amounts per payment type, to choose bounds for range checks."""
    return estimate_quantiles(
        ShopDataset(spark, data_dir)["payments"], "payment_type", "payment_value"
    )
