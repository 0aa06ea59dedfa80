"""Utilities for combining and sizing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MIN_TASK_BYTES = 1 << 20
SHARDS_PER_PARTITION = 4


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as job results, without Python workers."""
    schema = as_schema(schema)
    arrow_types = to_arrow_schema(schema).types
    columns = [
        pa.array(values, dtype) for values, dtype in zip(zip(*rows), arrow_types)
    ]
    if not columns:
        nulls = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        return spark.range(1).select(*nulls).limit(0)
    return spark.createDataFrame(
        pa.table(columns, names=schema.names), schema
    ).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, adding each one's label as the first column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, so null keys match each other."""
    aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def min_per_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Deduplicate by key, taking each column's minimum non-null value, to prevent join fan-out."""
    return rows.groupBy(key).agg(*(F.min(name).alias(name) for name in columns))


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by the output partition column to reduce the number of files written.

    Each partition is split into a few shards so that a large one is not written by a single task.
    Adaptive query execution then coalesces small shards and splits large ones.
    """
    sharded = rows.withColumn("_shard", F.spark_partition_id() % SHARDS_PER_PARTITION)
    return sharded.hint("rebalance", partition_col, "_shard").drop("_shard")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the plan without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def tasks_for(rows: DataFrame) -> int:
    """Return `task_count`, reduced for small inputs to avoid tiny partitions."""
    return min(
        task_count(rows.sparkSession), estimated_bytes(rows) // MIN_TASK_BYTES + 1
    )
