"""Corpus table access and the conventions shared by all corpus operators.

Documents have `doc_id` and `text` columns. Both are nullable, and duplicate rows are allowed.
Operators that return their input rows pass all other columns through; an output column overwrites
any input column with the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """Return a compact composite key that distinguishes rows even if ids are null or reused.

    Keys sort by `doc_id`, with nulls last. Rows with the same id and text share a key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
