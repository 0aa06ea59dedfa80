"""Apply per-key keep or drop decisions without shuffling unaffected documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.columns import unique_column_name
from weirhouse.llm.bloom import BloomFilter
from weirhouse.sources.workspace import materialize


def filter_and_deduplicate(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return one row per retained `key`. `decisions` holds every row's key and a keep flag."""
    per_key = decisions.toDF("key", "stays").groupBy("key")
    per_key = per_key.agg(F.bool_or("stays").alias("stays"), F.count("*").alias("rows"))
    affected_keys = materialize(per_key.filter(~F.col("stays") | (F.col("rows") > 1)))
    unaffected, candidates = BloomFilter(affected_keys.select("key")).screen(docs, key)
    key_col = unique_column_name(docs, "key")
    dropped_keys = affected_keys.filter(~F.col("stays")).select(
        F.col("key").alias(key_col)
    )
    deduplicated = (
        candidates.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .join(dropped_keys, key_col, "left_anti")
    )
    return unaffected.unionByName(deduplicated.drop(key_col))
