"""Partition shingle sets into candidate groups (the `island` column) that no similar pair spans.

Unrelated documents are at a Jaccard distance of about 1 from each other, and so from any pivot.
They would fall within the boundary window of every Voronoi region, so pivots alone would degrade to
an all-pairs comparison. Filtering by hash frequency separates them first, without ever splitting a
similar pair. Each set's small signature (`witnesses`) does most of the work; all shingles are
counted only for groups that remain oversized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.columns import sum_or_zero
from weirhouse.llm.regions import weight
from weirhouse.llm.shingles import SimilarityConfig, shingle_set
from weirhouse.llm.witnesses import SignatureScheme
from weirhouse.operators.components import connected_components
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import Store, materialized

CODES_PER_VALUE = 128
_SIGN_BIT = -(1 << 63)


def _truncate_hashes(hashes: Column, num_values: int) -> Column:
    """Truncate hashes to reduce shuffle size, keeping nearly all `num_values` values distinct."""
    return F.pmod(hashes, F.lit(num_values * CODES_PER_VALUE + 1))


def summarize_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace `text` with a `set` struct holding its shingle set's size, digest and signature."""
    summary = shingle_set(
        similarity.width, lambda size: 0, SignatureScheme(similarity).of
    )
    return docs.withColumn("set", summary).drop("text")


def drop_isolated_sets(
    sets: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop the distinct `sets` (digest, size) of `docs` that provably have no similar set.

    A set is isolated if more of its signature hashes are unique to it than a similar set could be
    missing. All other sets are kept, so hash collisions can reduce pruning but never lose a match.
    Documents already processed by `summarize_shingle_sets` are not shingled again.
    """
    summaries = (
        summarize_shingle_sets(docs, similarity) if "text" in docs.columns else docs
    )
    set_count, shingle_count = sets.agg(F.count("*"), sum_or_zero("size")).first()
    set_key = _truncate_hashes(F.xxhash64("digest"), set_count)
    unique_hash_counts = (
        summaries.select("set.digest", "set.witnesses")
        .select(set_key.alias("owner"), "witnesses")
        # With a plain explode, Spark re-shingles each text in a second worker to skip empty sets.
        .select("owner", F.explode_outer("witnesses").alias("witness"))
        .filter(F.col("witness").isNotNull())
        .groupBy(_truncate_hashes(F.col("witness"), shingle_count))
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(F.col("owner") == F.col("last_owner"))
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    has_unique_key = F.count("*").over(Window.partitionBy("owner")) == 1
    exceeds_slack = F.coalesce("unshared", F.lit(0)) > SignatureScheme(
        similarity
    ).most_lacking(F.col("size"))
    return (
        sets.withColumn("owner", set_key)
        .join(unique_hash_counts, "owner", "left")
        .withColumn("is_loner", has_unique_key & exceeds_slack)
        .filter(~F.col("is_loner"))
        .select(*sets.columns)
    )


def find_candidate_groups(
    sets: DataFrame, similarity: SimilarityConfig, by_witnesses: bool = False
) -> DataFrame:
    """Assign a candidate group (`island`) to each set that may have a match.

    `sets` (set_id, size, shingles) must be materialized. Uses prefix filtering: with shingles
    ordered from rare to common, similar sets share one of their first slack + 1. Groups are the
    connected components over these shared shingles, so boilerplate alone connects nothing. Shingles
    with the same frequency and minimum set id are ranked and connected as one equivalence class.

    `by_witnesses` uses the signature column `witnesses` instead, which is cheaper but coarser.
    """
    hash_col = "shingles"
    slack = similarity.slack(F.col("size"))
    if by_witnesses:
        hash_col = "witnesses"
        slack = SignatureScheme(similarity).most_lacking(F.col("size"))
    sets = sets.withColumn("least_overlap", F.size(hash_col) - slack)
    postings = sets.select(
        "set_id", "least_overlap", F.explode(hash_col).alias("shingle")
    )
    shingle_classes = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("first_holder")
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), "first_holder"
    )
    with materialized(shingle_classes.filter(F.col("holders") > 1)) as shared_shingles:
        prefixes = (
            lookup_join(postings, shared_shingles, "shingle", "inner")
            .groupBy("set_id", "least_overlap", "holders", "first_holder")
            .count()
            .withColumn("this_common_or_more", F.sum("count").over(frequency_window))
            .filter(F.col("this_common_or_more") >= F.col("least_overlap"))
        )
        # Sets and shingle classes form a bipartite graph, with negative node ids for the classes.
        class_node = F.xxhash64("holders", "first_holder").bitwiseOR(_SIGN_BIT)
        components = connected_components(prefixes.select("set_id", class_node))
    return components.filter(F.col("node") >= 0).toDF("set_id", "island")


def build_task_candidate_groups(
    sets: DataFrame, similarity: SimilarityConfig, capacity: int, store: Store
) -> DataFrame:
    """Group sets by signature, then split groups above `capacity` using their full shingle sets."""
    coarse_groups = find_candidate_groups(sets, similarity, by_witnesses=True)
    coarse_groups = store(
        coarse_groups.join(sets.select("set_id", weight(capacity)), "set_id")
    )
    group_loads = coarse_groups.groupBy("island").agg(F.sum("weight").alias("load"))
    oversized = store(group_loads.filter(F.col("load") > capacity).select("island"))
    coarse_groups = coarse_groups.drop("weight")
    if oversized.isEmpty():
        return coarse_groups
    sets_to_regroup = store(
        lookup_join(coarse_groups, oversized, "island", "left_semi").select("set_id")
    )
    sets_to_regroup = store(
        sets_to_regroup.join(sets.select("set_id", "size", "shingles"), "set_id")
    )
    return find_candidate_groups(sets_to_regroup, similarity).unionByName(
        lookup_join(coarse_groups, oversized, "island", "left_anti")
    )
