"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so the join can use divide and conquer, as in Jacox and Samet, "Metric
Space Similarity Joins" (2008):

1. Identical shingle sets are deduplicated, then split into disjoint candidate groups (`islands`).
2. Pivots partition each group into Voronoi regions, and sets near a boundary are replicated across
   it. This recurses across the cluster until a region fits in a task (`regions`), and then within
   the task until pairwise comparison is cheaper than partitioning (`voronoi`).
3. In a region too dense to split, the triangle inequality proves that sets near its center match.

Every similar pair is found exactly once. Only the texts of candidate documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from weirhouse.llm.bloom import BloomFilter
from weirhouse.llm.corpus import read_table, row_key
from weirhouse.llm.islands import (
    build_task_candidate_groups,
    summarize_shingle_sets,
    drop_isolated_sets,
)
from weirhouse.llm.regions import MAX_SHINGLES_PER_TASK, partition_into_regions
from weirhouse.llm.shingles import SimilarityConfig, shingle_set
from weirhouse.llm.verdicts import filter_and_deduplicate
from weirhouse.llm.voronoi import ShingleSets, links
from weirhouse.llm.witnesses import SignatureScheme
from weirhouse.operators.components import connected_components, _label_local_components
from weirhouse.operators.skew import lookup_join
from weirhouse.session import temporary_settings
from weirhouse.sources.workspace import Store, materialize, materialized, scratch_store

# Counting shingles fills the heap, so keep the off-heap Arrow batches small.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Signatures are smaller than their texts on disk but not during aggregation, so avoid packing
# multiple files into one task.
ONE_FILE_PER_TASK_CONF = {"spark.sql.files.openCostInBytes": "2g"}


class SimilarPairs(NamedTuple):
    """Similar `pairs` (left_id, right_id) of representatives, and the `members` they represent."""

    pairs: DataFrame
    members: DataFrame


class _PartitionedCorpus:
    """A corpus partitioned for the join. Each set is represented by its minimum `row` key."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        capacity: int,
        store: Store,
        find_cores: bool,
    ) -> None:
        docs = docs.select(row_key().alias("row"), "text")
        with materialized(summarize_shingle_sets(docs, similarity)) as summaries:
            self.rows = store(summaries.select("row", "set.size", "set.digest"))
            by_set = self.rows.filter(F.col("size") > 0).groupBy("digest", "size")
            distinct_sets = by_set.agg(
                F.min("row").alias("row"), F.count("*").alias("copies")
            )
            self.all_sets = store(distinct_sets)
            with temporary_settings(docs.sparkSession, ONE_FILE_PER_TASK_CONF):
                candidates = store(
                    drop_isolated_sets(self.all_sets, summaries, similarity)
                )

        texts = BloomFilter(candidates.select("row")).screen(docs, "row").possible
        self.sets = store(
            # In this order, the join and the deduplication share a single shuffle of the texts.
            candidates.join(texts, "row")
            .dropDuplicates(["row"])
            .withColumn(
                "set",
                shingle_set(similarity.width, witnesses=SignatureScheme(similarity).of),
            )
            .select(*candidates.columns, "set.shingles", "set.witnesses")
            .withColumn("set_id", F.monotonically_increasing_id())
        )
        candidate_groups = build_task_candidate_groups(
            self.sets, similarity, capacity, store
        )
        self._members, self._cores = partition_into_regions(
            candidate_groups, self.sets, similarity.radius, capacity, store, find_cores
        )

    def by_region(self, *columns: str) -> GroupedData:
        sets = self.sets.select("set_id", "shingles", *columns)
        return self._members.join(sets, "set_id").groupBy("region")

    def core_links(self) -> DataFrame:
        """Return an edge from each `set_id` in a dense core to its minimum set id (`reached`).

        `partners` counts the rows that belong to the core's other sets.
        """
        members = self._cores.join(self.sets.select("set_id", "copies"), "set_id")
        totals = members.groupBy("core").agg(
            F.min("set_id").alias("reached"), F.sum("copies").alias("rows")
        )
        members = lookup_join(members, totals, "core", measured_on=self._cores)
        return members.selectExpr("set_id", "reached", "rows - copies AS partners")


@contextmanager
def _partition_corpus(
    docs: DataFrame, similarity: SimilarityConfig, capacity: int, find_cores: bool
) -> Iterator[tuple[_PartitionedCorpus, Store]]:
    with scratch_store(docs.sparkSession) as store:
        with temporary_settings(docs.sparkSession, SMALL_BATCH_CONF):
            corpus = _PartitionedCorpus(docs, similarity, capacity, store, find_cores)
        yield corpus, store


def _find_region_edges(
    region: pa.Table, radius: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    replica_levels = region["guest_levels"].to_numpy()
    first_core_indices = pc.index_in(region["core"], region["core"], skip_nulls=True)
    core_labels = pc.coalesce(
        first_core_indices, np.arange(len(region), dtype=np.int32)
    ).to_numpy()
    candidate_mask = ((replica_levels[:, None] & replica_levels) == 0) & (
        core_labels[:, None] != core_labels
    )
    return links(
        ShingleSets(region["shingles"].combine_chunks()), candidate_mask, radius
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    task_shingles: int = MAX_SHINGLES_PER_TASK,
) -> SimilarPairs:
    """Return each similar pair of distinct shingle sets once, with the smaller id on the left.

    Documents with identical sets are represented by their minimum id. `members` holds the `doc_id`
    and `representative_id` of every row that contains words. The pair count is quadratic in the
    number of variants of a text; `find_similarity_components` counts pairs without listing them.
    """

    def find_region_pairs(region: pa.Table) -> pa.Table:
        left, right = (
            region["doc_id"].take(indices)
            for indices in _find_region_edges(region, similarity.radius)
        )
        return pa.table({"one": left, "other": right})

    with _partition_corpus(docs, similarity, task_shingles, find_cores=False) as (
        corpus,
        store,
    ):
        pair_schema = docs.select("doc_id", "doc_id").toDF("one", "other").schema
        pairs = corpus.by_region("row.doc_id").applyInArrow(
            find_region_pairs, pair_schema
        )
        pairs = pairs.select(
            F.least(*pair_schema.names), F.greatest(*pair_schema.names)
        )
        representatives = corpus.all_sets.select(
            "digest", F.col("row.doc_id").alias("representative_id")
        )
        members = lookup_join(corpus.rows, representatives, "digest", "inner")
        return SimilarPairs(
            materialize(pairs.toDF("left_id", "right_id")),
            materialize(members.select("row.doc_id", "representative_id")),
        )


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, task_shingles: int
) -> DataFrame:
    """Return each `row` key with its set `size`, `n_links` and its component's `first_row`."""

    def summarize_region(region: pa.Table) -> pa.Table:
        left, right = _find_region_edges(region, similarity.radius)
        row_counts = region["copies"].to_numpy()
        num_sets = len(region)
        degrees = np.bincount(left, row_counts[right], num_sets) + np.bincount(
            right, row_counts[left], num_sets
        )
        local_roots = region["set_id"].take(
            _label_local_components(num_sets, left, right)
        )
        summary = {
            "set_id": region["set_id"],
            "reached": local_roots,
            "partners": degrees.astype(int),
        }
        return pa.table(summary).filter(degrees > 0)

    with _partition_corpus(docs, similarity, task_shingles, find_cores=True) as (
        corpus,
        store,
    ):
        regions = corpus.by_region("copies")
        region_edges = regions.applyInArrow(
            summarize_region, "set_id long, reached long, partners long"
        )
        edges = store(region_edges.unionByName(corpus.core_links()))
        components = connected_components(edges.select("set_id", "reached")).toDF(
            "set_id", "class"
        )
        matched_sets = store(
            edges.groupBy("set_id")
            .agg(F.sum("partners").alias("partners"))
            .join(components, "set_id", "left")
            .join(corpus.sets, "set_id")
            .select(
                "digest",
                "row",
                "partners",
                F.coalesce("class", "set_id").alias("class"),
            )
        )
        representatives = matched_sets.groupBy("class").agg(
            F.min("row").alias("first_row")
        )
        matched_sets = lookup_join(matched_sets.drop("row"), representatives, "class")
        set_assignments = corpus.all_sets.join(matched_sets, "digest", "left").select(
            "digest",
            F.coalesce("first_row", "row").alias("first_row"),
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
        )
        rows = (
            lookup_join(corpus.rows, set_assignments, "digest")
            .fillna({"n_links": 0})
            .drop("digest")
        )
        return materialize(rows.withColumn("first_row", F.coalesce("first_row", "row")))


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    task_shingles: int = MAX_SHINGLES_PER_TASK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    `component_id` is the minimum id in the row's connected component, including its own, and is
    null only if all those ids are null. `n_links` counts the other rows it matches directly,
    including identical texts and duplicate rows. Texts that are null or contain no words have no
    shingles and no matches. Texts are never truncated, and other columns are ignored.
    """
    return _assign_components(docs, similarity, task_shingles).select(
        "row.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first_row.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate component, preserving all columns.

    Texts that are null or contain no words never match, so they are kept. Among rows with the same
    id and text, at most one is kept.
    """
    components = _assign_components(docs, similarity, MAX_SHINGLES_PER_TASK)
    keep_flags = components.select("row", F.col("row") == F.col("first_row"))
    return filter_and_deduplicate(docs, row_key(), keep_flags)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return find_similarity_components(docs, SimilarityConfig(width=3, threshold=0.9))
