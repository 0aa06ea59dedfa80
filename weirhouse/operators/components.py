"""Connected components for graphs of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which roughly halve long paths in each iteration. After
each step, components are also merged locally within each partition, so most graphs converge in
very few iterations.

A link is a directed edge from a `node` to a `parent` with a smaller ID.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.operators.frames import task_count, tasks_for
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import materialize, scratch_store

# Number of Arrow batches merged at a time, which bounds memory usage per task.
BATCHES_PER_MERGE = 100


def _label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node (indexed from 0) with the minimum index reachable through the local edges."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_within_tasks(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Link each node to the minimum node reachable within the same chunk of a partition."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        while chunk := list(islice(batches, BATCHES_PER_MERGE)):
            endpoints = pa.Table.from_batches(chunk).columns
            nodes = pc.unique(
                pa.chunked_array(endpoints[0].chunks + endpoints[1].chunks)
            ).sort()
            src, dst = (
                pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints
            )
            roots = _label_local_components(len(nodes), src, dst)
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(non_roots), "parent": nodes.take(roots[non_roots])}
            )

    distinct_edges = edges.toDF("node", "parent").distinct().coalesce(num_partitions)
    return distinct_edges.mapInArrow(
        merge_partition, distinct_edges.schema.toNullable()
    )


def _with_min_parent(links: DataFrame, join_key: str) -> DataFrame:
    min_parents = links.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return lookup_join(links, min_parents, join_key)


def _large_star(links: DataFrame) -> DataFrame:
    return _with_min_parent(links, "parent").select(
        "node", F.coalesce("least", "parent")
    )


def _small_star(links: DataFrame) -> DataFrame:
    src = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _with_min_parent(links, "node").select(src, "least")


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    return (
        links.unpivot([], ["node", "parent"], "role", "id")
        .groupBy("id")
        .agg(
            F.count("*").alias("uses"),
            F.bool_or(F.col("role") == "node").alias("has_parent"),
        )
        .filter(F.col("has_parent") & (F.col("uses") > 1))
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, identified by the component's minimum node ID.

    `edges` must have two non-null columns. Roots and isolated nodes are omitted from the result.
    """
    with scratch_store(edges.sparkSession) as checkpoint:
        links = checkpoint(_merge_within_tasks(edges, task_count(edges.sparkSession)))
        steps = cycle([_large_star, _small_star])
        while not _has_converged(links):
            # Larger partitions allow more local merging, so avoid over-partitioning.
            links = checkpoint(
                _merge_within_tasks(next(steps)(links), tasks_for(links))
            )
        return materialize(links.toDF("node", "component"))
