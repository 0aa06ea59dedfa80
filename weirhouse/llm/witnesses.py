"""Signatures for set similarity joins: a few hashes per set, some shared with every similar set.

A set's shingles are hash-partitioned, and each partition is summed into one signature
(Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015). A shingle
present in only one of two sets causes a mismatch in one partition. Similar sets differ by at most
radius / (1 - radius) times the size of the smaller set, so the number of signatures it emits beyond
that bound is the minimum overlap. Unrelated texts often share a shingle but rarely a whole
partition, so a few extra signatures are enough.

The partition count doubles with set size. Two sets are compared using the smaller set's
partitioning, so a set just above a power of two also emits signatures for the size bucket below.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.columns import integer_divide
from weirhouse.llm.shingles import SimilarityConfig

# A set emits one signature per allowed partition mismatch, one spare for every PARTS_PER_SPARE of
# those, and EXTRA_PARTS more.
PARTS_PER_SPARE = 4
EXTRA_PARTS = 4
# Above this radius, partitions are too small to be selective, so fall back to prefix filtering:
# a set emits its smallest shingle hashes, up to twice its slack plus EXTRA_SHINGLES.
MAX_RADIUS_FOR_PARTS = Fraction(1, 5)
EXTRA_SHINGLES = 24


class SignatureScheme:
    """Generates set signatures and their mismatch bounds for a similarity configuration."""

    def __init__(self, similarity: SimilarityConfig) -> None:
        self._similarity = similarity
        self._radius = similarity.radius
        self._are_parts = self._radius <= MAX_RADIUS_FOR_PARTS
        if self._are_parts:
            mismatch_ratio = self._radius / (1 - self._radius)
            self._share = mismatch_ratio + mismatch_ratio / PARTS_PER_SPARE
            self._extra = EXTRA_PARTS
        else:
            self._share = 2 * self._radius
            self._extra = EXTRA_SHINGLES

    def _count(self, size: int) -> int:
        return size * self._share.numerator // self._share.denominator + self._extra

    def _parts(self, shingles: np.ndarray, size_limit: int) -> np.ndarray:
        sums = np.zeros(self._count(size_limit), np.int64)
        np.add.at(sums, shingles % len(sums), shingles)
        # Empty partitions match across many sets, so sort them last. Adding the partition ID
        # keeps their signatures distinct.
        partition_ids = (sums == 0).argsort(kind="stable")[: self._count(len(shingles))]
        return sums[partition_ids] + partition_ids + (size_limit << 32)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signatures of a sorted shingle set. An empty set has none."""
        size = len(shingles)
        if not (self._are_parts and size):
            return shingles[: self._count(size)]
        min_similar_size = (
            size - size * self._radius.numerator // self._radius.denominator
        )
        powers = range(min_similar_size.bit_length(), size.bit_length() + 1)
        return np.concatenate([self._parts(shingles, 1 << power) for power in powers])

    def most_lacking(self, size: Column) -> Column:
        """Return how many signatures of a set of this size can be missing from a similar set."""
        slack = self._similarity.slack(size)
        if not self._are_parts:
            # Rounding can add one mismatch beyond the slack, but at least one signature matches.
            return F.least(slack + 1, size - 1)

        def count_signatures(size: Column) -> Column:
            numerator, denominator = self._share.as_integer_ratio()
            return integer_divide(size * numerator, denominator) + self._extra

        bucket_min = F.pow(2, F.length(F.bin(size)) - 1).cast("long")
        num_signatures = count_signatures(size) + F.when(
            size - slack < bucket_min, count_signatures(bucket_min)
        ).otherwise(0)
        return num_signatures - integer_divide(slack, PARTS_PER_SPARE) - self._extra
