"""Voronoi partitioning by Jaccard distance, for the shingle sets within a single task.

Each set's home region is that of its nearest pivot. If x and y are within `radius` of each other,
the triangle inequality puts y's pivot at most 2 * radius further from x than x's own. So x is
replicated to the regions of all pivots in that window. Replicas go only to regions with a lower
index than their home, and two replicas are never compared, so each pair is compared at most once.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

NUM_PIVOTS = 8
# Sets further than this from every pivot are assigned to a final outlier region.
REACH = 0.5
# A region is split again only if it has at most this fraction of its parent's candidate pairs.
PROGRESS = 0.5
MAX_MATRIX_CELLS = 1 << 21
EPSILON = 1e-9


class ShingleSets:
    """Zero-indexed shingle sets, storing only their sizes and the shingles they share."""

    def __init__(self, shingles: pa.ListArray) -> None:
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        values = shingles.flatten().to_numpy()
        _, codes, frequencies = np.unique(
            values, return_inverse=True, return_counts=True
        )
        codes_by_set = np.split(codes, np.cumsum(self.sizes)[:-1])
        self._shared = [
            set_codes[frequencies[set_codes] > 1] for set_codes in codes_by_set
        ]

    def _entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shared = [self._shared[member] for member in members]
        return np.repeat(
            np.arange(len(shared)), list(map(len, shared))
        ), np.concatenate(shared)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the pairwise intersection sizes of the left and right sets."""
        (left_rows, left_codes), (right_rows, right_codes) = map(
            self._entries, (left, right)
        )
        columns = np.intersect1d(left_codes, right_codes)
        rows = np.append(left_rows, right_rows + len(left))
        codes = np.append(left_codes, right_codes)
        overlaps = np.zeros((len(left), len(right)), np.int32)
        chunk_size = MAX_MATRIX_CELLS // (len(left) + len(right))
        for start in range(0, len(columns), chunk_size):
            chunk = columns[start : start + chunk_size]
            in_chunk = np.isin(codes, chunk)
            incidence = np.zeros((len(left) + len(right), len(chunk)), np.float32)
            incidence[rows[in_chunk], np.searchsorted(chunk, codes[in_chunk])] = 1
            overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
                np.int32
            )
        return np.where(
            left[:, None] == right, self.sizes[right].astype(np.int32), overlaps
        )

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = self.overlaps(left, right)
        return 1 - overlaps / (self.sizes[left, None] + self.sizes[right] - overlaps)

    def within(
        self, left: np.ndarray, right: np.ndarray, radius: Fraction
    ) -> np.ndarray:
        """Return whether each (left, right) pair is within `radius`, using integer arithmetic."""
        overlaps, (numerator, denominator) = (
            self.overlaps(left, right),
            (1 - radius).as_integer_ratio(),
        )
        # Rearranged from overlap / (left size + right size - overlap) >= numerator / denominator.
        scaled_sizes = (
            numerator * self.sizes[left, None] + numerator * self.sizes[right]
        )
        return overlaps * np.int64(numerator + denominator) >= scaled_sizes


def assign(distances: np.ndarray, radius: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and region membership mask, given set-to-pivot distances."""
    min_distance = distances.min(axis=1)
    outlier_region = distances.shape[1]
    home = np.where(min_distance <= REACH, distances.argmin(axis=1), outlier_region)
    window = np.minimum(min_distance + float(radius), REACH) + float(radius) + EPSILON
    is_replica = (distances <= window[:, None]) & (
        np.arange(outlier_region) < home[:, None]
    )
    return home, np.pad(is_replica, ((0, 0), (0, 1))) | (
        np.arange(outlier_region + 1) == home[:, None]
    )


def in_core(
    shingles: pa.ListArray, pivots: pa.ListArray, radius: Fraction
) -> np.ndarray:
    """Flag the sets within half the radius of a common center, which all match one another.

    The center consists of the shingles found in a majority of the densest cluster's pivots. For
    variants of one text this approximates the original, which is half as far from each variant as
    the variants are from each other.
    """
    pivot_indices = np.arange(len(pivots))
    adjacency = ShingleSets(pivots).within(pivot_indices, pivot_indices, radius)
    cluster = pivots.filter(adjacency[adjacency.sum(axis=1).argmax()])
    values, frequencies = np.unique(cluster.flatten().to_numpy(), return_counts=True)
    center = pa.array([values[2 * frequencies > len(cluster)]], shingles.type)
    sets = ShingleSets(pa.concat_arrays([shingles, center]))
    return sets.within(np.arange(len(shingles)), np.array([len(shingles)]), radius / 2)[
        :, 0
    ]


def links(
    sets: ShingleSets, pair_mask: np.ndarray, radius: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return (left, right) indices of the matches among the pairs in the symmetric `pair_mask`."""

    def compare(members: np.ndarray, pair_mask: np.ndarray) -> Iterator[np.ndarray]:
        pair_mask = np.triu(pair_mask, 1)
        rows = np.flatnonzero(pair_mask.any(axis=1))
        if len(rows):
            left, right = np.nonzero(
                pair_mask[rows] & sets.within(members[rows], members, radius)
            )
            yield np.stack([members[rows][left], members[right]])

    def split(members: np.ndarray, pair_mask: np.ndarray) -> Iterator[np.ndarray]:
        num_pairs = np.count_nonzero(pair_mask)
        if num_pairs <= NUM_PIVOTS * len(members):
            yield from compare(members, pair_mask)
            return
        pivots = np.random.default_rng(num_pairs).choice(
            members, NUM_PIVOTS, replace=False
        )
        home, membership = assign(sets.distances(members, pivots), radius)
        for region in np.unique(home):
            home_indices = np.flatnonzero(home == region)
            region_indices = np.append(
                home_indices, np.flatnonzero(membership[:, region] & (home != region))
            )
            region_mask = pair_mask[region_indices][:, region_indices]
            region_mask[len(home_indices) :, len(home_indices) :] = False
            step = (
                split
                if np.count_nonzero(region_mask) <= PROGRESS * num_pairs
                else compare
            )
            yield from step(members[region_indices], region_mask)

    matches = split(np.arange(len(pair_mask), dtype=np.int32), pair_mask)
    left, right = np.concatenate([np.empty((2, 0), np.int32), *matches], axis=1)
    return left, right
