"""Word shingle sets for documents, and the bounds implied by a Jaccard similarity threshold."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from weirhouse.functions.columns import integer_divide
from weirhouse.llm.words import apply_text_udf, ngram_hashes, tokenize

SHINGLE_SET_TYPE = "struct<size: bigint, digest: binary, shingles: array<bigint>, witnesses: array<bigint>>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of `width`-word shingles meet the Jaccard `threshold`.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `width`
    words forms a single shingle. A text with no words has an empty set and matches nothing.
    Shingles are compared by their 64-bit hashes.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def radius(self) -> Fraction:
        """The maximum Jaccard distance of a match, as a fraction so that ties are exact."""
        return 1 - Fraction(self.threshold).limit_denominator()

    def slack(self, size: Column) -> Column:
        """Return how many shingles of a set of this size may be missing from a matching set."""
        return integer_divide(size * self.radius.numerator, self.radius.denominator)


def _iter_sorted_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = tokenize(pc.ascii_lower(texts))
    shingles = ngram_hashes(words.hashes, width).view(np.int64)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            yield ngram_hashes(words.hashes[start:end], end - start).view(np.int64)
        else:
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            yield sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]


def shingle_set(
    width: int,
    prefix_length: Callable[[int], int] = lambda size: size,
    witnesses: Callable[[np.ndarray], np.ndarray] = lambda shingles: shingles[:0],
) -> Column:
    """Return the `size`, 128-bit `digest` and sorted `shingles` of each full text's shingle set.

    `prefix_length` maps a set's size to the number of shingles to return, smallest hashes first.
    `witnesses` computes the field of the same name from all of a set's sorted shingles.
    """

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = list(_iter_sorted_shingle_sets(texts, width))
        fields = {
            "size": pa.array([len(hashes) for hashes in sets], pa.int64()),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in sets], pa.binary()
            ),
            "shingles": pa.array(
                [hashes[: prefix_length(len(hashes))] for hashes in sets],
                pa.list_(pa.int64()),
            ),
            "witnesses": pa.array(
                [witnesses(hashes) for hashes in sets], pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return apply_text_udf(compute_shingle_sets, SHINGLE_SET_TYPE)
