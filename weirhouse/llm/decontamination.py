"""Find the documents that contain a benchmark item, verbatim or with a few words edited.

For each distinct item length, a sliding window of that many words scans every document:

1. An n-gram prefilter skips windows that share too few word trigrams with the items to match any
   of them. This has no false negatives and avoids embedding most of a clean corpus.
2. The remaining windows and the items are embedded by random walks and hashed (`cgk`). Pairs that
   collide in any hash table become candidates.
3. A candidate is a match only if its exact edit distance is within the item's edit budget.

The benchmark is sent to the executors in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.columns import sum_or_zero, unique_column_name
from weirhouse.llm.cgk import compute_signatures, estimate_num_walks
from weirhouse.llm.corpus import read_table
from weirhouse.llm.words import (
    TokenizedBatch,
    build_byte_mask,
    apply_text_udf,
    ngram_hashes,
    tokenize,
)
from weirhouse.sources.workspace import materialize

BLOCK_BYTES = 8 << 20
ITEMS_PER_GROUP = 64
MAX_EMBEDDING_BATCH_WORDS = 1 << 19
PREFILTER_NGRAM_SIZE = 3
MATCH_FIELDS = ("edits", "item_id", "start_word", "end_word")
MATCHES_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in MATCH_FIELDS)}>>"

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for fuzzy matching of passages against benchmark items.

    A passage matches if its edit distance is at most `edit_rate` times the item's word count. An
    edit inserts, deletes or substitutes a word. Words are case-insensitive runs of letters and
    digits, or single Han characters. Verbatim copies are always found, and `recall` is the minimum
    fraction found among copies that use the full edit budget. Passages over the budget are never
    reported.
    """

    edit_rate: float = 0.2
    recall: float = 0.95

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate <= 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "edit_rate must be from 0 to 0.5, and recall between 0 and 1"
            )


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    normalized = pc.replace_substring_regex(
        texts, r"(\p{Han})|[^\x00-\x7F\pL\pN\pM]", r" \1 "
    )
    return tokenize(pc.utf8_lower(normalized), ~build_byte_mask(_WORD_BYTES))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every integer in the [start, end) ranges, and the index of its source range."""
    sizes = np.maximum(ends - starts, 0)
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (starts + sizes - np.cumsum(sizes))[range_indices] + np.arange(
        len(range_indices)
    ), range_indices


def _find_matching_indices(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `sorted_keys` and `values` of every pair of equal entries."""
    hits = np.flatnonzero(
        sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values
    )
    bounds = (
        np.searchsorted(sorted_keys, values[hits], side) for side in ("left", "right")
    )
    key_indices, hit_indices = _expand_ranges(*bounds)
    return key_indices, hits[hit_indices]


def _find_closest_passage(item: np.ndarray, tokens: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, end) for the passage of `tokens` closest to the item."""
    # Each DP cell packs edits * edit_cost + start, so the minimum-cost path also tracks its start.
    edit_cost = len(tokens) + 1
    row = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for token in item:
        substitution_costs = row[:-1] + edit_cost * (tokens != token)
        deletion_costs = row + edit_cost
        row = np.append(
            deletion_costs[0], np.minimum(substitution_costs, deletion_costs[1:])
        )
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    return *divmod(int(row.min()), edit_cost), int(row.argmin())


class _ItemGroup(NamedTuple):
    """A batch of equal-length items, stored as rows of token hashes, that share LSH tables."""

    item_ids: list[int | None]
    items: np.ndarray
    edits: int
    walks: int

    @property
    def length(self) -> int:
        return self.items.shape[1]

    @property
    def screen_width(self) -> int:
        return min(PREFILTER_NGRAM_SIZE, self.length // (self.edits + 1))

    def possible_starts(self, hits: np.ndarray) -> np.ndarray:
        """Return candidate window starts, given the positions where the items' n-grams occur.

        Each edit invalidates at most n n-grams.
        """
        min_hits = self.length + 1 - self.screen_width * (self.edits + 1)
        last_hits = hits[min_hits - 1 :]
        earliest_starts = np.maximum(
            last_hits + self.screen_width - self.length - self.edits, 0
        )
        ends = hits[: len(last_hits)] + 1
        return _expand_ranges(
            np.maximum(earliest_starts, np.append(0, ends)[:-1]), ends
        )[0]

    def collisions(
        self, tokens: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (item index, window start) pairs that collide in at least one LSH table."""
        batch_size = max(MAX_EMBEDDING_BATCH_WORDS // (self.length * self.walks), 1)
        for offset in range(0, len(starts), batch_size):
            batch_starts = starts[offset : offset + batch_size]
            windows = tokens.take(
                batch_starts[:, None] + np.arange(self.length), mode="clip"
            )
            keys = compute_signatures(np.concatenate([self.items, windows]), self.walks)
            item_keys, window_keys = (
                part.ravel() for part in np.dsplit(keys, [len(self.items)])
            )
            order = item_keys.argsort()
            item_hits, window_hits = _find_matching_indices(
                item_keys[order], window_keys
            )
            collision_mask = np.zeros((len(self.items), len(batch_starts)), bool)
            collision_mask[
                order[item_hits] % len(self.items), window_hits % len(batch_starts)
            ] = True
            yield from (
                (item_idx, batch_starts[window_idx])
                for item_idx, window_idx in np.argwhere(collision_mask)
            )


class _NgramPrefilter:
    """An inverted index of fixed-width item n-grams, used to find candidate windows per group."""

    def __init__(self, groups: list[_ItemGroup], width: int) -> None:
        self.groups, self.width = groups, width
        group_ngrams = [
            np.unique([ngram_hashes(item, width) for item in group.items])
            for group in groups
        ]
        order = np.concatenate(group_ngrams).argsort()
        self.ngrams = np.concatenate(group_ngrams)[order]
        self.group_numbers = np.repeat(
            np.arange(len(group_ngrams)), list(map(len, group_ngrams))
        )[order]

    def windows(self, tokens: np.ndarray) -> Iterator[tuple[_ItemGroup, np.ndarray]]:
        entries, positions = _find_matching_indices(
            self.ngrams, ngram_hashes(tokens, self.width)
        )
        order = self.group_numbers[entries].argsort(kind="stable")
        group_indices, offsets = np.unique(
            self.group_numbers[entries][order], return_index=True
        )
        for group_idx, hits in zip(
            group_indices, np.split(positions[order], offsets[1:])
        ):
            yield self.groups[group_idx], self.groups[group_idx].possible_starts(hits)


def _build_prefilters(
    block: pa.Table, tolerance: MatchTolerance
) -> list[_NgramPrefilter]:
    tokens = _tokenize(block["text"].combine_chunks().cast(pa.string()))
    lengths = np.diff(tokens.bounds)
    groups_by_width = defaultdict(list)
    for length in np.unique(lengths[lengths > 0]).tolist():
        max_edits = int(round(length * tolerance.edit_rate, 9))
        num_walks = estimate_num_walks(max_edits, tolerance.edit_rate, tolerance.recall)
        item_indices = np.flatnonzero(lengths == length)
        max_group_size = min(
            ITEMS_PER_GROUP, MAX_EMBEDDING_BATCH_WORDS // (length * num_walks) + 1
        )
        for batch_indices in np.array_split(
            item_indices, ceil(len(item_indices) / max_group_size)
        ):
            items = tokens.hashes[
                tokens.bounds[batch_indices, None] + np.arange(length)
            ]
            group = _ItemGroup(
                block["item_id"].take(batch_indices).to_pylist(),
                items,
                max_edits,
                num_walks,
            )
            groups_by_width[group.screen_width].append(group)
    return [_NgramPrefilter(groups, width) for width, groups in groups_by_width.items()]


def _verify_candidates(
    group: _ItemGroup, tokens: TokenizedBatch, starts: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, best match) for each of the group's items found in each text."""
    candidates = defaultdict(list)
    for item_idx, start in group.collisions(tokens.hashes, starts):
        candidates[tokens.bounds.searchsorted(start, "right") - 1, item_idx].append(
            int(start)
        )
    for (text_idx, item_idx), candidate_starts in candidates.items():
        span_start = max(
            min(candidate_starts) - group.length, int(tokens.bounds[text_idx])
        )
        span_end = min(
            max(candidate_starts) + 2 * group.length, int(tokens.bounds[text_idx + 1])
        )
        edits, start, end = _find_closest_passage(
            group.items[item_idx], tokens.hashes[span_start:span_end]
        )
        if edits <= group.edits:
            yield text_idx, (
                edits,
                group.item_ids[item_idx],
                span_start + start,
                span_start + end,
            )


def _find_matches(texts: pa.Array, screens: list[_NgramPrefilter]) -> pa.Array:
    tokens = _tokenize(texts)
    matches = [[] for _ in range(len(texts))]
    for prefilter in screens:
        for group, starts in prefilter.windows(tokens.hashes):
            for text_idx, match in _verify_candidates(group, tokens, starts):
                matches[text_idx].append(match)
    return pa.array(
        matches, pa.list_(pa.struct(dict.fromkeys(MATCH_FIELDS, pa.int64())))
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    text = F.make_valid_utf8("text").alias("text")
    items = (
        benchmark.select(F.col("item_id").cast("long"), text)
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = ceil(
        items.agg(sum_or_zero(F.octet_length("text"))).first()[0] / block_bytes
    )
    for block_idx in range(num_blocks):
        if block := items.filter(
            F.pmod(F.xxhash64("*"), F.lit(num_blocks)) == block_idx
        ).toArrow():
            yield block


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    column: str = "matches",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a column listing the `benchmark` items (item_id, text) found anywhere in each text.

    Each entry holds the `edits`, `item_id`, `start_word` and `end_word` (exclusive) of an item's
    best match. Entries are sorted by edit distance, then by item id. Texts and items that are null
    or contain no words never match. Items are deduplicated, and each row is matched independently.
    The corpus is scanned once for roughly every `block_bytes` of benchmark text.
    """
    result = docs.withColumn(column, F.array().cast(MATCHES_TYPE))
    for block_idx, block in enumerate(_blocks(benchmark, block_bytes)):
        # Materialize intermediate results so that a task holds only one block at a time.
        result = materialize(result) if block_idx else result
        matches = apply_text_udf(
            partial(_find_matches, screens=_build_prefilters(block, tolerance)),
            MATCHES_TYPE,
        )
        result = result.withColumn(column, F.sort_array(F.concat(column, matches)))
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns."""
    matches_col = unique_column_name(docs, "matches")
    annotated_docs = with_benchmark_matches(docs, benchmark, tolerance, matches_col)
    return annotated_docs.filter(F.size(matches_col) == 0).drop(matches_col)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and locate the closest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        *(F.get("matches", 0)[name].alias(name) for name in MATCH_FIELDS),
    )
