"""Locality-sensitive hashing (LSH) of token sequences under edit distance.

Uses the CGK embedding of Chakraborty, Goldenberg and Koucký ("Streaming Algorithms for Embedding
and Computing Edit Distance in the Low Distance Regime", 2016). A random walk emits the token at a
pointer, then advances or not based on a random bit derived from the step and the token. Walks over
similar sequences resynchronize after an edit, so a small edit distance becomes a small Hamming
distance. Sampling a few positions of the embedding then gives a locality-sensitive hash.
"""

from __future__ import annotations

from functools import cache
from math import ceil

import numpy as np

from weirhouse.llm.words import mix64

# The pointer advances every other step on average, so further steps would emit only padding.
STEPS_PER_WORD = 2
TABLES_PER_WALK = 12
SAMPLES_PER_TABLE = 3
CALIBRATION_TRIALS = 400


def _seeded_random_array(seed: int, *shape: int) -> np.ndarray:
    """Return deterministic random numbers. Extending the first axis preserves existing values."""
    return mix64(
        np.arange(np.prod(shape), dtype=np.uint64) + np.uint64(seed << 48)
    ).reshape(shape)


def embed(sequences: np.ndarray, num_walks: int) -> np.ndarray:
    """Return the CGK embeddings of each row of token hashes, indexed as [walk, step, row]."""
    num_rows, length = sequences.shape
    # Pad with 0, which never advances the pointer.
    padded = np.pad(sequences, ((0, 0), (0, 1))).ravel()
    pointers = np.tile(np.arange(num_rows) * (length + 1), (num_walks, 1))
    multipliers = _seeded_random_array(
        1, num_walks, STEPS_PER_WORD * length, 1
    ) | np.uint64(1)
    embeddings = np.empty((*multipliers.shape[:2], num_rows), np.uint64)
    for step in range(multipliers.shape[1]):
        embeddings[:, step] = tokens = padded.take(pointers)
        pointers += (tokens * multipliers[:, step]).view(np.int64) < 0
    return embeddings


def compute_signatures(sequences: np.ndarray, num_walks: int) -> np.ndarray:
    """Return the LSH signatures of each row of token hashes, indexed as [walk, table, row]."""
    embeddings = embed(sequences, num_walks)
    positions = _seeded_random_array(
        2, num_walks, TABLES_PER_WALK, SAMPLES_PER_TABLE
    ) % np.uint64(embeddings.shape[1])
    multipliers = _seeded_random_array(3, *positions.shape, 1) | np.uint64(1)
    samples = embeddings[
        np.arange(num_walks)[:, None, None], positions.astype(np.int64)
    ]
    return ((samples + np.uint64(1)) * multipliers).sum(axis=2)


def _apply_random_edits(
    sequence: np.ndarray, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a randomly edited copy of the sequence, padded or truncated to its original length."""
    new_tokens = rng.integers(1, 1 << 64, (2, edits), np.uint64)
    positions = rng.choice(len(sequence), edits, replace=False)
    edit_types = rng.integers(3, size=edits)
    # The edit type is also the output token count: 0 = deletion, 1 = substitution, 2 = insertion.
    repeats = np.ones(len(sequence), np.int64)
    repeats[positions] = edit_types
    edited = np.repeat(sequence, repeats)
    edited[np.cumsum(repeats)[positions[edit_types > 0]] - 1] = new_tokens[
        0, edit_types > 0
    ]
    return np.append(edited, new_tokens[1])[: len(sequence)]


@cache
def _calibrate(length: int, edits: int, recall: float) -> int:
    rng = np.random.default_rng(0)
    num_trials = max(CALIBRATION_TRIALS, ceil(10 / (1 - recall)))
    originals = rng.integers(1, 1 << 64, (num_trials, length), np.uint64)
    missed_pairs = np.stack(
        [originals, [_apply_random_edits(seq, edits, rng) for seq in originals]]
    )
    num_walks = 0
    while missed_pairs.shape[1] > (1 - recall) * num_trials:
        num_walks += num_walks // 4 + 1
        collides = compute_signatures(missed_pairs[0], num_walks) == compute_signatures(
            missed_pairs[1], num_walks
        )
        missed_pairs = missed_pairs[:, ~collides.any(axis=(0, 1))]
    return num_walks


def estimate_num_walks(edits: int, edit_rate: float, recall: float) -> int:
    """Estimate the number of walks needed to reach `recall` on copies with `edits` edits.

    The theoretical bounds are far too loose to size the tables, so this calibrates on random
    sequences. The edit count is rounded up to a power of two and applied to the shortest sequence
    that `edit_rate` allows.
    """
    if edits == 0:
        return 1
    edits = 1 << (edits - 1).bit_length()
    return _calibrate(ceil(edits / edit_rate), edits, recall)
