"""Minimal perfect hashing that maps n known digests to slots 0 to n - 1.

Digests are hashed into a bit array. Those that do not collide set their bit, and the rest are
rehashed into a smaller array. A digest's slot is the rank of its bit. The arrays use about 3.3 bits
per digest (Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from weirhouse.llm.words import mix64

DIGEST_BYTES = 32
BITS_PER_DIGEST = 2
NO_SLOT = -1


def _as_words(digests: pa.Array) -> np.ndarray:
    buffer = b"".join(digests.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, "<u8").reshape(len(digests), DIGEST_BYTES // 8)


def _bit_positions(words: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.full(len(words), level + 1, np.uint64)
    for word in words.T:
        hashes = mix64(mix64(hashes) + word)
    return (hashes % np.uint64(num_bits)).astype(np.int64)


def build_levels(digests: pa.Array) -> list[bytes]:
    """Build the bit array for each level of the perfect hash. The digests must be distinct."""
    words, levels = _as_words(digests), []
    while len(words):
        num_bits = 8 * (BITS_PER_DIGEST * len(words) // 8 + 1)
        positions = _bit_positions(words, len(levels), num_bits)
        is_unique = np.bincount(positions, minlength=num_bits) == 1
        levels.append(np.packbits(is_unique).tobytes())
        words = words[~is_unique[positions]]
    return levels


def find_slots(levels: Sequence[bytes], digests: pa.Array) -> np.ndarray:
    """Look up each digest's slot. An unknown digest maps to `NO_SLOT` or to another digest's slot."""
    words = _as_words(digests)
    slots = np.full(len(digests), NO_SLOT)
    offset = 0
    for level, packed in enumerate(levels):
        is_set = np.unpackbits(np.frombuffer(packed, np.uint8)).astype(bool)
        unresolved = np.flatnonzero(slots == NO_SLOT)
        positions = _bit_positions(words[unresolved], level, len(is_set))
        slots[unresolved] = np.where(is_set, offset + np.cumsum(is_set) - 1, NO_SLOT)[
            positions
        ]
        offset += np.count_nonzero(is_set)
    return slots
