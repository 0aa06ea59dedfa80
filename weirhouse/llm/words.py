"""Tokenize batches of text into flat arrays of word hashes for word-level operators."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.llm.corpus import text_or_empty

# Intermediate arrays are about 20x the size of the input text, so tasks process small slices.
SLICE_BYTES = 1 << 20
SHORT_WORD_BYTES = 16

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


WHITESPACE = build_byte_mask(b" \t\n\v\f\r")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TokenizedBatch(NamedTuple):
    """The flattened words of a batch of texts. Text `i` spans `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    byte_lengths: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of newline-terminated texts and the offsets of their boundaries."""
    _, offsets, data = pc.binary_join_element_wise(texts, "", "\n").buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash short words in vectorized eight-byte steps, and the rare long words individually."""
    padded = data.tobytes() + bytes(SHORT_WORD_BYTES)
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    for offset in range(0, SHORT_WORD_BYTES, 8):
        word_masks = _PREFIX_MASKS[np.clip(lengths - offset, 0, 8)]
        hashes = mix64(hashes + (uint64_view[starts + offset] & word_masks))
    long_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
    spans = zip(
        starts[long_indices].tolist(), (starts + lengths)[long_indices].tolist()
    )
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded[a:b]) for a, b in spans), np.uint64
    )
    return hashes


def tokenize(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> TokenizedBatch:
    """Split texts into hashed words on the `separators` byte mask, which must include newline."""
    data, offsets = text_bytes(texts)
    boundaries = np.flatnonzero(np.diff(separators.take(data), prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return TokenizedBatch(
        _hash_words(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per n-gram of `ngram_size` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        hashes = mix64(hashes) + word_hashes[offset : offset + num_ngrams]
    return hashes


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in small slices of whole texts.

    Nulls are passed to `func` as empty strings, and invalid UTF-8 as replacement characters.
    """

    @F.arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // SLICE_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [func(texts[a:b].cast(pa.string())) for a, b in pairwise(bounds)]
        )

    return apply_in_slices(F.make_valid_utf8(text_or_empty()))
