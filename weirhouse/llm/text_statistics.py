"""Language-agnostic, document-level statistics for separating prose from low-quality text."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from weirhouse.llm.words import build_byte_mask, ngram_hashes, tokenize, text_bytes

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = np.stack(
    [
        build_byte_mask(string.ascii_uppercase.encode()),
        build_byte_mask(string.digits.encode()),
        build_byte_mask(_PUNCTUATION.encode()),
        build_byte_mask(string.punctuation.encode())
        & ~build_byte_mask(_PUNCTUATION.encode()),
        build_byte_mask(bytes(range(128, 256))),
    ],
    axis=1,
)
_LINE_BREAK = build_byte_mask(b"\n")
_TEXT_INDEX_BITS = np.uint64(21)
SHORT_WORD_LENGTH = 3


def _repetition_ratios(
    hashes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return each text's fraction of duplicate entries, overall and for its most frequent entry."""
    hash_bits = np.uint64(64) - _TEXT_INDEX_BITS
    keys = np.sort(text_ids.astype(np.uint64) << hash_bits | hashes >> _TEXT_INDEX_BITS)
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, text_ids[run_starts], repeats)
    entry_counts = np.maximum(np.bincount(text_ids, minlength=num_texts), 1)
    return [
        np.bincount(text_ids[run_starts], repeats, num_texts) / entry_counts,
        max_repeats / entry_counts,
    ]


def _byte_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return np.stack(
        [
            np.bincount(data[start:end], minlength=256)
            for start, end in pairwise(offsets)
        ]
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite feature values per text, including empty texts.

    Features cover size and entropy; the ratios of uppercase, digit, punctuation, symbol and
    non-ASCII bytes; word and line lengths; and the repetition of words, trigrams and lines.
    Sizes are log-transformed and ratios are square-root-transformed to stabilize their variance.
    """
    words = tokenize(texts)
    lines = tokenize(texts, _LINE_BREAK)
    num_texts = len(texts)
    text_ids = words.owners()
    word_counts = np.maximum(np.diff(words.bounds), 1)
    in_same_text = text_ids[2:] == text_ids[:-2]
    byte_counts = _byte_counts(texts)
    byte_ratios = byte_counts / byte_counts.sum(axis=1, keepdims=True)
    entropy = -(byte_ratios * np.log(np.where(byte_counts > 0, byte_ratios, 1))).sum(
        axis=1
    )
    sizes = [
        byte_counts.sum(axis=1),
        np.bincount(text_ids, words.byte_lengths, num_texts) / word_counts,
        word_counts / np.maximum(np.diff(lines.bounds), 1),
    ]
    ratios = [
        *(byte_ratios @ _CHARACTER_CLASSES).T,
        np.bincount(text_ids, words.byte_lengths <= SHORT_WORD_LENGTH, num_texts)
        / word_counts,
        *_repetition_ratios(words.hashes, text_ids, num_texts),
        *_repetition_ratios(
            ngram_hashes(words.hashes, 3)[in_same_text],
            text_ids[2:][in_same_text],
            num_texts,
        ),
        *_repetition_ratios(lines.hashes, lines.owners(), num_texts),
    ]
    return np.column_stack([entropy, *np.log1p(sizes), *np.sqrt(ratios)])
