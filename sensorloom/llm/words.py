"""Tokenize a batch of texts into hashed words and shingles without creating a Python object per word.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
ASCII letters are lowercased before hashing.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sensorloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    flatten_bytes,
    hash_spans,
    ragged_indices,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    SPACE if byte in WHITE_SPACE else byte for byte in range(256)
).lower()


class Spans(NamedTuple):
    """Hashed spans for a batch of texts. The spans of text ``i`` are the slice ``borders[i]:borders[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_at_spaces(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Split each text on spaces and return the hashed spans, with byte offsets relative to ``data``."""
    non_space = np.concatenate([[False], data != SPACE, [False]])
    inside_word = non_space[:-1] & non_space[1:]
    inside_word[offsets] = False
    starts = np.flatnonzero(non_space[1:] ^ inside_word)
    ends = np.flatnonzero(non_space[:-1] ^ inside_word)
    return Spans(
        hash_spans(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)
    )


def split_words(texts: pa.Array) -> Spans:
    """Split each text into hashed words, with byte offsets relative to that text."""
    data, offsets = flatten_bytes(texts)
    words = split_at_spaces(translate(data, _NORMALISATION_TABLE), offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(words.borders))
    return words._replace(
        starts=words.starts - text_starts, ends=words.ends - text_starts
    )


def shingle(words: Spans, width: int) -> Spans:
    """Hash each run of ``width`` consecutive words. A shorter text yields one shingle, or none if it has no words."""
    word_counts = np.diff(words.borders)
    shingle_counts = np.where(
        word_counts >= width, word_counts - width + 1, word_counts > 0
    )
    text_ids, positions = ragged_indices(shingle_counts)
    first = words.borders[text_ids] + positions

    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    hashes = np.zeros(len(words.hashes), np.uint64)
    short_texts = np.flatnonzero((word_counts > 0) & (word_counts < width))
    for step in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + len(hashes)]
        overrun = words.borders[short_texts[word_counts[short_texts] <= step]]
        hashes[overrun] -= padded[overrun + step]

    last = first + np.minimum(word_counts, width)[text_ids] - 1
    return Spans(
        mix64(hashes[first]),
        words.starts[first],
        words.ends[last],
        lengths_to_offsets(shingle_counts),
    )


def distinct_hashes(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hashes within each segment of ``offsets``. Return the concatenated results and their new offsets."""
    hashes = hashes.copy()
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)
