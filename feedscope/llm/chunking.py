"""Content-defined chunking of word sequences using a gear rolling hash.

The gear hash is updated for each word as `hash = (hash << 16) + gear[word]`, where the word's 64-bit hash serves as
its gear table entry. Older words are shifted out, so the value depends only on the last four words. A chunk ends
wherever the hash is the minimum of some sliding window of words. Unlike a bit mask test, this bounds how far an
insertion can move the cut points: every passage of `min_words` words contains a complete chunk whose boundaries
are the same wherever the passage occurs. That chunk is the passage's anchor.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import xxhash

from feedscope.llm.arrays import RaggedArray, mix64, concat_ranges

GEAR_WORDS = 4

_LOW_32_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Chunks(NamedTuple):
    rows: np.ndarray
    digests: np.ndarray
    passages: RaggedArray  # Hashes of the passages anchored by each chunk; these start at consecutive words
    starts: np.ndarray  # Word offset of each chunk's first passage within its row


def _get_window_size(min_words: int) -> int:
    """Return the largest window that fits twice in a passage once the preceding words have shifted out of the hash."""
    return (min_words - GEAR_WORDS + 1) // 2


def _min_chunk_words(min_words: int) -> int:
    """Return the minimum chunk length. Shorter chunks would match by chance, so they extend into the next chunk."""
    return _get_window_size(min_words) // 2


def content_defined_chunks(word_hashes: RaggedArray, min_words: int) -> Chunks:
    """Return the anchor chunks for all passages of `min_words` words in each row of word hashes."""
    passage_starts = concat_ranges(
        word_hashes.offsets[:-1], np.maximum(word_hashes.lengths - min_words + 1, 0)
    )
    cut_points = _find_cut_points(word_hashes.values, _get_window_size(min_words))
    anchors = cut_points[passage_starts + GEAR_WORDS - 1]
    first_indices = np.flatnonzero(np.diff(anchors, prepend=-1))
    starts = anchors[first_indices]
    ends = np.maximum(
        cut_points[np.searchsorted(cut_points, starts, "right")],
        starts + _min_chunk_words(min_words),
    )
    hash_buffer = word_hashes.values.data
    digests = [
        xxhash.xxh3_64_intdigest(hash_buffer[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    row_indices = np.searchsorted(word_hashes.offsets, starts, "right") - 1
    passages = RaggedArray(
        passage_hashes(word_hashes.values, min_words)[passage_starts],
        np.append(first_indices, len(anchors)),
    )
    return Chunks(
        row_indices,
        np.array(digests, np.uint64),
        passages,
        passage_starts[first_indices] - word_hashes.offsets[row_indices],
    )


def passage_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of each sliding window of `window_size` word hashes."""
    return _sliding_reduce(
        word_hashes,
        window_size,
        lambda left, right: mix64(left * _HASH_MULTIPLIER + right),
    ).view(np.int64)


def _find_cut_points(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """For each sliding window, return the position just after the leftmost word with the minimum gear hash."""
    gear_hashes = word_hashes.copy()
    for lag in range(1, GEAR_WORDS):
        gear_hashes[lag:] += word_hashes[:-lag] << np.uint64(64 // GEAR_WORDS * lag)
    window_minima = _sliding_reduce(
        gear_hashes & ~_LOW_32_MASK | np.arange(len(gear_hashes), dtype=np.uint64),
        window_size,
        np.minimum,
    )
    return (window_minima & _LOW_32_MASK).astype(np.int64) + 1


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeatedly doubling the width. The two halves may overlap in the final step."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine_fn(values[:-step], values[step:])
        width = width + step
    return values
