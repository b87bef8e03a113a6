"""Flat NumPy representations of batches of texts, words and token ids, for vectorized processing in tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 2**20

WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_SEARCH_BYTES = 4096
_SHORT_SLICE_BYTES = 48


class RaggedArray:
    """An array of variable-length rows. Row `i` is `values[offsets[i]:offsets[i + 1]]`, and offsets start at 0."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, prefix_sums(lengths))

    @classmethod
    def of_matrix(cls, rows: np.ndarray) -> RaggedArray:
        return cls(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])

    @classmethod
    def of_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
    ) -> RaggedArray:
        """Interpret the bytes of an Arrow string or binary array as `dtype` values. Nulls become empty rows."""
        array = to_contiguous(array).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_blocks(cls, blocks: Iterable[RaggedArray]) -> RaggedArray:
        """Combine the results computed for each block yielded by `iter_text_blocks`."""
        blocks = list(blocks)
        return cls(
            np.concatenate([block.values for block in blocks]),
            sum(block.offsets for block in blocks),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Values must be integers or booleans."""
        return np.diff(prefix_sums(self.values)[self.offsets])

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return an array with the same offsets and the given values."""
        return RaggedArray(values, self.offsets)

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Return the first `lengths[i]` values of each row `i`."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.offsets[:-1], lengths)], lengths
        )

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def to_contiguous(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array


def prefix_sums(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `counts`, with a leading zero."""
    totals = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = prefix_sums(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute `table[data]` for byte data and a byte or boolean lookup table, without upcasting the indices."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def mark_word_ends(utf8: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that are guaranteed to follow a non-whitespace character.

    Each entry depends only on its own byte and the previous two, so it is the same in any slice that contains them.
    """
    is_space = translate(utf8, WHITE_SPACE)
    is_word_end = np.zeros(len(utf8), bool)
    is_word_end[2:] = is_space[2:] & ~is_space[1:-1]
    ambiguous_indices = np.flatnonzero(is_word_end[2:] & (utf8[1:-1] >= 0x80))
    is_word_end[ambiguous_indices + 2] = ~_IN_WIDE_SPACE[utf8[ambiguous_indices]]
    return is_word_end


def iter_text_blocks(texts: RaggedArray) -> Iterator[RaggedArray]:
    """Yield consecutive blocks of about `BLOCK_BYTES`, split at word ends, to limit memory use on long texts.

    Every block has the same number of rows as `texts`; rows outside the block are empty.
    """
    start, size = 0, len(texts.values)
    while True:
        end = start + BLOCK_BYTES
        while (
            end < size
            and not (
                is_word_end := mark_word_ends(texts.values[end : end + _SEARCH_BYTES])
            ).any()
        ):
            end += _SEARCH_BYTES
        end = end + int(is_word_end.argmax()) if end < size else size
        yield RaggedArray(
            texts.values[start:end], np.clip(texts.offsets, start, end) - start
        )
        if end == size:
            return
        start = end


def find_word_bounds(
    texts: RaggedArray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of `in_word` bytes. Runs never cross text boundaries."""
    is_continuation = np.zeros(len(in_word) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~is_continuation[:-1]),
        np.flatnonzero(in_word & ~is_continuation[1:]) + 1,
    )


def split_words(
    texts: RaggedArray, word_bytes: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all words (runs of bytes allowed by the `word_bytes` lookup table) and each text's offset into them."""
    in_word = translate(texts.values, word_bytes)
    starts, ends = find_word_bounds(texts, in_word)
    return RaggedArray.of_lengths(
        texts.values[in_word], ends - starts
    ).to_binary(), np.searchsorted(starts, texts.offsets)


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Return a 64-bit hash of each word in each text. Words are delimited by ASCII whitespace."""

    def hash_block(block: RaggedArray) -> RaggedArray:
        starts, ends = find_word_bounds(block, ~translate(block.values, WHITE_SPACE))
        return RaggedArray(
            _hash_slices(block.values, starts, ends - starts),
            np.searchsorted(starts, block.offsets),
        )

    return RaggedArray.of_blocks(map(hash_block, iter_text_blocks(texts)))


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte slices. Short slices are vectorized, eight bytes at a time; the few long ones are hashed in a loop."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mix64(lengths.astype(np.uint64))
    active_indices = np.arange(len(starts))
    for offset in range(0, _SHORT_SLICE_BYTES, 8):
        active_indices = active_indices[lengths[active_indices] > offset]
        excess_bits = (8 * np.maximum(offset + 8 - lengths[active_indices], 0)).astype(
            np.uint64
        )
        hashes[active_indices] = mix64(
            hashes[active_indices]
            ^ uint64_view[starts[active_indices] + offset] << excess_bits
        )
    for i in active_indices[lengths[active_indices] > _SHORT_SLICE_BYTES]:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def decode_code_points(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Decode UTF-8 texts and return their code points and the byte offset of each."""
    starts = np.flatnonzero(texts.values & 0xC0 != 0x80)
    code_points = np.frombuffer(
        str(texts.values.data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return RaggedArray(code_points, np.searchsorted(starts, texts.offsets)), starts


def all_characters() -> pa.Array:
    """Return every code point as a string, for building lookup tables. Surrogates map to the replacement character."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0xFFFD
    utf8 = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return (
        RaggedArray(utf8, np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8)))
        .to_binary()
        .cast(pa.large_string())
    )
