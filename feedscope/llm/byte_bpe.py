"""Byte-level BPE using a ranks file: encode texts to token ids with byte offsets, and decode them back."""

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedscope.llm.arrays import RaggedArray, prefix_sums, iter_text_blocks
from feedscope.llm.pretokenize import PreTokenizer, build_character_classes
from feedscope.llm.tasks import Columns, Shared, sanitize_utf8, with_computed_columns
from feedscope.llm.tokenizer import TOKEN_ID_DTYPE, SliceCache

_ENCODED_SCHEMA = "n_tokens long, ids binary, offsets binary"


def encode(docs: DataFrame, ranks_file: str, *, text_column: str = "text") -> DataFrame:
    """Add the columns `n_tokens`, `ids` (token ids) and `offsets` (each token's starting byte offset in the text).

    `ids` and `offsets` are little-endian unsigned 32-bit integers. Each line of `ranks_file` contains a Base64
    token and its rank; there are no special tokens. Rows are encoded independently, regardless of their other
    columns, and null text is treated as empty. Existing columns with the same names are overwritten.
    """
    encoder = Shared(
        docs.sparkSession,
        Encoder,
        Path(ranks_file).read_bytes(),
        build_character_classes(),
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return encoder.get().encode_with_offsets(RaggedArray.of_binary(batch["text"]))

    return with_computed_columns(
        docs, encode_batch, _ENCODED_SCHEMA, text=sanitize_utf8(text_column)
    )


def decode(
    encoded_df: DataFrame, ranks_file: str, *, span: tuple[Column, Column] | None = None
) -> DataFrame:
    """Decode the `ids` column to bytes, adding or overwriting `decoded`. Null ids decode to empty bytes.

    If `span` is given, only tokens whose `offsets` fall in that half-open byte range are decoded; a null bound
    leaves that side unbounded. An id that is missing from the ranks file raises an error.
    """
    vocabulary = Shared(
        encoded_df.sparkSession, _build_decode_table, Path(ranks_file).read_bytes()
    )
    inputs = {"ids": col("ids")}
    has_span = span is not None
    if has_span:
        inputs |= {
            "offsets": col("offsets"),
            "low": span[0].cast("long"),
            "high": span[1].cast("long"),
        }

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = RaggedArray.of_binary(batch["ids"], TOKEN_ID_DTYPE)
        if has_span:
            starts = RaggedArray.of_binary(batch["offsets"], TOKEN_ID_DTYPE).values
            row_indices = ids.rows()
            low = batch["low"].fill_null(0).to_numpy()
            high = batch["high"].fill_null(2**32).to_numpy()
            in_span = (low[row_indices] <= starts) & (starts < high[row_indices])
            ids = RaggedArray.of_lengths(
                ids.values[in_span], ids.holding(in_span).sums()
            )
        return {"decoded": _decode_ids(ids, vocabulary.get())}

    return with_computed_columns(encoded_df, decode_batch, "decoded binary", **inputs)


def round_trip(
    docs: DataFrame, ranks_file: str, *, text_column: str = "text"
) -> DataFrame:
    """Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two."""
    ranks_bytes = Path(ranks_file).read_bytes()
    encoder = Shared(docs.sparkSession, Encoder, ranks_bytes, build_character_classes())
    vocabulary = Shared(docs.sparkSession, _build_decode_table, ranks_bytes)

    def encode_and_decode(batch: pa.RecordBatch) -> Columns:
        encoded = encoder.get().encode_with_offsets(
            RaggedArray.of_binary(batch["text"])
        )
        return {
            **encoded,
            "decoded": _decode_ids(
                RaggedArray.of_binary(encoded["ids"], TOKEN_ID_DTYPE), vocabulary.get()
            ),
        }

    return with_computed_columns(
        docs,
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, decoded binary",
        text=sanitize_utf8(text_column),
    )


class Encoder:
    """Pre-tokenizes texts into slices and applies BPE merges within each slice, caching the results."""

    def __init__(self, ranks_bytes: bytes, character_classes: np.ndarray):
        ranks = _parse_ranks(ranks_bytes)
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))
        self._pre_tokenizer = PreTokenizer(character_classes)
        self._cache = SliceCache(
            lambda slices: [merge_pairs(piece, ranks) for piece in slices]
        )

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return one row of token ids per text."""
        return RaggedArray.of_blocks(map(self._encode_block, iter_text_blocks(texts)))

    def encode_with_offsets(self, texts: RaggedArray) -> Columns:
        ids = self.encode(texts)
        starts = prefix_sums(self._token_bytes[ids.values])[:-1] - np.repeat(
            texts.offsets[:-1], ids.lengths
        )
        offsets = ids.holding(starts.astype(TOKEN_ID_DTYPE))
        return {
            "n_tokens": ids.lengths,
            "ids": ids.to_binary(),
            "offsets": offsets.to_binary(),
        }

    def _encode_block(self, texts: RaggedArray) -> RaggedArray:
        boundaries = np.append(
            self._pre_tokenizer.slice_starts(texts), len(texts.values)
        )
        ids = self._cache.encode(RaggedArray(texts.values, boundaries))
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair is a token. A heap keeps long slices fast."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Parts form a linked list indexed by start offset. A part merged into its predecessor has its end set to 0.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pair_ranks = [get_rank(piece[i : i + 2]) for i in range(size - 1)] + [None]
    heap = [rank * size + i for i, rank in enumerate(pair_ranks) if rank is not None]
    heapq.heapify(heap)
    while heap:
        rank, start = divmod(heapq.heappop(heap), size)
        if pair_ranks[start] != rank:
            continue
        middle, end = ends[start], ends[ends[start]]
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        pair_ranks[start] = pair_ranks[middle] = None
        for left, right in ((prev_starts[start], start), (start, end)):
            if left >= 0 and right < size:
                pair_ranks[left] = rank = get_rank(piece[left : ends[right]])
                if rank is not None:
                    heapq.heappush(heap, rank * size + left)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _decode_ids(ids: RaggedArray, vocabulary: pa.Array) -> pa.Array:
    tokens = vocabulary.take(np.minimum(ids.values, len(vocabulary) - 1))
    if tokens.null_count:
        raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
    tokens = RaggedArray.of_binary(tokens)
    return RaggedArray(tokens.values, tokens.offsets[ids.offsets]).to_binary()


def _parse_ranks(content: bytes) -> dict[bytes, int]:
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _build_decode_table(content: bytes) -> pa.Array:
    """Build an id-to-bytes lookup table, with nulls for unused ids and a trailing null sentinel for out-of-range ids."""
    tokens = {rank: token for token, rank in _parse_ranks(content).items()}
    return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.large_binary())
