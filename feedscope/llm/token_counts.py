"""Exact token counting with overlapping chunks, so that a very large document can be split across tasks.

Long texts are split at fixed offsets into overlapping chunks. Tokens near a split may be wrong, but tokens
between two stable boundaries (see `Tokenizer`) match those of the full text. Adjacent chunks are merged at
a stable boundary they share. If an overlap contains none, the text is retried with wider overlaps, until in
the worst case it is a single chunk.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    count,
    lead,
    lit,
    map_keys,
    octet_length,
    sha2,
    try_element_at,
    when,
)

from feedscope.execution import with_join_hint
from feedscope.llm.arrays import RaggedArray, concat_ranges
from feedscope.llm.skew import salted_join
from feedscope.llm.tasks import (
    Columns,
    Shared,
    column,
    compute_columns,
    map_batches,
    checkpoint_and_cleanup,
    sanitize_utf8,
)
from feedscope.llm.tokenizer import Tokenizer

WIDENING_FACTOR = 8


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 2**15,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Return the id, `n_bytes` (UTF-8) and `n_tokens` (matching the tokenizer library) for each row of `docs`.

    Null text is treated as empty. Null and duplicate ids are passed through, other columns are ignored, and empty
    input gives empty output. `chunk_bytes` and `overlap_bytes` control how work is split and never affect the counts.
    """
    if not 0 < overlap_bytes <= chunk_bytes // 2 or chunk_bytes < 16:
        raise ValueError(
            "chunks need 16 bytes or more, and an overlap of between 1 byte and half a chunk"
        )
    tokenizer = Tokenizer.shared(docs.sparkSession, tokenizer_file)
    texts = docs.select(
        column(id_column).alias("id"),
        coalesce(sanitize_utf8(text_column), lit("")).alias("text"),
    )
    n_bytes = octet_length("text").cast("long")
    is_long = n_bytes > chunk_bytes
    digest = sha2("text", 256).alias("digest")

    def count_single_chunks(batch: pa.RecordBatch) -> Columns:
        return {
            "n_tokens": tokenizer.get()
            .encode(RaggedArray.of_binary(batch["text"]))
            .lengths
        }

    short_docs = texts.filter(~is_long).select(
        "id",
        n_bytes.alias("n_bytes"),
        compute_columns(count_single_chunks, "n_tokens long", text=col("text")),
    )
    counts = _count_tokens_chunked(
        texts.filter(is_long).select(digest, "text"),
        tokenizer,
        chunk_bytes,
        overlap_bytes,
    )
    long_docs = checkpoint_and_cleanup(
        texts.filter(is_long).select("id", n_bytes.alias("n_bytes"), digest)
    )
    long_docs = salted_join(long_docs, counts, ["digest"], col("id")).drop("digest")
    return short_docs.unionByName(long_docs).withColumnRenamed("id", id_column)


def _count_tokens_chunked(
    texts: DataFrame, tokenizer: Shared[Tokenizer], chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    """Return `(digest, n_tokens)` for each distinct text."""
    # `distinct` both shuffles a text's chunks across tasks and ensures duplicate texts are tokenized only once.
    chunks = _split_overlapping_chunks(texts, chunk_bytes, overlap_bytes).distinct()
    counts = checkpoint_and_cleanup(
        _merge_chunk_counts(_encode_chunks(chunks, tokenizer, overlap_bytes))
    )
    aligned = counts.filter("n_tokens IS NOT NULL")
    failed = counts.filter("n_tokens IS NULL")
    if failed.isEmpty():
        return aligned
    retry_overlap = overlap_bytes * WIDENING_FACTOR
    # Duplicates share a digest, so deduplicate map-side before the join sends them all to one partition.
    retry_texts = texts.dropDuplicates(["digest"]).join(
        with_join_hint(failed.select("digest")), "digest", "left_semi"
    )
    return aligned.union(
        _count_tokens_chunked(
            retry_texts, tokenizer, max(chunk_bytes, 2 * retry_overlap), retry_overlap
        )
    )


def _split_overlapping_chunks(
    texts: DataFrame, chunk_bytes: int, overlap_bytes: int
) -> DataFrame:
    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        utf8 = RaggedArray.of_binary(batch["text"])
        rows = []
        starts = []
        chunks = []
        for row in range(len(utf8)):
            text = utf8[row]
            for offset in range(0, max(len(text) - overlap_bytes, 1), chunk_bytes):
                start, end = (
                    _find_character_start(text, pos)
                    for pos in (offset, offset + chunk_bytes + overlap_bytes)
                )
                rows.append(row)
                starts.append(start)
                chunks.append(text[start:end].tobytes())
        return {"digest": batch["digest"].take(rows), "start": starts, "chunk": chunks}

    return map_batches(texts, chunk_batch, "digest string, start long, chunk binary")


def _find_character_start(utf8: np.ndarray, offset: int) -> int:
    while offset < len(utf8) and utf8[offset] & 0xC0 == 0x80:
        offset += 1
    return offset


def _encode_chunks(
    chunks: DataFrame, tokenizer: Shared[Tokenizer], overlap_bytes: int
) -> DataFrame:
    """Count tokens per chunk. `head` and `tail` map stable boundaries in the overlaps to the preceding token count."""

    def encode_chunks(batch: pa.RecordBatch) -> Columns:
        utf8 = RaggedArray.of_binary(batch["chunk"])
        boundaries, ids = tokenizer.get().encode_with_offsets(utf8)
        starts, ends = utf8.offsets[:-1], utf8.offsets[1:]
        token_offsets = ids.offsets[np.searchsorted(boundaries, utf8.offsets)]

        def build_boundary_map(low: np.ndarray, high: np.ndarray) -> pa.Array:
            first_index = np.searchsorted(boundaries, np.maximum(low, starts), "right")
            counts = np.maximum(
                np.searchsorted(boundaries, np.minimum(high, ends)) - first_index, 0
            )
            indices = RaggedArray.of_lengths(concat_ranges(first_index, counts), counts)
            text_offsets = (
                boundaries[indices.values]
                + (batch["start"].to_numpy() - starts)[indices.rows()]
            )
            tokens_before = ids.offsets[indices.values] - token_offsets[indices.rows()]
            return pa.MapArray.from_arrays(
                indices.offsets.astype(np.int32), text_offsets, tokens_before
            )

        return {
            "digest": batch["digest"],
            "start": batch["start"],
            "n_tokens": np.diff(token_offsets),
            "head": build_boundary_map(starts, starts + overlap_bytes),
            "tail": build_boundary_map(ends - overlap_bytes, ends),
        }

    schema = "digest string, start long, n_tokens long, head map<long, long>, tail map<long, long>"
    return map_batches(chunks, encode_chunks, schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate to `(digest, n_tokens)`, with null `n_tokens` if any two adjacent chunks share no boundary."""
    chunks = chunks.withColumn(
        "next_head", lead("head").over(Window.partitionBy("digest").orderBy("start"))
    )
    shared_boundary = array_min(
        array_intersect(map_keys("tail"), map_keys("next_head"))
    )
    # Count up to the shared boundary, then subtract the next chunk's tokens before it to avoid double counting.
    net_tokens = try_element_at("tail", shared_boundary) - try_element_at(
        "next_head", shared_boundary
    )
    contribution = when(col("next_head").isNull(), col("n_tokens")).otherwise(
        net_tokens
    )
    total = when(count("share") == count("*"), F.sum("share"))
    return (
        chunks.select("digest", contribution.alias("share"))
        .groupBy("digest")
        .agg(total.alias("n_tokens"))
    )
