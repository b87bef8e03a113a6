"""Exact substring deduplication by content-defined chunking.

Documents are split into variable-length chunks (see `chunking`), and the first chunk with a given digest is the
original. Identical passages have identical anchors, so all passages anchored by a unique chunk are unique, and all
those anchored by a copy with the same context as its original are duplicates. This resolves nearly all text with one
row per chunk. Passages are compared individually only when a chunk recurs in different contexts, such as at the ends
of a quotation. Duplicates are therefore removed with word-level precision, and a digest collision removes nothing.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from feedscope.llm.arrays import (
    WHITE_SPACE,
    RaggedArray,
    concat_ranges,
    translate,
    find_word_bounds,
    hash_words,
)
from feedscope.llm.chunking import content_defined_chunks, passage_hashes
from feedscope.llm.skew import salted_join
from feedscope.llm.tasks import (
    Columns,
    pack_row,
    column,
    compute_columns,
    map_batches,
    checkpoint_and_cleanup,
    sanitize_utf8,
)

_DOCUMENT_KEYS = ["id", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_ADDED_COLUMNS = ("n_removed_words", "removed_spans")
_CLEANED_SCHEMA = "remainder string, n_removed_words long, removed_spans array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50
) -> DataFrame:
    """Remove exactly the words covered by a passage of `min_words` words that also starts at an earlier position.

    Positions are ordered by integer id, then by offset within the document. Words are compared exactly, using
    64-bit hashes, and the whitespace between them is ignored.

    Returns every row with its cleaned text, `n_removed_words`, and `removed_spans` (byte ranges in the original
    text); the last two overwrite existing columns of the same name. Null, empty and short texts are unchanged, and an
    exact duplicate becomes empty. Null ids sort last. Different texts with the same id are ordered by hash, while
    rows with the same id and text are treated as one document and get the same result. Empty input gives empty output.
    """
    if min_words < 20:
        raise ValueError(
            "passages of under 20 words cannot be told from chance by their chunks"
        )
    text = sanitize_utf8(text_column)
    sort_key = coalesce(column(id_column).cast("long"), lit(2**63 - 1))
    passthrough = pack_row(docs.drop(text_column))
    keyed = docs.select(
        sort_key.alias("id"),
        xxhash64(text).alias("variant"),
        text.alias("text"),
        passthrough,
    )
    texts = keyed.drop("row")

    duplicate_chunks = checkpoint_and_cleanup(
        _find_duplicate_chunks(_chunk_texts(texts, min_words))
    )
    passages = checkpoint_and_cleanup(
        _with_passage_hashes(duplicate_chunks.filter("NOT settled"), texts, min_words)
    )
    duplicates = (
        duplicate_chunks.filter("settled")
        .select(*_POSITION_KEYS, "passages")
        .unionByName(_find_repeated_passages(passages))
    )
    word_span = struct(
        "start", (col("start") + col("passages") + min_words - 1).alias("end")
    )
    duplicates = checkpoint_and_cleanup(
        duplicates.groupBy(*_DOCUMENT_KEYS).agg(
            collect_set(word_span).alias("stretches")
        )
    )

    text_to_clean = when(col("stretches").isNotNull(), col("text"))
    cleaned = keyed.join(duplicates.hint("merge"), _DOCUMENT_KEYS, "left")
    cleaned = cleaned.select(
        "row",
        "text",
        compute_columns(
            _cut_out, _CLEANED_SCHEMA, text=text_to_clean, stretches=col("stretches")
        ),
    )
    cleaned_text = coalesce("remainder", "text")
    input_columns = [
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    return cleaned.select(
        *(
            (cleaned_text if name == text_column else col("row")[name]).alias(name)
            for name in input_columns
        ),
        *_ADDED_COLUMNS
    )


def _chunk_texts(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each chunk's `digest`, its count of anchored `passages` from word `start`, and their `context` hash."""

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        chunks = content_defined_chunks(
            hash_words(RaggedArray.of_binary(batch["text"])), min_words
        )
        return {
            "digest": chunks.digests.view(np.int64),
            "context": chunks.passages.sums(),
            "start": chunks.starts,
            "passages": chunks.passages.lengths,
            **{name: batch[name].take(chunks.rows) for name in _DOCUMENT_KEYS},
        }

    return map_batches(
        texts,
        chunk_batch,
        "digest long, context long, id long, variant long, start int, passages int",
    )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return duplicates that share their original's context (`settled`), plus chunks needing passage-level comparison.

    A passage first occurs either at an original or in a different context from it, so never at a `settled` duplicate.
    """
    originals = chunks.groupBy("digest").agg(
        F.min(struct(struct(*_POSITION_KEYS).alias("place"), "context")).alias(
            "original"
        ),
        (F.min("context") < F.max("context")).alias("contexts_differ"),
        count("*").alias("count"),
    )
    originals = checkpoint_and_cleanup(originals.filter("count > 1"))
    duplicates = salted_join(
        chunks,
        originals.drop("count"),
        ["digest"],
        struct(*_POSITION_KEYS),
        counts=originals,
    )
    is_confirmed = (struct(*_POSITION_KEYS) > col("original.place")) & (
        col("context") == col("original.context")
    )
    duplicates = duplicates.withColumn("settled", is_confirmed).filter(
        "settled OR contexts_differ"
    )
    return duplicates.select(*_POSITION_KEYS, "passages", "digest", "settled")


def _with_passage_hashes(
    chunks: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Compute the `hashes` of the passages each chunk anchors. Chunks per document are bounded by its word count."""
    chunks_by_doc = chunks.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set(struct("start", "passages", "digest")).alias("chunks")
    )
    candidate_docs = texts.join(
        chunks_by_doc.hint("merge"), _DOCUMENT_KEYS
    ).dropDuplicates(_DOCUMENT_KEYS)

    def hash_passages(batch: pa.RecordBatch) -> Columns:
        words = hash_words(RaggedArray.of_binary(batch["text"]))
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["chunks"]))
        starts, counts, digests = (
            field.to_numpy() for field in batch["chunks"].flatten().flatten()
        )
        hashes = passage_hashes(words.values, min_words)[
            concat_ranges(words.offsets[rows] + starts, counts)
        ]
        return {
            **{name: batch[name].take(rows) for name in _DOCUMENT_KEYS},
            "start": starts,
            "digest": digests,
            "hashes": RaggedArray.of_lengths(hashes, counts).to_lists(),
        }

    return map_batches(
        candidate_docs,
        hash_passages,
        "id long, variant long, start int, digest long, hashes array<long>",
    )


def _find_repeated_passages(chunks: DataFrame) -> DataFrame:
    """Return the positions of individual passages that duplicate an earlier passage in `chunks`."""
    passages = chunks.select(
        *_POSITION_KEYS, "digest", posexplode("hashes").alias("step", "hash")
    )
    passages = passages.withColumn("start", col("start") + col("step")).drop("step")
    join_keys = ["digest", "hash"]
    position = struct(*_POSITION_KEYS)
    originals = passages.groupBy(*join_keys).agg(
        F.min(position).alias("first"), count("*").alias("count")
    )
    originals = checkpoint_and_cleanup(originals.filter("count > 1"))
    duplicates = salted_join(
        passages, originals.drop("count"), join_keys, position, counts=originals
    ).filter(position > col("first"))
    return duplicates.select(*_POSITION_KEYS, lit(1).alias("passages"))


def _cut_out(batch: pa.RecordBatch) -> Columns:
    """Remove the possibly overlapping word spans in `stretches` from each `text`."""
    texts = RaggedArray.of_binary(batch["text"])
    n_rows = len(batch)
    bounds = np.column_stack(
        [field.to_numpy() for field in batch["stretches"].flatten().flatten()]
    )
    word_spans = RaggedArray.of_lengths(
        bounds, pc.list_value_length(batch["stretches"]).fill_null(0).to_numpy()
    )
    cleaned_texts = [None] * n_rows
    n_removed = [0] * n_rows
    byte_spans = [[] for _ in range(n_rows)]
    for row in np.flatnonzero(word_spans.lengths):
        text = texts[row]
        starts, ends = find_word_bounds(
            RaggedArray.of_lengths(text, [len(text)]), ~translate(text, WHITE_SPACE)
        )
        keep_mask = np.ones(len(text), bool)
        for start_word, end_word in _merge_spans(word_spans[row]):
            # Also remove the passage's trailing whitespace, or its leading whitespace if it ends the text.
            if end_word < len(starts):
                byte_span = int(starts[start_word]), int(starts[end_word])
            else:
                byte_span = int(ends[start_word - 1]) if start_word else 0, len(text)
            keep_mask[slice(*byte_span)] = False
            byte_spans[row].append(byte_span)
            n_removed[row] += end_word - start_word
        cleaned_texts[row] = text[keep_mask].tobytes()
    return {
        "remainder": pa.array(cleaned_texts, pa.binary()),
        "n_removed_words": n_removed,
        "removed_spans": byte_spans,
    }


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals."""
    starts, ends = np.sort(spans, axis=0).T
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )
