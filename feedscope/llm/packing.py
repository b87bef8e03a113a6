"""Best-fit bin packing of documents into training sequences, with large-item matching.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired greedily: the longest
piece with the longest partner that fits. The shorter pieces are then placed best-fit decreasing: longest first,
each into the smallest gap that fits it.

Pieces of equal length are interchangeable, so packing for the whole corpus is planned on the length histogram,
which has at most `capacity` rows. The plan is a list of placement rules for runs of sequences with the same layout.
Spark numbers the pieces of each length and applies the rules. This avoids half-filled sequences at each shard's end.
"""

import bisect
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from feedscope.execution import with_join_hint
from feedscope.llm.arrays import RaggedArray, concat_ranges
from feedscope.llm.tasks import (
    Columns,
    pack_row,
    column,
    map_batches,
    unpack_row_except,
    get_shuffle_partitions,
    checkpoint_and_cleanup,
    sanitize_utf8,
)
from feedscope.llm.tokenizer import Tokenizer

_GROUPS_PER_PARTITION = 16


class PlacementRule(NamedTuple):
    """Assigns pieces of `length`, starting at index `first`, to consecutive sequences, `per_sequence` at a time."""

    length: int
    first: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first_sequence: int
    sequences: int


def tokenize_and_split(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split those over `capacity` into full pieces and a remainder.

    Returns the id, `piece` (0-based index), `start` (token offset in the document), `length` and `ids` (little-endian
    unsigned 32-bit integers). Null or empty text yields the single token `end_id`. All rows are processed, including
    those with null or duplicate ids. Other columns are ignored.
    """
    tokenizer = Tokenizer.shared(docs_df.sparkSession, tokenizer_file)

    def tokenize_and_split_batch(batch: pa.RecordBatch) -> Columns:
        tokens = tokenizer.get().encode(RaggedArray.of_binary(batch["text"]))
        doc_lengths = tokens.lengths + 1
        piece_counts = -(-doc_lengths // capacity)
        rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(doc_lengths[rows] - piece * capacity, capacity)
        ids = RaggedArray.of_lengths(
            np.insert(tokens.values, tokens.offsets[1:], end_id), lengths
        ).to_binary()
        return {
            "id": batch["id"].take(rows),
            "piece": piece,
            "start": piece * capacity,
            "length": lengths,
            "ids": ids,
        }

    texts_df = docs_df.select(
        column(id_column).alias("id"), sanitize_utf8(text_column).alias("text")
    )
    schema = f"id {texts_df.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return map_batches(texts_df, tokenize_and_split_batch, schema).withColumnRenamed(
        "id", id_column
    )


def pack(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by `length`, adding a dense `sequence_id` and a gapless `offset` within it, both 0-based.

    Existing columns with these two names are overwritten; all others are preserved. Rows of equal length are
    ordered by content, independent of input order, and each duplicate row gets its own position. Empty input
    gives an empty result. Raises `ValueError` if a length is null, below 1 or above `capacity`.
    """
    spark = pieces_df.sparkSession
    df = checkpoint_and_cleanup(
        pieces_df.select(pack_row(pieces_df), col("length").cast("long"))
    )
    histogram = dict(
        df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    partition_counts = partitions_per_length(
        histogram, _GROUPS_PER_PARTITION * get_shuffle_partitions(df)
    )
    df = df.join(
        with_join_hint(
            _create_dataframe(
                spark, list(partition_counts.items()), ["length", "parts"]
            ),
            capacity,
        ),
        "length",
    )
    hashable_columns = [
        col("row")[name]
        for name, dtype in pieces_df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    df = (
        df.withColumn("order", xxhash64(*hashable_columns))
        .withColumn("part", pmod("order", "parts"))
        .drop("parts")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    groups_df = (
        df.groupBy("length", "part").count().withColumn("earlier", preceding_count)
    )

    plan = plan_packing(histogram, capacity)
    rules_df = groups_df.join(
        with_join_hint(
            _create_dataframe(spark, plan, PlacementRule._fields), len(plan)
        ),
        "length",
    )
    rules_df = rules_df.filter("first < earlier + count AND earlier < first + pieces")
    numbered_df = df.withColumn(
        "number",
        row_number().over(Window.partitionBy("length", "part").orderBy("order")),
    )
    placed_df = numbered_df.join(
        with_join_hint(rules_df, len(plan) + sum(partition_counts.values())),
        ["length", "part"],
    )
    placed_df = placed_df.withColumn(
        "place", expr("earlier + number - 1 - first")
    ).filter("place >= 0 AND place < pieces")
    return placed_df.select(
        *unpack_row_except(pieces_df, "sequence_id", "offset"),
        expr("first_sequence + place div per_sequence").alias("sequence_id"),
        expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated `ids` and the pieces' start `offsets`."""
    pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences_df = packed_df.groupBy("sequence_id").agg(pieces)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )


def partitions_per_length(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, int]:
    """Return the window partition count per length, targeting at most `1 / num_groups` of pieces and tokens in each.

    Token counts matter because rows may include token ids: a few full pieces from long documents hold much of a corpus.
    """
    total_pieces = sum(histogram.values())
    total_tokens = sum(length * count for length, count in histogram.items())
    shares = {
        length: max(count / total_pieces, length * count / total_tokens)
        for length, count in histogram.items()
    }
    return {
        length: min(math.ceil(num_groups * share), histogram[length])
        for length, share in shares.items()
    }


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PlacementRule]:
    """Build the placement rules for `histogram[length]` pieces of each length.

    Each length adds at most three runs of sequences, and a rule for short pieces either at least halves its run's gap
    or exhausts that length. This gives O(capacity * log(capacity)) rules, regardless of the number of pieces.
    """
    remaining, rules, runs, num_allocated = dict(histogram), [], [], 0

    def allocate_run(num_sequences: int) -> _SequenceRun:
        nonlocal num_allocated
        num_allocated += num_sequences
        return _SequenceRun(capacity, num_allocated - num_sequences, num_sequences)

    def fill_run(run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_piece = histogram[length] - remaining[length]
        num_pieces = run.sequences * per_sequence
        rules.append(
            PlacementRule(
                length,
                first_piece,
                num_pieces,
                per_sequence,
                run.first_sequence,
                capacity - run.gap,
            )
        )
        remaining[length] -= num_pieces
        return run._replace(gap=run.gap - length * per_sequence)

    large_lengths = sorted(length for length in remaining if 3 * length > capacity)
    while large_lengths:
        longest, num_fitting = large_lengths[-1], bisect.bisect_right(
            large_lengths, capacity - large_lengths[-1]
        )
        if num_fitting == len(large_lengths) and remaining[longest] == 1:
            num_fitting -= 1
        partner = large_lengths[num_fitting - 1] if num_fitting else None
        if partner is None:
            runs.append(fill_run(allocate_run(remaining[longest]), longest, 1))
        elif partner == longest:
            runs.append(fill_run(allocate_run(remaining[longest] // 2), longest, 2))
        else:
            runs.append(
                fill_run(
                    fill_run(
                        allocate_run(min(remaining[longest], remaining[partner])),
                        longest,
                        1,
                    ),
                    partner,
                    1,
                )
            )
            if not remaining[partner]:
                del large_lengths[num_fitting - 1]
        if not remaining[longest]:
            large_lengths.pop()

    runs.sort()
    for length in sorted(remaining, reverse=True):
        while remaining[length]:
            best_fit = bisect.bisect_left(runs, (length,))
            run = (
                runs.pop(best_fit)
                if best_fit < len(runs)
                else allocate_run(-(-remaining[length] // (capacity // length)))
            )
            per_sequence = min(run.gap // length, remaining[length])
            num_used = min(run.sequences, remaining[length] // per_sequence)
            bisect.insort(
                runs, fill_run(run._replace(sequences=num_used), length, per_sequence)
            )
            if num_used < run.sequences:
                bisect.insort(
                    runs,
                    _SequenceRun(
                        run.gap, run.first_sequence + num_used, run.sequences - num_used
                    ),
                )
    return rules


def _create_dataframe(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: Sequence[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(len(rows), len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), names=list(column_names)))
