import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from feedscope.llm import jobs, packing
from feedscope.llm.packing import partitions_per_length
from feedscope.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import documents, simulate_executor_loss
from tests.support import make_df


def reference_pack_fills(lengths: list[int], capacity: int) -> list[int]:
    """Return sorted token counts per sequence, pairing large pieces and then placing the rest one by one by best fit."""
    large = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    fills = []
    while large:
        fills.append(large.pop(0))
        if paired_length := next(
            (length for length in large if fills[-1] + length <= capacity), None
        ):
            large.remove(paired_length)
            fills[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (fill for fill in fills if fill + length <= capacity), default=0
        ):
            fills.remove(best_fit)
        fills.append(best_fit + length)
    return sorted(fills)


def validate_and_get_fills(placements) -> list[int]:
    """Check `(sequence, offset, length)` placements for gaps and overlaps; return sorted token counts per sequence."""
    fills = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == fills[sequence]
        fills[sequence] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=60))
def test_packing_plan_matches_reference_implementation(lengths):
    placements = [
        (
            rule.first_sequence + n // rule.per_sequence,
            rule.first_offset + n % rule.per_sequence * rule.length,
            rule[0],
        )
        for rule in packing.plan_packing(Counter(lengths), 24)
        for n in range(rule.pieces)
    ]
    assert sorted(length for _, _, length in placements) == sorted(lengths)
    assert validate_and_get_fills(placements) == reference_pack_fills(lengths, 24)


def test_rule_count_is_bounded_regardless_of_piece_count():
    counts = np.random.default_rng(0).integers(1, 10**9, 4096)
    assert (
        len(packing.plan_packing(dict(enumerate(counts.tolist(), start=1)), 4096))
        < 4 * 4096
    )


def test_sequence_layout_covers_all_document_tokens(spark, corpus_dir, corpus):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in corpus.items():
        ids = np.array(
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    rows = jobs.sequence_layout(spark, corpus_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert any(row.piece for row in rows)
    fills = validate_and_get_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fills == reference_pack_fills([row.length for row in rows], 4096)


def test_pack_handles_skewed_lengths_duplicate_rows_and_column_collisions(spark):
    lengths = [3] * 500 + [10, 7, 6, 4, 4, 1]
    pieces = make_df(
        spark,
        [(length, None, "x") for length in lengths],
        "length int, part map<int, int>, offset string",
    )
    packed = packing.pack(pieces, 10)
    assert packed.columns == ["length", "part", "sequence_id", "offset"]
    assert validate_and_get_fills(
        packed.select("sequence_id", "offset", "length").collect()
    ) == reference_pack_fills(lengths, 10)
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(pieces, 9)


def test_pack_is_deterministic_across_repartitioning_and_executor_loss(
    spark, no_broadcasts
):
    pieces = spark.range(3000).withColumn("length", col("id") * 7 % 31 + 1)
    packed = packing.pack(pieces, 40)
    expected = sorted(packed.collect())
    simulate_executor_loss(spark)
    assert (
        sorted(packed.collect())
        == expected
        == sorted(packing.pack(pieces.repartition(3), 40).collect())
    )


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    docs = documents(spark, [(None, "a a a a a"), (1, None), (1, None)]).withColumn(
        "ids", lit(0)
    )
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(jobs.WORD_TOKENIZER), capacity=4, end_id=1
    )
    sequences = (
        packing.assemble_sequences(packing.pack(pieces, 4))
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        (np.frombuffer(row.ids, "<u4").tolist(), row.offsets) for row in sequences
    ] == [
        ([320, 320, 320, 320], [0]),
        ([320, 1, 1, 1], [0, 2, 3]),
    ]
    assert packing.pack(pieces.filter("false"), 4).count() == 0


def test_partitions_per_length_scales_with_piece_or_token_share():
    histogram = {1: 40_000, 300: 50_000, 4096: 4000, 4000: 1}
    n_pieces = sum(histogram.values())
    n_tokens = sum(length * count for length, count in histogram.items())
    partitions = partitions_per_length(histogram, 100)
    assert partitions[4000] == 1
    assert all(
        count / partitions[length] <= min(n_pieces, n_tokens / length) / 100
        for length, count in histogram.items()
    )
    assert partitions_per_length({}, 100) == {}
