import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedscope.llm import jobs
from feedscope.llm.arrays import RaggedArray, hash_words
from feedscope.llm.chunking import content_defined_chunks
from feedscope.llm.substrings import remove_repeated_passages
from tests.llm.support import documents, prose, rows_of, words


def digests(*texts: str) -> list[set[int]]:
    chunks = content_defined_chunks(
        hash_words(RaggedArray.of_binary(pa.array(texts))), 50
    )
    return [
        set(chunks.digests[chunks.rows == row].tolist()) for row in range(len(texts))
    ]


def assert_dedup_matches_brute_force(
    rows, texts: dict[int, str], min_words: int
) -> None:
    seen = set()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in sorted(rows):
        text, duplicate_positions = texts[row.doc_id].encode(), set()
        doc_words = text.split()
        for start in range(len(doc_words) - min_words + 1):
            passage_hash = hash(tuple(doc_words[start : start + min_words]))
            if passage_hash in seen:
                duplicate_positions.update(range(start, start + min_words))
            seen.add(passage_hash)
        word_spans = [
            range(len(text[:start].split()), len(text[:end].split()))
            for start, end in row.removed_spans
        ]
        assert [pos for span in word_spans for pos in span] == sorted(
            duplicate_positions
        ), row.doc_id
        assert row.n_removed_words == len(duplicate_positions)
        assert row.text.encode().split() == [
            word for pos, word in enumerate(doc_words) if pos not in duplicate_positions
        ]


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.tuples(*[st.integers(0, 40)] * 4))
def test_texts_with_common_fifty_word_passage_share_a_chunk(seed, padding_lengths):
    padding = [prose(count, (seed, side)) for side, count in enumerate(padding_lengths)]
    first, second = digests(
        f"{padding[0]} {prose(50, seed)} {padding[1]}",
        f"{padding[2]} {prose(50, seed)} {padding[3]}",
    )
    assert first & second


def test_insertion_changes_only_adjacent_chunks():
    before, after = digests(
        f"{prose(500, 1)} {prose(500, 2)}",
        f"{prose(500, 1)} inserted words {prose(500, 2)}",
    )
    assert len(before) > 60 and len(before - after) <= 4
    assert digests("x", f"{prose(500, 1)} {prose(500, 2)}", "")[1] == before


def test_removes_duplicates_at_word_boundaries_and_keeps_first_occurrence(spark):
    passage = prose(50, "passage")
    short = prose(49, "short")
    unique = [prose(30, seed) for seed in range(9)]
    long = prose(120_000, "long")
    cases = [
        (
            1,
            f"{unique[0]} {passage} {unique[1]} {short}",
            f"{unique[0]} {passage} {unique[1]} {short}",
            0,
        ),
        (2, f"é {passage}\n{unique[2]}", f"é {unique[2]}", 50),
        (3, f"{unique[3]}\n" + passage.replace(" ", " \n"), unique[3], 50),
        (4, f"{unique[4]} {short} {unique[5]}", f"{unique[4]} {short} {unique[5]}", 0),
        (
            5,
            f"{prose(70, 'inner')} {unique[6]} {prose(70, 'inner')} end",
            f"{prose(70, 'inner')} {unique[6]} end",
            70,
        ),
        (6, long, long, 0),
        (7, f" {long} ", "", 120_000),
        (8, "ha " * 50_000, "ha", 49_999),
        *[(9, f"{unique[7]} {unique[8]}", f"{unique[7]} {unique[8]}", 0)] * 2,
        *[
            (None, f"{passage} last", "last", 50),
            (10, None, None, 0),
            (11, "", "", 0),
            (12, " \n", " \n", 0),
        ],
    ]
    docs = documents(spark, [case[:2] for case in cases]).withColumns(
        {"row": lit(7), "removed_spans": lit("x")}
    )
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == [
        "doc_id",
        "text",
        "row",
        "n_removed_words",
        "removed_spans",
    ]
    actual = rows_of(cleaned)
    assert [row[:4] for row in actual] == sorted(
        ((doc_id, text, 7, count) for doc_id, _, text, count in cases), key=repr
    )
    assert [row[4] for row in actual if row[0] == 2] == [[(3, 4 + len(passage))]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_earlier_partial_matches_cause_no_false_negatives_or_positives(spark):
    passage = words(50, "passage")
    texts = [
        f"{prose(40, 1)} {' '.join(passage[:49])} {prose(40, 2)}",
        f"{prose(40, 3)} {' '.join(passage[1:])} end",
    ]
    texts += [f"first {' '.join(passage)} holder", f"second {' '.join(passage)} one"]
    cleaned = remove_repeated_passages(documents(spark, enumerate(texts)))
    assert [row.text for row in sorted(cleaned.collect())] == [*texts[:3], "second one"]


@pytest.mark.parametrize("min_words", [21, 50])
def test_dedup_of_nested_passages_matches_brute_force(spark, no_broadcasts, min_words):
    rng = random.Random(min_words)
    texts = [words(300, "source"), ["a", "b"] * 40 + ["a"] * 70]
    while len(texts) < 300:
        text = []
        for source in rng.choices(texts, k=rng.randint(1, 4)):
            start = rng.randint(0, len(source) // 2)
            text += source[start : start + rng.randint(5, 3 * min_words)] + words(
                rng.randint(0, 2), rng.random()
            )
        texts.append(text)
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    rows = remove_repeated_passages(
        documents(spark, texts.items()), min_words=min_words
    ).collect()
    assert 50 < sum(row.n_removed_words > 0 for row in rows) < 280
    assert_dedup_matches_brute_force(rows, texts, min_words)


def test_dedup_job_removes_only_repeated_passages(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = jobs.deduplicated_passages(spark, sample_dir).collect()
    assert sum(row.n_removed_words > 0 for row in rows) > 50
    assert_dedup_matches_brute_force(rows, texts, 50)
