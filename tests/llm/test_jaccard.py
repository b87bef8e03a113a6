import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedscope.llm import jobs, jobs_sql
from feedscope.llm.arrays import RaggedArray
from feedscope.llm.components import local_connected_components
from feedscope.llm.jaccard import find_jaccard_groups
from feedscope.llm.prefix_filter import (
    JaccardThreshold,
    select_adaptive_prefixes,
    build_shingle_sets,
    find_spanning_edges,
)
from tests.llm.support import documents, prose, rows_of, sql_rows, words


def shingles(text: str) -> set[tuple]:
    tokens = text.encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def all_pairs_components(sets: list[set], threshold: str) -> list[int]:
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(threshold) * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicate texts by random edits, with many pairs above and below the similarity threshold."""
    rng, texts = random.Random(0), []
    for group_id, (word_count, group_size) in enumerate(
        [(30, 30), (70, 90), (200, 30)]
    ):
        variants = [words(word_count, group_id)]
        while len(variants) < group_size:
            variant = list(rng.choice(variants[:4] if rng.random() < 0.7 else variants))
            for _ in range(rng.randint(0, 1 + word_count // 35)):
                pos = rng.randrange(len(variant))
                variant[pos : pos + rng.randint(0, 2)] = words(
                    rng.randint(0, 2), rng.random()
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 39), max_size=12), max_size=12),
    st.sampled_from(["0.5", "0.8", "0.9", "1"]),
)
def test_block_components_match_brute_force(excluded_sets, threshold):
    sets = [set(range(40)) - excluded for excluded in excluded_sets] + excluded_sets
    block = RaggedArray.of_lengths(
        np.array([item for items in sets for item in sorted(items)], np.uint64),
        list(map(len, sets)),
    )
    edges = find_spanning_edges(
        block, np.arange(len(sets)), JaccardThreshold(float(threshold))
    )
    assert local_connected_components(
        len(sets), *edges.T
    ).tolist() == all_pairs_components(sets, threshold)


def test_prefix_grows_for_costly_candidates_and_excludes_frequent_shingles():
    sets = build_shingle_sets(pa.array([prose(104, seed) for seed in range(3)]), 5)
    frequencies = np.concatenate(
        [np.full(100, 1), np.full(100, 50), np.repeat([2, 10**6], [30, 70])]
    )
    prefixes = select_adaptive_prefixes(sets, frequencies, JaccardThreshold(0.8))
    assert prefixes.matches.tolist() == [5, 25, 10]
    assert prefixes.shingles.lengths.tolist() == [25, 45, 30]


@pytest.mark.parametrize("block_shingles", [400_000, 3000])
def test_groups_match_brute_force_regardless_of_block_size(spark, block_shingles):
    texts = make_near_duplicate_texts()
    sets = list(map(shingles, texts))
    expected = all_pairs_components(sets, "0.8")
    assert 10 < len(set(expected)) < 100
    actual = find_jaccard_groups(
        documents(spark, enumerate(texts)), block_shingles=block_shingles
    )
    assert sorted(actual.collect()) == list(
        zip(range(len(texts)), map(len, sets), expected)
    )


def test_threshold_is_inclusive_and_edge_cases_are_handled(spark):
    base_words = words(14, "base")
    long_text = prose(150_000, "long")
    rows = [
        *[
            (1, " ".join(base_words)),
            (2, "\t".join(base_words[:12]).upper()),
            (3, " ".join(base_words[3:])),
        ],
        *[(4, "two words"), (5, " TWO\nwords "), (6, "É"), (7, "é")],
        *[
            (8, None),
            (9, None),
            (10, ""),
            (11, " "),
            (None, "two words"),
            (12, "twice"),
            (12, "twice"),
        ],
        *[(13, long_text), (14, "new " + long_text)],
    ]
    actual = find_jaccard_groups(
        documents(spark, rows).withColumns({"id": lit(0), "component_id": lit("clash")})
    )
    expected = [
        (1, 10, 1),
        (2, 8, 1),
        (3, 7, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 1, 6),
        (7, 1, 7),
        (None, 1, None),
    ]
    expected += (
        [(doc_id, 0, doc_id) for doc_id in (8, 9, 10, 11)]
        + [(12, 1, 12)] * 2
        + [(13, 149_996, 13), (14, 149_997, 13)]
    )
    assert rows_of(actual) == sorted(expected, key=repr)


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_groups(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, corpus_dir):
    expected = sql_rows(jobs_sql.NEAR_DUPLICATE_DOCUMENTS, corpus_dir)
    assert any(doc_id != component for doc_id, _, component in expected)
    assert rows_of(jobs.near_duplicate_documents(spark, corpus_dir)) == expected
