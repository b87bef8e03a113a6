import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from feedscope.llm import cells, jobs
from feedscope.llm.components import local_connected_components
from feedscope.llm.embedding_dedup import find_near_duplicate_groups
from feedscope.llm.neighbours import (
    CrossPolytopeHash,
    hadamard_transform,
    find_nearest_neighbours,
)
from feedscope.llm.quantizer import Quantizer, forward_list_mask
from feedscope.llm.vectors import normalize_rows
from tests.llm.support import rows_of
from tests.support import make_df

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0, 0.0],
    [1.0, None, 0.0],
    [1.0, float("nan"), 0.0],
    [float("inf"), 0.0, 0.0],
    [1.0],
]


def table(spark, rows):
    return make_df(spark, rows, "vec_id long, embedding array<double>")


def make_edge_case_df(spark):
    rows = [
        (1, [1.0, 0.0, 0.0]),
        (3, [1e300, 0.0, 0.0]),
        *[(2, [1.0, 0.0, 0.0])] * 2,
        (4, [3.0, 4.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0, 0.0]), *enumerate(INVALID_VECTORS, start=10)]
    return table(spark, rows).withColumns(
        {"id": lit("clash"), "score": lit(0), "kept": lit(0)}
    )


def pairwise_cosines(vectors: np.ndarray) -> np.ndarray:
    return normalize_rows(vectors) @ normalize_rows(vectors).T - 9 * np.eye(
        len(vectors)
    )


def compute_recall(rows, vectors: np.ndarray, query_stride: int) -> float:
    cosines = pairwise_cosines(vectors)
    expected = {
        (query, vec_id)
        for query in range(0, len(vectors), query_stride)
        for vec_id in np.argsort(-cosines[query])[:5]
    }
    assert sorted((row.query_id, row.rank) for row in rows) == sorted(
        {(q, r) for q, _ in expected for r in range(1, 6)}
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        row.score == pytest.approx(cosines[row.query_id, row.vec_id], abs=1e-14)
        for row in rows
    )
    return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(expected)


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    """Generate random vectors, noisy copies with cosine similarity around 0.9, exact duplicates and a dense cluster."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(700, 44))
    noisy_copies = base_vectors[:300] + 0.47 * rng.normal(size=(300, 44))
    dense_cluster = base_vectors[-1] + 0.1 * rng.normal(size=(450, 44))
    return rng.permutation(
        np.concatenate([base_vectors, noisy_copies, noisy_copies[:50], dense_cluster])
    )


@pytest.fixture(
    params=[cells.BLOCK_VALUES, 10_000], ids=["whole shelves", "split shelves"]
)
def any_block_size(request, monkeypatch):
    monkeypatch.setattr(cells, "BLOCK_VALUES", request.param)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / np.sqrt(8)
    )


def test_probes_start_at_primary_cell_and_similar_vectors_collide(clustered):
    lsh = CrossPolytopeHash(44, tables=3, bits=10, seed=0)
    unit_vectors = normalize_rows(np.unique(clustered, axis=0)[:200])
    primary_cells = lsh.cells(unit_vectors, 1)
    all_cells = lsh.cells(unit_vectors, 1024)
    assert (
        np.array_equal(all_cells[:, :, :1], primary_cells)
        and len(np.unique(all_cells[0])) == 3 * 1024
    )
    perturbed = normalize_rows(
        unit_vectors + np.random.default_rng(1).normal(0, 0.02, unit_vectors.shape)
    )
    assert (lsh.cells(perturbed, 1) == primary_cells).mean() > 0.5 and not (
        lsh.cells(-unit_vectors, 1) == primary_cells
    ).any()


def test_recall_holds_for_out_of_sample_queries_and_split_cells(
    spark, clustered, any_block_size
):
    unique_vectors = np.random.default_rng(2).permutation(np.unique(clustered, axis=0))
    vectors = table(spark, enumerate(unique_vectors.tolist()))
    queries = vectors.filter("vec_id % 5 = 0")
    result = find_nearest_neighbours(
        queries, vectors, 5, cell_rows=64, sample_queries=80, tile_rows=200
    )
    assert result.sample_recall >= 0.97 and result.probes < 8
    assert compute_recall(result.neighbours.collect(), unique_vectors, 5) >= 0.9


def test_search_job_meets_recall_target(spark, sample_dir):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            jobs.embedding_neighbours(spark, sample_dir).collect(), vectors, 50
        )
        >= 0.9
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    vectors = make_edge_case_df(spark)
    actual = find_nearest_neighbours(
        vectors.filter("vec_id IS NULL OR vec_id >= 4"), vectors, 5
    ).neighbours
    assert rows_of(actual) == [
        (4, 1, 1, 0.6),
        (4, 2, 2, 0.6),
        (4, 3, 3, pytest.approx(0.6)),
    ]
    assert find_nearest_neighbours(vectors, table(spark, []), 5).neighbours.count() == 0
    single_vector = vectors.filter("vec_id = 1")
    assert (
        find_nearest_neighbours(single_vector, single_vector, 5).neighbours.count() == 0
    )


def test_search_returns_lowest_ids_among_many_duplicates(spark):
    vectors = table(
        spark, [*((vec_id, [1.0, 0.0]) for vec_id in range(3000)), (3000, [0.0, 1.0])]
    )
    actual = find_nearest_neighbours(
        vectors.filter("vec_id IN (0, 2, 2999, 3000)"), vectors, 3
    ).neighbours
    expected = {0: [1, 2, 3], 2: [0, 1, 3], 2999: [0, 1, 2], 3000: [0, 1, 2]}
    assert [row[:3] for row in sorted(actual.collect())] == [
        (query, rank, vec_id)
        for query, vec_ids in expected.items()
        for rank, vec_id in enumerate(vec_ids, start=1)
    ]


def test_quantizer_prunes_most_pairs_without_false_negatives(clustered):
    unit_vectors = normalize_rows(clustered)
    quantizer = Quantizer(unit_vectors[:800], lists=1, cosine=0.9, recall=0.99, seed=0)
    is_candidate = quantizer.may_be_near(
        unit_vectors, 0, *quantizer.encode(unit_vectors)[1:]
    )
    assert (
        is_candidate[unit_vectors @ unit_vectors.T >= 0.9].all()
        and is_candidate[unit_vectors @ unit_vectors.T < 0.9].mean() < 0.05
    )


@pytest.mark.parametrize("recall", [1, 0.995])
def test_near_duplicate_groups_match_brute_force(
    spark, clustered, any_block_size, recall
):
    adjacency = pairwise_cosines(clustered) >= 0.9
    groups = find_near_duplicate_groups(
        table(spark, enumerate(clustered.tolist())), recall=recall, tile_rows=128
    )
    ids, degrees, components, is_kept = np.array(sorted(groups.collect())).T
    assert np.array_equal(ids, np.arange(len(clustered))) and np.array_equal(
        is_kept, ids == components
    )
    assert (degrees <= adjacency.sum(axis=1)).all() and (
        degrees == adjacency.sum(axis=1)
    ).mean() >= recall
    assert (
        components == local_connected_components(len(ids), *np.nonzero(adjacency))
    ).mean() >= recall


def test_invalid_vectors_form_singleton_groups(spark):
    expected = [
        (1, 2, 1, True),
        *[(2, 2, 1, False)] * 2,
        (3, 2, 1, False),
        (4, 0, 4, True),
        (None, 0, None, True),
    ]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(INVALID_VECTORS))
    ]
    assert rows_of(find_near_duplicate_groups(make_edge_case_df(spark))) == sorted(
        expected, key=repr
    )
    assert find_near_duplicate_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("lists", [1, 2, 7, 8])
def test_forward_list_mask_covers_each_pair_once_and_balances_probes(lists):
    mask = forward_list_mask(np.arange(lists), lists).astype(int)
    assert np.array_equal(mask + mask.T, 1 + np.eye(lists))
    assert np.ptp(mask.sum(axis=0)) <= 1
