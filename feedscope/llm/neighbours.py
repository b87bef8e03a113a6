"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH.

Three rounds of random sign flips and fast Hadamard transforms apply a pseudo-random rotation to a unit vector. Its
hash is the nearest signed axis (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).
Each table concatenates enough of these hashes to keep its cells (hash buckets) small. A query probes its closest
cells in every table, and the retrieved candidates are reranked by exact cosine similarity.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from feedscope.llm.arrays import RaggedArray, to_contiguous
from feedscope.llm.cells import TILE_ROWS, CellPartitioner, Tile
from feedscope.llm.skew import bounded_sample
from feedscope.llm.tasks import (
    Columns,
    Shared,
    map_batches,
    checkpoint_and_cleanup,
    with_computed_columns,
)
from feedscope.llm.vectors import (
    Vectors,
    to_scaled_matrix,
    pair_cosines,
    normalize_rows,
    select_valid_vectors,
)

_ROUNDS = 3
_COSINE_TOLERANCE = 1e-12
_SCORES_PER_BATCH = 2**20
_NEIGHBOURS_SCHEMA = "query_id long, id long, score double"

_log = logging.getLogger(__name__)


class SearchResult(NamedTuple):
    neighbours: DataFrame
    probes: int  # cells probed per query in each table
    sample_recall: float  # recall on the sampled queries, measured against brute force


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tables: int = 8,
    cell_rows: int = 256,
    recall: float = 0.97,
    sample_queries: int = 256,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> SearchResult:
    """Find each query's `k` nearest candidates as `query_id`, 1-based `rank`, candidate id and cosine `score`.

    All vectors are indexed. Brute-force search runs on at most `sample_queries` queries, only to choose the
    fewest probes that reach `recall` on that sample. A query never matches its own id, and ties go to the smaller
    id. Both inputs pass through `select_valid_vectors`, which deduplicates by id and drops rows with a null id or
    a null, zero, non-finite or wrong-dimension vector. Other columns are ignored, and the result is empty if
    either input is empty. Cells with more than `tile_rows` rows are split rather than truncated.
    """
    spark = queries_df.sparkSession
    candidates = _limit_duplicate_vectors(
        select_valid_vectors(candidates_df, id_column, vector_column), k
    )
    queries = select_valid_vectors(
        queries_df, id_column, vector_column, candidates.dimension
    )
    dimension = candidates.dimension
    scores_df = spark.createDataFrame([], _NEIGHBOURS_SCHEMA)
    num_probes = 0
    sample_recall = 1.0
    if queries.count:
        lsh = CrossPolytopeHash(
            dimension,
            tables,
            max(round(math.log2(candidates.count / cell_rows)), 1),
            seed,
        )
        num_probes, sample_recall = _tune_num_probes(
            lsh, *_sample_ground_truth(queries, candidates, k, sample_queries), recall
        )
        _log.info(
            "probing %d cells in each of %d tables; recall on the sample is %.3f",
            num_probes,
            tables,
            sample_recall,
        )
        partitioner = CellPartitioner(
            spark, tables * 2**lsh.bits, tables * candidates.count, dimension, tile_rows
        )
        index_df = _assign_cells(candidates, lsh, 1, partitioner)
        probes_df = _assign_cells(queries, lsh, num_probes, partitioner)
        scores_df = partitioner.compare(
            index_df,
            probes_df,
            partial(_rerank, dimension=dimension, k=k),
            _NEIGHBOURS_SCHEMA,
        ).distinct()
    neighbours_df = _rank_top_k(scores_df, k).select(
        "query_id", "rank", col("id").alias(id_column), "score"
    )
    return SearchResult(neighbours_df, num_probes, sample_recall)


class CrossPolytopeHash:
    """Cross-polytope LSH with `tables` independent partitions of the unit sphere into `2 ** bits` cells."""

    def __init__(self, dimension: int, tables: int, bits: int, seed: int):
        self.bits = bits
        self._width = 1 << (dimension - 1).bit_length()
        num_full_hashes, remaining_bits = divmod(bits, self._width.bit_length())
        # The last polytope uses fewer axes to support an arbitrary number of bits.
        self._axes = [self._width] * num_full_hashes + (
            [2 ** (remaining_bits - 1)] if remaining_bits else []
        )
        shape = tables, len(self._axes), _ROUNDS, self._width, 1
        self._signs = np.random.default_rng(seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def cells(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` nearest cells per unit vector and table. Cell ids are unique across tables."""
        batch_size = max(_SCORES_PER_BATCH // (2 * self._width * num_probes), 1)
        cells = np.empty((len(unit_vectors), len(self._signs), num_probes), np.int64)
        for start in range(0, len(unit_vectors), batch_size):
            columns = np.zeros(
                (self._width, len(unit_vectors[start : start + batch_size])), np.float32
            )
            columns[: unit_vectors.shape[1]] = unit_vectors[
                start : start + batch_size
            ].T
            for table in range(len(self._signs)):
                cells[start : start + batch_size, table] = self._best_cells(
                    columns, table, num_probes
                )
        return cells

    def _best_cells(
        self, columns: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        num_vectors = columns.shape[1]
        cells = np.full((num_vectors, 1), table)
        scores = np.zeros((num_vectors, 1), np.float32)
        for num_axes, signs_by_round in zip(self._axes, self._signs[table]):
            rotated = columns
            for signs in signs_by_round:
                rotated = hadamard_transform(rotated * signs)
            vertex_scores = np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            scores = (scores[:, :, None] + vertex_scores[:, None, :]).reshape(
                num_vectors, -1
            )
            if num_probes == 1:
                best = scores.argmax(axis=1, keepdims=True)
            else:
                best = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            cells = np.take_along_axis(
                cells, best // (2 * num_axes), axis=1
            ) * 2 * num_axes + best % (2 * num_axes)
            scores = np.take_along_axis(scores, best, axis=1)
        return cells


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width, stride = len(columns), 1
    while stride < width:
        pairs = columns.reshape(width // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride = 2 * stride
    return columns.reshape(width, -1) / math.sqrt(width)


def _limit_duplicate_vectors(vectors: Vectors, k: int) -> Vectors:
    """Keep the `k + 1` smallest ids per distinct vector. Duplicates tie for every query, so results are unchanged.

    Spark applies the limit in each task before the shuffle, so heavy duplication costs linear time and causes no skew.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    limited_df = checkpoint_and_cleanup(
        vectors.rows.withColumn("number", row_number)
        .filter(col("number") <= k + 1)
        .drop("number")
    )
    return Vectors(limited_df, vectors.dimension, limited_df.count())


def _assign_cells(
    vectors: Vectors,
    lsh: CrossPolytopeHash,
    num_probes: int,
    partitioner: CellPartitioner,
) -> DataFrame:
    dimension = vectors.dimension

    def hash_vectors(batch: pa.RecordBatch) -> Columns:
        cells = lsh.cells(
            normalize_rows(to_scaled_matrix(batch["vector"], dimension)), num_probes
        )
        return {
            "visits": partitioner.visits(
                RaggedArray.of_matrix(np.sort(cells.reshape(len(batch), -1)))
            )
        }

    return checkpoint_and_cleanup(
        with_computed_columns(
            vectors.rows,
            hash_vectors,
            "visits array<array<long>>",
            vector=col("vector"),
        )
    )


def _rerank(block: pa.Table, tiles: Iterator[Tile], dimension: int, k: int) -> Columns:
    """Return each query's `k` nearest candidates in a block, merging tile results periodically to limit memory use."""
    results = [
        {
            "query_id": np.empty(0, np.int64),
            "id": np.empty(0, np.int64),
            "score": np.empty(0),
        }
    ]
    num_unmerged = 0
    for _, candidate_rows, query_rows in tiles:
        results.append(
            _exact_top_k(
                block.take(query_rows), block.take(candidate_rows), dimension, k
            )
        )
        num_unmerged += k * len(query_rows)
        if num_unmerged > _SCORES_PER_BATCH:
            results = [_merge_top_k(results, k)]
            num_unmerged = 0
    return _merge_top_k(results, k)


def _merge_top_k(results: list[Columns], k: int) -> Columns:
    """Merge partial results into the top `k` distinct candidates per query, using the first result's columns."""
    columns = {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
    order = np.lexsort((columns["id"], -columns["score"], columns["query_id"]))
    query_ids = columns["query_id"][order]
    candidate_ids = columns["id"][order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (query_ids[1:] != query_ids[:-1]) | (
        candidate_ids[1:] != candidate_ids[:-1]
    )
    order = order[is_first]
    query_ids = query_ids[is_first]
    top_k_rows = order[
        np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k
    ]
    return {name: values[top_k_rows] for name, values in columns.items()}


def _exact_top_k(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, dimension: int, k: int
) -> Columns:
    """Return each query's `k` nearest candidates, shortlisted by matrix product and ranked by pairwise cosine."""
    left = to_scaled_matrix(queries["vector"], dimension)
    right = to_scaled_matrix(candidates["vector"], dimension)
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    is_not_self = query_ids[:, None] != candidate_ids
    approx_scores = np.where(
        is_not_self, normalize_rows(left) @ normalize_rows(right).T, -np.inf
    )
    cutoff = (
        np.partition(approx_scores, -k, axis=1)[:, -k, None] - _COSINE_TOLERANCE
        if len(candidate_ids) > k
        else -np.inf
    )
    query_rows, candidate_rows = np.nonzero(is_not_self & (approx_scores >= cutoff))
    scores = pair_cosines(left, right, query_rows, candidate_rows)
    return _merge_top_k(
        [
            {
                "query_id": query_ids[query_rows],
                "id": candidate_ids[candidate_rows],
                "score": scores,
                "row": candidate_rows,
            }
        ],
        k,
    )


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return scores_df.withColumn("rank", rank).filter(col("rank") <= k)


def _sample_ground_truth(
    queries: Vectors, candidates: Vectors, k: int, sample_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row-aligned unit vectors of sampled queries and their true neighbours, scanning all candidates once."""
    dimension, sample = (
        queries.dimension,
        bounded_sample(queries.rows, "id", queries.count, sample_queries).toArrow(),
    )
    sample = sample.sort_by("id")
    sample_bc = Shared(queries.rows.sparkSession, lambda: sample)

    def search_batch(batch: pa.RecordBatch) -> Columns:
        nearest = _exact_top_k(sample_bc.get(), batch, dimension, k)
        return {
            **nearest,
            "vector": to_contiguous(batch["vector"]).take(nearest["row"]),
        }

    ground_truth = _rank_top_k(
        map_batches(
            candidates.rows, search_batch, f"{_NEIGHBOURS_SCHEMA}, vector array<double>"
        ),
        k,
    ).toArrow()
    query_vectors = sample["vector"].take(
        np.searchsorted(sample["id"].to_numpy(), ground_truth["query_id"].to_numpy())
    )
    return normalize_rows(to_scaled_matrix(query_vectors, dimension)), normalize_rows(
        to_scaled_matrix(ground_truth["vector"], dimension)
    )


def _tune_num_probes(
    lsh: CrossPolytopeHash,
    queries: np.ndarray,
    neighbours: np.ndarray,
    target_recall: float,
) -> tuple[int, float]:
    neighbour_cells = lsh.cells(neighbours, 1)
    num_probes = 1
    while True:
        is_retrieved = (lsh.cells(queries, num_probes) == neighbour_cells).any(
            axis=(1, 2)
        )
        sample_recall = float(is_retrieved.mean()) if len(is_retrieved) else 1.0
        if sample_recall >= target_recall or num_probes == 2**lsh.bits:
            return num_probes, sample_recall
        num_probes = min(math.ceil(1.2 * num_probes), 2**lsh.bits)
