"""Embedding validation and NumPy helpers for computing cosine similarity in tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, size

from feedscope.llm.arrays import to_contiguous
from feedscope.llm.tasks import column, checkpoint_and_cleanup

_PAIRS_PER_BATCH = 8192


class Vectors(NamedTuple):
    rows: DataFrame  # Columns: `id`, `vector`
    dimension: int
    count: int


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, dimension: int | None = None
) -> Vectors:
    """Return one valid vector per non-null id that has any, keeping the maximum if there are several.

    A valid vector is non-zero, has only finite components and has length `dimension`, which defaults to the most
    common length.
    """
    vectors = df.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    vectors = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    vectors = checkpoint_and_cleanup(
        vectors.groupBy("id", size("vector").alias("dimension")).agg(
            F.max("vector").alias("vector")
        )
    )
    candidates = (
        vectors if dimension is None else vectors.filter(col("dimension") == dimension)
    )
    dimension, count = candidates.groupBy("dimension").count().orderBy(
        desc("count"), "dimension"
    ).first() or (0, 0)
    return Vectors(
        vectors.filter(col("dimension") == dimension).drop("dimension"),
        dimension,
        count,
    )


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to preserve cosines and avoid overflow."""
    values = (
        to_contiguous(vectors)
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimension)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def pair_cosines(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute cosine similarity for the given row pairs. Unlike a matrix product, rounding is position-independent."""
    dot_products = np.empty(len(left_rows))
    for start in range(0, len(dot_products), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        dot_products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return dot_products / (
        np.linalg.norm(left, axis=1)[left_rows]
        * np.linalg.norm(right, axis=1)[right_rows]
    )
