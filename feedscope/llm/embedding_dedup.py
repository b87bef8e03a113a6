"""Near-duplicate embedding detection using product quantisation.

Identical vectors are first deduplicated into one weighted vector. Each vector is then assigned to an inverted list
with the PQ codes of its residual, and probes nearby lists. Table lookups on the codes prune most candidates, and the
rest are verified by exact cosine similarity. Tasks emit only link counts and a spanning forest, never all the pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, xxhash64

from feedscope.llm.arrays import RaggedArray
from feedscope.llm.cells import TILE_ROWS, CellPartitioner, Tile
from feedscope.llm.components import connected_components, local_connected_components
from feedscope.llm.quantizer import Quantizer
from feedscope.llm.skew import bounded_sample, salted_join
from feedscope.llm.tasks import (
    Columns,
    Shared,
    column,
    checkpoint_and_cleanup,
    with_computed_columns,
)
from feedscope.llm.vectors import (
    to_scaled_matrix,
    pair_cosines,
    normalize_rows,
    select_valid_vectors,
)

_LINKS_SCHEMA = "id long, root long, links long"
_SAMPLE_ROWS_PER_LIST = 16
_COSINE_TOLERANCE = 1e-12


def find_near_duplicate_groups(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = 0.9,
    recall: float = 0.995,
    sample_rows: int = 32_768,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return each input row's integer ID, `n_links`, `component_id` (the smallest reachable ID) and `kept` flag.

    Vectors are linked only if their cosine similarity is at least `cosine`. The index is trained on at most
    `sample_rows` vectors, and every vector is indexed. It probes enough lists to reach `recall` for pairs right at
    the threshold, with higher recall for closer pairs; a `recall` of 1 finds every pair.

    Rows are validated by `select_valid_vectors`. A row whose vector is null, zero, non-finite or of the wrong dimension
    has no links and is kept. The same applies to a row with a null ID, whose `component_id` is null. Rows sharing an ID
    count as one vector and get the same result. Other columns are ignored, and empty input gives an empty result.
    """
    if not -1 < cosine < 1:
        raise ValueError("the least cosine must lie between -1 and 1")
    vectors, dimension, _ = select_valid_vectors(embeddings, id_column, vector_column)
    # Two hashes form a 128-bit join key, small enough to broadcast for heavily duplicated vectors.
    join_keys = {"key": xxhash64("vector"), "check": xxhash64(lit(1), "vector")}
    vectors = vectors.withColumns(join_keys)
    distinct = checkpoint_and_cleanup(
        vectors.groupBy(*join_keys, "vector").agg(
            F.min("id").alias("id"), count("*").alias("count")
        )
    )
    block_links = embeddings.sparkSession.createDataFrame([], _LINKS_SCHEMA)
    if distinct_count := distinct.count():
        sample = bounded_sample(
            distinct.select("id", "vector"), "id", distinct_count, sample_rows
        ).toArrow()
        num_lists = max(
            min(math.isqrt(distinct_count) // 2, len(sample) // _SAMPLE_ROWS_PER_LIST),
            1,
        )
        quantizer = Quantizer(
            normalize_rows(to_scaled_matrix(sample["vector"], dimension)),
            num_lists,
            cosine,
            recall,
            seed,
        )
        partitioner = CellPartitioner(
            embeddings.sparkSession, num_lists, distinct_count, dimension, tile_rows
        )
        block_links = checkpoint_and_cleanup(
            _linked(
                distinct.drop(*join_keys), quantizer, partitioner, dimension, cosine
            )
        )

    components = connected_components(
        block_links.select("id", "root").toDF("a", "b")
    ).toDF("id", "component_id")
    link_counts = block_links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(link_counts.hint("merge"), "id", "left").join(
        components.hint("merge"), "id", "left"
    )
    groups = groups.select(
        *join_keys,
        (coalesce("links", lit(0)) + col("count") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    results = salted_join(
        vectors.drop("vector"), groups, list(join_keys), col("id"), counts=distinct
    )
    rows = embeddings.select(column(id_column).cast("long").alias("id")).join(
        results.hint("merge"), "id", "left"
    )
    component_id = coalesce("component_id", "id")
    return rows.select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _linked(
    vectors: DataFrame,
    quantizer: Quantizer,
    partitioner: CellPartitioner,
    dimension: int,
    cosine: float,
) -> DataFrame:
    """Return the link count (`links`, including duplicates) and local component `root` per vector and block."""
    broadcast_quantizer = Shared(vectors.sparkSession, lambda: quantizer)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        unit_vectors = normalize_rows(to_scaled_matrix(batch["vector"], dimension))
        list_ids, codes, errors = broadcast_quantizer.get().encode(unit_vectors)
        probe_assignments = partitioner.visits(
            broadcast_quantizer.get().probed_lists(unit_vectors, list_ids)
        )
        return {
            "home": list_ids,
            "codes": RaggedArray.of_matrix(codes).to_binary(),
            "error": errors,
            "visits": probe_assignments,
        }

    def find_links(block: pa.Table, tiles: Iterator[Tile]) -> Columns:
        return _link_block(block, tiles, broadcast_quantizer.get(), dimension, cosine)

    schema = "home int, codes binary, error float, visits array<array<int>>"
    encoded = checkpoint_and_cleanup(
        with_computed_columns(vectors, encode_batch, schema, vector=col("vector"))
    )
    return partitioner.compare(
        encoded.withColumn("visits", array(array("home"))),
        encoded,
        find_links,
        _LINKS_SCHEMA,
    )


def _link_block(
    block: pa.Table,
    tiles: Iterator[Tile],
    quantizer: Quantizer,
    dimension: int,
    cosine: float,
) -> Columns:
    ids, list_ids, errors, weights = (
        block[name].to_numpy() for name in ("id", "home", "error", "count")
    )
    vectors = to_scaled_matrix(block["vector"], dimension)
    codes = RaggedArray.of_binary(block["codes"]).values.reshape(len(ids), -1)
    unit_vectors = normalize_rows(vectors)
    link_counts = np.zeros(len(ids), np.int64)
    forest = [np.empty((2, 0), np.int64)]
    for cell, members, probes in tiles:
        candidates = quantizer.may_be_near(
            unit_vectors[probes], cell, codes[members], errors[members]
        )
        # Two vectors in the same list probe each other, so count the pair in one direction only.
        candidates &= (list_ids[probes] != cell) | (ids[probes] < ids[members, None])
        member_mask = candidates.any(axis=1)
        probe_mask = candidates.any(axis=0)
        members = members[member_mask]
        probes = probes[probe_mask]
        candidates = candidates[member_mask][:, probe_mask]
        member_idx, probe_idx = np.nonzero(
            candidates
            & _meets_cosine_threshold(vectors[members], vectors[probes], cosine)
        )
        np.add.at(link_counts, members[member_idx], weights[probes[probe_idx]])
        np.add.at(link_counts, probes[probe_idx], weights[members[member_idx]])
        nodes = np.concatenate([members, probes])
        roots = nodes[
            local_connected_components(len(nodes), member_idx, probe_idx + len(members))
        ]
        forest.append(np.stack([nodes, roots])[:, nodes != roots])
    roots = ids[local_connected_components(len(ids), *np.concatenate(forest, axis=1))]
    return {
        "id": ids[link_counts > 0],
        "root": roots[link_counts > 0],
        "links": link_counts[link_counts > 0],
    }


def _meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a mask of pairs with similarity >= `cosine`. Borderline pairs are recomputed so that all tiles agree."""
    similarities = normalize_rows(left) @ normalize_rows(right).T
    borderline = np.nonzero(np.abs(similarities - cosine) < _COSINE_TOLERANCE)
    similarities[borderline] = pair_cosines(left, right, *borderline)
    return similarities >= cosine
