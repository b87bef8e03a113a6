"""Join vectors to the members of the index cells they probe, while minimizing shuffle.

Consecutive cells are grouped into a shard (the `shelf` column), and a vector is shuffled once per shard, no matter
how many of the shard's cells it is assigned to. An oversized shard is split on both sides of the join into a grid of
blocks. A task loads one block and processes it in tiles, so the shuffle size depends on what fits in memory, and
the size of each matrix multiplication on what fits in the CPU cache.
"""

import math
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from feedscope.execution import with_join_hint, get_parallelism
from feedscope.llm.arrays import RaggedArray, to_contiguous
from feedscope.llm.tasks import Columns, map_groups

# Number of vector components per side of a block, and number of vectors per side of a tile.
BLOCK_VALUES = 2**21
TILE_ROWS = 1024


class Tile(NamedTuple):
    """A subset of one cell's members and probes, as row indices into a block."""

    cell: int
    members: np.ndarray
    probes: np.ndarray


class CellPartitioner:
    """Shards an index of `cells` cells and `entries` total entries, so shards fill about half a block and use all cores."""

    def __init__(
        self,
        spark: SparkSession,
        cells: int,
        entries: int,
        dimension: int,
        tile_rows: int,
    ):
        self._block_rows = max(BLOCK_VALUES // dimension, tile_rows)
        self._tile_rows = tile_rows
        self._width = math.ceil(
            cells / max(2 * entries / self._block_rows, get_parallelism(spark))
        )

    def visits(self, cells: RaggedArray) -> pa.Array:
        """Group each vector's cell ids, which must be in ascending order, into one list per shard."""
        starts = np.flatnonzero(
            (np.diff(cells.values // self._width, prepend=0) != 0)
            | (cells.places() == 0)
        )
        cells_by_shard = RaggedArray(cells.values, np.append(starts, len(cells.values)))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(starts, cells.offsets), cells_by_shard.to_lists()
        )

    def compare(
        self,
        members_df: DataFrame,
        probes_df: DataFrame,
        reduce_fn: Callable[[pa.Table, Iterator[Tile]], Columns],
        schema: str,
    ) -> DataFrame:
        """Pair each cell's probes with its members, covering each of the cell's pairs in exactly one tile.

        Both DataFrames must have the same columns, including a unique `id` and `visits`. `reduce_fn(block, tiles)`
        reduces a block to rows matching `schema`, so the pairs are never materialized as rows.
        """
        is_probe = col("is_probe")
        tile_rows = self._tile_rows
        df = members_df.withColumn("is_probe", lit(False)).unionByName(
            probes_df.withColumn("is_probe", lit(True))
        )
        df = df.withColumn("cells", explode("visits")).drop("visits")
        df = df.withColumn("shelf", expr(f"cells[0] div {self._width}"))
        grid_sizes_df = df.groupBy("shelf").agg(
            ceil(count_if(~is_probe) / self._block_rows).alias("member_parts"),
            ceil(count_if(is_probe) / self._block_rows).alias("probe_parts"),
        )
        df = df.join(
            with_join_hint(grid_sizes_df.filter("member_parts > 1 OR probe_parts > 1")),
            "shelf",
            "left",
        )
        for side, is_current_side in (("member", ~is_probe), ("probe", is_probe)):
            num_parts = greatest(f"{side}_parts", lit(1))
            part_ids = when(
                is_current_side, array(pmod(xxhash64("id"), num_parts))
            ).otherwise(sequence(lit(0), num_parts - 1))
            df = df.withColumn(f"{side}_part", explode(part_ids))
        block_id = expr("member_part * greatest(probe_parts, 1) + probe_part")
        df = df.withColumn("block", block_id).drop(
            "member_part", "member_parts", "probe_part", "probe_parts"
        )

        def reduce_block(block: pa.Table) -> Columns:
            block = block.combine_chunks()
            return reduce_fn(block.drop_columns("cells"), _iter_tiles(block, tile_rows))

        return map_groups(
            df, ["shelf", "block"], reduce_block, schema, turn=expr("shelf + block")
        )


def _iter_tiles(block: pa.Table, tile_rows: int) -> Iterator[Tile]:
    cell_lists = to_contiguous(block["cells"])
    is_probe = block["is_probe"].to_numpy()
    cell_ids = cell_lists.flatten().to_numpy()
    row_indices = pc.list_parent_indices(cell_lists).to_numpy()
    cells, counts = np.unique(cell_ids, return_counts=True)
    rows_by_cell = RaggedArray.of_lengths(
        row_indices[np.argsort(cell_ids, kind="stable")], counts
    )
    for i, cell in enumerate(cells.tolist()):
        probe_mask = is_probe[rows_by_cell[i]]
        members = rows_by_cell[i][~probe_mask]
        probes = rows_by_cell[i][probe_mask]
        for member_start, probe_start in product(
            range(0, len(members), tile_rows), range(0, len(probes), tile_rows)
        ):
            yield Tile(
                cell,
                members[member_start : member_start + tile_rows],
                probes[probe_start : probe_start + tile_rows],
            )
