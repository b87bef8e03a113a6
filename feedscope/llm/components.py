"""Connected components by iterative local graph contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, xxhash64

from feedscope.execution import with_join_hint
from feedscope.llm.arrays import mix64
from feedscope.llm.skew import salted_join
from feedscope.llm.tasks import Columns, map_groups, checkpoint_and_cleanup

EDGES_PER_GROUP = 500_000


def connected_components(
    edges: DataFrame, arcs_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return `(node, component)` for each node in an edge list with long columns `a` and `b`, ignoring self-loops.

    A component's ID is its smallest node ID. Each iteration partitions the edges into groups of about
    `arcs_per_group`, contracts each group's local components to single nodes, and continues with the remaining edges.
    An iteration removes a constant fraction of the nodes on average, regardless of graph diameter or node degrees.
    """
    levels = []
    edges = checkpoint_and_cleanup(edges.select("a", "b").filter("a <> b"))
    while edge_count := edges.count():
        roots = checkpoint_and_cleanup(
            _find_local_roots(edges, edge_count, arcs_per_group, seed=len(levels))
        )
        levels.append(roots.filter("root = leader").select("node", "leader"))
        edges = roots.filter("root <> leader").select(
            col("root").alias("a"), col("leader").alias("b")
        )
        edges = checkpoint_and_cleanup(edges.distinct())
    if not levels:
        return edges.toDF("node", "component")
    labels = levels.pop()
    for level in reversed(levels):
        merged = salted_join(
            level, labels.toDF("leader", "top"), ["leader"], col("node"), how="left"
        )
        labels = checkpoint_and_cleanup(
            merged.select("node", coalesce("top", "leader").alias("leader"))
        )
    components = checkpoint_and_cleanup(
        labels.groupBy("leader").agg(
            F.min("node").alias("component"), count("*").alias("count")
        )
    )
    labeled_nodes = salted_join(
        labels, components.drop("count"), ["leader"], col("node"), counts=components
    )
    return checkpoint_and_cleanup(labeled_nodes.select("node", "component"))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def _find_local_roots(
    edges: DataFrame, edge_count: int, arcs_per_group: int, seed: int
) -> DataFrame:
    """Return `(node, root, leader)`: each node's distinct roots across groups, with the smallest as `leader`."""
    arcs = edges.toDF("node", "other").union(edges.select("b", "a"))
    arcs_per_salt = max(arcs_per_group // 4, 1)
    skewed_nodes = (
        arcs.groupBy("node")
        .agg(ceil(count("*") / arcs_per_salt).alias("parts"))
        .filter("parts > 1")
    )
    salt = pmod(xxhash64("other"), coalesce("parts", lit(1)))
    group = pmod(
        xxhash64("node", salt, lit(seed)),
        lit(math.ceil(2 * edge_count / arcs_per_group)),
    )
    arcs = arcs.join(
        with_join_hint(skewed_nodes, 2 * edge_count // arcs_per_salt), "node", "left"
    )
    arcs = arcs.select("node", "other", group.alias("group"))

    def contract_group(arcs: pa.Table) -> Columns:
        endpoints = np.concatenate([arcs["node"].to_numpy(), arcs["other"].to_numpy()])
        # Pick roots by a random priority shared by all groups. Picking by ID would barely shrink a sorted chain.
        priority = mix64(endpoints.view(np.uint64) + np.uint64(seed * 0x9E3779B9))
        _, first_indices, local_ids = np.unique(
            priority, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        return {
            "node": nodes,
            "root": nodes[
                local_connected_components(len(nodes), *np.split(local_ids, 2))
            ],
        }

    roots = (
        map_groups(arcs, ["group"], contract_group, "node long, root long")
        .repartition("node")
        .distinct()
    )
    return roots.withColumn("leader", F.min("root").over(Window.partitionBy("node")))
