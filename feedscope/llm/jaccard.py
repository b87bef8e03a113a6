"""Exact Jaccard self-join on word shingles using adaptive prefix filtering, returning connected components.

1. Count frequent shingles, so that boilerplate sorts to the end of a document and stays out of its prefix.
2. Choose each document's prefix length from its estimated candidate cost (see `prefix_filter`). A document is a
   candidate only if its prefix shares enough shingles with other prefixes to reach the threshold.
3. Bucket documents by shared shingle, keyed by the smallest id of a document that indexes it. Every similar pair
   shares a bucket, while documents with many shingles in common land in only a few buckets.
4. Self-join each block of documents with the same prefix filter, now ordered by exact counts, and verify
   candidates against the full sets. Each task returns a spanning forest rather than all pairs.
5. Split large buckets into random blocks first, which connects a cluster of duplicates in linear time. Then
   compare only the still unconnected pairs in tiles, so that no edge between components is missed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedscope.execution import with_join_hint
from feedscope.llm.arrays import mix64
from feedscope.llm.components import connected_components
from feedscope.llm.prefix_filter import (
    JaccardThreshold,
    select_adaptive_prefixes,
    build_shingle_sets,
    find_spanning_edges,
)
from feedscope.llm.skew import most_frequent, salted_join
from feedscope.llm.tasks import (
    Columns,
    Shared,
    column,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    split_batch,
    checkpoint_and_cleanup,
    sanitize_utf8,
)

MAX_FREQUENT_SHINGLES = 1_000_000
BLOCK_SHINGLES = 400_000

# Fixed per-document weight, added to its shingle count. This also bounds the number of documents per block.
_DOCUMENT_WEIGHT = 500
# Random block size bounds: a block needs several documents to find any edges, but gains nothing from being large.
_FEWEST_DEALT, _MOST_DEALT = 4, 48
_SHINGLES_PER_COUNT = 3_000_000


def find_jaccard_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each input row's integer id, `n_shingles` and `component_id`, the smallest id in its component.

    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents are connected if the Jaccard
    similarity of their shingle sets is at least `similarity`. Null texts and texts without words never match.
    Rows with a null id never match either, and get a null `component_id`. Rows that share an id are treated as one
    document, which can match on any of its texts. Other columns are ignored, and empty input gives an empty result.
    `block_shingles` controls how much data a task holds at a time; it does not affect the result.
    """
    threshold = JaccardThreshold(similarity)
    texts = docs.select(
        column(id_column).cast("long").alias("id"),
        sanitize_utf8(text_column).alias("text"),
    )
    prefixes = checkpoint_and_cleanup(
        _compute_prefixes(
            texts,
            _count_frequent_shingles(texts, shingle_words),
            shingle_words,
            threshold,
        )
    )
    members = checkpoint_and_cleanup(
        _prune_bucket_members(_assign_buckets(prefixes), threshold, block_shingles)
    )
    candidates = checkpoint_and_cleanup(
        texts.join(members.select("id").hint("merge"), "id", "left_semi")
    )

    def find_block_edges(blocks: DataFrame) -> DataFrame:
        return checkpoint_and_cleanup(
            _join_blocks(blocks, candidates, shingle_words, threshold, block_shingles)
        )

    edges = find_block_edges(_assign_random_blocks(members))
    components = connected_components(edges)
    tiles = _build_unconnected_tiles(
        members.filter("blocks > 1"), components, block_shingles
    )
    if tiles is not None and not (tile_edges := find_block_edges(tiles)).isEmpty():
        components = connected_components(edges.union(tile_edges))
    labelled = prefixes.select("id", "n_shingles").join(
        components.toDF("id", "component").hint("merge"), "id", "left"
    )
    component_id = coalesce("component", "id").alias("component_id")
    return labelled.select(col("id").alias(id_column), "n_shingles", component_id)


class _ShingleFrequencies:
    """Lookup of frequent shingle counts. A bitmap of leading hash bits skips the binary search for most misses."""

    _SHIFT = np.uint64(40)

    def __init__(self, shingles: np.ndarray, counts: np.ndarray):
        order = np.argsort(shingles)
        self._shingles = shingles[order]
        self._counts = counts[order]
        self._may_be_frequent = np.zeros(2**24, bool)
        self._may_be_frequent[shingles >> self._SHIFT] = True

    def of(self, shingles: np.ndarray) -> np.ndarray:
        counts = np.ones(len(shingles), np.int64)
        candidates = np.flatnonzero(self._may_be_frequent[shingles >> self._SHIFT])
        indices = np.searchsorted(self._shingles, shingles[candidates], "right") - 1
        counts[candidates] = np.where(
            self._shingles[indices] == shingles[candidates], self._counts[indices], 1
        )
        return counts


def _count_frequent_shingles(
    texts: DataFrame, shingle_words: int
) -> Shared[_ShingleFrequencies]:
    """Broadcast approximate counts of frequent shingles. They affect only speed, as any shingle order is exact."""

    def count_duplicates(buffer: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.sort(np.concatenate(buffer))
        duplicates, counts = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        return pa.record_batch(
            {"shingle": duplicates.view(np.int64), "count": counts + 1}
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in split_batch(batch):
                buffer.append(build_shingle_sets(chunk["text"], shingle_words).values)
                if sum(map(len, buffer)) >= _SHINGLES_PER_COUNT:
                    yield count_duplicates(buffer)
                    buffer = []
        if buffer:
            yield count_duplicates(buffer)

    counts = texts.select("text").mapInArrow(count_shingles, "shingle long, count long")
    counts = checkpoint_and_cleanup(
        counts.groupBy("shingle").agg(F.sum("count").alias("count")).filter("count > 2")
    )
    table = most_frequent(counts, MAX_FREQUENT_SHINGLES).toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    return Shared(
        texts.sparkSession, _ShingleFrequencies, shingles, table["count"].to_numpy()
    )


def _compute_prefixes(
    texts: DataFrame,
    counts: Shared[_ShingleFrequencies],
    shingle_words: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Compute each text's `prefix` and `matches`, the prefix overlap required by the smallest possible similar text.

    The first shingle shared with a similar text comes before `probe_end`, and before `index_end` if that text
    is at least as large.
    """

    def select_prefixes(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], shingle_words)
        prefixes, index_lengths, matches = select_adaptive_prefixes(
            sets, counts.get().of(sets.values), threshold
        )
        return {
            "id": batch["id"],
            "n_shingles": sets.lengths,
            "checksum": sets.holding(mix64(sets.values).view(np.int64)).sums(),
            "prefix": pa.LargeListArray.from_arrays(
                prefixes.offsets, prefixes.values.view(np.int64)
            ),
            "index_end": index_lengths - matches + 1,
            "probe_end": prefixes.lengths - matches + 1,
            "matches": threshold.least_matches(
                threshold.overlap_with_any(sets.lengths)
            ),
        }

    schema = "id long, n_shingles long, checksum long, prefix array<long>, index_end int, probe_end int, matches int"
    return map_batches(texts, select_prefixes, schema)


def _assign_buckets(prefixes: DataFrame) -> DataFrame:
    """Return one row per document and `bucket`, for documents whose prefix overlaps enough with other prefixes.

    A document's first `unshared` shingles appear in no similar document. `smallest` and `largest` are its minimum
    and maximum set sizes, which differ only when several texts share an id.
    """
    prefixes = prefixes.filter("id IS NOT NULL")
    postings = prefixes.select(
        "id", "index_end", "probe_end", posexplode("prefix").alias("place", "shingle")
    )
    min_indexed_id = F.min(when(col("place") < col("index_end"), col("id")))
    shared = postings.groupBy("shingle").agg(
        min_indexed_id.alias("bucket"), F.count("*").alias("count")
    )
    shared = checkpoint_and_cleanup(shared.filter("count > 1"))
    probes = postings.selectExpr(
        "shingle", "id", "if(place < probe_end, place, NULL) AS early_place"
    )
    matched = salted_join(
        probes, shared.drop("count"), ["shingle"], col("id"), counts=shared
    )
    matched = matched.groupBy("id").agg(
        expr("count(*) AS matched"),
        expr("collect_set(nvl2(early_place, bucket, NULL)) AS buckets"),
        expr("min(nvl2(bucket, early_place, NULL)) AS unshared"),
    )
    doc_stats = prefixes.groupBy("id").agg(
        F.min("matches").alias("matches"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.sum(col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        when(F.min("checksum") == F.max("checksum"), F.min("checksum"))
        .otherwise(col("id"))
        .alias("checksum"),
    )
    candidates = matched.join(doc_stats.hint("merge"), "id").filter(
        "matched >= matches"
    )
    return checkpoint_and_cleanup(
        candidates.withColumn("bucket", explode("buckets")).drop(
            "buckets", "matched", "matches"
        )
    )


def _prune_bucket_members(
    members: DataFrame, threshold: JaccardThreshold, block_shingles: int
) -> DataFrame:
    """Drop members that cannot match even their bucket's smallest set, and add the number of random `blocks`."""
    count = F.count("*")
    n_blocks = least(
        greatest(F.sum("weight") / block_shingles, count / _MOST_DEALT),
        count / _FEWEST_DEALT,
    )
    buckets = members.groupBy("bucket").agg(
        count.alias("count"),
        ceil(n_blocks).alias("blocks"),
        F.min("smallest").alias("partner_size"),
    )
    members = salted_join(
        members, buckets.filter("count > 1"), ["bucket"], col("id"), counts=buckets
    )
    can_match = threshold.is_met(
        col("largest") - col("unshared"), col("largest") + col("partner_size")
    )
    return members.filter(can_match).select(
        "bucket", "id", "weight", "checksum", "blocks"
    )


def _random_block_id(n_blocks: Column | str, deal: int = 0) -> Column:
    return pmod(xxhash64("id", "bucket", lit(deal)), n_blocks)


def _assign_random_blocks(members: DataFrame) -> DataFrame:
    """Assign each small bucket to one block, and hash-partition large ones twice so overlapping blocks connect.

    A cluster of duplicates recurs in several large buckets, so each document is assigned only in its largest one.
    """
    small_members = (
        members.filter("blocks = 1").drop("checksum").withColumn("number", lit(0))
    )
    largest_buckets = (
        members.filter("blocks > 1")
        .groupBy("id")
        .agg(F.max(struct("blocks", "bucket", "weight")).alias("of"))
    )
    block_ids = array(
        _random_block_id("blocks"), col("blocks") + _random_block_id("blocks", deal=1)
    )
    assigned = small_members.unionByName(
        largest_buckets.select("id", "of.*").withColumn("number", explode(block_ids))
    )
    return assigned.select(
        xxhash64("bucket", "number").alias("block"),
        "id",
        "weight",
        col("id").alias("label"),
    )


def _build_unconnected_tiles(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame | None:
    """Build tiles covering all pairs in each bucket. Pairs within its largest component by weight may be skipped."""
    members = members.join(components.toDF("id", "label").hint("merge"), "id", "left")
    # Deduplicate connected documents with identical shingle sets, keeping one representative.
    duplicate_groups = members.groupBy(
        "bucket", coalesce("label", "id").alias("label"), "checksum", "weight"
    )
    members = checkpoint_and_cleanup(duplicate_groups.agg(F.min("id").alias("id")))
    weights = members.groupBy("bucket", "label").agg(F.sum("weight").alias("weight"))
    layouts = weights.groupBy("bucket").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        ceil(F.max("weight") / block_shingles).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "other_blocks"
        ),
    )
    layouts = checkpoint_and_cleanup(layouts.filter("other_blocks > 0"))
    if not (n_buckets := layouts.count()):
        return None
    in_core = col("label") == col("core")
    n_other_blocks = col("other_blocks")
    block_id = when(
        in_core, n_other_blocks + _random_block_id("core_blocks")
    ).otherwise(_random_block_id(n_other_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_core, n_other_blocks).otherwise(n_other_blocks + col("core_blocks"))
        - 1,
    )
    tiled = members.join(with_join_hint(layouts, n_buckets), "bucket").withColumn(
        "partner", explode(paired_blocks)
    )
    tile_id = xxhash64(
        "bucket", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return tiled.select(tile_id.alias("block"), "id", "weight", "label")


def _join_blocks(
    blocks: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: JaccardThreshold,
    block_shingles: int,
) -> DataFrame:
    """Return spanning edges `(a, b)` within each block. Small blocks are pooled, which can only add valid edges."""
    total_weight = blocks.agg(F.sum("weight")).first()[0] or 0
    n_pools = max(
        math.ceil(4 * total_weight / block_shingles), 4 * get_shuffle_partitions(blocks)
    )
    pooled = blocks.groupBy("id", "label").agg(
        collect_set(pmod("block", lit(n_pools))).alias("pools")
    )
    pooled_texts = texts.join(pooled.hint("merge"), "id").select(
        explode("pools").alias("pool"), "id", "label", "text"
    )

    def join_pool(pool: pa.Table) -> Columns:
        pairs = find_spanning_edges(
            build_shingle_sets(pool["text"], shingle_words),
            pool["label"].to_numpy(),
            threshold,
        )
        return dict(zip("ab", pool["id"].to_numpy()[pairs.T]))

    return map_groups(pooled_texts, ["pool"], join_pool, "a long, b long")
