"""Joins and aggregations that keep task sizes bounded under key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    sequence,
    xxhash64,
)

from feedscope.execution import with_join_hint
from feedscope.llm.tasks import get_shuffle_partitions, checkpoint_and_cleanup

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 64


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: Column,
    *,
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` table with one row per key, salting hot keys to spread their rows across tasks.

    `counts` optionally supplies a precomputed row `count` per key. Only the `MAX_HOT_KEYS` most frequent keys
    are salted and broadcast; any other key accounts for less than 1 / `MAX_HOT_KEYS` of the rows. `salt_by` is
    an expression that varies among rows with the same key. `how` is "inner" or "left".
    """
    counts = df.groupBy(*keys).count() if counts is None else counts
    n_salts = least(
        ceil(col("count") / ROWS_PER_SALT), lit(get_shuffle_partitions(df))
    ).alias("_salts")
    hot_keys = (
        counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(checkpoint_and_cleanup(hot_keys.select(*keys, n_salts)))
    n_salts = coalesce("_salts", lit(1))
    df = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), n_salts)
    )
    lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        df.drop("_salts")
        .join(lookup.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def most_frequent(counts: DataFrame, limit: int, by: str | None = None) -> DataFrame:
    """Return at most `limit` rows with the highest `count` per `by` group, without sorting the group's rows.

    Counts are bucketed on a log2 scale in steps of 0.25, and each bucket is kept or dropped as a whole.
    """
    keys = [by] if by else []
    bucketed = counts.withColumn("grade", floor(4 * log2("count")))
    cumulative_rows = F.sum("rows").over(
        Window.partitionBy(*keys).orderBy(desc("grade"))
    )
    buckets = (
        bucketed.groupBy(*keys, "grade")
        .agg(count("*").alias("rows"))
        .withColumn("kept", cumulative_rows)
    )
    top_buckets = with_join_hint(
        buckets.filter(col("kept") <= limit).select(*keys, "grade")
    )
    return bucketed.join(top_buckets, [*keys, "grade"], "left_semi").select(
        counts.columns
    )


def bounded_sample(df: DataFrame, key: str, total_rows: int, limit: int) -> DataFrame:
    """Sample at most `limit` rows by hashing `key`, so the result does not depend on partitioning."""
    hash_fraction = pmod(xxhash64(key, lit("sample")), lit(2**53)) / 2**53
    # Pre-filter so that each task does not send `limit` rows to the final sort.
    return (
        df.filter(hash_fraction * total_rows <= 2 * limit + 100)
        .orderBy(hash_fraction, key)
        .limit(limit)
    )
