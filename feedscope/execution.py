"""Helpers for shared intermediate storage, size-checked broadcast joins and concurrent actions."""

import logging
import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 500_000

# Compressed input expands to many times its size in a hash table or a sort.
INPUT_BYTES_PER_TASK = 16 * 2**20
# Shuffle metadata grows quadratically with the task count, so this cap is exceeded only if the session configures more.
MAX_TASKS = 20_000
# For a source without size statistics, Spark assumes 2**63 bytes and scales that by the row width.
_UNKNOWN_SIZE = 2**53

Result = TypeVar("Result")

_log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: that of `spark.checkpoint.dir`, or else one in the SQL warehouse."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/feedscope-checkpoints"
        if shared_dir.startswith("file:") and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, requested: str | None) -> str:
    """Return the requested directory, or a new path in shared storage if none is given."""
    if requested:
        return str(requested).rstrip("/")
    output_dir = f"{get_shared_dir(spark)}/feedscope-{uuid.uuid4().hex}"
    _log.info("no output folder was given; storing results in %s", output_dir)
    return output_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage, so it can be reused without rescanning logs and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def with_join_hint(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a join hint to a narrow DataFrame: broadcast if it has few enough rows, otherwise sort-merge.

    Spark cannot estimate the size of aggregated or exploded data, so the DataFrame is checkpointed and counted
    first, unless the caller passes an upper bound on the row count as `rows`.
    """
    if rows is None:
        df = materialize(df)
        rows = df.count()
    return broadcast(df) if rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses all cores. With dynamic allocation, an idle cluster reports only a few cores."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _is_local(spark)
        else max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores. Use for small but compute-heavy data that Spark would process in a single task."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count proportional to Spark's size estimate for `df`, with at least one per core.

    Does not trigger a job. Falls back to the session's shuffle partition count if no estimate is available.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_bytes = (
        _UNKNOWN_SIZE
        if df.isStreaming
        else int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    target_partitions = (
        math.ceil(size_bytes / INPUT_BYTES_PER_TASK)
        if size_bytes < _UNKNOWN_SIZE
        else shuffle_partitions
    )
    return max(
        spark.sparkContext.defaultParallelism,
        min(target_partitions, max(MAX_TASKS, shuffle_partitions)),
    )


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group, and wait for all of them to finish."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
