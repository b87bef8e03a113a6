"""Running NumPy code in Spark tasks: batches of bounded size, models shared by tasks, and stored steps."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedscope.execution import materialize
from feedscope.llm.arrays import prefix_sums

BATCH_BYTES = 2 * 2**20
MAX_SHARED_BYTES = 256 * 2**20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Model = TypeVar("Model")
Columns = Mapping[str, pa.Array | np.ndarray | list]


class Shared(Generic[Model]):
    """A model that each Python worker builds once from broadcast arguments and keeps, caches included, across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., Model], *arguments: object
    ):
        recipe = cloudpickle.dumps(partial(build, *arguments))
        if len(recipe) > MAX_SHARED_BYTES:
            raise ValueError(
                f"a model of {len(recipe):,} bytes is too large to broadcast"
            )
        self._slot = spark.sparkContext.broadcast({"recipe": recipe})

    def get(self) -> Model:
        slot = self._slot.value
        if "model" not in slot:
            slot["model"] = pickle.loads(slot["recipe"])()
        return slot["model"]


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` in shared storage, and let Spark free the shuffle files behind it at once.

    They would otherwise stay on the executors' disks until a garbage collection happens to run.
    """
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)


def column(name: str) -> Column:
    """The column of exactly this name, even if it holds dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str) -> Column:
    """A text column in which bytes that are not UTF-8 are replaced by U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """The columns of `df` that clash with none of `names`."""
    taken = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in taken]


def pack_row(df: DataFrame) -> Column:
    """All columns of `df` in the one struct `row`, where no working column can clash with them."""
    return struct(*columns_except(df)).alias("row")


def unpack_row_except(df: DataFrame, *names: str) -> list[Column]:
    """Unpack `as_row(df)`, without the columns that clash with `names`."""
    taken = {name.lower() for name in names}
    return [
        col("row")[name].alias(name) for name in df.columns if name.lower() not in taken
    ]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Named columns in the order and with the types of `schema`."""
    given = [(columns[field.name], field.type) for field in schema]
    arrays = [
        values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
        for values, kind in given
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices with at most `BATCH_BYTES` of strings and binaries, or else a single row."""
    sizes = np.zeros(len(batch), np.int64)
    for array in batch.columns:
        if array.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(array).fill_null(0).to_numpy()
    totals, start = prefix_sums(sizes), 0
    while start < len(batch):
        end = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] + BATCH_BYTES, "right")) - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def map_batches(
    df: DataFrame, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """The rows that `compute` makes of each small batch of `df`."""
    target = ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                to_record_batch(compute(part), target) for part in split_batch(batch)
            )

    run.__name__ = compute.__name__
    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
    *,
    turn: Column | None = None,
) -> DataFrame:
    """The rows that `compute` makes of each group, whose size the caller has bounded.

    The work on a group is large for its bytes, so Spark is kept from merging partitions by their size.
    Where groups are about as few as tasks, hashing leaves some tasks several and others none. With a `turn`, a
    number that is the same for all rows of a group, they are dealt to the tasks in that order instead.
    """
    target = ddl_to_arrow_schema(schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(compute(group), target)])

    run.__name__ = compute.__name__
    tasks = get_shuffle_partitions(df)
    if turn is None:
        return df.repartition(tasks, *keys).groupBy(*keys).applyInArrow(run, schema)
    dealt = df.withColumn("_task", pmod(turn, lit(tasks)).cast("int")).repartitionById(
        tasks, col("_task")
    )
    return dealt.groupBy("_task", *keys).applyInArrow(run, schema)


def compute_columns(
    compute: Callable[[pa.RecordBatch], Columns], schema: str, **inputs: Column
) -> Column:
    """For a `select`: the columns of `schema`, which `compute` derives row for row from batches of `inputs`.

    Only the inputs travel to Python. Unpacking through `inline` keeps Spark from repeating the call for a filter.
    """
    target = ddl_to_arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in map(pa.RecordBatch.from_struct_array, batches):
            yield from (
                to_record_batch(compute(part), target).to_struct_array()
                for part in split_batch(batch)
            )

    run.__name__ = compute.__name__
    arguments = struct(*(value.alias(name) for name, value in inputs.items()))
    return inline(F.array(arrow_udf(run, schema)(arguments)))


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Column,
) -> DataFrame:
    """Add `computed` columns to every row. They replace columns of the same names."""
    return df.select(
        *columns_except(df, *StructType.fromDDL(schema).names),
        compute_columns(compute, schema, **inputs),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
