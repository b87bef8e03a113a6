"""A keyed Parquet table that supports streaming upserts without a full rewrite on every batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructField, StructType

from feedscope.execution import with_join_hint
from feedscope.sources import files
from feedscope.sources.schemas import BIGINT

BATCHES_PER_SNAPSHOT = 8

_MARKER = "_batch_"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table: most batches write only changed rows, and every eighth compacts them into a snapshot.

    Batches rotate through a ring buffer of directories that holds two snapshot cycles. This bounds storage and
    ensures that a new or replayed batch never overwrites a directory it reads from. Keys must not be null.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows in `changes`, which must have one row per key. Batch ids are sequential from 0."""
        if self.last_batch() not in (batch_id - 1, batch_id):
            raise ValueError(
                f"{self.path} was not written by the stream that is now at batch {batch_id}"
            )
        df = changes.select(
            *self.schema.names, lit(batch_id).cast(BIGINT).alias("batch")
        )
        if batch_id > 0 and batch_id % BATCHES_PER_SNAPSHOT == 0:
            df = self._newest(
                self._stored(range(batch_id - BATCHES_PER_SNAPSHOT, batch_id)).union(df)
            )
        df.write.mode("overwrite").parquet(self._slot(batch_id))
        files.touch(self.spark, f"{self._slot(batch_id)}/{_MARKER}{batch_id}")

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the table as of a recent batch, defaulting to the last committed one."""
        end_id = self.last_batch() if batch_id is None else batch_id
        if end_id < 0:
            return self._stored(range(0)).drop("batch")
        snapshot_id = end_id - end_id % BATCHES_PER_SNAPSHOT
        df = self._stored(range(snapshot_id, snapshot_id + 1))
        if end_id > snapshot_id:
            changes = self._newest(self._stored(range(snapshot_id + 1, end_id + 1)))
            df = df.join(changes, list(self.key), "left_anti").unionByName(changes)
        return df.select(self.schema.names)

    def look_up(
        self, keys: DataFrame, batch_id: int, *, match_nulls: bool = False
    ) -> DataFrame:
        """Read the rows for `keys` as of `batch_id`. Other rows are filtered out before deduplication.

        With `match_nulls`, the join is null-safe, so an unexpected null key also matches its latest row.
        """
        versions = self._stored(
            range(max(batch_id - batch_id % BATCHES_PER_SNAPSHOT, 0), batch_id + 1)
        )
        keys_df = with_join_hint(keys.select(*self.key), keys.count())
        join_on = (
            [versions[name].eqNullSafe(keys_df[name]) for name in self.key]
            if match_nulls
            else list(self.key)
        )
        return self._newest(versions.join(keys_df, join_on, "left_semi")).select(
            self.schema.names
        )

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        markers = files.glob_paths(self.spark, self.path, f"*/{_MARKER}*")
        return max(
            (int(marker.name.removeprefix(_MARKER)) for marker in markers), default=-1
        )

    def _slot(self, batch_id: int) -> str:
        return f"{self.path}/slot-{batch_id % (2 * BATCHES_PER_SNAPSHOT):02d}"

    def _stored(self, batch_ids: range) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", BIGINT)])
        return self.spark.read.schema(schema).parquet(*map(self._slot, batch_ids))

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*versions.columns), "batch")
        return versions.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")
