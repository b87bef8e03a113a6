"""A Parquet table partitioned by event date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from feedscope.functions.dates import is_on_dates
from feedscope.sources import files
from feedscope.sources.schemas import conform, build_schema
from feedscope.sources.writers import rebalance_by, truncate_missing_partitions

_DAY_PREFIX = "event_date="


def collect_event_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct event dates in `df`. Dates have low cardinality, so they are safe to collect."""
    return sorted(
        row.event_date for row in df.select("event_date").distinct().collect()
    )


def day_partition_path(path: str, day: date) -> str:
    return f"{path}/{_DAY_PREFIX}{day}"


def list_partition_dates(
    spark: SparkSession, path: str, batch_id: int | None = None
) -> list[date]:
    """List a table's partition dates in ascending order, optionally only those written by `batch_id`."""
    pattern = f"{_DAY_PREFIX}????-??-??" + (
        "" if batch_id is None else f"/batch={batch_id}"
    )
    partitions = files.glob_paths(spark, path, pattern)
    return sorted(
        date.fromisoformat(partition.parts[0].removeprefix(_DAY_PREFIX))
        for partition in partitions
    )


@dataclass(frozen=True)
class DailyTable:
    """A date-partitioned table. All writes are idempotent, so they can be retried after a failure."""

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def open(cls, spark: SparkSession, path: str, schema: StructType) -> DailyTable:
        """Open the table at `path`, creating an empty one if it does not exist."""
        if files.glob_paths(spark, path, "*.parquet"):
            # Spark would ignore root-level files once a partition directory was added.
            raise ValueError(f"{path} holds a table that is not laid out by day")
        files.make_folder(spark, path)
        return cls(
            spark,
            path,
            build_schema(**{field.name: field.dataType for field in schema}),
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for `days` without listing files in the others."""
        paths = [self.path]
        if days is not None:
            existing_days = set(days).intersection(
                list_partition_dates(self.spark, self.path)
            )
            paths = [
                day_partition_path(self.path, day) for day in sorted(existing_days)
            ]
        return self.read_folders(paths)

    def read_folders(self, paths: Iterable[str]) -> DataFrame:
        """Read the given directories of the table."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite the date partitions present in `rows`, leaving the others unchanged."""
        self._writer(rows).mode("overwrite").parquet(self.path)

    def replace_day(self, day: date, rows: DataFrame) -> None:
        """Overwrite the partition for `day`, truncating it if `rows` is empty. Evaluates `rows` twice."""
        self.replace_days(rows)
        truncate_missing_partitions(rows, self.path, "event_date", [day])

    def add_missing_days(self, rows: DataFrame) -> None:
        """Write only the date partitions in `rows` that do not exist yet."""
        self.replace_days(
            rows.filter(~is_on_dates(list_partition_dates(self.spark, self.path)))
        )

    def add_missing_rows(self, rows: DataFrame, key: str) -> None:
        """Append rows whose `key` is not already in the target date partitions."""
        existing_df = self.read(collect_event_dates(rows)).filter(col(key).isNotNull())
        self._writer(rows.join(existing_df, key, "left_anti")).mode("append").parquet(
            self.path
        )

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own subpartition of each date. Do not mix with other write methods on a table.

        A replayed batch writes only the missing subpartitions. Files are immutable once visible, so the table
        can serve as a streaming source.
        """
        missing_df = rows.filter(
            ~is_on_dates(list_partition_dates(self.spark, self.path, batch_id))
        )
        self.replace_subfolders(missing_df, batch=lit(batch_id))

    def replace_subfolders(self, rows: DataFrame, **subpartitions: Column) -> None:
        """Partition `rows` by date and then by `subpartitions`, overwriting the matching subpartitions."""
        self._writer(rows, **subpartitions).mode("overwrite").parquet(self.path)

    def _writer(self, rows: DataFrame, **subpartitions: Column) -> DataFrameWriter:
        rebalanced_df = rebalance_by(
            conform(rows, self.schema, self.path), "event_date"
        )
        output_df = rebalanced_df.withColumns(subpartitions)
        return output_df.write.partitionBy("event_date", *subpartitions).option(
            "partitionOverwriteMode", "dynamic"
        )
