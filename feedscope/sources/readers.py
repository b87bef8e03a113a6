"""Batch and streaming readers for the input tables.

A data directory stores each table as `<name>.parquet`, either a single file or a directory. Pass
`catalog:<namespace>` instead to read tables from a Spark catalog, regardless of their format or database.

Event logs are returned with an `event_date` column. Large logs should be partitioned by it to enable
partition pruning, because Spark cannot skip Parquet row groups using a TIMESTAMP_NTZ filter.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from feedscope.functions.dates import Period
from feedscope.sources import files
from feedscope.sources.daily_table import day_partition_path, list_partition_dates
from feedscope.sources.schemas import (
    DATE,
    EVENTS,
    FEED,
    MESSAGES,
    TABLES,
    TIME,
    check_files,
    conform,
)

CATALOG_PREFIX = "catalog:"
FILES_PER_BATCH = 10_000

# Experiment or campaign IDs to analyze; None selects all.
Ids = Sequence[int] | None


def catalog_namespace(data_dir: str) -> str | None:
    """Return the catalog namespace in `data_dir`, or None if it is a directory path."""
    return (
        data_dir.removeprefix(CATALOG_PREFIX)
        if str(data_dir).startswith(CATALOG_PREFIX)
        else None
    )


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def conform_input(df: DataFrame, table: str) -> DataFrame:
    """Validate input from any source, such as a catalog table, and conform it to the schema the operators expect."""
    schema = TABLES[table]
    if table not in EVENTS:
        return conform(df, schema, table)
    if "event_date" in df.columns:
        return conform(
            df, StructType([*schema, StructField("event_date", DATE)]), table
        )
    return conform(df, schema, table).withColumn("event_date", col("time").cast("date"))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Fails on missing columns, but checks only one file of a directory."""
    if namespace := catalog_namespace(data_dir):
        return conform_input(spark.table(f"{namespace}.{table}"), table)
    return conform_input(spark.read.parquet(table_path(data_dir, table)), table)


def read_feed(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read feed views and likes, optionally filtered to `period`."""
    return _read_log(spark, data_dir, FEED, period)


def read_messages(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read sent messages, optionally filtered to `period`."""
    return _read_log(spark, data_dir, MESSAGES, period)


def read_logs(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs, optionally filtered to `period`."""
    return read_feed(spark, data_dir, period), read_messages(spark, data_dir, period)


def check_log_files(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> None:
    """Raise SchemaError if any file in either log is missing a column. A regular read checks only one file."""
    if catalog_namespace(data_dir):
        return
    for log in EVENTS:
        path = table_path(data_dir, log)
        if not files.is_file(spark, path):
            check_files(
                spark,
                _period_partition_paths(spark, data_dir, log, period) or [path],
                log,
            )


def read_experiments(
    spark: SparkSession, data_dir: str, ids: Ids = None, kind: str | None = None
) -> DataFrame:
    """Read the experiments table, optionally filtered by `ids` and `kind`."""
    return _filter_calendar(
        read_table(spark, data_dir, "experiments"), "experiment_id", ids, kind
    )


def read_campaigns(
    spark: SparkSession, data_dir: str, ids: Ids = None, kind: str | None = None
) -> DataFrame:
    """Read the marketing campaigns table, optionally filtered by `ids` and `kind`."""
    return _filter_calendar(
        read_table(spark, data_dir, "campaigns"), "campaign_id", ids, kind
    )


def latest_feed_date(spark: SparkSession, data_dir: str) -> date | None:
    """Return the feed's latest event date from its last partition, falling back to a full scan."""
    days = _list_log_dates(spark, data_dir, FEED)
    if days and not read_feed(spark, data_dir, Period(days[-1], days[-1])).isEmpty():
        return days[-1]
    return read_feed(spark, data_dir).agg(F.max("event_date")).first()[0]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's files as they arrive, using its declared schema."""
    # By default Spark ignores new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    if namespace := catalog_namespace(data_dir):
        return conform_input(reader.table(f"{namespace}.{table}"), table)
    path = table_path(data_dir, table)
    schema = _stream_schema(spark, path, table)
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = table_path(data_dir, f"{{{table}}}")
    return conform_input(
        reader.schema(schema).parquet(path, recursiveFileLookup=True), table
    )


def stream_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs as streams."""
    return stream_table(spark, data_dir, FEED), stream_table(spark, data_dir, MESSAGES)


def _stream_schema(spark: SparkSession, path: str, table: str) -> StructType:
    """Return the declared schema, validated against existing files because streams read missing columns as null.

    Timezone-aware timestamps keep their stored type so that they are converted the same way as in a batch read.
    """
    try:
        existing_df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return TABLES[table]
    conform(existing_df, TABLES[table], table)
    return StructType(
        [
            existing_df.schema[field.name] if field.dataType == TIME else field
            for field in TABLES[table]
        ]
    )


def _read_log(
    spark: SparkSession, data_dir: str, log: str, period: Period | None
) -> DataFrame:
    """Read a log for `period`. If it is partitioned by date, only files in matching partitions are listed."""
    if paths := _period_partition_paths(spark, data_dir, log, period):
        return conform_input(
            spark.read.option("basePath", table_path(data_dir, log)).parquet(*paths),
            log,
        )
    df = read_table(spark, data_dir, log)
    return df if period is None else df.filter(period.contains())


def _period_partition_paths(
    spark: SparkSession, data_dir: str, log: str, period: Period | None
) -> list[str]:
    if period is None:
        return []
    days = [
        day
        for day in _list_log_dates(spark, data_dir, log)
        if period.start <= day <= period.end
    ]
    return [day_partition_path(table_path(data_dir, log), day) for day in days]


def _list_log_dates(spark: SparkSession, data_dir: str, log: str) -> list[date]:
    return (
        []
        if catalog_namespace(data_dir)
        else list_partition_dates(spark, table_path(data_dir, log))
    )


def _filter_calendar(
    calendar_df: DataFrame, id_col: str, ids: Ids, kind: str | None
) -> DataFrame:
    filtered_df = (
        calendar_df if ids is None else calendar_df.filter(col(id_col).isin(list(ids)))
    )
    return filtered_df if kind is None else filtered_df.filter(col("kind") == kind)
