"""Jobs that ingest exported event files and validate the logs before downstream jobs read them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedscope.execution import run_concurrently, materialize, resolve_output_dir
from feedscope.functions.dates import Period, is_on_dates
from feedscope.functions.metrics import count_rows
from feedscope.operators import quality
from feedscope.sources import exports, files
from feedscope.sources.daily_table import DailyTable, collect_event_dates
from feedscope.sources.readers import (
    catalog_namespace,
    check_log_files,
    read_logs,
    read_messages,
    read_table,
    table_path,
)
from feedscope.sources.schemas import FEED, MESSAGES
from feedscope.sources.writers import append_missing, write_table


def feed_export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write valid feed export lines as events partitioned by date, quarantine invalid lines, and return the events.

    Lines are deduplicated by `line_id`, so reruns are idempotent. Events are written to
    `feed_actions.parquet`, so other jobs can use the output directory as their `data_dir`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    target_table = DailyTable.open(
        spark, table_path(output_root, FEED), exports.stored_schema(FEED)
    )
    _ingest_lines(
        read_table(spark, data_dir, "export_lines"), FEED, target_table, output_root
    )
    return target_table.read().drop("loaded_at", "event_date")


def message_export_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append valid message export lines to a copy of the message log, and return every line's status.

    The copy, `message_actions.parquet`, is first synced with the source log. Invalid lines are
    quarantined. Lines are deduplicated by `line_id`, so reruns and restarts are idempotent.
    """
    output_root = _resolve_ingest_folder(spark, data_dir, output_dir)
    target_table = DailyTable.open(
        spark, table_path(output_root, MESSAGES), exports.stored_schema(MESSAGES)
    )
    _sync_log_copy(target_table, read_messages(spark, data_dir))
    parsed = _ingest_lines(
        read_table(spark, data_dir, "export_lines"), MESSAGES, target_table, output_root
    )
    return parsed.select(
        "line_id", "file_name", "status", "user_id", "receiver_id", "time"
    )


def event_logs_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy both logs into tables partitioned by event date, and return the stored row counts per log and date.

    With the output directory as their `data_dir`, the nightly load, the reports and the experiment jobs can
    prune partitions instead of scanning the full history. Copying a date again overwrites its partition with new
    files, which a stream would double-count, so streams should read the original logs.
    """
    output_root = _resolve_ingest_folder(spark, data_dir, output_dir)

    def copy_log(log_name: str, log: DataFrame) -> DataFrame:
        table = DailyTable.open(spark, table_path(output_root, log_name), log.schema)
        table.replace_days(log)
        return (
            table.read()
            .groupBy(lit(log_name).alias("log_name"), "event_date")
            .agg(count_rows("stored_rows"))
        )

    feed, messages = read_logs(spark, data_dir, period)
    feed_counts, message_counts = run_concurrently(
        lambda: copy_log(FEED, feed), lambda: copy_log(MESSAGES, messages)
    )
    return feed_counts.union(message_counts)


def event_log_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate both logs' schemas and write daily counts of duplicates, late rows, missing values and invalid codes."""
    feed, messages = read_logs(spark, data_dir, period)
    check_log_files(spark, data_dir, period)
    return write_table(
        quality.log_findings(feed, messages),
        resolve_output_dir(spark, output_dir),
        "log_findings",
    )


def _resolve_ingest_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    output_root = resolve_output_dir(spark, output_dir)
    if not catalog_namespace(data_dir) and files.qualify_path(
        spark, output_root
    ) == files.qualify_path(spark, data_dir):
        raise ValueError("a log cannot be copied into its own data folder")
    return output_root


def _sync_log_copy(target_table: DailyTable, source: DataFrame) -> None:
    """Refresh the date partitions where the append-only source has more rows, preserving ingested export lines."""
    copied_rows = target_table.read().filter("line_id IS NULL")
    stale_dates = collect_event_dates(
        source.groupBy("event_date")
        .count()
        .subtract(copied_rows.groupBy("event_date").count())
    )
    ingested_rows = target_table.read(stale_dates).filter("line_id IS NOT NULL")
    target_table.replace_days(
        source.filter(is_on_dates(stale_dates)).unionByName(
            ingested_rows, allowMissingColumns=True
        )
    )


def _ingest_lines(
    lines: DataFrame, log_name: str, target_table: DailyTable, output_dir: str
) -> DataFrame:
    parsed = materialize(
        exports.parse_lines(lines.filter(col("log_name") == log_name), [log_name])
    )
    run_concurrently(
        lambda: target_table.add_missing_rows(
            exports.accepted_events(parsed, log_name), "line_id"
        ),
        lambda: append_missing(
            exports.rejected_lines(parsed),
            output_dir,
            f"{log_name}_quarantine",
            "line_id",
        ),
    )
    return parsed
