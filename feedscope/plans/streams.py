"""Streaming jobs that incrementally process the files in a data directory.

Each run processes the files that have landed since the last run with the same `output_dir`, stops, and
returns its table. With a trigger `interval`, such as '5 minutes', it keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from feedscope.execution import resolve_output_dir
from feedscope.sources.readers import read_experiments, stream_logs, stream_table
from feedscope.sources.schemas import FEED
from feedscope.streaming import daily, ingest, per_user


def stream_intraday_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Update the live dashboard's users, views, likes and CTR per 15-minute window, with no cutoff for late events."""
    feed = stream_table(spark, data_dir, FEED)
    return (
        daily.intraday_kpis(feed, resolve_output_dir(spark, output_dir), interval)
        .wait()
        .drop("event_date")
    )


def stream_daily_slices(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Update the slice table as feed and message files land, recomputing dates that receive late events."""
    return daily.daily_slices(
        *stream_logs(spark, data_dir), resolve_output_dir(spark, output_dir), interval
    ).wait()


def stream_both_services(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Match the two event streams to incrementally identify users active in both services on the same day."""
    return daily.both_services(
        *stream_logs(spark, data_dir), resolve_output_dir(spark, output_dir), interval
    ).wait()


def stream_user_profiles(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest attributes into a profile table as events from both services arrive."""
    return per_user.user_profiles(
        *stream_logs(spark, data_dir), resolve_output_dir(spark, output_dir), interval
    ).wait()


def stream_weekly_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Update weekly counts of new, retained, reactivated and churned users, revising past weeks for late events."""
    feed = stream_table(spark, data_dir, FEED)
    return per_user.weekly_lifecycle(
        feed, resolve_output_dir(spark, output_dir), interval
    ).wait()


def stream_experiment_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Monitor running experiments: sample size, pooled CTR and the standard deviation of user CTR per arm."""
    feed = stream_table(spark, data_dir, FEED)
    experiments = read_experiments(spark, data_dir)
    return per_user.experiment_monitor(
        feed, experiments, resolve_output_dir(spark, output_dir), interval
    ).wait()


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    interval: str | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Ingest the export lines of both logs exactly once, and return the audit table of line counts per file."""
    lines = stream_table(spark, data_dir, "export_lines")
    return ingest.export_ingest(
        lines, resolve_output_dir(spark, output_dir), interval
    ).wait()
