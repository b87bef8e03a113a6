"""ETL jobs for the slice table: nightly load, backfill, late-data repair, audit and upstream per-user tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from feedscope.execution import run_concurrently, materialize, resolve_output_dir
from feedscope.functions.dates import Period, is_on_dates
from feedscope.operators import kpis, profiles, quality, services, slices
from feedscope.plans.defaults import LOAD_RUN_DATE
from feedscope.sources import catalog
from feedscope.sources.daily_table import DailyTable, collect_event_dates
from feedscope.sources.readers import (
    check_log_files,
    read_feed,
    read_logs,
    read_messages,
    read_table,
)
from feedscope.sources.schemas import SLICE_TABLE, SLICES
from feedscope.sources.tsv import write_tsv
from feedscope.sources.writers import write_table


def daily_slices_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LOAD_RUN_DATE,
    namespace: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the slices by OS, gender and age for the day before `run_date`, and return the slice table.

    The day's partition in `daily_slices` is overwritten, so reruns are idempotent. The rows are also
    exported to `daily_slices_tsv/<day>`. If `namespace` is set, the table is registered in the SQL catalog.
    """
    folder = resolve_output_dir(spark, output_dir)
    yesterday = Period.before(run_date, 1)
    feed_df, messages_df = read_logs(spark, data_dir, yesterday)
    check_log_files(spark, data_dir, yesterday)
    slices_df = materialize(slices.daily_slices(feed_df, messages_df))
    table = _open_slice_table(spark, folder)
    run_concurrently(
        lambda: table.replace_day(yesterday.start, slices_df),
        lambda: write_tsv(slices_df, folder, f"{SLICE_TABLE}_tsv/{yesterday.start}"),
    )
    if namespace:
        catalog.create_namespace(spark, namespace, folder)
        catalog.register_table(
            spark, namespace, SLICE_TABLE, table.path, SLICES, partition_by="event_date"
        )
    return table.read()


def daily_slices_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill the slice table for `period` (all dates by default) and return the table.

    Missing partitions are first copied unchanged from `slice_history`. Recomputed partitions are then
    overwritten in full. Both steps write per partition, so an interrupted run can be completed by rerunning it.
    """
    table = _open_slice_table(spark, resolve_output_dir(spark, output_dir))
    _, recomputed_df = run_concurrently(
        lambda: table.add_missing_days(read_table(spark, data_dir, "slice_history")),
        lambda: materialize(slices.daily_slices(*read_logs(spark, data_dir, period))),
    )
    table.replace_days(recomputed_df)
    return table.read()


def daily_slices_late_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    loaded_since: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the slices for dates with late-arriving events, and return the changes.

    Partitions missing from `daily_slices` are first built from on-time events, as in the nightly load.
    Only dates with late events are recomputed and only changed partitions are overwritten, so reruns are idempotent.
    For routine runs, pass a `period` ending yesterday, since today's data is incomplete, and set `loaded_since`
    to the date of the last repair to skip dates that were already repaired.
    """
    feed_df, messages_df = read_logs(spark, data_dir, period)
    table = _open_slice_table(spark, resolve_output_dir(spark, output_dir))
    is_late = quality.is_late_arrival()
    needs_repair = (
        is_late & (to_date("loaded_at") >= loaded_since) if loaded_since else is_late
    )
    late_dates = collect_event_dates(
        services.union_app_events(feed_df, messages_df).filter(needs_repair)
    )
    _, repaired_df = run_concurrently(
        lambda: table.add_missing_days(
            slices.daily_slices(feed_df.filter(~is_late), messages_df.filter(~is_late))
        ),
        lambda: materialize(
            slices.daily_slices(feed_df, messages_df).filter(is_on_dates(late_dates))
        ),
    )
    changes_df = materialize(
        slices.diff_slices(table.read(collect_event_dates(repaired_df)), repaired_df)
    )
    table.replace_days(repaired_df.filter(is_on_dates(collect_event_dates(changes_df))))
    return changes_df


def slice_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates in `slice_history` with duplicates from reruns or missing rows from interrupted runs."""
    return quality.audit_slices(read_table(spark, data_dir, "slice_history"))


def user_feed_counts(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count views and likes per user and day, the feed input to the nightly load."""
    return kpis.user_feed_counts(read_feed(spark, data_dir, period))


def user_message_counts(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count inbound and outbound messages and distinct contacts per user and day, as used by the nightly load."""
    return slices.user_message_counts(read_messages(spark, data_dir, period))


def user_day_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six measures and the last known attributes per user and day, including single-service users."""
    return slices.user_day_measures(*read_logs(spark, data_dir))


def whole_app_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily slices over users of either service, so totals reconcile with the logs."""
    return slices.dimension_slices(user_day_measures(spark, data_dir))


def user_profiles(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each user's latest attributes across both logs to `user_profiles`."""
    profiles_df = profiles.user_profiles(*read_logs(spark, data_dir))
    return write_table(
        profiles_df, resolve_output_dir(spark, output_dir), "user_profiles"
    )


def _open_slice_table(spark: SparkSession, folder: str) -> DailyTable:
    return DailyTable.open(spark, f"{folder}/{SLICE_TABLE}", SLICES)
