"""Daily reports: text and chart data, written per run date for delivery by a bot or mailer."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from feedscope.execution import run_concurrently, materialize, resolve_output_dir
from feedscope.functions.dates import Period, week_start
from feedscope.functions.metrics import rounded_ratio
from feedscope.operators import audience, kpis, reports
from feedscope.operators.reshape import label_segments
from feedscope.plans.defaults import REPORT_RUN_DATE
from feedscope.sources import files
from feedscope.sources.readers import read_feed, read_logs
from feedscope.sources.writers import replace_partitions, write_table, write_text


def feed_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = REPORT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's feed DAU, views, likes and CTR as text, with chart data for the last seven days.

    Both are written to `feed_report/<run date>`. If yesterday has no events, the text is a no-data message.
    """
    report_dir = f"{resolve_output_dir(spark, output_dir)}/feed_report/{run_date}"
    week = Period.before(run_date, 7)
    report = materialize(
        kpis.feed_kpis(read_feed(spark, data_dir, week)).select(
            "event_date",
            *kpis.REPORT_METRICS,
            rounded_ratio("likes", "views").cast("double").alias("ctr_rounded"),
            when(col("event_date") == week.end, reports.feed_report_text()).alias(
                "report_text"
            ),
        )
    )
    text = report.agg(
        coalesce(
            F.max("report_text"),
            lit(f"Feed report for {week.end}\nNo data for this day."),
        )
    )
    run_concurrently(
        lambda: write_text(text, report_dir, "text"),
        lambda: write_table(report.drop("report_text"), report_dir, "daily_metrics"),
    )
    return report


def app_daily_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = REPORT_RUN_DATE,
    lag_days: int = 7,
    changed_since: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report yesterday's single-service users and feed and messenger metrics, with their week-over-week change.

    The text is written to `app_report/<run date>`, with chart data for two weeks of feed metrics and for the
    weekly audience. Events on or after the run date are ignored. The weekly audience comes from the stored
    `user_weeks` table. For an incremental refresh, pass the earliest date with new rows as `changed_since`
    to skip events from earlier weeks.
    """
    output_root = resolve_output_dir(spark, output_dir)
    report_dir = f"{output_root}/app_report/{run_date}"
    feed, messages = read_logs(spark, data_dir)
    yesterday = run_date - timedelta(1)

    def write_report() -> DataFrame:
        lines = materialize(reports.app_report(feed, messages, yesterday, lag_days))
        title = f"App report for {yesterday}, compared with {yesterday - timedelta(lag_days)}"
        write_text(reports.app_report_text(lines, title), report_dir, "text")
        return lines

    def write_audience_chart() -> DataFrame:
        user_weeks = _refresh_user_weeks(feed, output_root, changed_since).filter(
            col("first_day") < run_date
        )
        lifecycle = audience.weekly_lifecycle(audience.weeks_visited(user_weeks))
        return write_table(
            audience.week_over_week_lifecycle(lifecycle), report_dir, "weekly_audience"
        )

    def write_metrics_chart() -> DataFrame:
        return write_table(
            kpis.period_overlay(feed, run_date), report_dir, "feed_metrics"
        )

    report, _, _ = run_concurrently(
        write_report, write_audience_chart, write_metrics_chart
    )
    return report


def segment_feed_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("country",),
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the feed report text for each day and segment to `segment_feed_reports`, partitioned by date."""
    daily_kpis = kpis.feed_kpis(
        label_segments(read_feed(spark, data_dir, period), *by), by
    )
    report_texts = daily_kpis.select(
        "event_date", *by, reports.feed_report_text().alias("report_text")
    )
    return replace_partitions(
        report_texts,
        resolve_output_dir(spark, output_dir),
        "segment_feed_reports",
        "event_date",
    )


def segment_app_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = REPORT_RUN_DATE,
    lag_days: int = 7,
    by: Sequence[str] = ("country",),
) -> DataFrame:
    """Return the app report metrics per segment, for teams that own one market or platform."""
    comparison_period = Period.before(run_date, lag_days + 1)
    feed, messages = (
        label_segments(log, *by)
        for log in read_logs(spark, data_dir, comparison_period)
    )
    return reports.app_report(feed, messages, comparison_period.end, lag_days, by).drop(
        "report_line"
    )


def period_overlay(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = REPORT_RUN_DATE,
    days: int = 7,
) -> DataFrame:
    """Return chart data comparing feed metrics for the last `days` days with the preceding period."""
    return kpis.period_overlay(
        read_feed(spark, data_dir, Period.before(run_date, 2 * days)), run_date, days
    )


def week_over_week(
    spark: SparkSession, data_dir: str, *, by: Sequence[str] = ("country",)
) -> DataFrame:
    """Compare daily feed and messenger metrics per segment with the same weekday a week earlier."""
    feed, messages = (label_segments(log, *by) for log in read_logs(spark, data_dir))
    return kpis.week_over_week(kpis.app_metric_series(feed, messages, by), by)


def _refresh_user_weeks(
    feed: DataFrame, output_dir: str, changed_since: date | None
) -> DataFrame:
    """Write each user's `first_day` per active week, backfilling from the full log if the table has no partitions."""
    if changed_since and files.glob_paths(
        feed.sparkSession, f"{output_dir}/user_weeks", "week_start=*"
    ):
        feed = feed.filter(
            col("event_date") >= changed_since - timedelta(changed_since.weekday())
        )
    user_weeks = feed.groupBy("user_id", week_start().alias("week_start")).agg(
        F.min("event_date").alias("first_day")
    )
    return replace_partitions(user_weeks, output_dir, "user_weeks", "week_start")
