"""Jobs for retention, weekly user lifecycle and root cause analysis of drops in active users."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedscope.execution import materialize
from feedscope.functions.dates import Period
from feedscope.functions.metrics import ADS, ORGANIC
from feedscope.operators import audience, diagnosis, retention, services, sketches
from feedscope.operators.reshape import label_segments
from feedscope.plans.defaults import RETENTION_RUN_DATE
from feedscope.sources.readers import read_feed, read_logs, read_table


def cohort_retention_by_source(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RETENTION_RUN_DATE,
    cohorts: int = 20
) -> DataFrame:
    """Compute daily retention of paid and organic users for the latest daily cohorts before `run_date`."""
    cohort_period = Period.before(run_date, cohorts)
    history = read_feed(spark, data_dir).filter(col("event_date") < run_date)
    curves = retention.cohort_retention(history, ["source"], last_day=cohort_period.end)
    return curves.filter(
        cohort_period.contains("cohort_date") & col("source").isin(ADS, ORGANIC)
    )


def retention_curves(
    spark: SparkSession, data_dir: str, *, by: Sequence[str] = ("source", "os")
) -> DataFrame:
    """Compute one retention curve per acquisition segment, pooled over all cohorts."""
    return retention.pooled_retention(
        label_segments(retention.cohort_retention(read_feed(spark, data_dir), by), *by),
        by,
    )


def campaign_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure paid traffic quality by comparing retention of each ad campaign's new users with all other users."""
    return retention.campaign_retention(
        read_feed(spark, data_dir), read_table(spark, data_dir, "campaigns")
    )


def weekly_lifecycle(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Count first-time, retained, returned and churned feed users per week, ignoring events after `as_of`."""
    return audience.weekly_lifecycle(_feed_weeks_visited(spark, data_dir, as_of))


def weekly_audience(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Count new, retained and churned feed users per week in long format, relative to the previous week only."""
    statuses = audience.unpivot_statuses(
        audience.week_over_week_lifecycle(
            weekly_lifecycle(spark, data_dir, as_of=as_of)
        )
    )
    return statuses.selectExpr(
        "week_start AS this_week",
        "week_start - 7 AS previous_week",
        "status",
        "num_users",
    )


def weekly_audience_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart data: weekly new, retained and churned users for the feed, messenger and whole app."""
    weeks = audience.active_weeks(
        services.union_app_events(*read_logs(spark, data_dir)), ["service"]
    )
    visits = audience.weeks_visited(services.add_app_rollup_rows(weeks), ["service"])
    return audience.week_over_week_lifecycle(
        audience.weekly_lifecycle(visits, ["service"])
    )


def weekly_audience_approx(
    spark: SparkSession, data_dir: str, *, by: Sequence[str] = ("country",)
) -> DataFrame:
    """Estimate new, retained and churned feed users per week and segment using sketches."""
    estimates = sketches.estimate_weekly_audience(
        label_segments(read_feed(spark, data_dir), *by), by
    )
    return estimates.withColumnRenamed("week_start", "this_week")


def user_weeks_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed user's active weeks, with counts of retained and churned weeks."""
    return audience.with_user_loyalty(materialize(_feed_weeks_visited(spark, data_dir)))


def dau_drop_diagnosis(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    baseline_days: int = diagnosis.BASELINE_DAYS
) -> DataFrame:
    """Rank segments by their contribution to the DAU drop on `day`, which defaults to the largest drop's date."""
    feed = read_feed(spark, data_dir)
    day = day or diagnosis.find_largest_drop_date(feed, baseline_days)
    return diagnosis.segment_changes(feed, day, baseline_days=baseline_days)


def absent_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outage signals per day and city: previous-day users who were absent and returned the next day."""
    location_cols = ["country", "city"]
    return diagnosis.next_day_absence(
        label_segments(read_feed(spark, data_dir), *location_cols), location_cols
    )


def _feed_weeks_visited(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    feed = read_feed(spark, data_dir)
    feed_as_of = feed if as_of is None else feed.filter(col("event_date") <= as_of)
    return audience.weeks_visited(audience.active_weeks(feed_as_of))
