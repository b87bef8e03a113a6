"""Jobs that build the tables for the history, intraday and service-overlap dashboards."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedscope.execution import materialize, resolve_output_dir
from feedscope.functions.dates import Period
from feedscope.functions.metrics import count_rows
from feedscope.operators import kpis, posts, services, sketches
from feedscope.operators.reshape import label_segments
from feedscope.sources.daily_table import DailyTable
from feedscope.sources.readers import (
    latest_feed_date,
    read_feed,
    read_logs,
    read_messages,
)
from feedscope.sources.schemas import ATTRIBUTES
from feedscope.sources.writers import write_table


def history_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    grains: Sequence[str] = kpis.GRAINS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh `history_dashboard`: active feed users, views, likes and CTR by day, week and month."""
    history_kpis = kpis.kpis_by_grain(read_feed(spark, data_dir), grains)
    return write_table(
        history_kpis, resolve_output_dir(spark, output_dir), "history_dashboard"
    )


def intraday_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    minutes: int = kpis.BUCKET_MINUTES,
) -> DataFrame:
    """Compute a day's feed users, views, likes and CTR per time bucket (default: latest day, 15-minute buckets)."""
    day = day or latest_feed_date(spark, data_dir)
    return kpis.intraday_kpis(
        read_feed(spark, data_dir, Period(day, day) if day else None), minutes
    )


def audience_breakdown(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Compute feed user counts and shares for each value of each attribute."""
    return kpis.audience_breakdown(read_feed(spark, data_dir, period))


def feed_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("os", "source"),
    period: Period | None = None,
) -> DataFrame:
    """Compute daily feed DAU, views, likes and CTR per segment."""
    return kpis.feed_kpis(
        label_segments(read_feed(spark, data_dir, period), *by), by
    ).drop("avg_posts")


def messenger_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("country",),
    period: Period | None = None,
) -> DataFrame:
    """Compute daily senders, messages and messages per sender for each segment."""
    return kpis.messenger_kpis(
        label_segments(read_messages(spark, data_dir, period), *by), by
    )


def top_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 1000,
    period: Period | None = None,
) -> DataFrame:
    """Return the most viewed posts with their likes, reach and CTR."""
    return posts.top_posts(read_feed(spark, data_dir, period), places)


def active_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate DAU and trailing WAU and MAU per service from persisted daily sketches.

    Only dates in `period` are recomputed in `audience_sketches`, so a daily run reads one day of events.
    """
    daily_sketches = sketches.daily_audience_sketches(
        *read_logs(spark, data_dir, period)
    )
    sketch_table = DailyTable.open(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/audience_sketches",
        daily_sketches.schema,
    )
    sketch_table.replace_days(daily_sketches)
    return sketches.estimate_trailing_audiences(sketch_table.read())


def user_day_activity(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count feed events and sent messages per user, day and set of attributes."""
    return services.user_day_activity(
        *read_logs(spark, data_dir, period), by=ATTRIBUTES
    )


def service_overlap_dashboard(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh `service_overlap`: daily users of one service or both, and their activity."""
    overlap = services.service_overlap(
        services.user_day_activity(*read_logs(spark, data_dir))
    )
    return write_table(
        overlap, resolve_output_dir(spark, output_dir), "service_overlap"
    )


def everyday_users_activity(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Summarize the activity of users who use both services on every day of a week."""
    return services.everyday_users_activity(
        services.user_day_activity(*read_logs(spark, data_dir, period))
    )


def single_service_users(
    spark: SparkSession, data_dir: str, *, period: Period | None = None
) -> DataFrame:
    """Count users with at least one feed-only or messenger-only day, per month and overall."""
    return services.single_service_users(
        services.user_day_activity(*read_logs(spark, data_dir, period))
    )


def feed_only_users(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return feed users who sent no messages, and write their count to `feed_only_user_count`."""
    users = materialize(services.feed_only_users(*read_logs(spark, data_dir, period)))
    write_table(
        users.agg(count_rows("users")),
        resolve_output_dir(spark, output_dir),
        "feed_only_user_count",
    )
    return users
