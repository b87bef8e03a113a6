"""Audience and engagement KPIs for the feed and the messenger.

Distinct users are counted in two stages: deduplicate by group and user, then count rows. The
first stage uses map-side aggregation, so a very active user or a dominant segment does not cause task skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lit,
    unix_date,
    when,
)

from feedscope.execution import materialize
from feedscope.functions.dates import Period, bucket_start
from feedscope.functions.metrics import (
    count_likes,
    count_rows,
    count_views,
    ctr,
    percent_change,
    sums,
)
from feedscope.operators.reshape import unpivot_dimensions, unpivot_metrics
from feedscope.sources.schemas import ATTRIBUTES

GRAINS = ("day", "week", "month")
REPORT_METRICS = ("dau", "views", "likes", "ctr")
SERIES_METRICS = (*REPORT_METRICS, "avg_posts")
BUCKET_MINUTES = 15


def user_feed_counts(feed: DataFrame, by: Sequence[str] = ("event_date",)) -> DataFrame:
    """Count `views` and `likes` for each user with at least one feed row in the group."""
    return feed.groupBy(*by, "user_id").agg(count_views(), count_likes())


def feed_kpis(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily `dau`, `views`, `likes`, `ctr` and `avg_posts` (post events per active user)."""
    daily = feed.groupBy("event_date", *by).agg(
        count_distinct("user_id").alias("dau"),
        count_views(),
        count_likes(),
        count("post_id").alias("posts"),
    )
    return daily.withColumns(
        {"ctr": ctr(), "avg_posts": col("posts") / col("dau")}
    ).drop("posts")


def messenger_kpis(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily `dau` (senders only), `messages_sent` and `avg_messages` per sender."""
    daily = messages.groupBy("event_date", *by).agg(
        count_distinct("user_id").alias("dau"), count_rows("messages_sent")
    )
    return daily.withColumn("avg_messages", col("messages_sent") / col("dau"))


def feed_metric_series(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `feed_kpis` in long format, with one `value` per day and `metric`."""
    return unpivot_metrics(feed_kpis(feed, by), [*by, "event_date"], SERIES_METRICS)


def app_metric_series(
    feed: DataFrame, messages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return daily metrics for both services in long format, omitting a service on days when it has no rows."""
    keys = ["event_date", *by]
    feed_renames = {"dau": "feed_dau", "views": "views", "likes": "likes", "ctr": "ctr"}
    messenger_renames = {
        "dau": "messenger_dau",
        "messages_sent": "messages",
        "avg_messages": "messages_per_user",
    }
    feed_metrics = feed_kpis(feed, by).withColumnsRenamed(feed_renames)
    messenger_metrics = messenger_kpis(messages, by).withColumnsRenamed(
        messenger_renames
    )
    return unpivot_metrics(feed_metrics, keys, list(feed_renames.values())).unionByName(
        unpivot_metrics(messenger_metrics, keys, list(messenger_renames.values()))
    )


def week_over_week(
    series: DataFrame, by: Sequence[str] = (), lag_days: int = 7
) -> DataFrame:
    """Add `week_ago` and `change_pct` to a long-format series, lagging by calendar days to handle missing dates."""
    lag_window = (
        Window.partitionBy(*by, "metric")
        .orderBy(unix_date("event_date"))
        .rangeBetween(-lag_days, -lag_days)
    )
    lagged = series.withColumn("week_ago", F.max("value").over(lag_window))
    return lagged.withColumn("change_pct", percent_change("value", "week_ago"))


def period_overlay(feed: DataFrame, run_date: date, days: int = 7) -> DataFrame:
    """Align feed metrics by `day_index` for the 'latest' `days` before `run_date` and the 'previous' period."""
    both_periods = Period.before(run_date, 2 * days)
    day_offset = datediff("event_date", lit(both_periods.start))
    return unpivot_metrics(
        feed_kpis(feed.filter(both_periods.contains())), ["event_date"], REPORT_METRICS
    ).select(
        when(day_offset < days, "previous").otherwise("latest").alias("period"),
        "event_date",
        (day_offset % days + 1).alias("day_index"),
        "metric",
        "value",
    )


def kpis_by_grain(feed: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Compute feed KPIs per 'day', 'week', 'month', 'quarter' or 'year' in a single scan.

    A user is counted on their first active day in each period. This makes distinct counts additive across days, so
    coarser grains roll up from the daily rows without another user-level shuffle.
    """
    if not set(grains) <= {*GRAINS, "quarter", "year"}:
        raise ValueError(f"unknown grain among {grains}")
    period_starts = {
        grain: "event_date" if grain == "day" else f"trunc(event_date, '{grain}')"
        for grain in grains
    }
    first_visit_counts = [
        expr(f"count_if(last_visit IS NULL OR last_visit < {start}) AS {grain}")
        for grain, start in period_starts.items()
    ]
    daily = (
        feed.groupBy("user_id", "event_date")
        .agg(count_views(), count_likes(), count_rows("events"))
        .withColumn(
            "last_visit",
            lag("event_date").over(Window.partitionBy("user_id").orderBy("event_date")),
        )
        .groupBy("event_date")
        .agg(*first_visit_counts, *sums("views", "likes", "events"))
    )
    stack_args = ", ".join(
        f"'{grain}', {start}, {grain}" for grain, start in period_starts.items()
    )
    return (
        daily.selectExpr(
            "*",
            f"stack({len(period_starts)}, {stack_args}) AS (grain, period_start, active_users)",
        )
        .groupBy("grain", "period_start")
        .agg(*sums("active_users", "views", "likes", "events"))
        .withColumns(
            {"ctr": ctr(), "events_per_user": col("events") / col("active_users")}
        )
        .drop("events")
    )


def bucket_visits(feed: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Count `views` and `likes` per user and time bucket."""
    if minutes <= 0 or 24 * 60 % minutes:
        raise ValueError(f"buckets of {minutes} minutes do not divide a day")
    bucketed = feed.withColumn("bucket_start", bucket_start(minutes))
    return user_feed_counts(bucketed, ["event_date", "bucket_start"])


def intraday_kpis(feed: DataFrame, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Compute `active_users`, `views`, `likes`, `ctr` and `users_so_far` (distinct since midnight) per time bucket."""
    first_visit = F.min("bucket_start").over(
        Window.partitionBy("user_id", "event_date")
    )
    cumulative_window = Window.partitionBy("event_date").orderBy("bucket_start")
    return (
        bucket_visits(feed, minutes)
        .withColumn("arrivals", (col("bucket_start") == first_visit).cast("int"))
        .groupBy("event_date", "bucket_start")
        .agg(count_rows("active_users"), *sums("views", "likes", "arrivals"))
        .withColumns(
            {"ctr": ctr(), "users_so_far": F.sum("arrivals").over(cumulative_window)}
        )
        .drop("event_date", "arrivals")
    )


def audience_breakdown(
    events: DataFrame, dimensions: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Compute `users`, their `share` of all users and `events` per attribute value in a single scan.

    A user whose attribute changed is counted under each of its values.
    """
    user_attributes = events.groupBy("user_id", *dimensions).agg(count_rows("events"))
    segments = materialize(
        unpivot_dimensions(
            user_attributes.withColumn("everyone", lit("")), [*dimensions, "everyone"]
        )
        .groupBy("dimension", "dimension_value")
        .agg(count_distinct("user_id").alias("users"), *sums("events"))
    )
    is_total = col("dimension") == "everyone"
    total_users = segments.filter(is_total).select("users").scalar()
    return segments.filter(~is_total).select(
        "dimension",
        "dimension_value",
        "users",
        (col("users") / total_users).alias("share"),
        "events",
    )
