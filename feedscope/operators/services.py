"""Audience overlap between the feed and the messenger.

Feed activity is a row with a non-null action, and messenger activity is a sent message with a non-null
receiver. Receiving a message does not count as activity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    date_format,
    explode,
    expr,
    lit,
    trunc,
)

from feedscope.functions.dates import week_start
from feedscope.functions.metrics import count_rows, sums

FEED_SERVICE = "feed"
MESSENGER_SERVICE = "messenger"
WHOLE_APP = "app"

USES_BOTH = "feed_events > 0 AND messages > 0"
USES_EITHER = "feed_events > 0 OR messages > 0"


def union_app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, tagged by `service`. Aggregating the result avoids a full outer join of two aggregates."""
    return feed.withColumn("service", lit(FEED_SERVICE)).unionByName(
        messages.withColumn("service", lit(MESSENGER_SERVICE)), allowMissingColumns=True
    )


def count_rows_per_log() -> list[Column]:
    """Return aggregates over `union_app_events` counting all rows per log as `feed_rows` and `message_rows`."""
    return [
        expr(f"count_if(service = '{FEED_SERVICE}') AS feed_rows"),
        expr(f"count_if(service = '{MESSENGER_SERVICE}') AS message_rows"),
    ]


def count_service_events() -> list[Column]:
    """Return aggregates over `union_app_events` counting activity per service as `feed_events` and `messages`."""
    return [
        expr("count(action) AS feed_events"),
        expr("count(receiver_id) AS messages"),
    ]


def add_app_rollup_rows(df: DataFrame) -> DataFrame:
    """Emit each row under its own `service` and again under 'app' for the app-wide rollup."""
    return df.withColumn("service", explode(array("service", lit(WHOLE_APP))))


def user_day_activity(
    feed: DataFrame, messages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count `feed_events` and `messages` per day and user (0 for an unused service). Nulls in `by` group together."""
    return (
        union_app_events(feed, messages)
        .groupBy("event_date", "user_id", *by)
        .agg(*count_service_events())
    )


def service_overlap(activity: DataFrame) -> DataFrame:
    """Aggregate users and their activity per day and `segment`: 'both', 'feed_only' or 'messenger_only'."""
    segment_sql = "CASE WHEN messages = 0 THEN 'feed_only' WHEN feed_events = 0 THEN 'messenger_only' ELSE 'both' END"
    return (
        activity.filter(USES_EITHER)
        .groupBy("event_date", expr(segment_sql).alias("segment"))
        .agg(count_rows("users"), *sums("feed_events", "messages"))
    )


def everyday_users_activity(activity: DataFrame) -> DataFrame:
    """Aggregate daily activity for users active in both services on all seven days of that week."""
    return (
        activity.filter(USES_BOTH)
        .withColumn("week_start", week_start())
        .withColumn(
            "days", count("*").over(Window.partitionBy("user_id", "week_start"))
        )
        .filter("days = 7")
        .groupBy("event_date", "week_start")
        .agg(count_rows("users"), *sums("feed_events", "messages"))
    )


def single_service_users(activity: DataFrame) -> DataFrame:
    """Count users with at least one single-service day, per month and overall (`period` 'all').

    `in_both_counts` is the number of users with both feed-only and messenger-only days.
    """
    flag_aggs = [bool_or(flag).alias(flag) for flag in ("feed_only", "messenger_only")]
    count_aggs = [
        expr("count_if(feed_only) AS feed_only_users"),
        expr("count_if(messenger_only) AS messenger_only_users"),
        expr("count_if(feed_only AND messenger_only) AS in_both_counts"),
    ]
    user_months = (
        activity.filter(USES_EITHER)
        .selectExpr(
            "*", "messages = 0 AS feed_only", "feed_events = 0 AS messenger_only"
        )
        .groupBy("user_id", trunc("event_date", "month").alias("month"))
        .agg(*flag_aggs)
    )
    monthly = (
        user_months.groupBy("month")
        .agg(*count_aggs)
        .withColumn("period", date_format("month", "yyyy-MM"))
    )
    overall = (
        user_months.groupBy("user_id")
        .agg(*flag_aggs)
        .agg(lit("all").alias("period"), *count_aggs)
    )
    return overall.unionByName(monthly.drop("month"))


def feed_only_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return feed users with no messenger activity, with their activity counts and first and last active dates."""
    feed_users = (
        feed.filter("action IS NOT NULL")
        .groupBy("user_id", "event_date")
        .agg(count_rows("feed_events"))
        .groupBy("user_id")
        .agg(
            *sums("feed_events"),
            count_rows("active_days"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )
    senders = messages.filter("receiver_id IS NOT NULL").select("user_id").distinct()
    return feed_users.join(senders, "user_id", "left_anti")
