"""Metrics and text formatting for the morning reports."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bround,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    inline,
    isnull,
    lit,
    printf,
    sort_array,
    struct,
    when,
)

from feedscope.functions.dates import is_on_dates
from feedscope.functions.metrics import (
    count_likes,
    count_views,
    percent_change,
    rounded_ratio,
)
from feedscope.operators.services import (
    union_app_events,
    count_rows_per_log,
    count_service_events,
)

NOT_AVAILABLE = "n/a"

FEED_REPORT_TEMPLATE = (
    "Feed report for %s\n- DAU: %d\n- Views: %d\n- Likes: %d\n- CTR: %s"
)


class _Metric(NamedTuple):
    name: str
    caption: str
    decimals: int
    aggregate: str


# App report metrics in display order. Each aggregates the user-day rows matching the {day} predicate.
_APP_METRICS = (
    _Metric(
        "feed_only_users",
        "Feed-only users",
        0,
        "count_if({day} AND feed_events > 0 AND messages = 0)",
    ),
    _Metric(
        "messenger_only_users",
        "Messenger-only users",
        0,
        "count_if({day} AND messages > 0 AND feed_events = 0)",
    ),
    _Metric("feed_dau", "Feed DAU", 0, "count_if({day} AND feed_rows > 0)"),
    _Metric(
        "ctr",
        "CTR",
        2,
        "try_divide(sum(if({day}, likes, 0)), sum(if({day}, views, 0)))",
    ),
    _Metric(
        "messenger_dau", "Messenger DAU", 0, "count_if({day} AND message_rows > 0)"
    ),
    _Metric("messages", "Messages", 0, "coalesce(sum(if({day}, message_rows, 0)), 0)"),
    _Metric(
        "messages_per_user",
        "Messages per user",
        2,
        "avg(if({day}, nullif(message_rows, 0), NULL))",
    ),
)


def feed_report_text() -> Column:
    """Format a row of `feed_kpis` as the feed report text."""
    formatted_date = col("event_date").cast("string")
    formatted_ctr = coalesce(
        rounded_ratio("likes", "views").cast("string"), lit(NOT_AVAILABLE)
    )
    return format_string(
        FEED_REPORT_TEMPLATE, formatted_date, "dau", "views", "likes", formatted_ctr
    )


def app_report(
    feed: DataFrame,
    messages: DataFrame,
    report_date: date,
    lag_days: int = 7,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare seven app-wide metrics on `report_date` against `lag_days` earlier, each with a `report_line`.

    Without `by`, all seven rows are returned even if the logs are empty.
    """
    user_days = (
        union_app_events(feed, messages)
        .filter(is_on_dates([report_date - timedelta(lag_days), report_date]))
        .groupBy(*by, "user_id", (col("event_date") == report_date).alias("reported"))
        .agg(
            *count_rows_per_log(), *count_service_events(), count_views(), count_likes()
        )
    )
    metric_structs = [
        f"""struct(
            '{metric.name}' AS metric, '{metric.caption}' AS caption, '%.{metric.decimals}f' AS style,
            double({metric.aggregate.format(day="reported")}) AS value,
            double({metric.aggregate.format(day="NOT reported")}) AS week_ago)"""
        for metric in _APP_METRICS
    ]
    value_text = _format_number("value", col("style"))
    change_text = _format_number("change_pct", lit("%+.2f%%"))
    return (
        user_days.groupBy(*by)
        .agg(array(*map(expr, metric_structs)).alias("figures"))
        .select(*by, inline("figures"))
        .withColumn("change_pct", percent_change("value", "week_ago"))
        .withColumn(
            "report_line",
            format_string("%s: %s (change: %s)", "caption", value_text, change_text),
        )
        .drop("caption", "style")
    )


def app_report_text(report: DataFrame, title: str, by: Sequence[str] = ()) -> DataFrame:
    """Concatenate the title and the lines of `app_report` into one `report_text` per group."""
    position = array_position(
        lit([metric.name for metric in _APP_METRICS]), col("metric")
    )
    lines = sort_array(collect_list(struct(position, "report_line")))["report_line"]
    return report.groupBy(*by).agg(
        concat_ws("\n", lit(title), lines).alias("report_text")
    )


def _format_number(column: str, format_spec: Column) -> Column:
    return when(isnull(column), NOT_AVAILABLE).otherwise(
        printf(format_spec, bround(column, 2))
    )
