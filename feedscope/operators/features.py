"""Build daily time series features from event logs for the forecasting models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    stddev_samp,
    try_divide,
)

from feedscope.functions.dates import Period
from feedscope.functions.metrics import count_rows, sums


def daily_activity(
    feed: DataFrame, messages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily feed `dau`, `feed_events`, `messages`, `message_rows` and `activity` (feed events + messages)."""
    keys = [*by, "event_date"]
    count_cols = ["dau", "feed_events", "messages", "message_rows"]
    feed_agg = feed.groupBy(keys).agg(
        count_distinct("user_id").alias("dau"), count("action").alias("feed_events")
    )
    message_agg = messages.groupBy(keys).agg(
        count("receiver_id").alias("messages"), count_rows("message_rows")
    )
    combined = feed_agg.unionByName(message_agg, allowMissingColumns=True).fillna(
        0, count_cols
    )
    return (
        combined.groupBy(keys)
        .agg(*sums(*count_cols))
        .selectExpr("*", "feed_events + messages AS activity")
    )


def z_score(column: str, by: Sequence[str] = ()) -> Column:
    """Standardize a daily series using its sample standard deviation. Returns null for a constant series."""
    window = Window.partitionBy(*by)
    return try_divide(
        col(column) - avg(column).over(window), stddev_samp(column).over(window)
    )


def build_feature_table(
    daily: DataFrame, training: Period, anomaly: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Return the training days present in both logs, with a 0/1 `anomaly` flag and standardized DAU and activity."""
    return daily.filter(
        training.contains() & expr("dau > 0 AND message_rows > 0")
    ).select(
        *by,
        "event_date",
        "dau",
        "feed_events",
        "messages",
        col("activity").alias("total_activity"),
        anomaly.contains().cast("int").alias("anomaly"),
        z_score("dau", by).alias("dau_stand"),
        z_score("activity", by).alias("act_stand"),
    )


def collect_daily_arrays(
    daily: DataFrame, columns: Sequence[str], period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Collect each column into one date-ordered array per group over `period`, filling missing days with 0."""
    date_maps = [
        expr(f"map_from_entries(collect_list(struct(event_date, {name}))) AS {name}")
        for name in columns
    ]
    arrays = [
        f"transform({_date_sequence_sql(period)}, day -> coalesce({name}[day], 0D)) AS {name}"
        for name in columns
    ]
    return (
        daily.filter(period.contains())
        .groupBy(*by)
        .agg(*date_maps)
        .selectExpr(*by, *arrays)
    )


def activity_series(
    daily: DataFrame,
    training: Period,
    anomaly: Period | None = None,
    by: Sequence[str] = (),
    future_days: int = 0,
) -> DataFrame:
    """Return one row per group with any activity: `train_start` and the daily arrays `activity`, `dau` and `flag`.

    `activity` covers the training period. The `dau` and `flag` regressors extend `future_days` beyond it.
    """
    period = training.extended(future_days)
    is_anomaly_sql = (
        f"day >= DATE '{anomaly.start}' AND day <= DATE '{anomaly.end}'"
        if anomaly
        else "false"
    )
    series = collect_daily_arrays(daily, ["activity", "dau"], period, by).selectExpr(
        *by,
        f"DATE '{training.start}' AS train_start",
        f"slice(activity, 1, {training.days}) AS activity",
        "dau",
        f"transform({_date_sequence_sql(period)}, day -> double({is_anomaly_sql})) AS flag",
    )
    return series.filter("array_max(activity) > 0") if by else series


def _date_sequence_sql(period: Period) -> str:
    return f"sequence(DATE '{period.start}', DATE '{period.end}')"
