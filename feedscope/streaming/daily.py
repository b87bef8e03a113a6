"""Streaming aggregations computed independently for each event date.

State is stored as merged partial aggregates per date. Each micro-batch is pre-aggregated and merged into the state
of the affected dates, and their result partitions are overwritten. A batch therefore reads one copy of the state for
those dates, regardless of history length or the number of previous batches, and never rereads an event.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, greatest

from feedscope.execution import run_concurrently, materialize
from feedscope.functions.metrics import ctr, sums
from feedscope.operators import kpis, services, slices
from feedscope.sources.daily_table import DailyTable, collect_event_dates
from feedscope.sources.schemas import SLICE_TABLE
from feedscope.streaming.day_state import DayState
from feedscope.streaming.runner import LiveTable, start

Transform = Callable[[DataFrame], DataFrame]


def daily_slices(
    feed: DataFrame, messages: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain the daily slice table. Late events update the partition for their event date."""
    counts_df = slices.event_tallies(feed, messages)
    finalize = partial(slices.slices_of, stored=True)
    return _start_daily_aggregation(
        counts_df,
        slices.merge_tallies,
        slices.merge_tallies,
        finalize,
        folder,
        SLICE_TABLE,
        interval,
    )


def intraday_kpis(
    feed: DataFrame,
    folder: str,
    interval: str | None = None,
    minutes: int = kpis.BUCKET_MINUTES,
) -> LiveTable:
    """Maintain exact active user counts, views, likes and CTR per time bucket."""

    def merge(visits_df: DataFrame) -> DataFrame:
        return visits_df.groupBy("event_date", "bucket_start", "user_id").agg(
            *sums("views", "likes")
        )

    def finalize(visits_df: DataFrame) -> DataFrame:
        return (
            visits_df.groupBy("event_date", "bucket_start")
            .agg(
                count_distinct("user_id").alias("active_users"), *sums("views", "likes")
            )
            .withColumn("ctr", ctr())
        )

    events_df = feed.select("event_date", "time", "user_id", "action")
    aggregate = partial(kpis.bucket_visits, minutes=minutes)
    return _start_daily_aggregation(
        events_df, aggregate, merge, finalize, folder, "intraday_kpis", interval
    )


def both_services(
    feed: DataFrame, messages: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain one row per date and user active in both services, with the earliest time they had used both."""
    group_cols = ["event_date", "user_id"]
    first_seen_cols = ["feed_since", "messenger_since"]

    def aggregate(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*group_cols).agg(
            *services.count_service_events(),
            expr("min(if(action IS NULL, NULL, time)) AS feed_since"),
            expr("min(if(receiver_id IS NULL, NULL, time)) AS messenger_since"),
        )

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *sums("feed_events", "messages"),
            *(F.min(c).alias(c) for c in first_seen_cols),
        )

    def finalize(df: DataFrame) -> DataFrame:
        return (
            df.filter(services.USES_BOTH)
            .withColumn("both_since", greatest(*first_seen_cols))
            .drop(*first_seen_cols)
        )

    events_df = services.union_app_events(feed, messages).select(
        *group_cols, "time", "action", "receiver_id"
    )
    return _start_daily_aggregation(
        events_df, aggregate, merge, finalize, folder, "both_services", interval
    )


def _start_daily_aggregation(
    stream: DataFrame,
    aggregate: Transform,
    merge: Transform,
    finalize: Transform,
    folder: str,
    name: str,
    interval: str | None,
) -> LiveTable:
    """Start a query that aggregates each micro-batch, merges it into per-date state and writes the finalized dates.

    `stream` should contain only the columns `aggregate` needs: Spark cannot prune the scan from inside a batch.
    `finalize` receives merged, materialized rows, so it can safely read them more than once.
    """
    spark = stream.sparkSession
    partial_df = aggregate(stream)
    state = DayState(
        DailyTable.open(spark, f"{folder}/{name}_state", partial_df.schema)
    )
    result = DailyTable.open(spark, f"{folder}/{name}", finalize(partial_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merged_df = materialize(aggregate(batch_df))
        affected_days = collect_event_dates(merged_df)
        if (previous_df := state.read(affected_days, batch_id)) is not None:
            merged_df = materialize(merge(previous_df.unionByName(merged_df)))
        run_concurrently(
            lambda: state.write(merged_df, affected_days, batch_id),
            lambda: result.replace_days(finalize(merged_df)),
        )

    return LiveTable(start(stream, process_batch, folder, name, interval), result.read)
