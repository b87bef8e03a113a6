"""Streaming queries that maintain one row of state per user.

Each micro-batch is pre-aggregated map-side, so a highly active user is reduced to a few rows before the state update.
Only users changed by the batch are upserted. The profile table serves as its own state; summaries keep theirs in
Spark's streaming aggregation. Each summary is derived from a small counts table, which is updated incrementally by
subtracting the changed users' previous contributions and adding their current ones.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, sqrt, try_divide, when

from feedscope.execution import run_concurrently, materialize
from feedscope.functions.dates import week_start
from feedscope.functions.metrics import count_rows, ctr, pooled_ctr, sums
from feedscope.operators import audience, profiles, services, units
from feedscope.sources.schemas import (
    ATTRIBUTE_TYPES,
    ATTRIBUTES,
    BIGINT,
    TIME,
    build_schema,
)
from feedscope.sources.writers import write_table
from feedscope.streaming.runner import LiveTable, start
from feedscope.streaming.upsert_table import UpsertTable

PROFILES = build_schema(
    user_id=BIGINT,
    **ATTRIBUTE_TYPES,
    last_seen=TIME,
    feed_rows=BIGINT,
    message_rows=BIGINT,
)


class _Summary(NamedTuple):
    """`count` aggregates user rows into additive counts per `key`; `finish` derives the final result from them."""

    count: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    finish: Callable[[DataFrame], DataFrame]


def user_profiles(
    feed: DataFrame, messages: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each user's latest attributes and row counts. A late-arriving older event updates only the counts.

    Finding the latest attributes requires a sort, so a hash aggregate first reduces the batch to one row per user
    and attribute combination. A stream cannot chain two aggregations without a watermark, so both run per
    micro-batch, and the result is merged with the stored rows.
    """
    table = UpsertTable(
        feed.sparkSession, f"{folder}/live_profiles", PROFILES, ["user_id"]
    )
    variant_cols = ["user_id", *ATTRIBUTES]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        variants = batch_df.groupBy(*variant_cols).agg(
            F.max("time").alias("time"), *services.count_rows_per_log()
        )
        if batch_id > 0:
            variants = materialize(variants)
            existing_profiles = table.look_up(variants, batch_id - 1, match_nulls=True)
            variants = variants.unionByName(
                existing_profiles.withColumnRenamed("last_seen", "time")
            )
        updated_profiles = (
            variants.groupBy("user_id")
            .agg(profiles.latest_profile(), *sums("feed_rows", "message_rows"))
            .selectExpr(
                "user_id",
                *profiles.PROFILE_FIELDS,
                "profile.time AS last_seen",
                "feed_rows",
                "message_rows",
            )
        )
        table.upsert(updated_profiles, batch_id)

    events = services.union_app_events(feed, messages).select(
        *variant_cols, "time", "service"
    )
    return LiveTable(
        start(events, process_batch, folder, "live_profiles", interval), table.read
    )


def read_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current profile table that `user_profiles` maintains in `folder`, for use in other sessions."""
    return UpsertTable(spark, f"{folder}/live_profiles", PROFILES, ["user_id"]).read()


def weekly_lifecycle(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain user counts per week and lifecycle status. A late-arriving event updates every affected week."""

    def summarize(presence: DataFrame) -> DataFrame:
        return audience.unpivot_statuses(audience.lifecycle_from_presence(presence))

    visits = feed.groupBy("user_id").agg(
        sort_array(collect_set(week_start())).alias("weeks_visited")
    )
    summary = _Summary(audience.weekly_presence, ["week_start"], summarize)
    return _start_summary(
        visits, ["user_id"], summary, folder, "weekly_lifecycle", interval
    )


def experiment_monitor(
    feed: DataFrame, experiments: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain each experiment arm's size, pooled CTR, and the mean and standard deviation of per-user CTR.

    `experiments` is read when the query starts, and consumed events are not reprocessed. Add an experiment
    to the plan and restart any running query before the experiment's first day.
    """
    arm_keys = [*units.EXPERIMENT_KEYS, "exp_group"]
    histogram_keys = [*arm_keys, "likes", "views"]

    # Counting units per (likes, views) pair keeps the totals as integers, avoiding floating-point drift.
    def build_histogram(units_df: DataFrame) -> DataFrame:
        return units_df.groupBy(*histogram_keys).agg(count_rows("copies"))

    def summarize(histogram: DataFrame) -> DataFrame:
        weight = when(col("views") > 0, col("copies"))
        arm_window = Window.partitionBy(*arm_keys)
        mean = F.sum(weight * ctr()).over(arm_window) / F.sum(weight).over(arm_window)
        totals = {name: col("copies") * col(name) for name in ("likes", "views")}
        variance = try_divide(
            F.sum(weight * (col("ctr") - col("mean_ctr")) ** 2), F.sum(weight) - 1
        )
        return (
            histogram.filter("copies > 0")
            .withColumns({"ctr": ctr(), "mean_ctr": mean})
            .withColumns(totals)
            .groupBy(*arm_keys)
            .agg(
                F.sum("copies").alias("units"),
                *sums("likes", "views"),
                pooled_ctr().alias("pooled_ctr"),
                F.max("mean_ctr").alias("mean_ctr"),
                (sqrt(variance) * (F.min("ctr") < F.max("ctr")).cast("int")).alias(
                    "std_ctr"
                ),
            )
        )

    unit_totals = units.experiment_units(feed, experiments)
    summary = _Summary(build_histogram, histogram_keys, summarize)
    return _start_summary(
        unit_totals, units.UNIT_KEYS, summary, folder, "experiment_monitor", interval
    )


def _start_summary(
    users: DataFrame,
    key: Sequence[str],
    summary: _Summary,
    folder: str,
    name: str,
    interval: str | None,
) -> LiveTable:
    spark = users.sparkSession
    user_table = UpsertTable(spark, f"{folder}/{name}_users", users.schema, key)
    counts = UpsertTable(
        spark, f"{folder}/{name}_counts", summary.count(users).schema, summary.key
    )
    measures = [column for column in counts.schema.names if column not in summary.key]

    def update_summary(changes: DataFrame, batch_id: int) -> None:
        retractions = summary.count(
            user_table.look_up(changes, batch_id - 1)
        ).withColumns({m: -col(m) for m in measures})
        combined = (
            counts.read(batch_id - 1)
            .unionByName(retractions)
            .unionByName(summary.count(changes))
        )
        counts.upsert(combined.groupBy(*summary.key).agg(*sums(*measures)), batch_id)
        write_table(summary.finish(counts.read(batch_id)), folder, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df)
        run_concurrently(
            lambda: user_table.upsert(changes, batch_id),
            lambda: update_summary(changes, batch_id),
        )

    def read_summary() -> DataFrame:
        return (
            spark.read.parquet(f"{folder}/{name}")
            if counts.last_batch() >= 0
            else summary.finish(counts.read())
        )

    return LiveTable(
        start(users, process_batch, folder, name, interval, mode="update"), read_summary
    )
