"""Approximate distinct user counts using mergeable sketches, which avoid shuffling every user ID."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from feedscope.execution import materialize
from feedscope.operators.audience import active_weeks, weeks_visited
from feedscope.operators.services import union_app_events, add_app_rollup_rows

TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}

# 2^15 HyperLogLog registers: at most 32 KB and a standard error of 0.6%.
HLL_PRECISION = 15

# A theta sketch keeps the 2^14 smallest hashes: at most 128 KB and a standard error of 0.8%.
THETA_PRECISION = 14

# Each task builds its own theta sketches. Merge them in two stages so that no single task receives them all.
_SKETCHES_PER_MERGE = 1024


def daily_audience_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of user IDs per `service` and day, including an app-level rollup."""
    service_sketches = (
        union_app_events(feed, messages)
        .groupBy("service", "event_date")
        .agg(hll_sketch_agg("user_id", HLL_PRECISION).alias("sketch"))
    )
    return (
        add_app_rollup_rows(service_sketches)
        .groupBy("service", "event_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_trailing_audiences(
    sketches: DataFrame, window_days: Mapping[str, int] = TRAILING_DAYS
) -> DataFrame:
    """Estimate distinct users over the trailing windows ending on each date in `sketches`."""
    date_window = Window.partitionBy("service").orderBy(unix_date("event_date"))
    estimate_cols = {
        name: hll_sketch_estimate(
            hll_union_agg("sketch").over(date_window.rangeBetween(1 - num_days, 0))
        )
        for name, num_days in window_days.items()
    }
    return sketches.withColumns(estimate_cols).drop("sketch")


def estimate_weekly_audience(
    events: DataFrame, by: Sequence[str], precision: int = THETA_PRECISION
) -> DataFrame:
    """Estimate `num_users` per `week_start` and `status`: 'new', 'retained', or 'gone' (a negative count).

    Each user-week is classified relative to the previous week before sketching. Each status therefore has its
    own sketch, with error relative to that status's size, even when it is a small share of the audience.
    """
    keys = [*by, "week_start", "status"]
    active_prev_week = "datediff(week, get(weeks_visited, position - 1)) <=> 7"
    active_next_week = "datediff(get(weeks_visited, position + 1), week) <=> 7"
    status_exprs = f"week, if({active_prev_week}, 'retained', 'new'), date_add(week, 7), if({active_next_week}, NULL, 'gone')"
    estimates = materialize(
        weeks_visited(active_weeks(events, by), by)
        .selectExpr("*", "posexplode(weeks_visited) AS (position, week)")
        .selectExpr(*by, "user_id", f"stack(2, {status_exprs}) AS (week_start, status)")
        .filter("status IS NOT NULL")
        .withColumn("task_group", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy(*keys, "task_group")
        .agg(theta_sketch_agg("user_id", precision).alias("sketch"))
        .groupBy(*keys)
        .agg(
            theta_sketch_estimate(theta_union_agg("sketch", precision)).alias(
                "num_users"
            )
        )
    )
    # Drop the week after the data ends: it only has 'gone' rows for users who have not churned yet.
    observed = estimates.filter(
        col("week_start") < estimates.agg(F.max("week_start")).scalar()
    )
    return observed.selectExpr(
        *keys, "if(status = 'gone', -num_users, num_users) AS num_users"
    )
