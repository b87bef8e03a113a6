"""Weekly user lifecycle metrics: acquisition, retention, churn and reactivation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_max,
    col,
    date_add,
    expr,
    size,
    transform,
)

from feedscope.execution import materialize
from feedscope.functions.dates import week_start
from feedscope.functions.metrics import sums

STATUSES = ("new", "retained", "returned", "gone")


def active_weeks(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per user and `week_start` with at least one event."""
    return events.select(*by, "user_id", week_start().alias("week_start")).distinct()


def weeks_visited(user_weeks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each user's `active_weeks` into the ascending array `weeks_visited` (at most 53 dates per year)."""
    sorted_weeks = expr(
        "sort_array(array_distinct(collect_list(week_start))) AS weeks_visited"
    )
    return user_weeks.groupBy("user_id", *by).agg(sorted_weeks)


def with_user_loyalty(visits: DataFrame) -> DataFrame:
    """Add each user's week-over-week retention and churn counts. Reads `visits` twice.

    Users active in the latest week of the data are not counted as churning after it.
    """
    weeks = col("weeks_visited")
    latest_week = visits.agg(F.max(array_max(weeks))).scalar()
    n_retained = size(
        array_intersect(weeks, transform(weeks, lambda week: date_add(week, 7)))
    )
    still_active = array_contains(weeks, latest_week).cast("int")
    return visits.withColumns(
        {
            "weeks_retained": n_retained,
            "weeks_gone": size(weeks) - n_retained - still_active,
        }
    )


def weekly_lifecycle(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count users per week and lifecycle status, up to the latest week with any activity.

    `new_users` are active for the first time, `retained_users` were also active the previous week, and
    `returned_users` reactivated after a gap. `gone_users` churned that week and are negated for stacked charts.
    """
    return lifecycle_from_presence(materialize(weekly_presence(visits, by)), by)


def weekly_presence(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each week's active users by status and those `leaving` after it. Additive across disjoint user sets."""
    return (
        visits.selectExpr("*", "posexplode(weeks_visited) AS (position, week_start)")
        .selectExpr(
            "*",
            "datediff(week_start, get(weeks_visited, position - 1)) AS days_since",
            "datediff(get(weeks_visited, position + 1), week_start) AS days_until",
        )
        .groupBy(*by, "week_start")
        .agg(
            expr("count_if(days_since IS NULL) AS new_users"),
            expr("count_if(days_since = 7) AS retained_users"),
            expr("count_if(days_since > 7) AS returned_users"),
            expr("count_if(days_until IS NULL OR days_until > 7) AS leaving"),
        )
    )


def lifecycle_from_presence(presence: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive `weekly_lifecycle` from the output of `weekly_presence`. Reads `presence` three times."""
    latest_week = presence.agg(F.max("week_start")).scalar()
    churned = presence.filter(
        (col("leaving") > 0) & (col("week_start") < latest_week)
    ).selectExpr(*by, "date_add(week_start, 7) AS week_start", "-leaving AS gone_users")
    count_cols = [f"{status}_users" for status in STATUSES]
    combined = presence.unionByName(churned, allowMissingColumns=True).fillna(
        0, count_cols
    )
    return combined.groupBy(*by, "week_start").agg(*sums(*count_cols))


def week_over_week_lifecycle(lifecycle: DataFrame) -> DataFrame:
    """Convert the lifecycle to a one-week lookback, counting reactivated users as new."""
    merged = lifecycle.withColumn("new_users", col("new_users") + col("returned_users"))
    return merged.drop("returned_users")


def unpivot_statuses(lifecycle: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot a lifecycle table into `status` and `num_users` columns, dropping zero counts."""
    counts = [
        col(f"{status}_users").alias(status)
        for status in STATUSES
        if f"{status}_users" in lifecycle.columns
    ]
    return lifecycle.unpivot([*by, "week_start"], counts, "status", "num_users").filter(
        col("num_users") != 0
    )
