"""Detect drops in active users and attribute them to segments."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    inline,
    lead,
    lit,
    min_by,
    rank,
    struct,
    unix_date,
)

from feedscope.execution import materialize
from feedscope.functions.dates import Period
from feedscope.functions.metrics import count_rows, label
from feedscope.sources.schemas import ATTRIBUTES

BASELINE_DAYS = 7


def find_largest_drop_date(
    events: DataFrame, baseline_days: int = BASELINE_DAYS
) -> date | None:
    """Return the date with the largest drop in DAU from its trailing mean, breaking ties by earliest date.

    The latest day is excluded as incomplete, so a single-day log returns None. Days with no rows are
    also excluded because they are indistinguishable from days that were not loaded.
    """
    # An unpartitioned window is safe here because there is only one row per calendar day.
    date_window = Window.orderBy(unix_date("event_date"))
    baseline_visits = coalesce(
        F.sum("users").over(date_window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    return (
        events.groupBy("event_date")
        .agg(count_distinct("user_id").alias("users"))
        .select(
            "event_date",
            (col("users") * baseline_days - baseline_visits).alias("change"),
            lead("event_date").over(date_window).isNotNull().alias("finished"),
        )
        .filter("finished")
        .agg(min_by("event_date", struct("change", "event_date")))
        .first()[0]
    )


def segment_changes(
    events: DataFrame,
    day: date | None,
    dimensions: Sequence[str] = ATTRIBUTES,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Compare each segment's active users on `day` with its `baseline`, ranked by largest drop per dimension.

    Segments active only in the baseline period are kept with `actual` 0. Returns no rows if `day` is None.
    """
    date_filter = (
        Period.before(day, baseline_days).extended(1).contains() if day else lit(False)
    )
    target_date = lit(day).cast("date")
    visits = (
        events.filter(date_filter)
        .select("event_date", "user_id", *dimensions)
        .distinct()
    )
    # Partition by user and date so that deduplicating the exploded dimension rows needs no extra shuffle.
    visits = visits.repartition("user_id", "event_date")
    segments = [
        struct(lit(name).alias("dimension"), label(name).alias("dimension_value"))
        for name in dimensions
    ]
    # Rank on the change multiplied by `baseline_days`, which is an integer, so that equal changes tie exactly.
    scaled_change = col("actual") * baseline_days - col("visits_before")
    return (
        visits.select("event_date", "user_id", inline(array(*segments)))
        .distinct()
        .groupBy("dimension", "dimension_value")
        .agg(
            count_if(col("event_date") < target_date).alias("visits_before"),
            count_if(col("event_date") == target_date).alias("actual"),
        )
        .select(
            target_date.alias("event_date"),
            "dimension",
            "dimension_value",
            (col("visits_before") / baseline_days).alias("baseline"),
            "actual",
            (scaled_change / baseline_days).alias("change"),
            rank()
            .over(Window.partitionBy("dimension").orderBy(scaled_change))
            .alias("drop_rank"),
        )
    )


def next_day_absence(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per day and segment, count the previous day's users who were absent and those who returned a day later.

    Many users missing the same single day suggests an outage rather than churn. A user with activity in any
    segment counts as present.
    """
    next_two_days = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1, 2)
    )
    gap = col("gap")
    absence = materialize(
        events.select("user_id", "event_date", *by)
        .distinct()
        .withColumn(
            "gap", datediff(F.min("event_date").over(next_two_days), "event_date")
        )
        .groupBy(date_add("event_date", 1).alias("event_date"), *by)
        .agg(
            count_rows("previous_users"),
            count_if(~gap.eqNullSafe(1)).alias("absent_users"),
            count_if(gap == 2).alias("back_next_day"),
        )
    )
    exclusive_end_date = absence.agg(F.max("event_date")).scalar()
    observed = absence.filter(col("event_date") < exclusive_end_date)
    return observed.withColumn(
        "absent_share", col("absent_users") / col("previous_users")
    )
