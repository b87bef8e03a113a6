"""Daily retention for user cohorts defined by first activity date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    struct,
)

from feedscope.execution import materialize
from feedscope.functions.metrics import ADS, count_rows, sums
from feedscope.operators.reshape import join_periods


def cohort_retention(
    events: DataFrame, by: Sequence[str] = (), last_day: date | None = None
) -> DataFrame:
    """Compute `cohort_size`, `active_users` and `retention` per `cohort_date` and `day_offset`, zero-filling gaps.

    A user's cohort and `by` attributes come from their earliest event (ties: smallest values, nulls
    last), so pass the full history and filter the cohorts afterwards. Offsets run through `last_day`, which
    defaults to the latest event date.
    """
    cohort_keys = ["cohort_date", *by]
    activity = materialize(_count_cohort_activity(events, by))
    end_date = (
        lit(last_day)
        if last_day
        else activity.agg(F.max(date_add("cohort_date", "day_offset"))).scalar()
    )
    offset_spine = (
        activity.filter(col("day_offset") == 0)
        .select(
            *cohort_keys,
            col("active_users").alias("cohort_size"),
            end_date.alias("last_day"),
        )
        .filter(col("cohort_date") <= col("last_day"))
        .withColumn(
            "day_offset", explode(sequence(lit(0), datediff("last_day", "cohort_date")))
        )
    )
    return (
        offset_spine.unionByName(activity, allowMissingColumns=True)
        .groupBy(*cohort_keys, "day_offset")
        .agg(*sums("cohort_size", "active_users"))
        .filter(col("cohort_size").isNotNull())
        .fillna(0, ["active_users"])
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def pooled_retention(cohorts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pool cohorts into one retention curve. Only cohorts that have reached an offset count as `eligible_users`."""
    return _pool_curves(cohorts.withColumnRenamed("cohort_size", "eligible_users"), by)


def campaign_retention(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute retention per ad campaign for its acquired paid users (`audience` 'campaign') and all 'other' users.

    The 'other' counts are overall totals minus the campaign's counts, which avoids duplicating users per campaign.
    """
    cohorts = materialize(cohort_retention(events, ["source"]))
    paid_cohorts = join_periods(
        cohorts.filter(col("source") == ADS),
        campaigns.filter(col("kind") == ADS),
        day="cohort_date",
    )
    campaign_counts = pooled_retention(paid_cohorts, ["campaign_id"]).drop("retention")
    total_counts = (
        campaign_counts.filter(col("day_offset") == 0)
        .select(
            "campaign_id",
            cohorts.agg(F.max("day_offset")).scalar().alias("last_offset"),
        )
        .select(
            "campaign_id", explode(sequence(lit(0), "last_offset")).alias("day_offset")
        )
        .join(pooled_retention(cohorts).drop("retention"), "day_offset")
    )
    negated_counts = campaign_counts.withColumns(
        {name: -col(name) for name in ("eligible_users", "active_users")}
    )
    other_counts = total_counts.unionByName(negated_counts).withColumn(
        "audience", lit("other")
    )
    audience_counts = campaign_counts.withColumn(
        "audience", lit("campaign")
    ).unionByName(other_counts)
    return _pool_curves(audience_counts, ["campaign_id", "audience"])


def _count_cohort_activity(events: DataFrame, by: Sequence[str]) -> DataFrame:
    tie_breakers = [
        expr
        for name in by
        for expr in (col(name).isNull().alias(f"no_{name}"), col(name))
    ]
    return (
        events.groupBy("user_id", "event_date", *by)
        .agg(F.min("time").alias("time"))
        .groupBy("user_id")
        .agg(
            F.min(struct("time", *tie_breakers)).alias("first"),
            collect_set("event_date").alias("days"),
        )
        .select(array_min("days").alias("cohort_date"), "first.*", "days")
        .withColumn("day", explode("days"))
        .groupBy("cohort_date", *by, datediff("day", "cohort_date").alias("day_offset"))
        .agg(count_rows("active_users"))
    )


def _pool_curves(curves: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        curves.groupBy(*by, "day_offset")
        .agg(*sums("eligible_users", "active_users"))
        .filter(col("eligible_users") > 0)
        .withColumn("retention", col("active_users") / col("eligible_users"))
    )
