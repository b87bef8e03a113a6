"""Experiment units, one per experiment, arm and user, and the per-user metrics derived from them.

Operators that join arm totals scan the units twice, so materialize the units first. Passing the number of
`experiments` avoids counting those totals before they are broadcast.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lead,
    percentile_approx,
    sequence,
    try_divide,
    unix_date,
    when,
)

from feedscope.execution import with_join_hint
from feedscope.functions.dates import week_start
from feedscope.functions.hashing import hash_bucket
from feedscope.functions.metrics import (
    count_likes,
    count_rows,
    count_views,
    ctr,
    pooled_ctr,
    sums,
)
from feedscope.operators.kpis import user_feed_counts
from feedscope.operators.ranking import (
    element_quantile,
    interpolated_quantile,
    value_ranks,
)
from feedscope.operators.reshape import unpivot_dimensions, join_periods

EXPERIMENT_KEYS = ["experiment_id"]
ARM_KEYS = [*EXPERIMENT_KEYS, "exp_group", "is_control"]
UNIT_KEYS = [*ARM_KEYS, "user_id"]

NUM_BUCKETS = 50
SMOOTHING_VIEWS = 5

_ROUNDING_TOLERANCE = 1e-9


def join_experiments(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Join each feed row to every experiment matching its arm and date, adding `is_control`."""
    stack_expr = "stack(2, control_group, true, treatment_group, false) AS (exp_group, is_control)"
    arms = experiments.selectExpr("experiment_id", "start_date", "end_date", stack_expr)
    return join_periods(feed, arms, on=["exp_group"])


def experiment_units(
    feed: DataFrame, experiments: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `likes`, `views` and `ctr` per unit. A user in both arms is a unit in each. Supports streaming."""
    counts = (
        join_experiments(feed, experiments)
        .groupBy(*UNIT_KEYS, *by)
        .agg(count_likes(), count_views())
    )
    return counts.withColumn("ctr", ctr())


def segment_units(
    feed: DataFrame, experiments: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Compute each unit's metrics separately for every `dimension` and `dimension_value` in its events."""
    return (
        unpivot_dimensions(experiment_units(feed, experiments, dimensions), dimensions)
        .groupBy(*UNIT_KEYS, "dimension", "dimension_value")
        .agg(*sums("likes", "views"))
        .withColumn("ctr", ctr())
    )


def cumulative_unit_totals(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute each unit's running totals per `event_date`, from its first event to the experiment's `end_date`.

    Only active days are shuffled. Inactive days are forward-filled after the shuffle, just before
    the caller's aggregation.
    """
    unit_window = Window.partitionBy(*UNIT_KEYS).orderBy("event_date")
    valid_through = coalesce(
        date_sub(lead("event_date").over(unit_window), 1), "end_date"
    )
    return (
        experiment_units(feed, experiments, ["event_date", "end_date"])
        .select(
            *UNIT_KEYS,
            F.sum("likes").over(unit_window).alias("likes"),
            F.sum("views").over(unit_window).alias("views"),
            unix_date("event_date").alias("first_day"),
            unix_date(valid_through).alias("last_day"),
        )
        .withColumn("day", explode(sequence("first_day", "last_day")))
        .select(
            *UNIT_KEYS,
            date_from_unix_date("day").alias("event_date"),
            "likes",
            "views",
            ctr().alias("ctr"),
        )
    )


def arm_totals(units: DataFrame) -> DataFrame:
    """Compute each arm's size, pooled CTR and summary statistics of its `n` non-null user CTRs."""
    return units.groupBy(*ARM_KEYS).agg(
        count_rows("units"),
        *sums("likes", "views"),
        pooled_ctr().alias("pooled_ctr"),
        count("ctr").alias("n"),
        avg("ctr").alias("mean_ctr"),
        # Merging partial aggregates leaves floating-point error even when all values are equal.
        expr("stddev_samp(ctr) * int(min(ctr) < max(ctr)) AS std_ctr"),
        F.min("ctr").alias("min_ctr"),
        F.max("ctr").alias("max_ctr"),
    )


def arm_summary(units: DataFrame) -> DataFrame:
    """Summarize each arm: size, pooled CTR, and the moments, min, max and exact quartiles of user CTR."""
    quartiles = (
        value_ranks(units, "ctr", ARM_KEYS)
        .groupBy(*ARM_KEYS)
        .agg(
            *(
                interpolated_quantile("ctr", percentile / 100).alias(f"q{percentile}")
                for percentile in (25, 50, 75)
            )
        )
    )
    stat_cols = ["mean_ctr", "std_ctr", "min_ctr", "q25", "q50", "q75", "max_ctr"]
    summary = arm_totals(units).join(quartiles, ARM_KEYS, "left")
    return summary.select(
        *EXPERIMENT_KEYS, "exp_group", "units", "n", *stat_cols, "pooled_ctr"
    )


def weekly_ctr_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Estimate user CTR quantiles per week and arm using a mergeable sketch with at most 0.1% rank error."""
    keys = ["week_start", "exp_group"]
    assigned = feed.filter(col("exp_group").isNotNull()).withColumn(
        "week_start", week_start()
    )
    quantiles = percentile_approx(
        ctr(), [percentile / 100 for percentile in percentiles], accuracy=1000
    )
    return (
        user_feed_counts(assigned, keys)
        .filter(col("views") > 0)
        .groupBy(*keys)
        .agg(
            count_rows("n"),
            *(
                quantiles[i].alias(f"q{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def smoothed_ctr(
    units: DataFrame,
    prior_views: float = SMOOTHING_VIEWS,
    experiments: int | None = None,
) -> DataFrame:
    """Add `arm_ctr` and `smoothed_ctr`: user CTR smoothed with `prior_views` pseudo-views at the arm's CTR."""
    arms = units.groupBy(*ARM_KEYS).agg(pooled_ctr().alias("arm_ctr"))
    smoothed = try_divide(
        col("likes") + prior_views * col("arm_ctr"), col("views") + prior_views
    )
    return units.join(
        with_join_hint(arms, experiments and 2 * experiments), ARM_KEYS
    ).withColumn("smoothed_ctr", smoothed)


def linearized_likes(units: DataFrame, experiments: int | None = None) -> DataFrame:
    """Add `control_ctr` and `linearized_likes`: observed likes minus those expected at the control arm's CTR.

    Its mean tracks pooled CTR, so a user-level test can evaluate the ratio metric. See Budylin et al.,
    "Consistent transformation of ratio metrics for efficient online controlled experiments", 2018.
    """
    controls = (
        units.filter("is_control")
        .groupBy(*EXPERIMENT_KEYS)
        .agg(pooled_ctr().alias("control_ctr"))
    )
    residual = col("likes") - col("control_ctr") * col("views")
    return units.join(
        with_join_hint(controls, experiments), EXPERIMENT_KEYS, "left"
    ).withColumn(
        "linearized_likes",
        when(F.abs(residual) < _ROUNDING_TOLERANCE, 0.0).otherwise(residual),
    )


def bucket_ctr(units: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Compute `units` and pooled `bucket_ctr` per arm and user hash bucket. Buckets are stable across experiments."""
    bucket = hash_bucket("user_id", num_buckets).alias("bucket")
    return units.groupBy(*ARM_KEYS, bucket).agg(
        count_rows("units"), pooled_ctr().alias("bucket_ctr")
    )


def bucket_summary(units: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Extend `bucket_ctr` with `ctr9`, the exact 0.9 quantile of user CTR in each bucket."""
    keys = [*ARM_KEYS, "bucket"]
    ranks = value_ranks(
        units.withColumn("bucket", hash_bucket("user_id", num_buckets)), "ctr", keys
    )
    quantiles = ranks.groupBy(*keys).agg(
        element_quantile("ctr", Fraction(9, 10)).alias("ctr9")
    )
    return bucket_ctr(units, num_buckets).join(quantiles, keys, "left")
