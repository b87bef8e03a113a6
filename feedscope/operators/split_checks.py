"""A/A checks. With correct randomization, tests between untreated arms give uniformly distributed p-values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from feedscope.execution import materialize
from feedscope.functions.distributions import normal_p_value
from feedscope.operators.resampling import Sampling, subsample
from feedscope.operators.significance import (
    SIGNIFICANCE_LEVEL,
    moments,
    welch_from_moments,
)
from feedscope.operators.units import ARM_KEYS, EXPERIMENT_KEYS


def arm_balance(units: DataFrame, control_share: float = 0.5) -> DataFrame:
    """Check each experiment for sample ratio mismatch, cross-arm contamination and outlier users.

    `split_p` is the two-sided p-value of the arm sizes under the planned `control_share`. `users_in_both`
    counts users exposed to both variants. `top_user_share` is the largest share of an arm's views from a
    single user, which indicates how much an automated account could influence that arm's pooled CTR.
    """
    if not 0 < control_share < 1:
        raise ValueError("the control arm's share must lie between 0 and 1")
    n_total = "(n_control + n_treatment)"
    z_score = f"(n_control - {control_share}D * {n_total}) / sqrt({control_share * (1 - control_share)}D * {n_total})"
    return (
        units.groupBy(*EXPERIMENT_KEYS, "user_id")
        .agg(
            expr("sum(if(is_control, views, NULL)) AS a"),
            expr("sum(if(is_control, NULL, views)) AS b"),
        )
        .groupBy(*EXPERIMENT_KEYS)
        .agg(
            expr("count(a) AS n_control"),
            expr("count(b) AS n_treatment"),
            expr("count(a + b) AS users_in_both"),
            expr(
                "greatest(try_divide(max(a), sum(a)), try_divide(max(b), sum(b))) AS top_user_share"
            ),
        )
        .withColumn("split_p", normal_p_value(z_score))
    )


def replicate_tests(units: DataFrame, sampling: Sampling) -> DataFrame:
    """Run Welch's t-test on CTR for each experiment and `replicate` with at least two units in both samples."""
    return welch_from_moments(
        _sample_moments(units, sampling, ARM_KEYS)
        .groupBy(*EXPERIMENT_KEYS, "replicate")
        .agg(
            expr("max(if(is_control, sample, NULL)) AS control"),
            expr("max(if(is_control, NULL, sample)) AS treatment"),
        )
        .dropna(subset=["control", "treatment"])
    )


def arm_pair_tests(units: DataFrame, sampling: Sampling) -> DataFrame:
    """Run the same tests as `replicate_tests` for every pair of arms with `group_a` < `group_b`.

    Each arm is sampled once per replicate, and only the three moments of each sample enter the self-join.
    """
    samples = materialize(_sample_moments(units, sampling, ["exp_group"]))
    left = samples.select(
        "replicate", col("exp_group").alias("group_a"), col("sample").alias("control")
    )
    right = samples.select(
        "replicate", col("exp_group").alias("group_b"), col("sample").alias("treatment")
    )
    return welch_from_moments(
        left.join(right.hint("merge"), "replicate").filter("group_a < group_b")
    )


def false_positive_rate(
    tests: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compute `significant_pct` per experiment: the percentage of replicates with a p-value of at most `alpha`."""
    num_significant = count_if(col("p_value") <= alpha)
    return tests.groupBy(*EXPERIMENT_KEYS).agg(
        (100 * num_significant / count("*")).alias("significant_pct")
    )


def _sample_moments(
    units: DataFrame, sampling: Sampling, arm_keys: list[str]
) -> DataFrame:
    samples = subsample(units, sampling, arm_keys).groupBy(*arm_keys, "replicate")
    return samples.agg(moments("ctr").alias("sample")).filter("sample.n >= 2")
