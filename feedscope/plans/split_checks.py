"""A/A checks that validate the assignment of users to experiment arms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedscope.execution import run_concurrently, materialize, resolve_output_dir
from feedscope.functions.dates import Period
from feedscope.functions.metrics import ctr
from feedscope.operators import resampling, significance, split_checks
from feedscope.operators.histogram import histogram
from feedscope.operators.kpis import user_feed_counts
from feedscope.operators.resampling import (
    SAMPLE_SIZE,
    SEED,
    SUBSAMPLE_REPLICATES,
    Sampling,
)
from feedscope.operators.scorecard import for_each
from feedscope.operators.units import EXPERIMENT_KEYS, experiment_units
from feedscope.plans.defaults import UNTREATED_PERIOD
from feedscope.sources.readers import Ids, read_experiments, read_feed
from feedscope.sources.writers import write_table

AA = "aa"


def arm_balance_check(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    control_share: float = 0.5,
) -> DataFrame:
    """Check each non-empty experiment for sample ratio mismatch, users in both arms and a user who dominates views."""
    units = experiment_units(
        read_feed(spark, data_dir), read_experiments(spark, data_dir, experiment_ids)
    )
    return split_checks.arm_balance(units, control_share)


def arm_subsamples(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Draw reproducible, fixed-size random subsamples from each arm of each experiment."""
    units = experiment_units(
        read_feed(spark, data_dir), read_experiments(spark, data_dir, experiment_ids)
    )
    subsamples = resampling.subsample(units, Sampling(sample_size, replicates, seed))
    return subsamples.select(
        "experiment_id", "replicate", "exp_group", "slot", "user_id", "ctr"
    )


def aa_p_values(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = SUBSAMPLE_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Run Welch's t-test on every pair of random subsamples of each A/A experiment's arms."""
    units = experiment_units(
        read_feed(spark, data_dir),
        read_experiments(spark, data_dir, experiment_ids, AA),
    )
    test_results = split_checks.replicate_tests(
        units, Sampling(sample_size, replicates, seed)
    )
    return test_results.drop("mean_control", "mean_treatment")


def aa_test_study(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = SUBSAMPLE_REPLICATES,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Test each A/A experiment's arms against each other, on the full sample and on many pairs of subsamples.

    `split_ok` is true when the false positive rate does not exceed the significance level. It is also
    true for arms too small to test, so check the arm sizes as well. Writes
    `aa_ctr_histogram` and `aa_p_value_histogram` for inspecting the distributions.
    """
    output_root = resolve_output_dir(spark, output_dir)
    experiments = read_experiments(spark, data_dir, experiment_ids, AA)
    units = materialize(experiment_units(read_feed(spark, data_dir), experiments))

    def run_subsample_tests() -> DataFrame:
        test_results = materialize(
            split_checks.replicate_tests(units, Sampling(sample_size, replicates, seed))
        )
        write_table(
            histogram(test_results, "p_value", EXPERIMENT_KEYS, limits=(0, 1)),
            output_root,
            "aa_p_value_histogram",
        )
        return split_checks.false_positive_rate(test_results)

    def write_ctr_histogram() -> DataFrame:
        return write_table(
            histogram(units, "ctr", EXPERIMENT_KEYS, ["exp_group"]),
            output_root,
            "aa_ctr_histogram",
        )

    false_positive_rates, _ = run_concurrently(run_subsample_tests, write_ctr_histogram)
    full_sample_results = significance.both_tests(units, "ctr", EXPERIMENT_KEYS).drop(
        "t", "dof", "u"
    )
    return (
        for_each(
            experiments.select(EXPERIMENT_KEYS),
            full_sample_results.join(false_positive_rates, EXPERIMENT_KEYS, "left"),
        )
        .fillna(0.0, ["significant_pct"])
        .withColumn(
            "split_ok", col("significant_pct") <= 100 * significance.SIGNIFICANCE_LEVEL
        )
    )


def aa_all_arm_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = UNTREATED_PERIOD,
    sample_size: int = SAMPLE_SIZE,
    replicates: int = SUBSAMPLE_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return subsample p-value histograms for each pair of arms in an untreated period. They should be uniform."""
    assigned_events = read_feed(spark, data_dir, period).filter(
        col("exp_group").isNotNull()
    )
    units = user_feed_counts(assigned_events, ["exp_group"]).withColumn("ctr", ctr())
    test_results = split_checks.arm_pair_tests(
        units, Sampling(sample_size, replicates, seed)
    )
    bins = histogram(test_results, "p_value", ["group_a", "group_b"], limits=(0, 1))
    return bins.select("group_a", "group_b", "bin", col("count").alias("replicates"))
