"""A/B analysis of user CTR for all experiments, or for those selected by `experiment_ids`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from feedscope.execution import run_concurrently, materialize, resolve_output_dir
from feedscope.operators import ranking, resampling, scorecard, significance, units
from feedscope.operators.histogram import BINS, histogram
from feedscope.operators.resampling import BOOTSTRAP_REPLICATES, SEED
from feedscope.operators.reshape import unpivot_metrics
from feedscope.operators.response_groups import fit_response_mixture
from feedscope.operators.units import ARM_KEYS, NUM_BUCKETS, EXPERIMENT_KEYS
from feedscope.sources.readers import Ids, latest_feed_date, read_experiments, read_feed
from feedscope.sources.writers import (
    truncate_missing_partitions,
    replace_partitions,
    write_table,
    write_tables,
)

AB = "ab"

_UNIT_COLUMNS = ["experiment_id", "exp_group", "user_id"]


def experiment_units(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write likes, views and CTR per user and arm to `experiment_units`, partitioned by experiment.

    If a recomputed experiment has no units, its partition is truncated. Unselected experiments are left unchanged.
    """
    folder = resolve_output_dir(spark, output_dir)
    experiments_df = read_experiments(spark, data_dir, experiment_ids)
    units_df = materialize(
        units.experiment_units(read_feed(spark, data_dir), experiments_df).drop(
            "is_control"
        )
    )
    recomputed_ids = experiment_ids or [
        row.experiment_id for row in experiments_df.select(EXPERIMENT_KEYS).collect()
    ]
    truncate_missing_partitions(
        units_df, f"{folder}/experiment_units", "experiment_id", recomputed_ids
    )
    return replace_partitions(units_df, folder, "experiment_units", "experiment_id")


def arm_summary(
    spark: SparkSession, data_dir: str, *, experiment_ids: Ids = None
) -> DataFrame:
    """Summarize sample size, user CTR distribution and pooled CTR per arm as a balance check."""
    return units.arm_summary(
        materialize(_load_experiment_units(spark, data_dir, experiment_ids))
    )


def ctr_histogram(
    spark: SparkSession, data_dir: str, *, experiment_ids: Ids = None, bins: int = BINS
) -> DataFrame:
    """Compute user CTR histograms with the same bins for both arms, to compare distributions beyond the mean."""
    units_df = materialize(_load_experiment_units(spark, data_dir, experiment_ids))
    return _arm_histogram(units_df, "ctr", bins).withColumnRenamed("count", "units")


def ctr_response_groups(
    spark: SparkSession, data_dir: str, *, experiment_ids: Ids = None
) -> DataFrame:
    """Fit a mixture model to bimodal CTR, estimating the rate and size of each arm's low and high components."""
    return fit_response_mixture(
        _load_experiment_units(spark, data_dir, experiment_ids, AB)
    )


def ctr_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and 0.9 quantile of user CTR per week and arm, including non-experiment weeks."""
    return units.weekly_ctr_quantiles(read_feed(spark, data_dir))


def ctr_mid_ranks(
    spark: SparkSession, data_dir: str, *, experiment_ids: Ids = None
) -> DataFrame:
    """Rank users by CTR within each experiment, pooling both arms and averaging tied ranks."""
    units_df = materialize(
        _load_experiment_units(spark, data_dir, experiment_ids).select(
            *_UNIT_COLUMNS, "ctr"
        )
    )
    return ranking.mid_ranks(units_df, "ctr", EXPERIMENT_KEYS)


def welch_test(
    spark: SparkSession, data_dir: str, *, experiment_ids: Ids = None
) -> DataFrame:
    """Run Welch's t-test on mean user CTR for each experiment."""
    experiments_df = read_experiments(spark, data_dir, experiment_ids)
    results_df = significance.welch_test(
        units.experiment_units(read_feed(spark, data_dir), experiments_df),
        "ctr",
        EXPERIMENT_KEYS,
    )
    return scorecard.for_each(experiments_df.select(EXPERIMENT_KEYS), results_df)


def mann_whitney_test(
    spark: SparkSession, data_dir: str, *, experiment_ids: Ids = None
) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR for each experiment."""
    experiments_df = read_experiments(spark, data_dir, experiment_ids)
    results_df = significance.mann_whitney_test(
        units.experiment_units(read_feed(spark, data_dir), experiments_df),
        "ctr",
        EXPERIMENT_KEYS,
    )
    return scorecard.for_each(experiments_df.select(EXPERIMENT_KEYS), results_df)


def welch_test_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    dimensions: Sequence[str] = ("os", "gender", "country", "source"),
) -> DataFrame:
    """Run Welch's t-test on user CTR within each segment to show how the treatment effect varies.

    The p-values are not corrected for multiple comparisons.
    """
    experiments_df = read_experiments(spark, data_dir, experiment_ids)
    segments_df = units.segment_units(
        read_feed(spark, data_dir), experiments_df, dimensions
    )
    return significance.welch_test(
        segments_df, "ctr", [*EXPERIMENT_KEYS, "dimension", "dimension_value"]
    )


def experiment_daily_readout(
    spark: SparkSession, data_dir: str, *, experiment_ids: Ids = None
) -> DataFrame:
    """Run Welch's t-test on cumulative user CTR per experiment and day, with no sequential testing correction."""
    latest_date = lit(latest_feed_date(spark, data_dir)).cast("date")
    started_df = read_experiments(spark, data_dir, experiment_ids).filter(
        col("start_date") <= latest_date
    )
    elapsed_periods_df = started_df.withColumn(
        "end_date", least("end_date", latest_date)
    )
    date_spine_df = elapsed_periods_df.select(
        *EXPERIMENT_KEYS,
        explode(sequence("start_date", "end_date")).alias("event_date"),
    )
    results_df = significance.welch_test(
        units.cumulative_unit_totals(read_feed(spark, data_dir), elapsed_periods_df),
        "ctr",
        date_spine_df.columns,
    )
    return scorecard.for_each(date_spine_df, results_df).drop("dof")


def smoothed_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    prior_views: float = units.SMOOTHING_VIEWS,
) -> DataFrame:
    """Shrink each user's CTR towards their arm's pooled CTR to reduce noise for users with few views."""
    smoothed_df = units.smoothed_ctr(
        materialize(_load_experiment_units(spark, data_dir, experiment_ids)),
        prior_views,
    )
    return smoothed_df.select(
        *_UNIT_COLUMNS, "likes", "views", "arm_ctr", "smoothed_ctr"
    )


def linearized_likes(
    spark: SparkSession, data_dir: str, *, experiment_ids: Ids = None
) -> DataFrame:
    """Linearize CTR into the per-user metric `likes - control_ctr * views`."""
    linearized_df = units.linearized_likes(
        materialize(_load_experiment_units(spark, data_dir, experiment_ids))
    )
    return linearized_df.select(
        *_UNIT_COLUMNS, "likes", "views", "control_ctr", "linearized_likes"
    )


def linearization_study(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run Welch's t-test on both user CTR and linearized likes to compare their sensitivity.

    The per-arm histogram of linearized likes is written to `linearized_likes_histogram`.
    """
    experiments_df = read_experiments(spark, data_dir, experiment_ids, AB)
    linearized_df = units.linearized_likes(
        materialize(units.experiment_units(read_feed(spark, data_dir), experiments_df))
    )
    histogram_df = _arm_histogram(linearized_df, "linearized_likes")
    write_table(
        histogram_df,
        resolve_output_dir(spark, output_dir),
        "linearized_likes_histogram",
    )
    metrics = ["ctr", "linearized_likes"]
    keys_df = experiments_df.select(
        *EXPERIMENT_KEYS, explode(lit(metrics)).alias("metric")
    )
    results_df = significance.welch_test(
        unpivot_metrics(linearized_df, ARM_KEYS, metrics), "value", keys_df.columns
    )
    return scorecard.for_each(
        keys_df, results_df.drop("mean_control", "mean_treatment")
    ).withColumn("significant", col("p_value") < significance.SIGNIFICANCE_LEVEL)


def bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Compute pooled CTR and the 0.9 quantile of user CTR per arm and hash bucket."""
    return units.bucket_summary(
        materialize(_load_experiment_units(spark, data_dir, experiment_ids)), buckets
    ).drop("is_control")


def bucket_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    buckets: int = NUM_BUCKETS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the Welch and Mann-Whitney tests on bucket CTR and write its histogram to `bucket_ctr_histogram`."""
    experiments_df = read_experiments(spark, data_dir, experiment_ids)
    buckets_df = materialize(
        units.bucket_ctr(
            units.experiment_units(read_feed(spark, data_dir), experiments_df), buckets
        )
    )
    write_table(
        _arm_histogram(buckets_df, "bucket_ctr"),
        resolve_output_dir(spark, output_dir),
        "bucket_ctr_histogram",
    )
    return scorecard.for_each(
        experiments_df.select(EXPERIMENT_KEYS), scorecard.bucket_tests(buckets_df)
    )


def poisson_bootstrap_draws(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Generate bootstrap replicates of each arm's pooled CTR using per-user Poisson weights."""
    units_df = _load_experiment_units(spark, data_dir, experiment_ids, AB)
    return resampling.poisson_bootstrap(units_df, replicates, seed).drop("is_control")


def bootstrap_difference(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the pooled CTR difference (treatment minus control)."""
    units_df = materialize(_load_experiment_units(spark, data_dir, experiment_ids, AB))
    draws_df = resampling.poisson_bootstrap(units_df, replicates, seed)
    return scorecard.bootstrap_difference(units_df, draws_df).drop("share_better")


def bootstrap_difference_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the histogram of bootstrapped differences in pooled CTR, used to assess the treatment effect."""
    draws_df = resampling.poisson_bootstrap(
        _load_experiment_units(spark, data_dir, experiment_ids, AB), replicates, seed
    )
    return _difference_histogram(materialize(draws_df))


def experiment_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate each A/B experiment with every method and write one row per method to `scorecard`.

    Experiments with fewer than two CTR values in either arm are excluded. Also writes `arm_summary` and the
    histograms of user, bucket and bootstrap CTR and of the bootstrap difference, all from one scan of the feed.
    """
    experiments_df = read_experiments(spark, data_dir, experiment_ids, AB)
    units_df = materialize(
        units.experiment_units(read_feed(spark, data_dir), experiments_df)
    )
    buckets_df, draws_df, num_experiments = run_concurrently(
        lambda: materialize(units.bucket_ctr(units_df)),
        lambda: materialize(resampling.poisson_bootstrap(units_df, replicates, seed)),
        experiments_df.count,
    )
    enriched_df = units.linearized_likes(
        units.smoothed_ctr(units_df, experiments=num_experiments), num_experiments
    )
    written_tables = write_tables(
        resolve_output_dir(spark, output_dir),
        scorecard=lambda: scorecard.scorecard(enriched_df, buckets_df, draws_df),
        arm_summary=lambda: units.arm_summary(units_df),
        ctr_histogram=lambda: _arm_histogram(units_df, "ctr", charts=num_experiments),
        bucket_ctr_histogram=lambda: _arm_histogram(
            buckets_df, "bucket_ctr", charts=num_experiments
        ),
        bootstrap_histogram=lambda: _arm_histogram(
            draws_df, "ctr", charts=num_experiments
        ),
        bootstrap_difference_histogram=lambda: _difference_histogram(
            draws_df, num_experiments
        ),
    )
    return written_tables["scorecard"]


def ab_test_study(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment_ids: Ids = None,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full A/B analysis, write the `experiment_scorecard` tables and return one row per experiment."""

    def scorecard_value(column: str, method: str, metric: str) -> Column:
        return F.max(
            when((col("method") == method) & (col("metric") == metric), col(column))
        )

    scorecard_df = experiment_scorecard(
        spark,
        data_dir,
        experiment_ids=experiment_ids,
        replicates=replicates,
        seed=seed,
        output_dir=output_dir,
    )
    return scorecard_df.groupBy(*EXPERIMENT_KEYS).agg(
        scorecard_value("effect", "bootstrap", "pooled_ctr").alias("ctr_difference"),
        scorecard_value("p_value", "welch", "ctr").alias("welch_p"),
        scorecard_value("p_value", "mann_whitney", "ctr").alias("mann_whitney_p"),
        scorecard_value("p_value", "welch", "smoothed_ctr").alias("smoothed_p"),
        scorecard_value("p_value", "welch", "bucket_ctr").alias("bucket_welch_p"),
        scorecard_value("p_value", "mann_whitney", "bucket_ctr").alias(
            "bucket_mann_whitney_p"
        ),
        scorecard_value("share_better", "bootstrap", "pooled_ctr").alias(
            "share_better"
        ),
    )


def _load_experiment_units(
    spark: SparkSession, data_dir: str, ids: Ids, kind: str | None = None
) -> DataFrame:
    return units.experiment_units(
        read_feed(spark, data_dir), read_experiments(spark, data_dir, ids, kind)
    )


def _arm_histogram(
    df: DataFrame, value_col: str, bins: int = BINS, charts: int | None = None
) -> DataFrame:
    return histogram(df, value_col, EXPERIMENT_KEYS, ["exp_group"], bins, charts=charts)


def _difference_histogram(draws: DataFrame, charts: int | None = None) -> DataFrame:
    histogram_df = histogram(
        scorecard.replicate_differences(draws),
        "difference",
        EXPERIMENT_KEYS,
        charts=charts,
    )
    return histogram_df.withColumnRenamed("count", "replicates")
