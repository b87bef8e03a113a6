import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from feedscope.operators.split_checks import false_positive_rate, replicate_tests
from feedscope.plans import experiments, experiments_sql, split_checks, split_checks_sql
from tests.support import (
    assert_matches_sql,
    feed_row,
    index_by_key,
    write_input_files,
    query,
    to_records,
    to_tuples,
)


def random_units(seed: int, count: int, rate: float = 0.2) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    view_counts = [rng.randint(1, 40) for _ in range(count)]
    return [
        (sum(rng.random() < rate for _ in range(views)), views) for views in view_counts
    ]


def ks_distance(sample_a: np.ndarray, sample_b: np.ndarray) -> float:
    """Return the Kolmogorov-Smirnov distance between two samples."""
    points = np.concatenate([sample_a, sample_b])
    ecdfs = [
        np.searchsorted(np.sort(sample), points) / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def test_subsamples_have_exact_size_and_preserve_ctr(spark, odd_dir):
    arms = defaultdict(dict)
    for unit in to_records(
        query(
            odd_dir, f"FROM ({experiments_sql.EXPERIMENT_UNITS}) WHERE ctr IS NOT NULL"
        )
    ):
        arms[unit["experiment_id"], unit["exp_group"]][unit["user_id"]] = unit["ctr"]
    samples = defaultdict(list)
    for row in to_records(split_checks.arm_subsamples(spark, odd_dir, sample_size=12)):
        samples[row["experiment_id"], row["exp_group"], row["replicate"]].append(row)
    for (arm, ctr_by_user), replicate in itertools.product(arms.items(), range(1, 21)):
        sample, size = samples.pop((*arm, replicate), []), (
            12 if len(ctr_by_user) >= 12 else len(ctr_by_user) // 2
        )
        assert sorted(row["slot"] for row in sample) == list(range(1, size + 1))
        assert len({row["user_id"] for row in sample}) == size
        assert all(row["ctr"] == ctr_by_user[row["user_id"]] for row in sample)
    assert not samples


def test_bootstrap_jobs_cover_every_arm_with_units(spark, odd_dir):
    sql = f"""WITH {experiments_sql.UNIT_CTES}
        SELECT experiment_id, exp_group, sum(views)::BIGINT AS views, sum(views * views)::BIGINT AS variance
        FROM units WHERE kind = 'ab' GROUP BY ALL"""
    arms = index_by_key(query(odd_dir, sql), "experiment_id", "exp_group")
    draws_by_arm = experiments.poisson_bootstrap_draws(spark, odd_dir).groupBy(
        "experiment_id", "exp_group"
    )
    means = {
        (experiment, group): mean
        for experiment, group, mean in to_tuples(draws_by_arm.avg("weighted_views"))
    }
    assert means == {
        key: pytest.approx(arm["views"], abs=4 * math.sqrt(arm["variance"] / 2000))
        for key, arm in arms.items()
    }
    arms_with_views = Counter(
        experiment for (experiment, _), arm in arms.items() if arm["views"]
    )
    differences = index_by_key(
        experiments.bootstrap_difference(spark, odd_dir), "experiment_id"
    )
    assert differences.keys() == {
        experiment for experiment, count in arms_with_views.items() if count == 2
    }


def test_aa_study_and_histogram_match_replicates(spark, odd_dir, tmp_path):
    study_df = split_checks.aa_test_study(
        spark, odd_dir, replicates=500, output_dir=str(tmp_path)
    )
    assert_matches_sql(
        study_df.drop("significant_pct", "split_ok"),
        odd_dir,
        split_checks_sql.WHOLE_ARM_TESTS,
    )
    replicates = to_records(
        split_checks.aa_p_values(spark, odd_dir, replicates=500).dropna()
    )
    for row in to_records(study_df):
        experiment_replicates = [
            rep for rep in replicates if rep["experiment_id"] == row["experiment_id"]
        ]
        num_significant = sum(rep["p_value"] <= 0.05 for rep in experiment_replicates)
        assert (row["significant_pct"], row["split_ok"]) == (
            pytest.approx(num_significant / 5),
            num_significant <= 25,
        )
    histogram_df = spark.read.parquet(str(tmp_path / "aa_p_value_histogram"))
    assert sum(row["count"] for row in to_records(histogram_df)) == len(replicates)


def test_arm_pairs_skip_small_arms_and_keep_pairs_without_p_values(spark, tmp_path):
    arm_sizes = {0: 4, 1: 6, 2: 20, 3: 3, None: 8}
    views = [
        feed_row(user, "2023-09-21", exp_group=arm)
        for arm, size in arm_sizes.items()
        for user in range(size)
    ]
    likes = [
        feed_row(user, "2023-09-27", "like", exp_group=2)
        for user in range(20)
        for _ in range(user)
    ]
    histogram_df = split_checks.aa_all_arm_pairs(
        spark, write_input_files(tmp_path, feed_actions=views + likes), replicates=200
    )
    pairs_df = histogram_df.groupBy("group_a", "group_b").agg(
        {"replicates": "sum", "bin": "count"}
    )
    assert sorted(
        to_tuples(
            pairs_df.select("group_a", "group_b", "count(bin)", "sum(replicates)")
        )
    ) == [
        (0, 1, 50, 0),
        (0, 2, 50, 200),
        (1, 2, 50, 200),
    ]
