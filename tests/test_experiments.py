import bisect
import random

import pytest
from feedscope.plans import experiments, experiments_sql
from tests.support import assert_matches_sql, index_by_key, query, to_records, to_tuples

CONTROL = [(1, 10), (2, 10), (3, 10), (4, 20)]
TREATMENT = [(2, 10), (4, 10), (5, 10), (12, 20)]

_AB_ARMS = f"FROM ({experiments_sql.ARM_SUMMARY}) SEMI JOIN (FROM experiments WHERE kind = 'ab') USING (experiment_id)"


def test_ab_study_matches_reference_sql_and_writes_side_outputs(
    spark, odd_dir, tmp_path
):
    study = experiments.ab_test_study(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        study.drop("share_better"), odd_dir, experiments_sql.AB_TEST_FIGURES
    )
    assert all(0 <= row["share_better"] <= 1 for row in to_records(study))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "arm_summary")), odd_dir, _AB_ARMS
    )
    for histogram_name in (
        "ctr_histogram",
        "bucket_ctr_histogram",
        "bootstrap_histogram",
    ):
        bins = spark.read.parquet(str(tmp_path / histogram_name)).select(
            "experiment_id", "exp_group"
        )
        assert {row[-1] for row in to_tuples(bins.groupBy(bins.columns).count())} == {
            50
        }


def test_approximate_quantiles_are_within_rank_tolerance(spark, sample_dir):
    estimates = index_by_key(
        experiments.ctr_quantiles_approx(spark, sample_dir), "week_start", "exp_group"
    )
    exact = index_by_key(
        query(sample_dir, experiments_sql.WEEKLY_USER_CTR), "week_start", "exp_group"
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        values = exact[key]["ctrs"]
        assert row["n"] == len(values)
        for percentile in (25, 50, 75, 90):
            min_rank = values.index(row[f"q{percentile}"]) + 1
            max_rank = bisect.bisect(values, row[f"q{percentile}"])
            assert min_rank - 1 <= percentile / 100 * len(values) <= max_rank + 1
