import numpy as np
import pytest

from feedscope.models import binomial_mixture
from feedscope.operators.response_groups import fit_response_mixture
from feedscope.plans import experiments
from tests.support import (
    experiment_row,
    feed_row,
    index_by_key,
    write_input_files,
    to_records,
    make_units_df,
)


def log_likelihood(likes, views, low_ctr, high_ctr, high_share):
    low_ctr, high_ctr, high_share = (
        np.asarray(param)[..., None] for param in (low_ctr, high_ctr, high_share)
    )
    low_likelihood, high_likelihood = (
        rate**likes * (1 - rate) ** (views - likes) for rate in (low_ctr, high_ctr)
    )
    return np.log(
        np.maximum(
            (1 - high_share) * low_likelihood + high_share * high_likelihood, 1e-300
        )
    ).sum(axis=-1)


@pytest.mark.parametrize("seed", range(12))
def test_fit_is_at_least_as_good_as_grid_search(seed):
    rng = np.random.default_rng(seed)
    views = np.append(rng.integers(1, 25, 2 + 3 * seed), 300)
    likes = rng.binomial(
        views,
        rng.choice([0.2, [0.2, 0.3, 0.0, 1.0][seed % 4]], len(views), p=[0.8, 0.2]),
    )
    fit = binomial_mixture.fit(likes, views, np.ones(len(views)))
    fitted_log_likelihood = log_likelihood(
        likes, views, fit["low_ctr"], fit["high_ctr"], fit["high_share"]
    )
    assert (
        fit["log_likelihood"] == pytest.approx(fitted_log_likelihood)
        and fit["low_ctr"] <= fit["high_ctr"]
    )
    grid = np.meshgrid(
        np.linspace(0, 1, 51),
        np.linspace(0, 1, 51),
        np.linspace(0, 0.5, 16),
        sparse=True,
    )
    assert fitted_log_likelihood >= log_likelihood(likes, views, *grid).max() - 1e-3


def test_recovers_known_mixture_components_per_arm(spark):
    rng = np.random.default_rng(0)
    likes = rng.binomial(60, np.repeat([0.1, 0.3], [1500, 500])).tolist()
    units_df = make_units_df(
        spark,
        {
            1: [[(0, 4), (0, 4), (9, 2), (3, 0)], [(n, 60) for n in likes]],
            2: [[(1, 0)]],
        },
    )
    fits_by_arm = index_by_key(fit_response_mixture(units_df), "exp_group")
    log_likelihoods = np.log([4 / 27, 0.2**2 * 0.8**8])
    assert list(fits_by_arm[0].values())[2:] == pytest.approx(
        [3, 0, 1, 1 / 3, *log_likelihoods], abs=1e-6
    )
    assert list(fits_by_arm[1].values())[2:6] == pytest.approx(
        [2000, 0.1, 0.3, 0.25], abs=0.015
    )


def test_difference_histogram_matches_bootstrap_draws(spark, tmp_path):
    actions = [
        (user, action)
        for user in range(8)
        for action in ["view"] * (user + 3) + ["like"] * (user % 3)
    ]
    experiment_rows = [
        experiment_row(exp_id, "ab", 0, exp_id, "2023-10-02", "2023-10-02")
        for exp_id in (1, 2)
    ]
    feed = [
        feed_row(user, "2023-10-02", action, exp_group=user % 2)
        for user, action in actions
    ]
    data_dir = write_input_files(
        tmp_path, feed_actions=feed, experiments=experiment_rows
    )
    draws_pdf = (
        experiments.poisson_bootstrap_draws(spark, data_dir)
        .where("experiment_id = 1")
        .toPandas()
    )
    ctr = draws_pdf.pivot(index="replicate", columns="exp_group", values="ctr").dropna()
    counts, edges = np.histogram(ctr[1] - ctr[0], 50)
    bins = to_records(
        experiments.bootstrap_difference_histogram(spark, data_dir).orderBy("bin")
    )
    assert 1800 < len(ctr) < 2000 and [
        row["bin_start"] for row in bins
    ] == pytest.approx(edges[:-1])
    assert np.cumsum([row["replicates"] for row in bins]) == pytest.approx(
        counts.cumsum(), abs=5
    )
