import itertools
import math
import statistics
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from feedscope.functions.dates import Period
from feedscope.models import local_level
from feedscope.operators import impact
from feedscope.operators.impact import CounterfactualConfig
from feedscope.plans import campaigns, campaigns_sql
from tests.support import day, make_df, index_by_key, query, to_records, to_tuples

FIRST_DAY = day("2023-09-03")


def kalman_filter(
    series: list[float], noise_variance: float, level_variance: float
) -> tuple[float, float]:
    level = series[0]
    state_variance = noise_variance
    log_likelihood = 0.0
    for value in series[1:]:
        error_variance = state_variance + level_variance + noise_variance
        error = value - level
        gain = (state_variance + level_variance) / error_variance
        level = level + gain * error
        state_variance = gain * noise_variance
        log_likelihood -= (
            np.log(2 * math.pi * error_variance) + error * error / error_variance
        ) / 2
    return level, log_likelihood


def fit_series(
    spark,
    series: dict[str, list[float]],
    config: CounterfactualConfig,
    campaign_days: int,
    days_after: int,
):
    rows = [
        (name, FIRST_DAY + timedelta(t), value)
        for name in series
        for t, value in enumerate(series[name])
    ]
    start = FIRST_DAY + timedelta(config.training_days)
    campaign = 1, start, start + timedelta(campaign_days - 1)
    campaigns_df = make_df(
        spark, [campaign], "campaign_id long, start_date date, end_date date"
    )
    series_df = make_df(spark, rows, "metric string, event_date date, value double")
    return impact.fit_counterfactuals(
        series_df, campaigns_df, config, days_after=days_after
    )


def complete_windows(
    data_dir: str, group_cols: list[str], days_after: int = 0
) -> dict[tuple, list[float]]:
    """Return each series from a week before each campaign to `days_after` days after it, skipping windows with gaps."""
    series = defaultdict(dict)
    for row in to_records(query(data_dir, campaigns_sql.metric_series(*group_cols))):
        series[(*(row[name] for name in group_cols), row["metric"])][
            row["event_date"]
        ] = row["value"]
    windows = {}
    for campaign, (key, values) in itertools.product(
        to_records(query(data_dir, "FROM campaigns")), series.items()
    ):
        offsets = range(
            -7, (campaign["end_date"] - campaign["start_date"]).days + 1 + days_after
        )
        window = [
            values.get(campaign["start_date"] + timedelta(offset)) for offset in offsets
        ]
        if None not in window:
            windows[(campaign["campaign_id"], *key)] = window
    return windows


def test_fit_reaches_max_likelihood_of_dense_grid_search():
    rng = np.random.default_rng(1)
    noise_variances, level_variances = np.meshgrid(
        np.geomspace(1e-6, 1e3, 250), np.geomspace(1e-6, 1e3, 250)
    )
    for num_days, level_std in itertools.product((7, 91), (0, 0.02, 0.3, 1, 10)):
        series = rng.normal(0, level_std, num_days).cumsum() + rng.normal(
            50, 1, num_days
        )
        fit = {
            name: values[0] for name, values in local_level.fit(series[None]).items()
        }
        assert (
            fit["log_likelihood"]
            >= kalman_filter(series, noise_variances, level_variances)[1].max() - 1e-4
        )


def test_city_fits_match_reference_kalman_filter(spark, odd_dir):
    dau_by_city = defaultdict(lambda: [0.0] * 91)
    for row in to_records(query(odd_dir, campaigns_sql.metric_series("city"))):
        if row["metric"] == "dau" and row["event_date"] <= day("2023-12-02"):
            dau_by_city[row["city"]][(row["event_date"] - FIRST_DAY).days] = row[
                "value"
            ]
    fits = index_by_key(campaigns.local_level_fit(spark, odd_dir), "city")
    assert fits.keys() == dau_by_city.keys()
    for city, fit in fits.items():
        expected = kalman_filter(
            dau_by_city[city], fit["noise_variance"], fit["level_variance"]
        )
        assert (fit["final_level"], fit["log_likelihood"]) == pytest.approx(expected)
        assert fit["mean_dau"] == pytest.approx(np.mean(dau_by_city[city]))


def test_constant_dau_has_zero_variance_and_null_likelihood(spark):
    rows = [("Port", FIRST_DAY + timedelta(t), 3) for t in range(7)]
    daily_df = make_df(spark, rows, "city string, event_date date, dau long")
    fitted_df = impact.describe_levels(
        daily_df, "dau", Period.parse("2023-09-03..2023-09-09"), ["city"]
    )
    assert to_tuples(fitted_df) == [("Port", 3.0, 0.0, 0.0, 3.0, None)]


def test_classifies_and_summarizes_synthetic_effects(spark):
    week = [100.0, 103, 98, 101, 99, 102, 97]
    doubled = [2 * value for value in week]
    halved = [value / 2 for value in week]
    series = {
        "untouched": week * 4,
        "constant": [0.1] * 28,
        "step from zero": [0.0] * 7 + [1.0] * 21,
        "bump": week + doubled + week * 2,
        "rebound": week + doubled + halved * 2,
        "loss": week + halved * 3,
        "gap": week * 3 + week[:6] + [None],
    }
    config = CounterfactualConfig()
    fitted_df = fit_series(spark, series, config, 7, 14)
    verdicts = {
        row["metric"]: row["verdict"]
        for row in to_records(impact.classify_effect_persistence(fitted_df, config))
    }
    assert verdicts == dict(
        zip(series, ["none", "none", "lasting", "temporary", "temporary", "lasting"])
    )
    effects = index_by_key(
        impact.mean_effects(fitted_df, config).withColumn(
            "text", impact.format_effect_summary(config)
        ),
        "metric",
    )
    level = effects["bump"]["predicted"]
    assert 98 < level < 100 and effects["bump"]["relative_effect"] == pytest.approx(
        200 / level - 1
    )
    assert effects["loss"]["text"] == (
        f"During the campaign loss decreased by {level - 50:.4f} a day ({5000 / level - 100:.1f}%) "
        f"against the expected {level:.4f}. The effect is significant "
        f"(95% interval {effects['loss']['lower']:.4f} to {effects['loss']['upper']:.4f})."
    )
    assert effects["constant"]["text"] == (
        "During the campaign constant changed by 0.0000 a day (+0.0%) against the expected 0.1000. "
        "The effect is not significant (95% interval 0.0000 to 0.0000)."
    )
    assert (effects["constant"]["effect"], effects["constant"]["tail_probability"]) == (
        0,
        0.5,
    )
    assert (
        effects["step from zero"]["relative_effect"],
        effects["step from zero"]["tail_probability"],
    ) == (None, 0)


@pytest.mark.parametrize("training_days", [impact.TRAINING_DAYS, 60])
def test_intervals_have_nominal_coverage_on_random_walks_with_no_effect(
    spark, training_days
):
    rng = np.random.default_rng(2)
    shape = (1000, training_days + 21)
    walks = rng.normal(0, 1, shape).cumsum(axis=1) + rng.normal(0, 1, shape)
    config = CounterfactualConfig(training_days)
    fitted_df = fit_series(
        spark, {str(i): walk.tolist() for i, walk in enumerate(walks)}, config, 7, 14
    )
    coverage_exprs = [
        f"avg(int(abs(effect_{phase}) <= margin_{phase}))"
        for phase in ("during", "after")
    ]
    daily_df = impact.daily_effects(fitted_df, config).selectExpr(
        "event_date", "int(actual BETWEEN lower AND upper) AS inside"
    )
    daily_coverage = [
        coverage
        for _, coverage in daily_df.groupBy("event_date").avg("inside").collect()
    ]
    for coverage in [
        *impact.classify_effect_persistence(fitted_df, config)
        .selectExpr(*coverage_exprs)
        .first(),
        *daily_coverage,
    ]:
        assert 0.92 <= coverage <= 0.985


def test_impact_chart_includes_training_week_and_matches_summary_interval(spark):
    week = [100.0, 103, 98, 101, 99, 102, 97]
    config = CounterfactualConfig()
    fitted_df = fit_series(spark, {"views": week + [150.0, 160, 170]}, config, 3, 0)
    rows, [summary] = to_records(impact.impact_chart(fitted_df, config)), to_records(
        impact.mean_effects(fitted_df, config)
    )
    assert [row["event_date"] for row in rows] == [
        FIRST_DAY + timedelta(t) for t in range(10)
    ]
    assert list(rows[0].values())[3:] == [100.0] + [None] * 10
    assert (rows[1]["predicted"], rows[1]["effect"]) == pytest.approx((100, 3))
    assert all(
        row["lower"] < row["predicted"] < row["upper"] and 97 <= row["predicted"] <= 103
        for row in rows[1:]
    )
    assert [row["relative_upper"] is None for row in rows] == [True] * 7 + [False] * 3
    last_row = rows[-1]
    half_widths = [row["upper"] - row["predicted"] for row in rows[7:]]
    assert last_row["cumulative_effect"] == pytest.approx(
        480 - 3 * last_row["predicted"]
    )
    assert (
        math.hypot(*half_widths)
        < last_row["cumulative_upper"] - last_row["cumulative_effect"]
        < sum(half_widths)
    )
    assert last_row["cumulative_lower"] / 3 == pytest.approx(summary["lower"])
    assert last_row["relative_upper"] == pytest.approx(
        summary["upper"] / summary["predicted"]
    )


def test_city_totals(spark, sample_dir):
    windows = complete_windows(sample_dir, ["country", "city"])
    totals = index_by_key(
        campaigns.impact_by_city(spark, sample_dir),
        "campaign_id",
        "country",
        "city",
        "metric",
    )
    assert totals.keys() == windows.keys()
    for key, row in totals.items():
        training_values = windows[key][:7]
        campaign_values = windows[key][7:]
        assert row["actual_total"] == pytest.approx(sum(campaign_values))
        assert (
            min(training_values) - 1e-9
            <= row["predicted_total"] / len(campaign_values)
            <= max(training_values) + 1e-9
        )
        assert row["effect_total"] == pytest.approx(
            row["actual_total"] - row["predicted_total"], abs=1e-9
        )
        half_width = (row["upper"] - row["lower"]) / 2 / len(campaign_values)
        assert (
            0.5 * statistics.stdev(training_values)
            <= half_width
            <= 15 * statistics.stdev(training_values)
        )
        assert row["significant"] == (row["lower"] > 0 or row["upper"] < 0)


def test_daily_effects_accumulate_and_prediction_intervals_widen(spark, sample_dir):
    windows = complete_windows(sample_dir, ["country"])
    rows_by_series = defaultdict(list)
    for row in to_records(
        campaigns.impact_daily_effects(spark, sample_dir).orderBy("event_date")
    ):
        rows_by_series[row["campaign_id"], row["country"], row["metric"]].append(row)
    assert rows_by_series.keys() == windows.keys()
    for key, rows in rows_by_series.items():
        training_std = statistics.stdev(windows[key][:7])
        effects = np.array(windows[key][7:]) - rows[0]["predicted"]
        assert [row["effect"] for row in rows] == pytest.approx(effects)
        assert [row["cumulative_effect"] for row in rows] == pytest.approx(
            effects.cumsum()
        )
        half_widths = [row["upper"] - row["predicted"] for row in rows]
        assert (
            half_widths == sorted(half_widths)
            and 0.5 * training_std <= half_widths[0] <= 6 * training_std
        )


def test_october_contest_has_temporary_lift_in_views(spark, sample_dir, tmp_path):
    study = index_by_key(
        campaigns.contest_impact_study(spark, sample_dir, output_dir=str(tmp_path)),
        "campaign_id",
        "metric",
    )
    [(campaign_id,)] = to_tuples(
        query(
            sample_dir,
            "SELECT campaign_id FROM campaigns WHERE start_date = '2023-10-12'",
        )
    )
    assert (
        study[campaign_id, "views"]["significant"]
        and study[campaign_id, "views"]["relative_effect"] > 0.5
    )
    assert all(
        row["significant"] == (row["tail_probability"] < 0.025)
        for row in study.values()
    )
    output_tables = {path.name for path in tmp_path.iterdir()}
    assert output_tables == {
        "impact_summary",
        "daily_series",
        "daily_effects",
        "impact_chart",
    }

    verdicts = index_by_key(
        campaigns.impact_persistence(spark, sample_dir), "campaign_id", "metric"
    )
    assert verdicts.keys() == complete_windows(sample_dir, [], days_after=14).keys()
    assert verdicts[campaign_id, "views"]["verdict"] == "temporary"
