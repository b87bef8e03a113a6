import itertools
from collections import defaultdict

import numpy as np
import pytest

from feedscope.functions.dates import Period
from feedscope.models import damped_trend, gibbs
from feedscope.operators import backtest, capacity, forecast, posterior
from feedscope.operators.backtest import FoldConfig
from feedscope.plans import forecasts, forecasts_sql
from feedscope.plans.shared_sql import label
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    index_by_key,
    write_input_files,
    query,
    to_records,
)

FIRST_DAY = day("2023-09-03")
DAYS = np.arange(91.0)
ANOMALY_FLAG = ((DAYS >= 39) & (DAYS <= 46)).astype(float)


def time_axis(model_number: int) -> np.ndarray:
    return DAYS if model_number % 2 else np.log1p(DAYS)


def one_step_errors(values: np.ndarray, alpha: float, gamma: float) -> np.ndarray:
    level, drift, errors = 0.0, 0.0, []
    for value in values:
        errors.append(value - level - 0.8 * drift)
        level = level + 0.8 * drift + alpha * errors[-1]
        drift = 0.8 * drift + alpha * gamma * errors[-1]
    return np.array(errors)


def min_sse(
    values: np.ndarray, axis: np.ndarray, regressors: list[np.ndarray]
) -> float:
    subsets = [
        subset
        for size in range(3)
        for subset in itertools.combinations(regressors, size)
    ]
    sse_values = []
    for alpha, gamma, subset in itertools.product(
        *[(0.1, 0.3, 0.5, 0.7, 0.9)] * 2, subsets
    ):
        errors = one_step_errors(
            np.column_stack([np.ones_like(axis), axis, *subset, values]), alpha, gamma
        )
        coefficients = np.linalg.lstsq(errors[:, :-1], errors[:, -1], rcond=None)[0]
        if (coefficients[2:] >= 0).all():
            sse_values.append(
                ((errors[:, -1] - errors[:, :-1] @ coefficients) ** 2).sum()
            )
    return min(sse_values)


def true_series(data_dir: str, segment_expr: str) -> dict[str, np.ndarray]:
    """Return actual activity and DAU per segment for the training period and the 30-day holdout."""
    series = defaultdict(lambda: np.zeros((2, 91)))
    for row in to_records(query(data_dir, forecasts_sql.activity_days(segment_expr))):
        series[row["segment"]][:, row["t"]] = row["activity"], row["dau"]
    return dict(series)


def make_series_df(spark, **series: tuple[np.ndarray, np.ndarray]):
    rows = [
        (name, FIRST_DAY, activity[:61], dau, ANOMALY_FLAG)
        for name, (activity, dau) in series.items()
    ]
    array_fields = "activity array<double>, dau array<double>, flag array<double>"
    return make_df(spark, rows, f"name string, train_start date, {array_fields}")


def excess_error(
    rows: list[dict], series: dict[str, np.ndarray], segment_col: str
) -> float:
    """Return forecast WMAPE minus that of a naive last-week-mean baseline, on high-volume series only."""
    excess = total = 0.0
    for row in rows:
        assert row["lower"] <= row["prediction"] <= row["upper"]
        activity = series[row.get(segment_col)][0]
        if activity[:61].mean() >= 500:
            actual = activity[(row["event_date"] - FIRST_DAY).days]
            excess += abs(actual - row["prediction"]) - abs(
                actual - activity[54:61].mean()
            )
            total += actual
    return excess / total


def test_fitted_coefficients_minimize_sse_on_grid(spark, odd_dir):
    series = true_series(odd_dir, label("country"))
    fits = index_by_key(
        forecasts.forecast_model_fit(spark, odd_dir), "country", "model_number"
    )
    assert fits.keys() == set(itertools.product(series, range(1, 7)))
    for (country, model), fit in fits.items():
        (activity, dau), axis, flag = (
            series[country][:, :61],
            time_axis(model)[:61],
            ANOMALY_FLAG[:61],
        )
        weights = [fit["dau_weight"], fit["flag_weight"]]
        num_regressors = (model - 1) // 2
        assert min(weights) >= 0 and not any(weights[num_regressors:])
        residuals = (
            activity
            - fit["intercept"]
            - fit["slope"] * axis
            - weights[0] * dau
            - weights[1] * flag
        )
        errors = one_step_errors(residuals, fit["alpha"], fit["gamma"])
        assert fit["sse"] == pytest.approx(errors @ errors, abs=1e-9)
        assert fit["sse"] == pytest.approx(
            min_sse(activity, axis, [dau, flag][:num_regressors]), abs=1e-6
        )


def test_fit_handles_constant_and_collinear_columns():
    values = np.stack([np.zeros(61), np.full(61, 0.1), 1e9 + 1e6 * DAYS[:61]])
    axis = np.tile(DAYS[:61], (3, 1))
    fit = damped_trend.fit(values, axis, 5 + 2 * axis, np.ones_like(axis))
    assert not fit["weights"].any()
    assert fit["intercept"] == pytest.approx([0, 0.1, 1e9]) and fit[
        "slope"
    ] == pytest.approx([0, 0, 1e6])
    assert fit["sse"].max() < 1e-3


def test_extrapolates_noise_free_series(spark):
    linear_dau = 100 + 2 * DAYS
    periodic_dau = 100 + 20 * np.sin(DAYS)
    cases = {
        ("linear", 1): (50 + 3 * DAYS, periodic_dau),
        ("logarithmic", 2): (50 + 30 * np.log1p(DAYS), periodic_dau),
        ("regressors", 6): (
            50 + 30 * np.log1p(DAYS) + 7 * periodic_dau + 900 * ANOMALY_FLAG,
            periodic_dau,
        ),
        ("growing", 3): (9 * linear_dau, linear_dau),
    }
    series_df = make_series_df(
        spark, **{name: series for (name, _), series in cases.items()}
    )
    predictions = index_by_key(
        forecast.predict(forecast.fit_models(series_df)), "name", "model_number", "day"
    )
    for case, (activity, _) in cases.items():
        assert [
            predictions[(*case, t)]["prediction"] for t in range(61, 91)
        ] == pytest.approx(activity[61:])
    assert index_by_key(forecast.with_dau_forecast(series_df), "name")["growing"][
        "dau"
    ] == pytest.approx(linear_dau)


def test_prediction_intervals_have_nominal_coverage_on_simulated_series(spark):
    errors = np.random.default_rng(4).normal(0, 10, (91, 300))
    level, drift, daily_values = 0.0, 0.0, []
    for error in errors:
        daily_values.append(1000 + level + 0.8 * drift + error)
        level = level + 0.8 * drift + 0.1 * error
        drift = 0.8 * drift + 0.01 * error
    series = {
        str(i): (activity, DAYS)
        for i, activity in enumerate(np.transpose(daily_values))
    }
    rows = to_records(
        forecast.predict(
            forecast.fit_models(
                make_series_df(spark, **series), forecast.get_models_by_number(1)
            ),
            7,
        )
    )
    covered = [
        row["lower"] <= series[row["name"]][0][row["day"]] <= row["upper"]
        for row in rows
    ]
    assert np.mean(covered) == pytest.approx(0.9, abs=0.03)


@pytest.mark.parametrize("forecast_dau", [False, True])
def test_backtest_fold_has_no_data_leakage(spark, forecast_dau):
    rng = np.random.default_rng(5)
    dau = rng.integers(50, 90, 91).astype(float)
    activity = 8 * dau + rng.integers(0, 30, 91)
    train_mask = (DAYS >= 14) & (DAYS < 21)
    test_mask = (DAYS >= 21) & (DAYS < 28)
    known_dau_mask = train_mask if forecast_dau else train_mask | test_mask
    series_df = make_series_df(
        spark,
        original=(activity, dau),
        altered=(activity * train_mask, dau * known_dau_mask),
    )
    fold_df = backtest.backtest(
        series_df, FoldConfig(("rolling",)), ["name"], forecast_dau=forecast_dau
    ).filter("fold = 2")
    predictions = index_by_key(fold_df, "name", "model_number", "event_date")
    assert len(predictions) == 2 * 6 * 7
    for (_, *key), row in predictions.items():
        assert (row["train_start"], row["train_end"]) == (
            day("2023-09-17"),
            day("2023-09-23"),
        )
        assert row["prediction"] == pytest.approx(
            predictions[("original", *key)]["prediction"]
        )


@pytest.fixture
def erratic_dir(samples, tmp_path) -> str:
    """Sample 10% of the large dataset's users, where ordinary least squares exceeds the backtest error bounds below."""
    logs = ("feed_actions", "message_actions")
    return write_input_files(
        tmp_path,
        **{
            log: query(samples / "sf0.1", f"FROM {log} WHERE user_id % 10 = 0")
            for log in logs
        },
    )


@pytest.mark.parametrize(
    "job, data, any_model, full_model",
    [
        (forecasts.backtest_rolling, "sample_dir", 3, 1.5),
        (forecasts.backtest_expanding, "sample_dir", 1.6, 0.9),
        (forecasts.backtest_expanding, "erratic_dir", 1.6, 0.9),
    ],
)
def test_backtest_error_is_bounded_relative_to_mean_baseline(
    spark, request, job, data, any_model, full_model
):
    data_dir = request.getfixturevalue(data)
    series = true_series(data_dir, label("country"))
    errors = np.zeros((6, 2))
    rows = index_by_key(
        job(spark, data_dir), "country", "model_number", "fold", "event_date"
    )
    assert len(rows) == len(series) * 6 * 7 * 7
    for (country, model, _, _), row in rows.items():
        activity = series[country][0]
        start, end, t = (
            (row[name] - FIRST_DAY).days
            for name in ("train_start", "train_end", "event_date")
        )
        assert row["actual"] == activity[t]
        if activity[:61].mean() >= 500:
            errors[model - 1] += np.abs(
                activity[t] - [row["prediction"], activity[start : end + 1].mean()]
            )
    ratios = errors[:, 0] / errors[:, 1]
    assert ratios.max() <= any_model and ratios[5] <= full_model


def test_model_selection_is_consistent_with_stored_predictions(
    spark, odd_dir, tmp_path
):
    scores = to_records(
        forecasts.backtest_model_choice(spark, odd_dir, output_dir=str(tmp_path))
    )
    pairs_by_model = defaultdict(list)
    candidates = defaultdict(list)
    for row in to_records(spark.read.parquet(str(tmp_path / "backtest_predictions"))):
        pairs_by_model[row["country"], row["window_type"], row["model_number"]].append(
            (row["actual"], row["prediction"])
        )
    for row in scores:
        actual, predicted = np.transpose(
            pairs_by_model[row["country"], row["window_type"], row["model_number"]]
        )
        error = abs(actual - predicted)
        scale = actual + abs(predicted)
        expected = {
            "mae": error.mean(),
            "mse": (error**2).mean(),
            "smape": (
                (2 * error[scale > 0] / scale[scale > 0]).mean()
                if scale.any()
                else None
            ),
            "wmape": error.sum() / actual.sum() if actual.any() else None,
        }
        assert row["metric_value"] == pytest.approx(expected[row["metric_name"]])
        if row["metric_value"] is not None:
            group_key = row["country"], row["window_type"], row["metric_name"]
            candidates[group_key].append((row["metric_value"], row["model_number"]))
    best_models_df = spark.read.parquet(str(tmp_path / "backtest_winners"))
    assert_rows_equal(
        best_models_df.select(
            "country", "window_type", "metric_name", "metric_value", "model_number"
        ),
        [(*group_key, *min(results)) for group_key, results in candidates.items()],
    )


def test_study_selects_model_that_generalizes_to_holdout(spark, sample_dir, tmp_path):
    rows = to_records(
        forecasts.activity_forecast_study(spark, sample_dir, output_dir=str(tmp_path))
    )
    best_rows = [row for row in rows if row["is_best"]]
    assert len(rows) == 180 and len(best_rows) == 30
    assert best_rows[0]["backtest_mae"] == min(row["backtest_mae"] for row in rows)
    assert (
        excess_error(
            best_rows, {None: true_series(sample_dir, "'app'")["app"]}, "country"
        )
        <= 0.15
    )
    row_counts = {
        path.name: spark.read.parquet(str(path)).count() for path in tmp_path.iterdir()
    }
    assert row_counts == {
        "features": 61,
        "coefficients": 6,
        "backtest_scores": 72,
        "dau_forecast": 91,
        "best_forecast": 30,
    }


def test_grid_contains_history_and_forecasts_within_error_bound(spark, sample_dir):
    series = true_series(sample_dir, label("country"))
    rows = to_records(forecasts.forecast_grid(spark, sample_dir))
    assert len(rows) == len(series) * 6 * 91
    for row in rows:
        t = (row["event_date"] - FIRST_DAY).days
        assert row["actual"] == (series[row["country"]][0, t] if t < 61 else None)
    for model in range(1, 7):
        forecast_rows = [
            row
            for row in rows
            if row["model_number"] == model and row["actual"] is None
        ]
        assert excess_error(forecast_rows, series, "country") <= 0.2


@pytest.mark.parametrize(
    "job, dau, allowed",
    [
        (forecasts.forecast_with_known_dau, "dau", 0.02),
        (forecasts.forecast_chained_dau, "predicted_dau", 0.2),
    ],
)
def test_forecasts_with_dau_regressor_meet_holdout_error_bound(
    spark, sample_dir, job, dau, allowed
):
    series = true_series(sample_dir, label("country"))
    rows = to_records(job(spark, sample_dir))
    assert len(rows) == len(series) * 30
    assert all(
        row["prediction"] == pytest.approx(row["base"] + row["dau_weight"] * row[dau])
        for row in rows
    )
    assert excess_error(rows, series, "country") <= allowed


def test_city_forecasts_decompose_into_global_and_damped_local_trends(spark, odd_dir):
    paths = defaultdict(list)
    for row in to_records(
        forecasts.trend_forecast_by_city(spark, odd_dir).orderBy("event_date")
    ):
        paths[row["city"], row["trend"]].append(
            (row["global_trend"], row["local_trend"], row["prediction"])
        )
    assert paths.keys() == set(
        itertools.product(true_series(odd_dir, label("city")), ["linear", "loglinear"])
    )
    for (_, trend), path in paths.items():
        global_trend, local_trend, prediction = np.transpose(path)
        slopes = np.diff(global_trend) / np.diff(
            time_axis(1 if trend == "linear" else 2)[61:]
        )
        assert slopes == pytest.approx(slopes[0], abs=1e-9)
        assert np.diff(local_trend)[1:] == pytest.approx(
            0.8 * np.diff(local_trend)[:-1], abs=1e-9
        )
        assert prediction == pytest.approx(global_trend + local_trend)


def test_gibbs_sampler_matches_quadrature_posterior():
    rng = np.random.default_rng(6)
    values = rng.normal(0, 1, 61).cumsum() + rng.normal(0, 2, 61)
    values, axis = ((x - x.mean()) / x.std() for x in (values, DAYS[:61]))
    grid = (np.arange(25) + 0.5) / 25
    variances = np.geomspace(0.02, 5, 150)
    moments = np.zeros(4)
    total_weight = 0.0
    for alpha, gamma in itertools.product(grid, grid):
        errors = one_step_errors(
            np.column_stack([np.ones(61), axis, values]), alpha, gamma
        )
        gram = errors.T @ errors / variances[:, None, None]
        precision = gram[:, :2, :2]
        coef_mean = np.linalg.solve(precision, gram[:, :2, 2:])[..., 0]
        scaled_sse = gram[:, 2, 2] - (coef_mean * gram[:, :2, 2]).sum(axis=1)
        weights = (
            variances ** (-61 / 2 - 1)
            * np.exp(-scaled_sse / 2)
            / np.sqrt(np.linalg.det(precision))
        )
        moments += [
            (weights * x).sum()
            for x in (alpha, gamma, np.sqrt(variances), coef_mean[:, 1])
        ]
        total_weight += weights.sum()
    inputs = np.tile([axis, np.zeros(61), np.zeros(61)], (8, 1, 1))
    draws = gibbs.sample(
        np.tile(values, (8, 1)), inputs, list(range(8)), warmup=500, draws=5000
    )
    assert draws.mean(axis=(0, 2))[[0, 1, 2, 4]] == pytest.approx(
        moments / total_weight, abs=0.015
    )


def test_posterior_recovers_true_weights_independently_of_other_series(spark):
    rng = np.random.default_rng(7)
    dau = rng.normal(200, 20, 91)
    activity = (
        300 + 40 * np.log1p(DAYS) + 6 * dau + 800 * ANOMALY_FLAG + rng.normal(0, 15, 91)
    )
    series_df = make_series_df(
        spark,
        planted=(activity, dau),
        opposed=(3000 - 2 * dau, dau),
        flat=(0 * DAYS + 5, dau),
    )
    chain_config = posterior.ChainConfig(warmup=2000, draws=4000)
    summary, single_series_summary = (
        index_by_key(
            posterior.posterior_summary(
                posterior.posterior_draws(df, chain_config, ["name"]), ["name"]
            ),
            *("name", "model_number", "quantity", "event_date"),
        )
        for df in (series_df, series_df.filter("name = 'planted'"))
    )
    assert len(summary) == 3 * 6 * 37 and {
        row["draws"] for row in summary.values()
    } == {4000}
    assert all(
        row["median"] == summary[key]["median"]
        for key, row in single_series_summary.items()
    )
    assert max(row["r_hat"] or 1 for row in summary.values()) < 1.1
    assert summary["opposed", 3, "dau_weight", None]["lower"] >= 0
    assert summary["planted", 2, "dau_weight", None]["upper"] == 0
    for quantity, true_weight in [("dau_weight", 6), ("flag_weight", 800)]:
        assert summary["planted", 6, quantity, None]["mean"] == pytest.approx(
            true_weight, rel=0.05
        )
    forecast_rows = [
        row for key, row in summary.items() if key[:3] == ("planted", 6, "activity")
    ]
    assert (
        sum(
            row["lower"]
            <= activity[(row["event_date"] - FIRST_DAY).days]
            <= row["upper"]
            for row in forecast_rows
        )
        >= 24
    )


def test_posterior_job_writes_draws_and_meets_holdout_error_bound(
    spark, sample_dir, tmp_path
):
    summary_df = forecasts.forecast_posterior_draws(
        spark, sample_dir, warmup=800, draws=800, output_dir=str(tmp_path)
    )
    forecast_df = summary_df.filter(
        "model_number = 6 AND quantity = 'activity'"
    ).withColumnRenamed("median", "prediction")
    series = true_series(sample_dir, label("country"))
    assert excess_error(to_records(forecast_df), series, "country") <= 0.2
    assert (
        spark.read.parquet(str(tmp_path / "posterior_draws")).count()
        == len(series) * 6 * 4 * 37
    )


def test_posterior_intervals_have_nominal_coverage_with_unknown_future_dau():
    rng = np.random.default_rng(8)
    dau = 200 + rng.normal(0, 20, (24, 91))
    activity = 6 * dau + rng.normal(0, 15, dau.shape)
    inputs = np.stack(
        np.broadcast_arrays(DAYS, np.where(DAYS < 61, dau, np.nan), 0 * DAYS), axis=1
    )
    paths = gibbs.sample(
        activity[:, :61], inputs, list(range(24)), warmup=200, draws=500
    )[:, len(gibbs.PARAMETERS) :]
    lower, upper = np.quantile(paths, [0.05, 0.95], axis=2)
    assert np.mean(
        (lower <= activity[:, 61:]) & (activity[:, 61:] <= upper)
    ) == pytest.approx(0.9, abs=0.04)


def test_capacity_risk_counts_paths_strictly_above_active_capacity(spark):
    days = [day("2023-11-03"), day("2023-11-04"), day("2023-11-05")]
    loads = {
        1: [[15.0, 16.0], [11.0, 9.0], [0.0, 0.0]],
        2: [[1.0, 2.0], [10.0, 3.0], [4.0, 12.0]],
    }
    rows = [
        (name, 1, chain, "activity", *pair)
        for name in "AB"
        for chain in loads
        for pair in zip(days, loads[chain])
    ]
    schema = "country string, model_number int, chain int, quantity string, event_date date, draws array<float>"
    leases = [
        ("A", 10, FIRST_DAY, None),
        ("A", 5, days[0], days[0]),
        ("A", 7, days[2], days[1]),
    ]
    leases += [("B", None, days[0], days[1])]
    servers_df = make_df(
        spark,
        leases,
        "country string, daily_capacity long, start_date date, end_date date",
    )
    risk_df = capacity.capacity_risk(
        make_df(spark, rows, schema),
        capacity.daily_capacity(servers_df, Period(*days[::2])),
    )
    assert_rows_equal(
        risk_df.select("country", "event_date", "capacity", "day_risk", "risk_so_far"),
        [
            ("A", days[0], 15, 0.25, 0.25),
            ("A", days[1], 10, 0.25, 0.5),
            ("A", days[2], 10, 0.25, 0.75),
        ]
        + [
            ("B", days[0], 0, 1.0, 1.0),
            ("B", days[1], 0, 1.0, 1.0),
            ("B", days[2], 0, 0.5, 1.0),
        ],
    )


def test_capacity_job_meets_error_and_coverage_bounds_for_every_model(
    spark, sample_dir
):
    risk_df = forecasts.forecast_capacity_risk(spark, sample_dir, warmup=400, draws=400)
    series = true_series(sample_dir, label("country"))
    rows = to_records(risk_df.withColumnRenamed("median", "prediction"))
    assert len(rows) == len(series) * 6 * 30 and all(
        row["day_risk"] <= row["risk_so_far"] <= 1 for row in rows
    )
    for model in range(1, 7):
        high_volume_rows = [
            row
            for row in rows
            if row["model_number"] == model
            and series[row["country"]][0, :61].mean() >= 500
        ]
        actuals = [
            series[row["country"]][0, (row["event_date"] - FIRST_DAY).days]
            for row in high_volume_rows
        ]
        assert excess_error(high_volume_rows, series, "country") <= 0.2
        assert (
            np.mean(
                [
                    row["lower"] <= load <= row["upper"]
                    for row, load in zip(high_volume_rows, actuals)
                ]
            )
            >= 0.85
        )


def test_dau_forecast_is_consistent_with_history(spark, sample_dir):
    dau = true_series(sample_dir, "'app'")["app"][1]
    rows = to_records(forecasts.dau_forecast(spark, sample_dir))
    rows.sort(key=lambda row: row["event_date"])
    assert [row["actual"] for row in rows] == [*dau[:61], *[None] * 30]
    assert (
        0.2
        <= (rows[61]["upper"] - rows[61]["lower"]) / 2 / np.diff(dau[:61]).std(ddof=1)
        <= 4
    )
    error, naive_error = (
        abs(dau[61:] - pred).sum()
        for pred in ([r["prediction"] for r in rows[61:]], dau[54:61].mean())
    )
    assert (error - naive_error) / dau[61:].sum() <= 0.2


def test_horizons_are_scored_only_on_folds_with_enough_data(
    spark, sample_dir, tmp_path
):
    activity = true_series(sample_dir, "'app'")["app"][0]
    study_df = forecasts.forecast_horizon_study(
        spark, sample_dir, output_dir=str(tmp_path)
    )
    scores = index_by_key(study_df, "model_number", "horizon_days")
    predictions = index_by_key(
        spark.read.parquet(str(tmp_path / "horizon_predictions")),
        "model_number",
        "fold",
        "step",
    )
    assert len(scores) == 180 and list(scores[1, 29].values())[2:] == [
        0,
        None,
        None,
        None,
        False,
    ]
    for horizon in range(1, 29):
        cutoffs = [
            cutoff for cutoff in range(7, 61, 7) if horizon <= cutoff <= 61 - horizon
        ]
        actuals = [
            (cutoff, step, activity[cutoff + step - 1])
            for cutoff in cutoffs
            for step in range(1, horizon + 1)
        ]
        naive_mae = np.mean(
            [
                abs(actual - activity[cutoff - 7 : cutoff].mean())
                for cutoff, _, actual in actuals
            ]
        )
        for model in range(1, 7):
            mae = np.mean(
                [
                    abs(actual - predictions[model, cutoff // 7, step]["prediction"])
                    for cutoff, step, actual in actuals
                ]
            )
            row = scores[model, horizon]
            assert (row["folds"], row["mae"], row["naive_mae"]) == pytest.approx(
                (len(cutoffs), mae, naive_mae)
            )
        assert (
            min(scores[model, horizon]["mae"] for model in range(1, 7))
            <= 1.5 * naive_mae
        )
