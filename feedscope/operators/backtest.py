"""Out-of-sample evaluation of forecasting models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    sequence,
)

from feedscope.operators import forecast
from feedscope.operators.forecast import LINEAR, LOGLINEAR, MODELS, TREND_AXIS, Model

ROLLING, EXPANDING = "rolling", "expanding"

# Aggregates over test days. `error` is the absolute error, and terms with a null denominator are skipped.
# 'rmsse' is scaled by the one-step naive forecast error on the last fold's training data; see Hyndman
# and Koehler, "Another look at measures of forecast accuracy", 2006.
ERROR_METRICS = {
    "mae": "avg(error)",
    "mse": "avg(error * error)",
    "mape": "avg(error / nullif(actual, 0))",
    "smape": "avg(2 * error / nullif(actual + abs(prediction), 0))",
    "wmape": "sum(error) / nullif(sum(actual), 0)",
    "rmsse": "sqrt(avg(error * error) / nullif(max_by(naive_mse, fold), 0))",
}


@dataclass(frozen=True)
class FoldConfig:
    """Cross-validation settings. Fold k trains up to day `train_days + k * step_days` and predicts `test_days`.

    A 'rolling' window trains on the last `train_days` up to the cutoff; an 'expanding' window uses the full history.
    """

    window_types: tuple[str, ...] = (ROLLING, EXPANDING)
    train_days: int = 7
    step_days: int = 7
    test_days: int = 7

    def __post_init__(self) -> None:
        if not self.window_types or not set(self.window_types) <= {ROLLING, EXPANDING}:
            raise ValueError(f"window types must be {ROLLING!r} or {EXPANDING!r}")
        if self.train_days < 2 or self.step_days < 1 or self.test_days < 1:
            raise ValueError(
                "a fold needs two or more training days, a step and a day to predict"
            )


def split_folds(series: DataFrame, config: FoldConfig) -> DataFrame:
    """Return one series per `window_type` and complete `fold`, moving test days from `activity` to `held_out`."""
    train_offset = f"if(window_type = '{ROLLING}', fold * {config.step_days}, 0)"
    squared_diff = "pow(activity[day] - activity[day - 1], 2)"
    naive_sse = f"aggregate(sequence(skipped + 1, cut - 1), 0D, (total, day) -> total + {squared_diff})"
    return (
        series.withColumn("window_type", explode(lit(list(config.window_types))))
        .selectExpr(
            "*",
            f"explode(sequence(0, int(size(activity) / {config.step_days}))) AS fold",
        )
        .selectExpr(
            "*",
            f"{train_offset} AS skipped",
            f"{config.train_days} + fold * {config.step_days} AS cut",
        )
        .filter(f"cut + {config.test_days} <= size(activity)")
        .selectExpr(
            "* EXCEPT (train_start, activity, dau, flag, skipped, cut)",
            "date_add(train_start, skipped) AS train_start",
            "date_add(train_start, cut - 1) AS train_end",
            "slice(activity, skipped + 1, cut - skipped) AS activity",
            f"slice(activity, cut + 1, {config.test_days}) AS held_out",
            f"slice(dau, skipped + 1, cut - skipped + {config.test_days}) AS dau",
            f"slice(flag, skipped + 1, cut - skipped + {config.test_days}) AS flag",
            f"{naive_sse} / (cut - skipped - 1) AS naive_mse",
        )
    )


def backtest(
    series: DataFrame,
    config: FoldConfig,
    by: Sequence[str] = (),
    models: Sequence[Model] = MODELS,
    forecast_dau: bool = False,
) -> DataFrame:
    """Return `actual` and `prediction` for every window type, model, fold and test day.

    Test days use observed regressors by default. With `forecast_dau`, each fold also forecasts DAU, as in
    production. All folds use regularized (`cautious`) fits because the shortest have only a week of data.
    """
    folds = split_folds(series, config)
    if forecast_dau:
        folds = forecast.with_dau_forecast(folds, config.test_days, cautious=True)
    return forecast.predict(
        forecast.fit_models(folds, models, cautious=True), config.test_days
    ).selectExpr(
        *by,
        "window_type",
        "model_number",
        "fold",
        "train_start",
        "train_end",
        "event_date",
        "bigint(held_out[step - 1]) AS actual",
        f"{_zero_rounding_noise('prediction')} AS prediction",
        "naive_mse",
    )


def backtest_long_horizon(
    series: DataFrame, horizon: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each model's forecasts from weekly cutoffs, with the `actual` values and a `naive` baseline.

    Fold k trains on the first k weeks and also forecasts DAU; `naive` is the mean of its last training week.
    `reach` is the number of steps evaluated: `horizon`, capped by the training length and the remaining days.
    """
    folds = (
        series.selectExpr("*", "explode(sequence(0, int(size(activity) / 7))) AS fold")
        .selectExpr(
            "*",
            "7 * fold AS cut",
            f"least({horizon}, cut, size(activity) - cut) AS reach",
        )
        .filter("reach > 0")
        .selectExpr(
            "* EXCEPT (activity, cut)",
            "slice(activity, 1, cut) AS activity",
            "slice(activity, cut + 1, reach) AS held_out",
            "aggregate(slice(activity, cut - 6, 7), 0D, (total, x) -> total + x) / 7 AS naive",
        )
    )
    fitted = forecast.fit_models(
        forecast.with_dau_forecast(folds, horizon, cautious=True), cautious=True
    )
    preds = forecast.predict(fitted, horizon).filter("step <= reach")
    keys = [*by, "model_number", "fold", "reach", "step", "event_date"]
    return preds.selectExpr(
        *keys,
        "bigint(get(held_out, step - 1)) AS actual",
        "prediction",
        "lower",
        "upper",
        "naive",
    )


def score_horizons(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score `backtest_long_horizon` per model over steps 1 to `horizon_days`, using folds that cover that horizon."""
    return (
        predictions.withColumn("horizon_days", explode(sequence("step", "reach")))
        .groupBy(*by, "model_number", "horizon_days")
        .agg(
            expr("int(count_if(step = 1)) AS folds"),
            expr("avg(abs(actual - prediction)) AS mae"),
            expr("avg(abs(actual - naive)) AS naive_mae"),
            expr("avg(int(actual BETWEEN lower AND upper)) AS coverage"),
        )
    )


def backtest_ols_trends(
    series: DataFrame, config: FoldConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Backtest OLS regressions on time and log time, keyed by `trend`, using the same folds as `backtest`."""
    keys = [*by, "window_type", "trend", "fold", "naive_mse"]
    prediction_sql = f"intercept + slope * {TREND_AXIS}"
    return (
        split_folds(series, config)
        .withColumn("trend", explode(lit([LINEAR, LOGLINEAR])))
        .selectExpr("*", "posexplode(activity) AS (day, value)")
        .groupBy(*keys, "held_out")
        .agg(
            expr(f"regr_intercept(value, {TREND_AXIS}) AS intercept"),
            expr(f"regr_slope(value, {TREND_AXIS}) AS slope"),
            expr("count(*) AS training_days"),
        )
        .selectExpr("*", "posexplode(held_out) AS (position, actual)")
        .selectExpr("*", "training_days + position AS day")
        .selectExpr(
            *keys, "actual", f"{_zero_rounding_noise(prediction_sql)} AS prediction"
        )
    )


def score(
    predictions: DataFrame,
    by: Sequence[str],
    metrics: Sequence[str] = tuple(ERROR_METRICS),
) -> DataFrame:
    """Compute one `metric_value` per group and `metric_name`, pooling the test days of all folds.

    Errors are summed in a deterministic order so that models with identical predictions tie exactly.
    """
    scores = (
        predictions.selectExpr("*", "abs(actual - prediction) AS error")
        .repartition(*by)
        .sortWithinPartitions("error", "actual", "prediction")
        .groupBy(*by)
        .agg(*(expr(ERROR_METRICS[metric]).alias(metric) for metric in metrics))
    )
    return scores.unpivot(list(by), list(metrics), "metric_name", "metric_value")


def mark_best_model(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `is_best` to flag the model with the lowest value of each metric, breaking ties by lowest model number."""
    metric_window = Window.partitionBy(*by, "metric_name")
    rank = row_number().over(
        metric_window.orderBy(asc_nulls_last("metric_value"), "model_number")
    )
    return scores.withColumn("is_best", (rank == 1) & isnotnull("metric_value"))


def _zero_rounding_noise(prediction_sql: str) -> str:
    """Return SQL that zeroes floating-point noise, which would give the maximum relative error when the actual is 0."""
    return f"if(abs({prediction_sql}) < 1e-9, 0, {prediction_sql})"
