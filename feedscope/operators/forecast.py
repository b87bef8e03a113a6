"""Fit and forecast multiple activity series with multiple models in a single job.

Takes the output of `features.activity_series` and explodes it to one row per model, as with backtest folds.
Python is used only to estimate coefficients; forecasts and prediction intervals are Spark column expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from feedscope.execution import repartition_across_cores
from feedscope.models import damped_trend
from feedscope.models.batches import fit_column
from feedscope.models.damped_trend import DAMPING

HORIZON = 30
LINEAR, LOGLINEAR = "linear", "loglinear"

# Model inputs at `day`, the offset from the row's `train_start`. The global trend is linear in the
# trend axis. Unused regressors are 0, and the anomaly flag defaults to 0 past the end of its array.
TREND_AXIS = f"if(trend = '{LOGLINEAR}', log1p(day), double(day))"
_DAU = "if(uses_dau, get(dau, day), 0D)"
_FLAG = "if(uses_flag, coalesce(get(flag, day), 0D), 0D)"

# Forecast components from a row's `fit`, `step` days after training ends. The forecast variance includes
# that day's error plus the errors propagated from earlier steps.
_LOCAL_TREND = f"(fit.level + fit.drift * {DAMPING}D * (1 - pow({DAMPING}, step)) / (1 - {DAMPING}))"
_ERROR_PROPAGATION = f"fit.alpha * (1 + fit.gamma * {DAMPING}D * (1 - pow({DAMPING}, age)) / (1 - {DAMPING}))"
_VARIANCE = f"""(
    fit.sse / greatest(size(activity) - 2 - size(array_remove(fit.weights, 0D)), 1)
    * aggregate(sequence(0, step - 1), 0D, (total, age) -> total + if(age = 0, 1, pow({_ERROR_PROPAGATION}, 2)))
)"""

# 90% prediction intervals, from the 5th to the 95th percentile.
_INTERVAL_Z_SCORE = NormalDist().inv_cdf(0.95)


@dataclass(frozen=True)
class Model:
    """A damped local trend around a global trend, optionally with non-negative regressor weights."""

    number: int
    trend: str
    uses_dau: bool = False
    uses_flag: bool = False


MODELS = (
    Model(1, LINEAR),
    Model(2, LOGLINEAR),
    Model(3, LINEAR, uses_dau=True),
    Model(4, LOGLINEAR, uses_dau=True),
    Model(5, LINEAR, uses_dau=True, uses_flag=True),
    Model(6, LOGLINEAR, uses_dau=True, uses_flag=True),
)


def get_models_by_number(*numbers: int) -> list[Model]:
    return [model for model in MODELS if model.number in numbers]


def with_models(series: DataFrame, models: Sequence[Model] = MODELS) -> DataFrame:
    """Explode each series to one row per model and repartition for parallel fitting."""
    if not any(model.uses_dau for model in models):
        # Lets Spark prune the distinct user count, the expensive part of building the series.
        series = series.withColumn("dau", array().cast("array<double>"))
    specs = ", ".join(
        f"({model.number}, '{model.trend}', {model.uses_dau}, {model.uses_flag})"
        for model in models
    )
    exploded = series.selectExpr(
        "*", f"inline(array({specs})) AS (model_number, trend, uses_dau, uses_flag)"
    )
    return repartition_across_cores(exploded, *exploded.columns)


def model_inputs(future_days: int = 0) -> dict[str, Column]:
    """Return the trend axis and regressors as array columns covering the training period plus `future_days`."""
    days_sql = f"sequence(0, size(activity) - 1 + {future_days})"
    inputs = {"axis": TREND_AXIS, "dau": _DAU, "flag": _FLAG}
    return {
        name: F.expr(f"transform({days_sql}, day -> {expr})")
        for name, expr in inputs.items()
    }


def fit_models(
    series: DataFrame, models: Sequence[Model] = MODELS, cautious: bool = False
) -> DataFrame:
    """Return one row per series and model, with its estimates in the `fit` struct. See `damped_trend.fit`."""
    return with_models(series, models).withColumn(
        "fit", _fit("activity", *model_inputs().values(), cautious=cautious)
    )


def coefficients(fitted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each fit's smoothing parameters, trend and regressor coefficients, and SSE, in original units."""
    return fitted.selectExpr(
        *by,
        "model_number",
        *(f"fit.{name}" for name in ("alpha", "gamma", "intercept", "slope")),
        "fit.weights[0] AS dau_weight",
        "fit.weights[1] AS flag_weight",
        "fit.sse",
    )


def with_dau_forecast(
    series: DataFrame, horizon: int = HORIZON, cautious: bool = False
) -> DataFrame:
    """Extend `dau` past the training period with a linear-trend forecast and add its `dau_variance`."""
    history_sql = "slice(dau, 1, size(activity))"
    forecast_sql = (
        f"fit.intercept + fit.slope * (size(activity) - 1 + step) + {_LOCAL_TREND}"
    )
    fit = _fit(
        F.expr(history_sql),
        F.expr("sequence(0, size(activity) - 1)"),
        cautious=cautious,
    )
    return series.withColumn("fit", fit).selectExpr(
        "* EXCEPT (dau, fit)",
        f"concat({history_sql}, transform({_step_sequence_sql(horizon)}, step -> {forecast_sql})) AS dau",
        f"transform({_step_sequence_sql(horizon)}, step -> {_VARIANCE}) AS dau_variance",
    )


def predict(fitted: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return the `prediction`, its components and its `lower` and `upper` bounds per fit and future `event_date`.

    prediction = base + dau_weight * future_dau, where `base` is `global_trend` plus `local_trend` plus
    the flag's effect. When DAU is forecast, its variance widens the prediction interval. Counts cannot be
    negative, so `lower` is clipped at 0, or at the prediction if that is negative.
    """
    dau_variance = "dau_variance[step - 1]" if "dau_variance" in fitted.columns else "0"
    return (
        fitted.selectExpr("*", f"explode({_step_sequence_sql(horizon)}) AS step")
        .selectExpr(
            "*", "size(activity) - 1 + step AS day", "fit.weights[0] AS dau_weight"
        )
        .selectExpr(
            "*",
            "date_add(train_start, day) AS event_date",
            f"fit.intercept + fit.slope * {TREND_AXIS} AS global_trend",
            f"{_LOCAL_TREND} AS local_trend",
            f"{_DAU} AS future_dau",
            f"{_INTERVAL_Z_SCORE}D * sqrt({_VARIANCE} + pow(dau_weight, 2) * {dau_variance}) AS margin",
        )
        .selectExpr(
            "*", f"global_trend + local_trend + fit.weights[1] * {_FLAG} AS base"
        )
        .selectExpr("*", "base + dau_weight * future_dau AS prediction")
        .selectExpr("*", "greatest(prediction - margin, least(prediction, 0)) AS lower")
        .selectExpr("*", "prediction + margin AS upper")
    )


def history_and_forecasts(
    fitted: DataFrame, by: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Union each fit's `actual` training values with its predictions for charting. Reads `fitted` twice."""
    keys = [*by, "model_number"]
    history = fitted.selectExpr(
        "*", "posexplode(activity) AS (day, actual)"
    ).selectExpr(
        *keys, "date_add(train_start, day) AS event_date", "bigint(actual) AS actual"
    )
    forecasts = predict(fitted, horizon).select(
        *keys, "event_date", "prediction", "lower", "upper"
    )
    return history.unionByName(forecasts, allowMissingColumns=True)


def _fit(*series: Column | str, cautious: bool) -> Column:
    return fit_column(
        partial(damped_trend.fit, cautious=cautious), damped_trend.FIT_SCHEMA, *series
    )


def _step_sequence_sql(horizon: int) -> str:
    if horizon < 1:
        raise ValueError("the horizon must be at least one day")
    return f"sequence(1, {horizon})"
