"""Forecasts of daily app activity (feed events plus messages) and their backtests.

Every job fits on the `training` period only. `anomaly` marks days of unusual activity, such as a
contest, whose effect models with an anomaly indicator exclude from their trend.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, explode, expr, lit

from feedscope.execution import run_concurrently, materialize, resolve_output_dir
from feedscope.functions.dates import Period
from feedscope.operators import backtest, capacity, features, forecast, posterior
from feedscope.operators.backtest import EXPANDING, ROLLING, FoldConfig
from feedscope.operators.forecast import HORIZON, MODELS, get_models_by_number
from feedscope.operators.posterior import ChainConfig
from feedscope.operators.reshape import label_segments
from feedscope.plans.defaults import ANOMALY_PERIOD, TRAINING_PERIOD
from feedscope.sources.readers import read_feed, read_logs, read_table
from feedscope.sources.writers import write_table, write_tables

COUNTRY = ("country",)

_BAND = ["prediction", "lower", "upper"]

# Parquet readers decode a row group in batches of thousands of rows, too large when each row holds thousands of draws.
_SMALL_ROW_GROUPS = {"parquet.block.size": 2**20}


def forecast_features(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
) -> DataFrame:
    """Return daily app-wide DAU, feed events, messages and total activity, with an anomaly flag and z-scores."""
    return features.build_feature_table(
        features.daily_activity(*read_logs(spark, data_dir, training)),
        training,
        anomaly,
    )


def activity_forecast_study(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast app-wide activity with six models and flag the one with the lowest rolling backtest MAE.

    Writes `features`, `coefficients`, `backtest_scores` for both window types, `dau_forecast` and `best_forecast`.
    """
    fold_config = FoldConfig()
    if training.days < fold_config.train_days + fold_config.test_days:
        raise ValueError(
            f"the training period {training} is too short to backtest the models"
        )
    daily = materialize(features.daily_activity(*read_logs(spark, data_dir, training)))
    series = features.activity_series(daily, training, anomaly)

    def score_models() -> DataFrame:
        errors = backtest.score(
            backtest.backtest(series, fold_config), ["window_type", "model_number"]
        )
        return materialize(backtest.mark_best_model(errors, ["window_type"]))

    def fit_models() -> DataFrame:
        return materialize(
            forecast.fit_models(forecast.with_dau_forecast(series, horizon))
        )

    scores, fitted = run_concurrently(score_models, fit_models)
    rolling_mae = scores.filter(
        (col("window_type") == ROLLING) & (col("metric_name") == "mae")
    )
    forecasts = (
        forecast.predict(fitted, horizon)
        .join(rolling_mae, "model_number", "left")
        .select(
            "model_number",
            "event_date",
            *_BAND,
            col("metric_value").alias("backtest_mae"),
            "is_best",
        )
    )
    write_tables(
        resolve_output_dir(spark, output_dir),
        features=features.build_feature_table(daily, training, anomaly),
        coefficients=forecast.coefficients(fitted),
        backtest_scores=scores,
        dau_forecast=_dau_chart(daily, training, horizon),
        best_forecast=forecasts.filter("is_best").drop("is_best"),
    )
    return forecasts


def dau_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return chart data for overall feed DAU: the training history, then the forecast with a 5% to 95% interval."""
    daily = (
        read_feed(spark, data_dir, training)
        .groupBy("event_date")
        .agg(count_distinct("user_id").alias("dau"))
    )
    return _dau_chart(materialize(daily), training, horizon)


def forecast_horizon_study(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest each model at each horizon against a naive baseline that repeats the last week's mean.

    A horizon that no fold covers is not `supported`. The scored predictions are written to `horizon_predictions`.
    """
    predictions = backtest.backtest_long_horizon(
        _load_activity_series(spark, data_dir, (), training, anomaly), horizon
    )
    scores = backtest.score_horizons(
        write_table(
            predictions, resolve_output_dir(spark, output_dir), "horizon_predictions"
        )
    )
    model_number = explode(lit([model.number for model in MODELS])).alias(
        "model_number"
    )
    grid = spark.range(1, horizon + 1, numPartitions=1).select(
        model_number, col("id").cast("int").alias("horizon_days")
    )
    supported = expr("coalesce(mae <= naive_mae, false)")
    return (
        grid.join(scores, grid.columns, "left")
        .fillna(0, ["folds"])
        .withColumn("supported", supported)
    )


def forecast_model_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit the six models to each segment's activity and write the estimates to `segment_coefficients`."""
    fitted = forecast.fit_models(
        _load_activity_series(spark, data_dir, by, training, anomaly)
    )
    return write_table(
        forecast.coefficients(fitted, by),
        resolve_output_dir(spark, output_dir),
        "segment_coefficients",
    )


def trend_forecast_by_city(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each city's activity with the linear and log-linear trend-only models."""
    fitted = forecast.fit_models(
        _load_activity_series(spark, data_dir, ["city"], training),
        get_models_by_number(1, 2),
    )
    predictions = forecast.predict(fitted, horizon)
    return predictions.select(
        "city", "trend", "event_date", "global_trend", "local_trend", *_BAND
    )


def forecast_with_known_dau(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Predict each segment's activity after the training period, with its actual DAU as the regressor.

    A day without feed rows has a DAU of 0, so the log should cover the whole horizon.
    """
    series = _load_activity_series(
        spark, data_dir, by, training, anomaly, known_days=horizon
    )
    return forecast.predict(
        forecast.fit_models(series, get_models_by_number(6)), horizon
    ).select(
        *by,
        "event_date",
        col("future_dau").cast("long").alias("dau"),
        "base",
        "dau_weight",
        *_BAND,
    )


def forecast_chained_dau(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each segment's DAU, then its activity with that forecast as the regressor."""
    series = forecast.with_dau_forecast(
        _load_activity_series(spark, data_dir, by, training), horizon
    )
    return forecast.predict(
        forecast.fit_models(series, get_models_by_number(3)), horizon
    ).select(
        *by,
        "event_date",
        col("future_dau").alias("predicted_dau"),
        "base",
        "dau_weight",
        *_BAND,
    )


def forecast_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
    horizon: int = HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each segment's history and the forecasts of all six models to the chart table `forecast_grid`."""
    series = forecast.with_dau_forecast(
        _load_activity_series(spark, data_dir, by, training, anomaly), horizon
    )
    chart_data = forecast.history_and_forecasts(
        materialize(forecast.fit_models(series)), by, horizon
    )
    return write_table(
        chart_data, resolve_output_dir(spark, output_dir), "forecast_grid"
    )


def forecast_posterior_draws(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
    horizon: int = HORIZON,
    warmup: int = ChainConfig.warmup,
    draws: int = ChainConfig.draws,
    seed: int = ChainConfig.seed,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample the posterior of the six models for each segment, and summarize every parameter and forecast day.

    All retained draws are written to `posterior_draws`, from which any other quantity can be derived, such as
    the probability of exceeding a given capacity on any day of the month.
    """
    series = _load_activity_series(spark, data_dir, by, training, anomaly)
    traces = _write_posterior_draws(
        series, ChainConfig(warmup, draws, seed=seed), by, horizon, output_dir
    )
    return posterior.posterior_summary(traces, by)


def forecast_capacity_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
    horizon: int = HORIZON,
    warmup: int = ChainConfig.warmup,
    draws: int = ChainConfig.draws,
    seed: int = ChainConfig.seed,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate the probability that load exceeds server capacity on or by each forecast day, per country and model.

    Probabilities are computed over all posterior paths, including daily noise. Paths are written to `posterior_draws`.
    """
    series = _load_activity_series(spark, data_dir, COUNTRY, training, anomaly)
    traces = _write_posterior_draws(
        series, ChainConfig(warmup, draws, seed=seed), COUNTRY, horizon, output_dir
    )
    servers = label_segments(read_table(spark, data_dir, "servers"), *COUNTRY)
    forecast_period = Period(
        training.end + timedelta(1), training.end + timedelta(horizon)
    )
    return capacity.capacity_risk(
        traces, capacity.daily_capacity(servers, forecast_period)
    )


def backtest_rolling(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
) -> DataFrame:
    """Return each model's rolling-window backtest predictions, with each week predicted from the previous week."""
    predictions = backtest.backtest(
        _load_activity_series(spark, data_dir, by, training, anomaly),
        FoldConfig((ROLLING,)),
        by,
    )
    return predictions.drop("window_type", "naive_mse")


def backtest_expanding(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
) -> DataFrame:
    """Return each model's expanding-window backtest predictions, with each week predicted from all previous weeks."""
    predictions = backtest.backtest(
        _load_activity_series(spark, data_dir, by, training, anomaly),
        FoldConfig((EXPANDING,)),
        by,
    )
    return predictions.drop("window_type", "naive_mse")


def backtest_model_choice(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
    anomaly: Period = ANOMALY_PERIOD,
    metrics: Sequence[str] = ("mae", "mse", "smape", "wmape"),
    forecast_dau: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the rolling and expanding backtests and flag the best model per segment and error metric.

    Writes the scored `backtest_predictions` and the `backtest_winners`. With `forecast_dau`, folds use predicted
    rather than actual DAU, which avoids look-ahead bias when evaluating a model for live forecasts.
    """
    output_root = resolve_output_dir(spark, output_dir)
    predictions = backtest.backtest(
        _load_activity_series(spark, data_dir, by, training, anomaly),
        FoldConfig(),
        by,
        MODELS,
        forecast_dau,
    )
    stored_predictions = write_table(predictions, output_root, "backtest_predictions")
    errors = backtest.score(
        stored_predictions, [*by, "window_type", "model_number"], metrics
    )
    scores = materialize(backtest.mark_best_model(errors, [*by, "window_type"]))
    write_table(
        scores.filter("is_best").drop("is_best"), output_root, "backtest_winners"
    )
    return scores


def trend_baseline_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = COUNTRY,
    training: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Return backtest errors of linear and log-linear OLS trends, as a baseline for the fitted models."""
    predictions = backtest.backtest_ols_trends(
        _load_activity_series(spark, data_dir, by, training),
        FoldConfig((EXPANDING,)),
        by,
    )
    return backtest.score(predictions, [*by, "trend"])


def _dau_chart(daily: DataFrame, training: Period, horizon: int) -> DataFrame:
    series = features.activity_series(
        daily.withColumn("activity", col("dau")), training
    )
    fitted = forecast.fit_models(series, get_models_by_number(1))
    return forecast.history_and_forecasts(fitted, horizon=horizon).drop("model_number")


def _write_posterior_draws(
    series: DataFrame,
    chain_config: ChainConfig,
    by: Sequence[str],
    horizon: int,
    output_dir: str | None,
) -> DataFrame:
    traces = posterior.posterior_draws(series, chain_config, by, horizon)
    return write_table(
        traces,
        resolve_output_dir(series.sparkSession, output_dir),
        "posterior_draws",
        _SMALL_ROW_GROUPS,
    )


def _load_activity_series(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str],
    training: Period,
    anomaly: Period | None = None,
    known_days: int = 0,
) -> DataFrame:
    feed, messages = (
        label_segments(log, *by)
        for log in read_logs(spark, data_dir, training.extended(known_days))
    )
    return features.activity_series(
        features.daily_activity(feed, messages, by), training, anomaly, by, known_days
    )
