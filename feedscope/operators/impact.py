"""Estimate campaign impact on daily metrics using a counterfactual trained on the pre-campaign period.

Inputs are long-format series of `event_date`, `metric` and `value`. Spark groups them into one small row per
campaign, segment and metric, fits a local level model to each row, and derives effects and intervals
from the fitted variances. The approach follows Brodersen et al., "Inferring causal impact using Bayesian
structural time-series models", 2015. Instead of sampling, the fits are averaged over the unknown ratio
of level variance to noise variance, and Student's t intervals account for the unknown overall scale.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, format_string, lit

from feedscope.execution import repartition_across_cores
from feedscope.functions.dates import Period
from feedscope.functions.distributions import student_critical_value, student_p_value
from feedscope.functions.metrics import percent_change
from feedscope.models import local_level
from feedscope.models.batches import fit_column
from feedscope.operators.features import collect_daily_arrays
from feedscope.operators.reshape import join_periods

TRAINING_DAYS = 7
AFTERMATH_DAYS = 14

_PHASES = {
    "before": "event_date < campaign_start",
    "during": "event_date BETWEEN campaign_start AND campaign_end",
    "after": "event_date > campaign_end",
}


@dataclass(frozen=True)
class CounterfactualConfig:
    """Pre-campaign training window length and interval coverage for the counterfactual model."""

    training_days: int = TRAINING_DAYS
    coverage: float = 0.95

    def __post_init__(self) -> None:
        if self.training_days < 2 or not 0 < self.coverage < 1:
            raise ValueError(
                "a counterfactual needs two or more training days and a coverage within (0, 1)"
            )

    @property
    def dof(self) -> int:
        return self.training_days - 1

    @property
    def deviations(self) -> float:
        """Interval half-width in standard errors, using Student's t to account for the small training sample."""
        return student_critical_value(self.coverage, self.dof)


def describe_levels(
    daily: DataFrame, column: str, period: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean and fitted local level model of a daily column per group. Missing days count as 0."""
    fit = fit_column(local_level.fit, local_level.FIT_SCHEMA, column)
    fitted = repartition_across_cores(
        collect_daily_arrays(daily, [column], period, by), *by
    ).withColumn("fit", fit)
    return fitted.selectExpr(
        *by, f"{_array_mean_sql(column)} AS mean_{column}", "fit.*"
    ).drop("final_variance")


def campaign_lift(
    series: DataFrame, campaigns: DataFrame, metrics: Sequence[str], days: int = 7
) -> DataFrame:
    """Compare each metric's mean during each campaign and in the `days` before and after it, without a model."""
    phase_means = (
        _campaign_days(series, campaigns, days, days)
        .groupBy("campaign_id", "metric")
        .agg(
            *(
                expr(f"avg(if({condition}, value, NULL)) AS mean_{phase}")
                for phase, condition in _PHASES.items()
            )
        )
    )
    campaign_metrics = campaigns.select(
        "campaign_id", explode(lit(list(metrics))).alias("metric")
    )
    return campaign_metrics.join(
        phase_means, ["campaign_id", "metric"], "left"
    ).withColumns(
        {
            "lift_pct": percent_change("mean_during", "mean_before"),
            "after_pct": percent_change("mean_after", "mean_before"),
        }
    )


def fit_counterfactuals(
    series: DataFrame,
    campaigns: DataFrame,
    config: CounterfactualConfig,
    by: Sequence[str] = (),
    days_after: int = 0,
) -> DataFrame:
    """Fit a counterfactual per campaign, group and metric with no missing days from training through `days_after`.

    Each row holds the values `before`, `during` and `after` the campaign as arrays, and the `fit` to `before`.
    """
    keys = ["campaign_id", *by, "metric"]
    phase_arrays = [
        expr(
            f"sort_array(collect_list(if({condition}, struct(event_date, value), NULL))).value AS {phase}"
        )
        for phase, condition in _PHASES.items()
    ]
    campaign_days = _campaign_days(series, campaigns, config.training_days, days_after)
    fit = fit_column(local_level.average, local_level.AVERAGE_SCHEMA, "before")
    return (
        repartition_across_cores(campaign_days, *keys)
        .groupBy(*keys, "campaign_start")
        .agg(
            *phase_arrays,
            expr("count(value) = max(datediff(end_date, start_date)) + 1 AS complete"),
        )
        .filter("complete")
        .select(*keys, "campaign_start", *_PHASES, fit.alias("fit"))
    )


def daily_effects(
    fitted: DataFrame, config: CounterfactualConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Return `actual`, `predicted` with its interval, `effect` and `cumulative_effect` per campaign day."""
    campaign_days = impact_chart(fitted, config, by).filter(
        "cumulative_effect IS NOT NULL"
    )
    return campaign_days.drop(
        "cumulative_lower",
        "cumulative_upper",
        "relative_effect",
        "relative_lower",
        "relative_upper",
    )


def impact_chart(
    fitted: DataFrame, config: CounterfactualConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Return one-step-ahead predictions for training days, and forecasts with cumulative effects for campaign days.

    Every day except the first has `predicted` with its interval and an `effect`. Campaign days also have the
    `cumulative_effect` to date and its ratio to the predicted total, `relative_effect`, both with intervals.
    """
    one_step_variance = "get(fit.prediction_variances, position - 1)"
    daily_std_error = f"if(day < 0, sqrt({one_step_variance}), {_standard_error_sql(skipped='day', days='1')})"
    cumulative_std_error = (
        f"(day + 1) * {_standard_error_sql(skipped='0', days='(day + 1)')}"
    )
    cumulative_effect = "aggregate(slice(during, 1, day + 1), 0D, (total, x) -> total + (x - predicted))"
    return (
        fitted.selectExpr(
            "*", "posexplode(concat(before, during)) AS (position, actual)"
        )
        .selectExpr("*", "position - size(before) AS day")
        .selectExpr(
            "*",
            "if(day < 0, get(fit.predictions, position - 1), fit.final_level) AS predicted",
        )
        .selectExpr(
            "campaign_id",
            *by,
            "metric",
            "date_add(campaign_start, day) AS event_date",
            "actual",
            "predicted",
            f"predicted - {config.deviations}D * {daily_std_error} AS lower",
            f"predicted + {config.deviations}D * {daily_std_error} AS upper",
            "actual - predicted AS effect",
            f"if(day < 0, NULL, {cumulative_effect}) AS cumulative_effect",
            f"cumulative_effect - {config.deviations}D * {cumulative_std_error} AS cumulative_lower",
            f"cumulative_effect + {config.deviations}D * {cumulative_std_error} AS cumulative_upper",
            *(
                f"try_divide(cumulative_{name}, predicted * (day + 1)) AS relative_{name}"
                for name in ("effect", "lower", "upper")
            ),
        )
    )


def mean_effects(
    fitted: DataFrame, config: CounterfactualConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean daily effect over the campaign's `days`, with its interval and one-sided tail probability."""
    margin = f"{config.deviations}D * standard_error"
    estimates = (
        fitted.selectExpr(
            "campaign_id",
            *by,
            "metric",
            "size(during) AS days",
            f"{_array_mean_sql('during')} AS actual",
            "fit.final_level AS predicted",
            f"{_array_mean_sql('during')} - fit.final_level AS effect",
            f"{_standard_error_sql(skipped='0', days='size(during)')} AS standard_error",
        )
        .selectExpr(
            "*",
            "try_divide(effect, standard_error) AS t",
            f"double({config.dof}) AS dof",
        )
        .withColumn("p_value", student_p_value("t", "dof"))
    )
    return estimates.selectExpr(
        "* EXCEPT (standard_error, t, dof, p_value)",
        "effect * days AS cumulative_effect",
        "try_divide(effect, predicted) AS relative_effect",
        f"effect - {margin} AS lower",
        f"effect + {margin} AS upper",
        # With zero training variance the t-statistic is undefined, and any nonzero effect is significant.
        "coalesce(p_value, double(effect = 0)) / 2 AS tail_probability",
        f"abs(effect) > {margin} AS significant",
    )


def total_effects(effects: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Scale the output of `mean_effects` to totals over the campaign period."""
    return effects.selectExpr(
        "campaign_id",
        *by,
        "metric",
        "actual * days AS actual_total",
        "predicted * days AS predicted_total",
        "effect * days AS effect_total",
        "relative_effect",
        "lower * days AS lower",
        "upper * days AS upper",
        "significant",
    )


def format_effect_summary(config: CounterfactualConfig) -> Column:
    """Format a row of `mean_effects` as a text summary."""
    return format_string(
        "During the campaign %s %s by %.4f a day%s against the expected %.4f. "
        f"The effect is %s ({100 * config.coverage:g}%% interval %.4f to %.4f).",
        "metric",
        expr(
            "CASE WHEN effect > 0 THEN 'increased' WHEN effect < 0 THEN 'decreased' ELSE 'changed' END"
        ),
        F.abs("effect"),
        expr(
            "if(relative_effect IS NULL, '', printf(' (%+.1f%%)', 100 * relative_effect))"
        ),
        "predicted",
        expr("if(significant, 'significant', 'not significant')"),
        "lower",
        "upper",
    )


def classify_effect_persistence(
    fitted: DataFrame, config: CounterfactualConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Return mean effects during and after the campaign, with a `verdict` of 'none', 'temporary' or 'lasting'."""
    verdict_sql = """
        CASE WHEN abs(effect_during) <= margin_during THEN 'none'
             WHEN abs(effect_after) > margin_after AND sign(effect_after) = sign(effect_during) THEN 'lasting'
             ELSE 'temporary' END"""
    return fitted.selectExpr(
        "campaign_id",
        *by,
        "metric",
        f"{_array_mean_sql('during')} AS actual_during",
        f"{_array_mean_sql('after')} AS actual_after",
        "fit.final_level AS predicted",
        f"{_array_mean_sql('during')} - fit.final_level AS effect_during",
        f"{_array_mean_sql('after')} - fit.final_level AS effect_after",
        f"{config.deviations}D * {_standard_error_sql(skipped='0', days='size(during)')} AS margin_during",
        f"{config.deviations}D * {_standard_error_sql(skipped='size(during)', days='size(after)')} AS margin_after",
    ).withColumn("verdict", expr(verdict_sql))


def _campaign_days(
    series: DataFrame, campaigns: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Join the series to each campaign's padded date range, clamped to valid dates for open-ended campaigns."""
    windows = campaigns.selectExpr(
        "campaign_id",
        "start_date AS campaign_start",
        "end_date AS campaign_end",
        f"greatest(date_sub(start_date, {days_before}), DATE '0001-01-01') AS start_date",
        f"least(date_add(end_date, {days_after}), DATE '9999-12-31') AS end_date",
    )
    return join_periods(series, windows)


def _array_mean_sql(array: str) -> str:
    """Build SQL for an array's mean, summing offsets from the first value so it is exact for constant arrays."""
    first = f"get({array}, 0)"
    return f"({first} + try_divide(aggregate({array}, 0D, (total, x) -> total + (x - {first})), size({array})))"


def _standard_error_sql(skipped: str, days: str) -> str:
    """Build SQL for the standard error of the mean forecast over `days` days, starting `skipped` days after training.

    Errors from the level estimate and earlier random-walk steps are shared across days, so only the noise averages out.
    """
    effective_steps = (
        f"{skipped} + try_divide(({days} + 1D) * (2 * {days} + 1), 6 * {days})"
    )
    return f"sqrt(fit.final_variance + fit.level_variance * ({effective_steps}) + try_divide(fit.noise_variance, {days}))"
