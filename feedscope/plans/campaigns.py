"""Jobs that estimate marketing campaign impact on feed metrics, for all campaigns or selected campaign IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedscope.execution import materialize, resolve_output_dir
from feedscope.functions.dates import Period
from feedscope.operators import impact, kpis, posts
from feedscope.operators.impact import (
    AFTERMATH_DAYS,
    TRAINING_DAYS,
    CounterfactualConfig,
)
from feedscope.operators.reshape import label_segments
from feedscope.plans.defaults import AUDIENCE_PERIOD
from feedscope.sources.readers import Ids, read_campaigns, read_feed
from feedscope.sources.writers import write_table, write_tables

CONTEST = "contest"


def daily_metric_series(
    spark: SparkSession, data_dir: str, *, by: Sequence[str] = ("country",)
) -> DataFrame:
    """Compute the five daily feed metrics per segment in long format, as input for impact estimation."""
    return kpis.feed_metric_series(label_segments(read_feed(spark, data_dir), *by), by)


def campaign_lift(
    spark: SparkSession, data_dir: str, *, campaign_ids: Ids = None
) -> DataFrame:
    """Compare feed metrics during each campaign and the week after with the week before, without fitting a model."""
    series = daily_metric_series(spark, data_dir, by=())
    return impact.campaign_lift(
        series, read_campaigns(spark, data_dir, campaign_ids), kpis.SERIES_METRICS
    )


def contest_winning_posts(
    spark: SparkSession, data_dir: str, *, campaign_ids: Ids = None, places: int = 3
) -> DataFrame:
    """Return the winners of each posting contest: the top `places` new posts by likes."""
    contests = read_campaigns(spark, data_dir, campaign_ids, CONTEST)
    return posts.contest_winners(read_feed(spark, data_dir), contests, places)


def contest_impact_study(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_ids: Ids = None,
    training_days: int = TRAINING_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each posting contest's effect on five feed metrics, with a one-sentence summary per metric.

    Writes the result to `impact_summary`, along with the full `daily_series`, `daily_effects` and `impact_chart`.
    """
    output_path = resolve_output_dir(spark, output_dir)
    model = CounterfactualConfig(training_days)
    contests = read_campaigns(spark, data_dir, campaign_ids, CONTEST)
    series = write_table(
        daily_metric_series(spark, data_dir, by=()), output_path, "daily_series"
    )
    fitted = materialize(impact.fit_counterfactuals(series, contests, model))
    summary = (
        impact.mean_effects(fitted, model)
        .drop("days")
        .withColumn("report", impact.format_effect_summary(model))
    )
    output_tables = write_tables(
        output_path,
        impact_summary=summary,
        daily_effects=impact.daily_effects(fitted, model),
        impact_chart=impact.impact_chart(fitted, model),
    )
    return output_tables["impact_summary"]


def campaign_impact_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_ids: Ids = None,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Build chart data for each campaign: the pre-period fit, then daily, cumulative and relative effects."""
    model = CounterfactualConfig(training_days)
    return impact.impact_chart(
        _fit_campaign_counterfactuals(spark, data_dir, campaign_ids, model, by=()),
        model,
    )


def impact_daily_effects(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_ids: Ids = None,
    by: Sequence[str] = ("country",),
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Estimate the counterfactual, effect and cumulative effect per campaign day, segment and metric."""
    model = CounterfactualConfig(training_days)
    return impact.daily_effects(
        _fit_campaign_counterfactuals(spark, data_dir, campaign_ids, model, by),
        model,
        by,
    )


def impact_by_city(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_ids: Ids = None,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Estimate each campaign's total effect on feed metrics per city, with 95% intervals."""
    model = CounterfactualConfig(training_days)
    location_cols = ["country", "city"]
    fitted = _fit_campaign_counterfactuals(
        spark, data_dir, campaign_ids, model, location_cols
    )
    return impact.total_effects(
        impact.mean_effects(fitted, model, location_cols), location_cols
    )


def impact_persistence(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_ids: Ids = None,
    by: Sequence[str] = (),
    training_days: int = TRAINING_DAYS,
    days_after: int = AFTERMATH_DAYS,
) -> DataFrame:
    """Classify whether each campaign's effect on feed metrics persists after the campaign ends."""
    model = CounterfactualConfig(training_days)
    return impact.classify_effect_persistence(
        _fit_campaign_counterfactuals(
            spark, data_dir, campaign_ids, model, by, days_after
        ),
        model,
        by,
    )


def local_level_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = ("city",),
    period: Period = AUDIENCE_PERIOD,
) -> DataFrame:
    """Fit the local level counterfactual model to each segment's DAU to separate level drift from noise."""
    daily_kpis = kpis.feed_kpis(
        label_segments(read_feed(spark, data_dir, period), *by), by
    )
    return impact.describe_levels(daily_kpis, "dau", period, by)


def _fit_campaign_counterfactuals(
    spark: SparkSession,
    data_dir: str,
    ids: Ids,
    model: CounterfactualConfig,
    by: Sequence[str],
    days_after: int = 0,
) -> DataFrame:
    series = daily_metric_series(spark, data_dir, by=by)
    return impact.fit_counterfactuals(
        series, read_campaigns(spark, data_dir, ids), model, by, days_after
    )
