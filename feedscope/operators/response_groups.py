"""Model each experiment arm as a mixture of low-CTR and high-CTR users."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import least

from feedscope.execution import repartition_across_cores
from feedscope.functions.metrics import count_rows
from feedscope.models import binomial_mixture

_ARM_KEYS = ["experiment_id", "exp_group"]


def fit_response_mixture(units: DataFrame) -> DataFrame:
    """Fit a two-component binomial mixture and a single-rate baseline to the per-unit likes in each arm.

    Units without views are excluded, and likes are capped at views. Units with equal counts collapse into one weighted
    row, so a task processes only an arm's distinct (likes, views) pairs, which grow far more slowly than its users.
    """
    fit = binomial_mixture.fit

    def fit_arm(arm_pdf: pd.DataFrame) -> pd.DataFrame:
        likes, views, weights = (
            arm_pdf.sort_values(["views", "likes"])[["likes", "views", "units"]]
            .to_numpy()
            .T
        )
        return (
            arm_pdf[_ARM_KEYS]
            .head(1)
            .assign(units=weights.sum(), **fit(likes, views, weights))
        )

    grouped = units.where("views > 0").groupBy(
        *_ARM_KEYS, least("likes", "views").alias("likes"), "views"
    )
    schema = f"{units.select(_ARM_KEYS).schema.toDDL()}, units long, {binomial_mixture.FIT_SCHEMA}"
    return (
        repartition_across_cores(grouped.agg(count_rows("units")), *_ARM_KEYS)
        .groupBy(*_ARM_KEYS)
        .applyInPandas(fit_arm, schema)
    )
