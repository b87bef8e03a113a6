"""Bayesian fits of the activity models, whose bands also carry the uncertainty of the parameters.

Every series, model and Markov chain is a row of its own, so the chains run across the cluster and are
compared and pooled by aggregation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    expr,
    get,
    lit,
    when,
    xxhash64,
)

from feedscope.models.gibbs import PARAMETERS, sample
from feedscope.operators.forecast import (
    HORIZON,
    MODELS,
    Model,
    model_inputs,
    with_models,
)

# Chains advance together in one array until their steps add up to this many.
_MAX_STEPS_IN_MEMORY = 320_000

_QUANTILES = {"lower": 0.05, "median": 0.5, "upper": 0.95}


@dataclass(frozen=True)
class ChainConfig:
    """The warm-up and kept draws of each fit, which `count` chains share equally."""

    warmup: int = 10_000
    draws: int = 10_000
    count: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.count < 2
            or self.warmup < 0
            or self.draws < 2 * self.count
            or self.draws % self.count
        ):
            raise ValueError(
                "the draws must divide among two or more chains, with two or more for each"
            )


def posterior_draws(
    series: DataFrame,
    chains: ChainConfig,
    by: Sequence[str] = (),
    horizon: int = HORIZON,
    models: Sequence[Model] = MODELS,
) -> DataFrame:
    """One row per series, model, `chain` and `quantity`, with that chain's `draws` in order as an array.

    Quantities are the model's parameters and, with an `event_date`, each future day's 'activity'. Draws at
    the same position belong together. Unless the series' `dau` reaches over the horizon, every draw
    has a future DAU of its own.
    """
    keys = [*by, "model_number", "chain", "train_end"]
    inputs = model_inputs(horizon)
    runs = (
        with_models(
            series.selectExpr("*", f"explode(sequence(1, {chains.count})) AS chain"),
            models,
        )
        .withColumns(
            {"train_end": expr("date_add(train_start, size(activity) - 1)"), **inputs}
        )
        .select(
            *keys, "activity", *inputs, xxhash64(lit(chains.seed), *keys).alias("seed")
        )
    )
    warmup = chains.warmup // chains.count
    draws = chains.draws // chains.count
    columns = ["activity", *inputs]
    together = max(1, _MAX_STEPS_IN_MEMORY // (warmup + draws))

    def run_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(at, together)
            for batch in batches
            for at in range(0, len(batch), together)
        ):
            values, *regressors = (
                np.array(rows[name].to_pylist(), float) for name in columns
            )
            traces = sample(
                values,
                np.stack(regressors, axis=1),
                rows["seed"].to_pylist(),
                warmup,
                draws,
            )
            chain, position = np.indices(traces.shape[:2], dtype=np.int32).reshape(
                2, -1
            )
            kept = pa.array(list(traces.reshape(-1, draws)))
            yield rows.select(keys).take(chain).append_column(
                "position", position
            ).append_column("draws", kept)

    schema = f"{runs.select(keys).schema.toDDL()}, position int, draws array<float>"
    step = col("position") - (len(PARAMETERS) - 1)
    return runs.mapInArrow(run_chains, schema).select(
        *by,
        "model_number",
        "chain",
        coalesce(get(lit(list(PARAMETERS)), "position"), lit("activity")).alias(
            "quantity"
        ),
        when(step > 0, date_add("train_end", step)).alias("event_date"),
        "draws",
    )


def posterior_summary(traces: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per fit and quantity: the number of `draws`, their `mean`, `median`, 5% and 95% points, and `r_hat`.

    `r_hat` is near 1 when the chains agree, and null for a weight that the model fixes at zero. See Gelman
    and Rubin, "Inference from iterative simulation using multiple sequences", 1992.
    """
    keys = [*by, "model_number", "quantity", "event_date"]
    squares = "aggregate(draws, 0D, (total, x) -> total + (x - chain_mean) * (x - chain_mean))"
    pooled = (
        traces.selectExpr(
            "*",
            "aggregate(draws, 0D, (total, x) -> total + x) / size(draws) AS chain_mean",
        )
        .selectExpr("*", f"{squares} / (size(draws) - 1) AS chain_variance")
        .groupBy(*keys)
        .agg(
            expr("avg(chain_mean) AS mean"),
            expr(
                "1 - 1 / max(size(draws)) + try_divide(var_samp(chain_mean), avg(chain_variance)) AS spread"
            ),
            # An array that is known to hold no nulls is sorted as primitives, several times faster.
            expr("sort_array(array_compact(flatten(collect_list(draws)))) AS sorted"),
        )
    )
    points = [
        f"double(sorted[int({q} * size(sorted))]) AS {name}"
        for name, q in _QUANTILES.items()
    ]
    return pooled.selectExpr(
        *keys, "size(sorted) AS draws", "mean", *points, "sqrt(spread) AS r_hat"
    )
