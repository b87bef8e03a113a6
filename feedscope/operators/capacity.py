"""Probability that forecast load exceeds leased server capacity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from feedscope.execution import with_join_hint
from feedscope.functions.dates import Period
from feedscope.operators.posterior import posterior_summary

_FIT_KEYS = ["country", "model_number"]


def daily_capacity(servers: DataFrame, period: Period) -> DataFrame:
    """Sum active server `capacity` per country and day of `period`. Leases with a null end date are open-ended."""
    start = greatest("start_date", lit(period.start))
    end = least("end_date", lit(period.end))
    server_days = servers.filter(start <= end).withColumn(
        "event_date", explode(sequence(start, end))
    )
    return server_days.groupBy("country", "event_date").agg(
        F.sum("daily_capacity").alias("capacity")
    )


def capacity_risk(traces: DataFrame, capacities: DataFrame) -> DataFrame:
    """Compute load intervals and capacity exceedance risk per country, model and day of `posterior_draws`.

    `day_risk` is the share of sample paths above capacity on that day; `risk_so_far` is the share above it on any
    day to date. A day with no server of known capacity defaults to 0 capacity. Reads `traces` twice.
    """
    load_draws = traces.filter("quantity = 'activity'")
    capacity = coalesce("capacity", lit(0))
    exceeding_paths_sql = "array_compact(transform(draws, (load, path) -> if(double(load) > capacity, path, NULL)))"
    chains = (
        load_draws.join(with_join_hint(capacities), ["country", "event_date"], "left")
        .withColumn("capacity", capacity)
        .withColumn("above", expr(exceeding_paths_sql))
        .groupBy(*_FIT_KEYS, "chain")
        .agg(
            sort_array(collect_list(struct("event_date", "capacity", "above"))).alias(
                "days"
            )
        )
    )
    # For each chain, accumulate the distinct paths that have exceeded capacity and record the running count per day.
    cumulative_counts_sql = """aggregate(
        days,
        struct(cast(array() AS array<int>) AS paths, cast(array() AS array<int>) AS counts),
        (so_far, day) -> struct(
            array_union(so_far.paths, day.above) AS paths,
            array_append(so_far.counts, size(array_union(so_far.paths, day.above))) AS counts)).counts"""
    counts = (
        chains.selectExpr(*_FIT_KEYS, "days", f"{cumulative_counts_sql} AS so_far")
        .selectExpr(*_FIT_KEYS, "inline(arrays_zip(days, so_far)) AS (day, so_far)")
        .groupBy(*_FIT_KEYS, "day.event_date", "day.capacity")
        .agg(F.sum(size("day.above")).alias("today"), F.sum("so_far").alias("so_far"))
    )
    join_keys = [*_FIT_KEYS, "event_date"]
    risk_exprs = ["today / draws AS day_risk", "so_far / draws AS risk_so_far"]
    intervals = posterior_summary(load_draws, ["country"])
    return counts.join(intervals, join_keys).selectExpr(
        *join_keys, "capacity", "lower", "median", "upper", *risk_exprs
    )
