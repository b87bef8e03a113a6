"""Data quality checks for the event logs and the stored slice table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, isnull, lit, struct, to_date, xxhash64

from feedscope.functions.metrics import ADS, LIKE, ORGANIC, VIEW, count_rows, sums
from feedscope.operators.slices import DIMENSIONS
from feedscope.sources.schemas import (
    ATTRIBUTES,
    EVENTS,
    FEED,
    MEASURES,
    MESSAGES,
    SLICE_KEY,
)

# Hour at which the nightly load processes the previous day's data.
LOAD_HOUR = 23


def is_late_arrival() -> Column:
    """Return whether a log row arrived too late for its event date's nightly load."""
    return expr(
        f"loaded_at >= cast(event_date AS timestamp_ntz) + INTERVAL {24 + LOAD_HOUR} HOURS"
    )


def log_findings(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count rows per log and day that are duplicated, late, incomplete or have codes the metrics ignore."""
    invalid_action = f"action IS NULL OR action NOT IN ('{VIEW}', '{LIKE}')"
    return _daily_quality_counts(feed, FEED, "post_id", invalid_action).unionByName(
        _daily_quality_counts(messages, MESSAGES, "receiver_id", stray_action="false")
    )


def audit_slices(slices: DataFrame) -> DataFrame:
    """Reconcile every day in the table's date range and flag invalid days with `needs_reload`.

    Each dimension segments the same users, so a valid day has every dimension, no duplicate slice keys, and
    matching totals across dimensions.
    """
    has_conflict = expr(
        " OR ".join(f"min({measure}) != max({measure})" for measure in MEASURES)
    )
    count_columns = ["stored_rows", "repeated_keys", "conflicting_keys"]
    daily_stats = (
        slices.groupBy(*SLICE_KEY)
        .agg(count_rows("copies"), has_conflict.alias("conflicting"), *sums(*MEASURES))
        .groupBy("event_date", "dimension")
        .agg(
            expr("sum(copies) AS stored_rows"),
            expr("count_if(copies > 1) AS repeated_keys"),
            expr("count_if(conflicting) AS conflicting_keys"),
            struct(*sums(*MEASURES)).alias("totals"),
        )
        .groupBy("event_date")
        .agg(
            *sums(*count_columns),
            count_rows("dimensions"),
            expr("min(totals) = max(totals) AS totals_agree"),
        )
    )
    date_spine = slices.selectExpr(
        "explode(sequence(min(event_date), max(event_date))) AS event_date"
    )
    is_valid = expr(
        f"dimensions = {len(DIMENSIONS)} AND repeated_keys = 0 AND totals_agree"
    )
    return (
        date_spine.join(daily_stats, "event_date", "left")
        .fillna(0, [*count_columns, "dimensions"])
        .withColumn("needs_reload", ~is_valid)
    )


def _daily_quality_counts(
    events: DataFrame, log_name: str, target_column: str, stray_action: str
) -> DataFrame:
    """Count data quality issues per day for one log.

    Duplicate detection shuffles the whole log, so each row is first reduced to a few numbers. Failed checks are
    packed into a bitmask. User, target and time are kept as the key, and the other columns become a 64-bit hash,
    which only needs to distinguish rows with the same key.
    """
    checks = {
        "missing_target": f"{target_column} IS NULL",
        "stray_action": stray_action,
        "stray_source": f"source NOT IN ('{ADS}', '{ORGANIC}')",
        "missing_attribute": " OR ".join(
            f"{attribute} IS NULL" for attribute in ATTRIBUTES
        ),
    }
    failure_mask = expr(
        " + ".join(
            f"if({condition}, {1 << bit}, 0)"
            for bit, condition in enumerate(checks.values())
        )
    )
    keys = ["user_id", target_column, "time"]
    non_key_columns = [
        column for column in EVENTS[log_name].names if column not in keys
    ]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*non_key_columns, *map(isnull, non_key_columns))
    distinct_events = events.groupBy(
        *keys, row_hash.alias("details"), failure_mask.alias("faults")
    ).agg(count_rows("copies"), count_if(is_late_arrival()).alias("late_copies"))
    return distinct_events.groupBy(
        lit(log_name).alias("log_name"), to_date("time").alias("event_date")
    ).agg(
        expr("sum(copies) AS total_rows"),
        expr("sum(copies - 1) AS repeated_rows"),
        expr("sum(late_copies) AS late_rows"),
        *(
            expr(f"sum(copies * getbit(faults, {bit})) AS {check_name}")
            for bit, check_name in enumerate(checks)
        ),
    )
