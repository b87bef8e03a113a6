"""Segment labeling, unpivoting and date range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedscope.execution import with_join_hint
from feedscope.functions.dates import Period, is_in_periods
from feedscope.functions.metrics import label

# Range joins use 32-day bins.
_BLOCK_BITS = 5


def label_segments(df: DataFrame, *columns: str) -> DataFrame:
    """Map attributes to segment labels. Apply before grouping so that null and 'unknown' form one segment."""
    return df.withColumns({column: label(column) for column in columns})


def unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot dimension columns into `dimension` and `dimension_value`, with one row per input row and dimension."""
    id_columns = [column for column in df.columns if column not in dimensions]
    return label_segments(df, *dimensions).unpivot(
        id_columns, list(dimensions), "dimension", "dimension_value"
    )


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into `metric` and `value` rows for each key, preserving null values."""
    cast_df = df.selectExpr(
        *keys, *(f"double({metric}) AS {metric}" for metric in metrics)
    )
    return cast_df.unpivot(list(keys), list(metrics), "metric", "value")


def join_periods(
    df: DataFrame, periods: DataFrame, day: str = "event_date", on: Sequence[str] = ()
) -> DataFrame:
    """Range-join each row to the periods where `day` is between `start_date` and `end_date`, inclusive.

    The distinct date ranges are collected first to build a filter that prunes other dates from the
    scan and to bound the size of the periods side. The range join then runs as an
    equi-join on date bins, so each row is compared only with periods that overlap its bin.
    """
    ranges = periods.groupBy("start_date", "end_date").count().collect()
    period_counts = {Period(start, end): count for start, end, count in ranges}
    max_rows = sum(
        count * ((period.days >> _BLOCK_BITS) + 2)
        for period, count in period_counts.items()
    )
    first_bin, last_bin = (
        f"unix_date({column}) >> {_BLOCK_BITS}" for column in ("start_date", "end_date")
    )
    binned_periods = periods.selectExpr(
        "*", f"explode(sequence({first_bin}, {last_bin})) AS day_block"
    )
    return (
        df.filter(is_in_periods(period_counts, day))
        # The date is never null here. coalesce marks it non-nullable, avoiding null checks that each recompute it.
        .selectExpr("*", f"coalesce(unix_date({day}), 0) AS day_number")
        .selectExpr("*", f"day_number >> {_BLOCK_BITS} AS day_block")
        .join(with_join_hint(binned_periods, max_rows), ["day_block", *on])
        .filter(
            "unix_date(start_date) <= day_number AND day_number <= unix_date(end_date)"
        )
        .drop("day_number", "day_block")
    )
