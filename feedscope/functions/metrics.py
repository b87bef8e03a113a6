"""Shared definitions of the core product metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

VIEW, LIKE = "view", "like"
ADS, ORGANIC = "ads", "organic"
UNKNOWN = "unknown"


def count_views() -> Column:
    return expr(f"count_if(action = '{VIEW}') AS views")


def count_likes() -> Column:
    return expr(f"count_if(action = '{LIKE}') AS likes")


def count_rows(alias: str) -> Column:
    return expr(f"count(*) AS {alias}")


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum({column}) AS {column}") for column in columns]


def ctr() -> Column:
    """Return the row-level CTR (likes / views), or null if there are no views."""
    return expr("try_divide(likes, views)")


def pooled_ctr() -> Column:
    """Return a group's total likes divided by its total views. This differs from the mean of row-level CTRs."""
    return expr("try_divide(sum(likes), sum(views))")


def percent_change(current: str, previous: str) -> Column:
    """Return the signed percent change, or null if `previous` is zero or either value is null."""
    return expr(f"try_divide(100 * ({current} - {previous}), {previous})")


def rounded_ratio(numerator: str, denominator: str, digits: int = 2) -> Column:
    """Return the ratio of two counts as a decimal, rounded half to even, or null if the denominator is zero.

    Uses integer arithmetic because a double cannot represent a tie such as 1/40 exactly.
    """
    scaled = f"({numerator} * {10**digits}L)"
    divisor = f"nullif({denominator}, 0)"
    quotient = f"({scaled} div {divisor})"
    rounded = (
        f"{quotient} + int(2 * ({scaled} % {divisor}) + {quotient} % 2 > {divisor})"
    )
    return expr(
        f"cast(cast({rounded} AS decimal(20)) / {10**digits} AS decimal(30, {digits}))"
    )


def label(column: str) -> Column:
    """Cast an attribute to a string segment label, replacing null with 'unknown'."""
    return expr(f"coalesce(string({column}), '{UNKNOWN}')")
