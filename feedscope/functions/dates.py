"""Date arithmetic. Event timestamps are timezone-naive, and nothing here depends on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, to_date, trunc, window


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse a range such as `2023-09-03..2023-11-02`, or a single date as a one-day period."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end or start))

    @classmethod
    def before(cls, day: date, days: int) -> Period:
        """Return the period of `days` days up to but excluding `day`."""
        return cls(day - timedelta(days), day - timedelta(1))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def extended(self, days: int) -> Period:
        return Period(self.start, self.end + timedelta(days))

    def contains(self, date_column: str = "event_date") -> Column:
        """Return a predicate that checks whether `date_column` falls within the period."""
        return is_in_periods([self], date_column)


def week_start(date_column: Column | str = "event_date") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_column, "week")


def day_start(time_column: Column | str = "time") -> Column:
    """Truncate a timestamp to midnight."""
    return to_date(time_column).cast("timestamp_ntz")


def bucket_start(minutes: int, time_column: str = "time") -> Column:
    """Return the start of the tumbling window that contains `time_column`."""
    return window(time_column, f"{minutes} minutes")["start"]


def is_in_periods(periods: Iterable[Period], date_column: str = "event_date") -> Column:
    """Check whether `date_column` falls in any of the periods, using merged ranges that allow predicate pushdown."""
    merged: list[Period] = []
    for period in sorted(periods, key=lambda p: p.start):
        if merged and (period.start - merged[-1].end).days <= 1:
            merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
        else:
            merged.append(period)
    predicates = [
        f"({date_column} >= DATE '{period.start}' AND {date_column} <= DATE '{period.end}')"
        for period in merged
    ]
    return expr(" OR ".join(predicates) or "false")


def is_on_dates(dates: Iterable[date]) -> Column:
    """Check whether `event_date` is one of `dates`."""
    return is_in_periods(Period(day, day) for day in dates)
