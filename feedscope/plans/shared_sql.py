"""DuckDB SQL fragments shared by the `*_sql` modules.

Those modules define a reference query for each job with its default options, written for clarity rather
than performance. They expect every input table to be registered as a view with the same name.
"""

from collections.abc import Iterable

ATTRIBUTES = ("gender", "age", "country", "city", "os", "source", "exp_group")

LOG_CTES = """
feed AS (SELECT *, time::DATE AS event_date FROM feed_actions),
sent AS (SELECT *, time::DATE AS event_date FROM message_actions)"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
FEED_COUNTS = f"{VIEWS} AS views, {LIKES} AS likes, {LIKES} / nullif({VIEWS}, 0) AS ctr"
WEEK = "date_trunc('week', event_date)::DATE"
LATEST_DATE = "(SELECT max(event_date) FROM feed)"


def label(column: str) -> str:
    return f"coalesce({column}::VARCHAR, 'unknown')"


def unpivot_dimensions(table: str, dimensions: Iterable[str]) -> str:
    """Build a subquery that unpivots `table` to one row per input row and dimension."""
    selects = (
        f"SELECT '{name}' AS dimension, {label(name)} AS dimension_value, * FROM {table}"
        for name in dimensions
    )
    return f"({' UNION ALL '.join(selects)})"


def unpivot_metrics(table: str, keys: str, metrics: Iterable[str]) -> str:
    """Build a subquery that unpivots the metric columns of `table` into `metric` and `value` pairs."""
    selects = (
        f"SELECT {keys}, '{name}' AS metric, {name}::DOUBLE AS value FROM {table}"
        for name in metrics
    )
    return f"({' UNION ALL '.join(selects)})"
