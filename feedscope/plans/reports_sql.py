"""DuckDB reference queries for the `reports` jobs."""

from feedscope.plans.shared_sql import FEED_COUNTS, LOG_CTES, unpivot_metrics, label

_APP_METRICS = (
    "feed_only_users",
    "messenger_only_users",
    "feed_dau",
    "ctr",
    "messenger_dau",
    "messages",
    "messages_per_user",
)
_CHANGE_PCT = (
    "100 * (today.value - earlier.value) / nullif(earlier.value, 0) AS change_pct"
)

# Scale by 100 first so that rounding ties are multiples of 0.5, which a double represents exactly.
_ROUNDED_CTR = "round_even(100 * likes / nullif(views, 0), 0) / 100"
_FEED_TEXT = f"""concat_ws(
    chr(10), 'Feed report for ' || event_date, '- DAU: ' || dau, '- Views: ' || views, '- Likes: ' || likes,
    '- CTR: ' || coalesce(printf('%.2f', {_ROUNDED_CTR}), 'n/a')
)"""
_DAILY_FEED_CTES = f"""{LOG_CTES},
days AS (SELECT event_date, count(DISTINCT user_id) AS dau, {FEED_COUNTS} FROM feed GROUP BY ALL)"""

FEED_DAILY_REPORT = f"""
WITH {_DAILY_FEED_CTES}
SELECT *, {_ROUNDED_CTR} AS ctr_rounded, if(event_date = DATE '2023-11-18', {_FEED_TEXT}, NULL) AS report_text
FROM days WHERE event_date BETWEEN DATE '2023-11-12' AND DATE '2023-11-18'"""

SEGMENT_FEED_REPORTS = f"""
WITH {LOG_CTES}
SELECT event_date, country, {_FEED_TEXT} AS report_text
FROM (
    SELECT event_date, {label("country")} AS country, count(DISTINCT user_id) AS dau, {FEED_COUNTS}
    FROM feed GROUP BY ALL
)"""

PERIOD_OVERLAY = f"""
WITH {_DAILY_FEED_CTES}
SELECT if(event_date >= DATE '2023-11-12', 'latest', 'previous') AS period, event_date,
       (event_date - if(period = 'latest', DATE '2023-11-11', DATE '2023-11-04'))::INT AS day_index, metric, value
FROM {unpivot_metrics("days", "event_date", ["dau", "views", "likes", "ctr"])}
WHERE event_date BETWEEN DATE '2023-11-05' AND DATE '2023-11-18'"""

WEEK_OVER_WEEK = f"""
WITH {LOG_CTES},
reading AS (
    SELECT event_date, {label("country")} AS country, count(DISTINCT user_id) AS feed_dau, {FEED_COUNTS}
    FROM feed GROUP BY ALL
),
sending AS (
    SELECT event_date, {label("country")} AS country, count(DISTINCT user_id) AS messenger_dau,
           count(*) AS messages, count(*) / count(DISTINCT user_id) AS messages_per_user
    FROM sent GROUP BY ALL
),
series AS (
    {unpivot_metrics("reading", "event_date, country", ["feed_dau", "views", "likes", "ctr"])}
    UNION ALL
    {unpivot_metrics("sending", "event_date, country", ["messenger_dau", "messages", "messages_per_user"])}
)
SELECT today.*, earlier.value AS week_ago, {_CHANGE_PCT}
FROM series today LEFT JOIN series earlier
ON (earlier.event_date + 7, earlier.country, earlier.metric) = (today.event_date, today.country, today.metric)"""


def _app_metrics_query(segment_expr: str) -> str:
    return f"""
WITH {LOG_CTES},
users AS (
    SELECT {segment_expr} AS segment, event_date, user_id, {FEED_COUNTS},
           count(*) FILTER (in_feed) AS feed_rows, count(*) FILTER (NOT in_feed) AS message_rows,
           count(action) > 0 AS reads, count(receiver_id) > 0 AS writes
    FROM (SELECT *, true AS in_feed FROM feed UNION ALL BY NAME SELECT *, false AS in_feed FROM sent)
    WHERE event_date IN (DATE '2023-11-11', DATE '2023-11-18')
    GROUP BY ALL
),
days AS (
    SELECT segment, event_date,
           count(*) FILTER (reads AND NOT writes) AS feed_only_users,
           count(*) FILTER (writes AND NOT reads) AS messenger_only_users,
           count(*) FILTER (feed_rows > 0) AS feed_dau, sum(likes) / nullif(sum(views), 0) AS ctr,
           count(*) FILTER (message_rows > 0) AS messenger_dau, coalesce(sum(message_rows), 0) AS messages,
           messages / nullif(messenger_dau, 0) AS messages_per_user
    FROM (SELECT DISTINCT segment, unnest([DATE '2023-11-11', DATE '2023-11-18']) AS event_date FROM users)
    LEFT JOIN users USING (segment, event_date)
    GROUP BY segment, event_date
),
series AS {unpivot_metrics("days", "segment, event_date", _APP_METRICS)}
SELECT segment, metric, today.value, earlier.value AS week_ago, {_CHANGE_PCT}
FROM series today JOIN series earlier USING (segment, metric) WHERE today.event_date > earlier.event_date"""


# The metrics of `app_daily_report`, without the report text.
APP_REPORT_FIGURES = f"SELECT * EXCLUDE (segment) FROM ({_app_metrics_query('true')})"

SEGMENT_APP_REPORTS = f"SELECT * RENAME (segment AS country) FROM ({_app_metrics_query(label('country'))})"
