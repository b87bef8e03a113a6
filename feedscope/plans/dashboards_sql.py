"""DuckDB reference queries for the `dashboards` jobs."""

from feedscope.plans.shared_sql import (
    ATTRIBUTES,
    FEED_COUNTS,
    LATEST_DATE,
    LOG_CTES,
    WEEK,
    unpivot_dimensions,
    label,
)

_USAGE_CTES = f"""{LOG_CTES},
uses AS (
    SELECT event_date, user_id, coalesce(feed_events, 0) AS feed_events, coalesce(messages, 0) AS messages
    FROM (SELECT event_date, user_id, count(*) AS feed_events FROM feed WHERE action IS NOT NULL GROUP BY ALL)
    FULL JOIN (
        SELECT event_date, user_id, count(*) AS messages FROM sent WHERE receiver_id IS NOT NULL GROUP BY ALL
    ) USING (event_date, user_id)
)"""

_ACTIVITY_AGGREGATES = "count(*) AS users, sum(feed_events)::BIGINT AS feed_events, sum(messages)::BIGINT AS messages"

HISTORY_DASHBOARD = f"""
SELECT grain, date_trunc(grain, time)::DATE AS period_start, count(DISTINCT user_id) AS active_users,
       {FEED_COUNTS}, count(*) / count(DISTINCT user_id) AS events_per_user
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM feed_actions)
GROUP BY ALL"""

INTRADAY_DASHBOARD = f"""
WITH {LOG_CTES},
today AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start FROM feed WHERE event_date = {LATEST_DATE}),
buckets AS (SELECT bucket_start, count(DISTINCT user_id) AS active_users, {FEED_COUNTS} FROM today GROUP BY ALL)
SELECT *, (SELECT count(DISTINCT user_id) FROM today WHERE bucket_start <= b.bucket_start) AS users_so_far
FROM buckets b"""

AUDIENCE_BREAKDOWN = f"""
SELECT dimension, dimension_value, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) / (SELECT count(DISTINCT user_id) FROM feed_actions) AS share, count(*) AS events
FROM {unpivot_dimensions("feed_actions", ATTRIBUTES)}
GROUP BY dimension, dimension_value"""

FEED_DAILY_KPIS = f"""
WITH {LOG_CTES}
SELECT event_date, {label("os")} AS os, {label("source")} AS source, count(DISTINCT user_id) AS dau, {FEED_COUNTS}
FROM feed GROUP BY ALL"""

MESSENGER_DAILY_KPIS = f"""
WITH {LOG_CTES}
SELECT event_date, {label("country")} AS country, count(DISTINCT user_id) AS dau, count(*) AS messages_sent,
       count(*) / count(DISTINCT user_id) AS avg_messages
FROM sent GROUP BY ALL"""

TOP_POSTS = f"""
SELECT row_number() OVER (ORDER BY views DESC, likes DESC, post_id)::INT AS place,
       post_id, views, likes, viewers, ctr
FROM (
    SELECT post_id, {FEED_COUNTS}, count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 1000"""

# Exact counts for the metrics that `active_users_approx` estimates.
TRAILING_ACTIVE_USERS = f"""
WITH {LOG_CTES},
visits AS (
    SELECT unnest(['feed', 'app']) AS service, event_date, user_id FROM feed
    UNION
    SELECT unnest(['messenger', 'app']), event_date, user_id FROM sent
)
SELECT d.service, d.event_date,
       count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS dau,
       count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS wau,
       count(DISTINCT user_id) AS mau
FROM (SELECT DISTINCT service, event_date FROM visits) d
JOIN visits v ON v.service = d.service AND v.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.service, d.event_date"""

_ACTIVITY_KEY = ("event_date", "user_id", *ATTRIBUTES)

USER_DAY_ACTIVITY = f"""
WITH {LOG_CTES}
SELECT {", ".join(f"coalesce(f.{name}, m.{name}) AS {name}" for name in _ACTIVITY_KEY)},
       coalesce(feed_events, 0) AS feed_events, coalesce(messages, 0) AS messages
FROM (SELECT {", ".join(_ACTIVITY_KEY)}, count(action) AS feed_events FROM feed GROUP BY ALL) f
FULL JOIN (SELECT {", ".join(_ACTIVITY_KEY)}, count(receiver_id) AS messages FROM sent GROUP BY ALL) m
ON {" AND ".join(f"f.{name} IS NOT DISTINCT FROM m.{name}" for name in _ACTIVITY_KEY)}"""

SERVICE_OVERLAP_DASHBOARD = f"""
WITH {_USAGE_CTES}
SELECT event_date,
       CASE WHEN u.messages = 0 THEN 'feed_only' WHEN u.feed_events = 0 THEN 'messenger_only'
            ELSE 'both' END AS segment,
       {_ACTIVITY_AGGREGATES}
FROM uses u GROUP BY ALL"""

EVERYDAY_USERS_ACTIVITY = f"""
WITH {_USAGE_CTES},
on_both AS (SELECT *, {WEEK} AS week_start FROM uses WHERE feed_events > 0 AND messages > 0),
regulars AS (SELECT user_id, week_start FROM on_both GROUP BY ALL HAVING count(*) = 7)
SELECT event_date, week_start, {_ACTIVITY_AGGREGATES}
FROM on_both JOIN regulars USING (user_id, week_start) GROUP BY ALL"""

SINGLE_SERVICE_USERS = f"""
WITH {_USAGE_CTES}
SELECT coalesce(month, 'all') AS period,
       count(DISTINCT user_id) FILTER (messages = 0) AS feed_only_users,
       count(DISTINCT user_id) FILTER (feed_events = 0) AS messenger_only_users,
       feed_only_users + messenger_only_users
           - count(DISTINCT user_id) FILTER (messages = 0 OR feed_events = 0) AS in_both_counts
FROM (SELECT *, strftime(event_date, '%Y-%m') AS month FROM uses)
GROUP BY ROLLUP (month)"""

FEED_ONLY_USERS = f"""
WITH {_USAGE_CTES}
SELECT user_id, sum(feed_events)::BIGINT AS feed_events, count(*) AS active_days,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM uses GROUP BY user_id HAVING sum(messages) = 0"""
