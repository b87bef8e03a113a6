"""DuckDB reference queries for the `etl` jobs."""

from feedscope.plans.shared_sql import LIKES, LOG_CTES, VIEWS, unpivot_dimensions

_MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
_ON_TIME = "loaded_at < event_date + INTERVAL 47 HOUR"


def _user_days_query(event_filter: str = "true") -> str:
    return f"""
WITH {LOG_CTES},
seen AS (SELECT * FROM feed WHERE {event_filter}),
delivered AS (SELECT * FROM sent WHERE receiver_id IS NOT NULL AND {event_filter}),
reading AS (SELECT event_date, user_id, {VIEWS} AS views, {LIKES} AS likes FROM seen GROUP BY ALL),
sending AS (
    SELECT event_date, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
    FROM delivered GROUP BY ALL
),
receiving AS (
    SELECT event_date, receiver_id AS user_id, count(*) AS messages_received,
           count(DISTINCT delivered.user_id) AS users_received
    FROM delivered GROUP BY event_date, receiver_id
),
profiles AS (
    SELECT event_date, user_id, os, gender, age
    FROM (SELECT * FROM seen UNION ALL BY NAME SELECT * FROM delivered)
    QUALIFY row_number() OVER (
        PARTITION BY event_date, user_id
        ORDER BY time DESC, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST
    ) = 1
),
counts AS (
    SELECT * FROM reading
    FULL JOIN sending USING (event_date, user_id)
    FULL JOIN receiving USING (event_date, user_id)
)
SELECT c.event_date, c.user_id, os, gender, age,
       {", ".join(f"coalesce(c.{name}, 0) AS {name}" for name in _MEASURES)},
       c.views IS NOT NULL AND coalesce(c.messages_sent, c.messages_received) IS NOT NULL AS uses_both
FROM counts c ASOF LEFT JOIN profiles p ON c.user_id = p.user_id AND c.event_date >= p.event_date"""


def _slices_query(event_filter: str = "true", users: str = "uses_both") -> str:
    return f"""
WITH described AS (SELECT * FROM ({_user_days_query(event_filter)}) WHERE {users})
SELECT event_date, dimension, dimension_value,
       {", ".join(f"sum({name})::BIGINT AS {name}" for name in _MEASURES)}
FROM {unpivot_dimensions("described", ["os", "gender", "age"])}
GROUP BY ALL"""


DAILY_SLICES = _slices_query()

DAILY_SLICES_LOAD = _slices_query("event_date = DATE '2023-11-08'")

DAILY_SLICES_BACKFILL = f"""
WITH fresh AS ({DAILY_SLICES})
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM slice_history WHERE event_date NOT IN (SELECT event_date FROM fresh)"""

DAILY_SLICES_LATE_REPAIR = f"""
WITH loaded AS ({_slices_query(_ON_TIME)}), repaired AS ({DAILY_SLICES})
SELECT event_date, dimension, dimension_value,
       CASE WHEN l.views IS NULL THEN 'insert' WHEN r.views IS NULL THEN 'delete' ELSE 'update' END AS change,
       {", ".join(f"r.{name}" for name in _MEASURES)}
FROM loaded l FULL JOIN repaired r USING (event_date, dimension, dimension_value)
WHERE {" OR ".join(f"l.{name} IS DISTINCT FROM r.{name}" for name in _MEASURES)}"""

WHOLE_APP_SLICES = _slices_query(users="true")

USER_DAY_MEASURES = f"SELECT * EXCLUDE (uses_both) FROM ({_user_days_query()})"

USER_FEED_COUNTS = f"""
WITH {LOG_CTES}
SELECT event_date, user_id, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL"""

USER_MESSAGE_COUNTS = f"""
SELECT event_date, user_id, messages_sent, users_sent, messages_received, users_received
FROM ({_user_days_query()})
WHERE messages_sent + messages_received > 0"""

USER_PROFILES = """
SELECT user_id, gender, age, country, city, os, source, exp_group,
       min(time) OVER (PARTITION BY user_id) AS first_seen, time AS last_seen
FROM (SELECT * FROM feed_actions UNION ALL BY NAME SELECT * FROM message_actions)
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY time DESC, os DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST,
             country DESC NULLS LAST, city DESC NULLS LAST, source DESC NULLS LAST, exp_group DESC NULLS LAST
) = 1"""

SLICE_HISTORY_AUDIT = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS event_date
    FROM slice_history
),
copies AS (
    SELECT event_date, count(*) AS copies, count(DISTINCT ({", ".join(_MEASURES)})) AS versions
    FROM slice_history GROUP BY event_date, dimension, dimension_value
),
repeats AS (
    SELECT event_date, coalesce(sum(copies), 0)::BIGINT AS stored_rows,
           count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys
    FROM calendar LEFT JOIN copies USING (event_date) GROUP BY ALL
),
totals AS (
    SELECT event_date, [{", ".join(f"sum({name})" for name in _MEASURES)}] AS total
    FROM slice_history GROUP BY event_date, dimension
),
agreement AS (
    SELECT event_date, count(total) AS dimensions, nullif(count(DISTINCT total), 0) = 1 AS totals_agree
    FROM calendar LEFT JOIN totals USING (event_date) GROUP BY ALL
)
SELECT *, NOT (dimensions = 3 AND repeated_keys = 0 AND totals_agree) AS needs_reload
FROM repeats JOIN agreement USING (event_date)"""
