"""DuckDB reference queries for the `audience` jobs."""

from feedscope.plans.shared_sql import (
    ATTRIBUTES,
    LATEST_DATE,
    LOG_CTES,
    WEEK,
    unpivot_dimensions,
    label,
)

_LIFETIME_CTES = f"""{LOG_CTES},
arrivals AS (
    SELECT user_id, event_date AS cohort_date, source, os FROM feed
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST, os NULLS LAST) = 1
),
visits AS (SELECT DISTINCT user_id, event_date FROM feed)"""


def _user_offsets(last_day: str) -> str:
    """Build a subquery with one row per user and day from their cohort date to `last_day`, with an `active` flag."""
    return f"""(
    SELECT a.* REPLACE (day_offset::INT AS day_offset), v.user_id IS NOT NULL AS active
    FROM (SELECT *, unnest(range({last_day} - cohort_date + 1)) AS day_offset FROM arrivals) a
    LEFT JOIN visits v ON v.user_id = a.user_id AND v.event_date = cohort_date + day_offset::INT
)"""


def _weekly_status_ctes(activity_query: str) -> str:
    """Build CTEs that assign a `status` per user and week from a query of `segment`, `user_id` and `event_date`."""
    return f"""{LOG_CTES},
active AS (SELECT DISTINCT segment, user_id, {WEEK} AS week_start FROM ({activity_query})),
statuses AS (
    SELECT segment, user_id, week_start,
           CASE WHEN here AND before THEN 'retained' WHEN before THEN 'gone'
                WHEN week_start = min(week_start) OVER (PARTITION BY segment, user_id) THEN 'new'
                ELSE 'returned' END AS status,
           if(here, 1, -1) AS sign
    FROM (SELECT *, true AS here FROM active)
    FULL JOIN (SELECT segment, user_id, week_start + 7 AS week_start, true AS before FROM active)
        USING (segment, user_id, week_start)
    WHERE week_start <= (SELECT max(week_start) FROM active)
)"""


_FEED_STATUS_CTES = _weekly_status_ctes("SELECT 'feed' AS segment, * FROM feed")
_RETENTION_AGGREGATES = "count(*) FILTER (active) AS active_users, count(*) FILTER (active) / count(*) AS retention"

COHORT_RETENTION_BY_SOURCE = f"""
WITH {_LIFETIME_CTES}
SELECT cohort_date, source, day_offset, count(*) AS cohort_size, {_RETENTION_AGGREGATES}
FROM {_user_offsets("DATE '2023-10-25'")}
WHERE cohort_date >= DATE '2023-10-06' AND source IN ('ads', 'organic')
GROUP BY ALL"""

RETENTION_CURVES = f"""
WITH {_LIFETIME_CTES}
SELECT {label("source")} AS source, {label("os")} AS os, day_offset, count(*) AS eligible_users, {_RETENTION_AGGREGATES}
FROM {_user_offsets(LATEST_DATE)} GROUP BY ALL"""

CAMPAIGN_RETENTION = f"""
WITH {_LIFETIME_CTES},
bought AS (
    SELECT campaign_id, user_id FROM campaigns
    JOIN arrivals ON source = kind AND kind = 'ads' AND cohort_date BETWEEN start_date AND end_date
),
judged AS (
    SELECT *, unnest((SELECT list(DISTINCT campaign_id) FROM bought)) AS campaign_id
    FROM {_user_offsets(LATEST_DATE)}
)
SELECT j.campaign_id, if(b.user_id IS NULL, 'other', 'campaign') AS audience, day_offset,
       count(*) AS eligible_users, {_RETENTION_AGGREGATES}
FROM judged j LEFT JOIN bought b ON j.campaign_id = b.campaign_id AND j.user_id = b.user_id
GROUP BY ALL"""

WEEKLY_LIFECYCLE = f"""
WITH {_FEED_STATUS_CTES}
SELECT week_start, count(*) FILTER (status = 'new') AS new_users,
       count(*) FILTER (status = 'retained') AS retained_users,
       count(*) FILTER (status = 'returned') AS returned_users, -count(*) FILTER (status = 'gone') AS gone_users
FROM statuses GROUP BY ALL"""

WEEKLY_LIFECYCLE_BY_STATUS = f"""
WITH {_FEED_STATUS_CTES}
SELECT week_start, status, sum(sign)::BIGINT AS num_users FROM statuses GROUP BY ALL"""

WEEKLY_AUDIENCE = f"""
WITH {_FEED_STATUS_CTES}
SELECT week_start AS this_week, week_start - 7 AS previous_week, replace(status, 'returned', 'new') AS status,
       sum(sign)::BIGINT AS num_users
FROM statuses GROUP BY ALL"""

# The exact counts that `weekly_audience_approx` estimates.
WEEKLY_AUDIENCE_BY_COUNTRY = f"""
WITH {_weekly_status_ctes(f"SELECT {label('country')} AS segment, * FROM feed")}
SELECT segment AS country, week_start AS this_week, replace(status, 'returned', 'new') AS status,
       sum(sign)::BIGINT AS num_users
FROM statuses GROUP BY ALL"""

_SERVICE_ACTIVITY = """
    SELECT unnest(['feed', 'app']) AS segment, user_id, event_date FROM feed
    UNION ALL
    SELECT unnest(['messenger', 'app']), user_id, event_date FROM sent"""

WEEKLY_AUDIENCE_BY_SERVICE = f"""
WITH {_weekly_status_ctes(_SERVICE_ACTIVITY)}
SELECT segment AS service, week_start, count(*) FILTER (status IN ('new', 'returned')) AS new_users,
       count(*) FILTER (status = 'retained') AS retained_users, -count(*) FILTER (status = 'gone') AS gone_users
FROM statuses GROUP BY ALL"""

USER_WEEKS_VISITED = f"""
WITH {_FEED_STATUS_CTES}
SELECT user_id, list(week_start ORDER BY week_start) FILTER (status <> 'gone') AS weeks_visited,
       count(*) FILTER (status = 'retained')::INT AS weeks_retained,
       count(*) FILTER (status = 'gone')::INT AS weeks_gone
FROM statuses GROUP BY ALL"""

DAU_DROP_DIAGNOSIS = f"""
WITH {LOG_CTES},
daily AS (SELECT event_date, count(DISTINCT user_id) AS users FROM feed GROUP BY ALL),
worst AS (
    SELECT event_date AS day FROM daily d WHERE event_date < {LATEST_DATE}
    ORDER BY 7 * users - (
        SELECT coalesce(sum(users), 0) FROM daily WHERE event_date BETWEEN d.event_date - 7 AND d.event_date - 1
    ), event_date
    LIMIT 1
),
segments AS (
    SELECT day, dimension, dimension_value,
           count(DISTINCT (user_id, event_date)) FILTER (event_date < day) AS visits,
           count(DISTINCT user_id) FILTER (event_date = day) AS actual
    FROM {unpivot_dimensions("feed", ATTRIBUTES)} JOIN worst ON event_date BETWEEN day - 7 AND day
    GROUP BY day, dimension, dimension_value
)
SELECT day AS event_date, dimension, dimension_value, visits / 7 AS baseline, actual,
       (7 * actual - visits) / 7 AS change,
       rank() OVER (PARTITION BY dimension ORDER BY 7 * actual - visits)::INT AS drop_rank
FROM segments"""

ABSENT_USERS_BY_CITY = f"""
WITH {LOG_CTES},
visits AS (SELECT DISTINCT user_id, event_date FROM feed),
expected AS (
    SELECT DISTINCT user_id, event_date + 1 AS day, {label("country")} AS country, {label("city")} AS city
    FROM feed WHERE event_date < {LATEST_DATE}
)
SELECT day AS event_date, country, city, count(*) AS previous_users,
       count(*) FILTER (same.user_id IS NULL) AS absent_users,
       count(later.user_id) FILTER (same.user_id IS NULL) AS back_next_day,
       absent_users / previous_users AS absent_share
FROM expected e
LEFT JOIN visits same ON same.user_id = e.user_id AND same.event_date = day
LEFT JOIN visits later ON later.user_id = e.user_id AND later.event_date = day + 1
GROUP BY day, country, city"""
