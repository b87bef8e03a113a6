"""DuckDB reference queries for the `extracts` jobs."""

from feedscope.plans.shared_sql import FEED_COUNTS, LIKES, LOG_CTES, VIEWS

SQL_QUERY_RUN = f"""
WITH {LOG_CTES},
days AS (SELECT event_date, count(DISTINCT user_id) AS dau, {FEED_COUNTS} FROM feed GROUP BY ALL),
users AS (SELECT event_date, user_id, {FEED_COUNTS} FROM feed GROUP BY ALL)
SELECT *, (SELECT avg(ctr) FROM users WHERE users.event_date = days.event_date) AS mean_user_ctr
FROM days WHERE event_date BETWEEN DATE '2023-09-03' AND DATE '2023-11-03'"""

USER_DAY_TSV_EXPORT = f"""
WITH {LOG_CTES}
SELECT event_date, user_id, city, os, {VIEWS} AS views, {LIKES} AS likes FROM feed GROUP BY ALL"""

FEED_SORTED_EXTRACT = f"""
WITH {LOG_CTES}
SELECT row_number() OVER (ORDER BY time, user_id, post_id NULLS FIRST, action NULLS FIRST) AS row_no,
       event_date::TIMESTAMP AS day_start, time, action, user_id, post_id
FROM feed WHERE event_date BETWEEN DATE '2023-09-03' AND DATE '2023-11-03'"""
