"""DuckDB reference queries for the final output of the `streams` jobs after all files are processed."""

from feedscope.plans.audience_sql import WEEKLY_LIFECYCLE_BY_STATUS
from feedscope.plans.etl_sql import DAILY_SLICES, USER_PROFILES
from feedscope.plans.experiments_sql import UNIT_CTES
from feedscope.plans.ingest_sql import VALIDATED_LINES
from feedscope.plans.shared_sql import FEED_COUNTS, LOG_CTES

STREAM_DAILY_SLICES = DAILY_SLICES

STREAM_WEEKLY_LIFECYCLE = WEEKLY_LIFECYCLE_BY_STATUS

STREAM_INTRADAY_KPIS = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket_start, count(DISTINCT user_id) AS active_users, {FEED_COUNTS}
FROM feed_actions GROUP BY ALL"""

STREAM_BOTH_SERVICES = f"""
WITH {LOG_CTES}
SELECT event_date, user_id, f.uses AS feed_events, m.uses AS messages, greatest(f.since, m.since) AS both_since
FROM (
    SELECT event_date, user_id, count(*) AS uses, min(time) AS since FROM feed WHERE action IS NOT NULL GROUP BY ALL
) f
JOIN (
    SELECT event_date, user_id, count(*) AS uses, min(time) AS since
    FROM sent WHERE receiver_id IS NOT NULL GROUP BY ALL
) m USING (event_date, user_id)"""

STREAM_USER_PROFILES = f"""
SELECT * EXCLUDE (first_seen),
       (SELECT count(*) FROM feed_actions WHERE user_id = p.user_id) AS feed_rows,
       (SELECT count(*) FROM message_actions WHERE user_id = p.user_id) AS message_rows
FROM ({USER_PROFILES}) p"""

STREAM_EXPERIMENT_MONITOR = f"""
WITH {UNIT_CTES}
SELECT experiment_id, exp_group, count(*) AS units, sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       sum(likes) / nullif(sum(views), 0) AS pooled_ctr, avg(ctr) AS mean_ctr, stddev_samp(ctr) AS std_ctr
FROM units GROUP BY experiment_id, exp_group"""

STREAM_EXPORT_INGEST = f"""
SELECT log_name, file_name, count(*) FILTER (status = 'header') AS headers,
       count(*) FILTER (status = 'ok') AS accepted, count(*) FILTER (status NOT IN ('header', 'ok')) AS rejected,
       max(if(status = 'ok', f[-8], NULL)::TIMESTAMP) AS last_time
FROM ({VALIDATED_LINES}) GROUP BY ALL"""
