"""DuckDB reference queries for the `ingest` jobs."""

from feedscope.plans.shared_sql import ATTRIBUTES, LOG_CTES


def _is_invalid_number(field: str, sql_type: str) -> str:
    is_parseable = f"regexp_full_match({field}, '-?[0-9]+') AND try_cast({field} AS {sql_type}) IS NOT NULL"
    return f"({field} IS NOT NULL AND NOT ({is_parseable}))"


# Both logs begin with two ids and end with the time and the seven attributes, hence the negative indexes.
VALIDATED_LINES = rf"""
SELECT *, CASE
    WHEN coalesce(line, '') = '' THEN 'empty'
    WHEN f[1] = 'user_id' THEN 'header'
    WHEN log_name NOT IN ('feed_actions', 'message_actions') THEN 'unknown_log'
    WHEN len(f) <> if(log_name = 'feed_actions', 11, 10) THEN 'field_count'
    WHEN f[1] IS NULL OR f[-8] IS NULL THEN 'missing_key'
    WHEN {_is_invalid_number("f[1]", "BIGINT")} OR {_is_invalid_number("f[2]", "BIGINT")} OR {_is_invalid_number("f[-7]", "INT")}
         OR {_is_invalid_number("f[-6]", "INT")} OR {_is_invalid_number("f[-1]", "INT")} THEN 'bad_number'
    WHEN strftime(try_strptime(f[-8], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM f[-8]
         OR f[-8] LIKE '0000%' THEN 'bad_time'
    ELSE 'ok' END AS status
FROM (SELECT *, [nullif(x, '\N') FOR x IN string_split(line, chr(9))] AS f FROM export_lines)"""

FEED_EXPORT_INGEST = f"""
SELECT line_id, f[1]::BIGINT AS user_id, f[2]::BIGINT AS post_id, f[3] AS action, f[4]::TIMESTAMP AS time,
       f[5]::INT AS gender, f[6]::INT AS age, f[7] AS country, f[8] AS city, f[9] AS os, f[10] AS source,
       f[11]::INT AS exp_group
FROM ({VALIDATED_LINES})
WHERE log_name = 'feed_actions' AND status = 'ok'"""

MESSAGE_EXPORT_INGEST = f"""
SELECT line_id, file_name, status,
       if(status = 'ok', f[1], NULL)::BIGINT AS user_id,
       if(status = 'ok', f[2], NULL)::BIGINT AS receiver_id,
       if(status = 'ok', f[3], NULL)::TIMESTAMP AS time
FROM ({VALIDATED_LINES})
WHERE log_name = 'message_actions'"""

EVENT_LOGS_BY_DAY = f"""
WITH {LOG_CTES}
SELECT 'feed_actions' AS log_name, event_date, count(*) AS stored_rows FROM feed GROUP BY event_date
UNION ALL
SELECT 'message_actions', event_date, count(*) FROM sent GROUP BY event_date"""


def _quality_counts_query(
    log_name: str, table: str, target_column: str, action_expr: str
) -> str:
    return f"""
SELECT '{log_name}' AS log_name, event_date, count(*) AS total_rows,
       count(*) - count(DISTINCT (user_id, {target_column}, {action_expr}, time, {", ".join(ATTRIBUTES)})) AS repeated_rows,
       count(*) FILTER (loaded_at >= event_date + INTERVAL 47 HOUR) AS late_rows,
       count(*) FILTER ({target_column} IS NULL) AS missing_target,
       count(*) FILTER ({action_expr} IS NULL OR {action_expr} NOT IN ('view', 'like')) AS stray_action,
       count(*) FILTER (source NOT IN ('ads', 'organic')) AS stray_source,
       count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in ATTRIBUTES)}) AS missing_attribute
FROM {table} GROUP BY event_date"""


EVENT_LOG_VALIDATION = f"""
WITH {LOG_CTES}
{_quality_counts_query("feed_actions", "feed", "post_id", "action")}
UNION ALL
{_quality_counts_query("message_actions", "sent", "receiver_id", "'view'")}"""
