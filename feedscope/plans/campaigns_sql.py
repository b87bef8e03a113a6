"""DuckDB reference queries for the `campaigns` jobs that do not need a fitted model."""

from feedscope.plans.shared_sql import FEED_COUNTS, LOG_CTES, unpivot_metrics, label


def metric_series(*by: str) -> str:
    """Build a query for the five daily feed metrics per segment in long format."""
    return f"""
WITH {LOG_CTES},
days AS (
    SELECT {"".join(f"{label(name)} AS {name}, " for name in by)} event_date, count(DISTINCT user_id) AS dau,
           {FEED_COUNTS}, count(post_id) / count(DISTINCT user_id) AS avg_posts
    FROM feed GROUP BY ALL
)
SELECT * FROM {unpivot_metrics("days", ", ".join([*by, "event_date"]), ["dau", "views", "likes", "ctr", "avg_posts"])}"""


DAILY_METRIC_SERIES = metric_series("country")

CAMPAIGN_LIFT = f"""
SELECT campaign_id, metric,
       avg(value) FILTER (event_date BETWEEN start_date - 7 AND start_date - 1) AS mean_before,
       avg(value) FILTER (event_date BETWEEN start_date AND end_date) AS mean_during,
       avg(value) FILTER (event_date BETWEEN end_date + 1 AND end_date + 7) AS mean_after,
       100 * (mean_during - mean_before) / nullif(mean_before, 0) AS lift_pct,
       100 * (mean_after - mean_before) / nullif(mean_before, 0) AS after_pct
FROM (SELECT *, unnest(['dau', 'views', 'likes', 'ctr', 'avg_posts']) AS metric FROM campaigns)
LEFT JOIN ({metric_series()}) USING (metric)
GROUP BY campaign_id, metric"""

CONTEST_WINNING_POSTS = f"""
WITH {LOG_CTES},
posts AS (SELECT post_id, min(event_date) AS first_seen FROM feed GROUP BY ALL)
SELECT campaign_id, row_number() OVER (PARTITION BY campaign_id ORDER BY count(*) DESC, post_id)::INT AS place,
       post_id, count(*) AS likes, count(DISTINCT user_id) AS likers
FROM feed JOIN posts USING (post_id) JOIN campaigns ON first_seen BETWEEN start_date AND end_date
WHERE kind = 'contest' AND action = 'like' AND event_date BETWEEN start_date AND end_date
GROUP BY campaign_id, post_id
QUALIFY place <= 3"""
