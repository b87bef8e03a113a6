"""DuckDB reference queries for the `forecasts` jobs that need no fitted model."""

from feedscope.plans.shared_sql import LOG_CTES, unpivot_metrics, label


def activity_days(segment_expr: str) -> str:
    """Build a query for `activity` and `dau` on days t = 0 to 90, for each segment active in the first 61 days."""
    return f"""
WITH {LOG_CTES},
days AS (
    SELECT {segment_expr} AS segment, event_date - DATE '2023-09-03' AS t,
           count(action) + count(receiver_id) AS activity, count(DISTINCT reader) AS dau
    FROM (SELECT *, user_id AS reader FROM feed UNION ALL BY NAME SELECT * FROM sent) GROUP BY ALL
)
SELECT segment, t, coalesce(activity, 0) AS activity, coalesce(dau, 0) AS dau
FROM (SELECT DISTINCT segment, unnest(range(91)) AS t FROM days WHERE activity > 0 AND days.t BETWEEN 0 AND 60)
LEFT JOIN days USING (segment, t)"""


FORECAST_FEATURES = f"""
WITH {LOG_CTES}
SELECT event_date, dau, feed_events, messages, feed_events + messages AS total_activity,
       (event_date BETWEEN DATE '2023-10-12' AND DATE '2023-10-19')::INT AS anomaly,
       (dau - avg(dau) OVER ()) / nullif(stddev_samp(dau) OVER (), 0) AS dau_stand,
       (total_activity - avg(total_activity) OVER ()) / nullif(stddev_samp(total_activity) OVER (), 0) AS act_stand
FROM (SELECT event_date, count(DISTINCT user_id) AS dau, count(action) AS feed_events FROM feed GROUP BY ALL)
JOIN (SELECT event_date, count(receiver_id) AS messages FROM sent GROUP BY ALL) USING (event_date)
WHERE event_date BETWEEN DATE '2023-09-03' AND DATE '2023-11-02'"""

TREND_BASELINE_SCORES = f"""
WITH series AS (
    SELECT *, activity - lag(activity) OVER (PARTITION BY segment ORDER BY t) AS step
    FROM ({activity_days(label("country"))})
),
scales AS (SELECT segment, avg(step * step) AS scale FROM series WHERE t <= 48 GROUP BY ALL),
points AS (
    SELECT *, if(trend = 'linear', t, ln(1 + t)) AS x, unnest(range(7)) AS fold
    FROM (SELECT *, unnest(['linear', 'loglinear']) AS trend FROM series)
),
lines AS (
    SELECT segment, trend, fold, regr_intercept(activity, x) AS intercept, regr_slope(activity, x) AS slope
    FROM points WHERE t <= 7 * fold + 6 GROUP BY ALL
),
errors AS (
    SELECT *, intercept + slope * x AS prediction, abs(activity - prediction) AS e
    FROM points JOIN lines USING (segment, trend, fold) WHERE t // 7 = fold + 1
),
scores AS (
    SELECT segment AS country, trend, avg(e) AS mae, avg(e * e) AS mse, avg(e / nullif(activity, 0)) AS mape,
           avg(2 * e / (activity + abs(prediction))) FILTER (activity + abs(prediction) >= 1e-9) AS smape,
           sum(e) / nullif(sum(activity), 0) AS wmape, sqrt(avg(e * e) / nullif(scale, 0)) AS rmsse
    FROM errors JOIN scales USING (segment) GROUP BY segment, trend, scale
)
SELECT country, trend, metric AS metric_name, value AS metric_value
FROM {unpivot_metrics("scores", "country, trend", ["mae", "mse", "mape", "smape", "wmape", "rmsse"])}"""
