"""DuckDB reference queries for the `experiments` jobs, with p-values computed by numerical integration."""

from feedscope.plans.shared_sql import (
    FEED_COUNTS,
    LATEST_DATE,
    LOG_CTES,
    WEEK,
    unpivot_dimensions,
    unpivot_metrics,
)

_POOLED_CTR = "sum(likes) / nullif(sum(views), 0)"

UNIT_CTES = f"""{LOG_CTES},
assigned AS (
    SELECT *, exp_group = control_group AS is_control
    FROM feed JOIN experiments
    ON exp_group IN (control_group, treatment_group) AND event_date BETWEEN start_date AND end_date
),
units AS (SELECT experiment_id, kind, exp_group, is_control, user_id, {FEED_COUNTS} FROM assigned GROUP BY ALL)"""

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = (
    f"{prime}::UHUGEINT"
    for prime in (
        11400714785074694791,
        14029467366897019727,
        1609587929392839161,
        9650029242287828579,
        2870177450012600261,
    )
)


def _with_hash(table: str) -> str:
    """Build a subquery that adds `h`, the XXH64 hash of `user_id` with seed 0, computing each step modulo 2^64."""
    steps = [
        f"h * {_P2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {_P1}, {_P5} + 8)",
        "(h << 27) | (h >> 37)",
        f"h * {_P1} + {_P4}",
        f"xor(h, h >> 33) * {_P2}",
        f"xor(h, h >> 29) * {_P3}",
        "xor(h, h >> 32)",
    ]
    query = f"(SELECT *, ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT AS h FROM {table})"
    for step in steps:
        query = f"(SELECT * REPLACE (({step}) % {2**64}::UHUGEINT AS h) FROM {query})"
    return query


def _two_sided_p_value(statistic: str, log_density: str) -> str:
    """Build a two-sided p-value expression from the log density of `x`.

    Integrates the density beyond |statistic| with the trapezoidal rule on a log scale and doubles the result.
    """
    points = f"[abs({statistic}) + exp(i / 20) FOR i IN range(-700, 700)]"
    tail_probability = f"list_sum([exp({log_density}) * (x - abs({statistic})) / 10 FOR x IN {points}])"
    return f"if({tail_probability} < 1e-12, 0, {tail_probability})"


_STUDENT_P = _two_sided_p_value(
    "t",
    "lgamma((dof + 1) / 2) - lgamma(dof / 2) - ln(dof * pi()) / 2 - (dof + 1) / 2 * ln(1 + x * x / dof)",
)
NORMAL_P = _two_sided_p_value("z", "-(x * x + ln(2 * pi())) / 2")


def welch(relation: str, value_col: str, keys: str) -> str:
    """Build a subquery that runs Welch's t-test on `value_col`, grouped by `keys`."""
    arm_aggregates = ", ".join(
        f"""count({value_col}) FILTER ({arm_filter}) AS n_{arm}, avg({value_col}) FILTER ({arm_filter}) AS mean_{arm},
            var_samp({value_col}) FILTER ({arm_filter}) * (count(DISTINCT {value_col}) FILTER ({arm_filter}) > 1)::INT
                / n_{arm} AS v_{arm}"""
        for arm, arm_filter in (
            ("control", "is_control"),
            ("treatment", "NOT is_control"),
        )
    )
    return f"""(
    SELECT *, {_STUDENT_P} AS p_value
    FROM (
        SELECT {keys}, n_control, n_treatment, mean_control, mean_treatment,
               (mean_control - mean_treatment) / sqrt(nullif(v_control + v_treatment, 0)) AS t,
               nullif(v_control + v_treatment, 0) ^ 2
                   / (v_control ^ 2 / (n_control - 1) + v_treatment ^ 2 / (n_treatment - 1)) AS dof
        FROM (SELECT {keys}, {arm_aggregates} FROM {relation} GROUP BY {keys})
    )
)"""


def mann_whitney(table: str, value_col: str) -> str:
    """Build a Mann-Whitney U test subquery for `value_col` per experiment, using the control arm's rank sum."""
    return f"""(
    SELECT experiment_id, a AS n_control, b AS n_treatment, u, z, {NORMAL_P} AS p_value
    FROM (
        SELECT experiment_id, count(*) FILTER (is_control) AS a, count(*) FILTER (NOT is_control) AS b,
               if(b > 0, sum(mid_rank) FILTER (is_control) - a * (a + 1) / 2, NULL) AS u,
               a * b / 12 * (a + b + 1 - sum(tie_size ^ 2 - 1) / ((a + b) * (a + b - 1))) AS variance,
               CASE WHEN least(a, b) >= 2 AND count(DISTINCT {value_col}) > 1
                    THEN greatest(0, abs(u - a * b / 2) - 0.5) / sqrt(variance) END AS z
        FROM experiments LEFT JOIN {_with_mid_ranks(table, value_col)} USING (experiment_id)
        GROUP BY experiment_id
    )
)"""


def _with_mid_ranks(table: str, value_col: str) -> str:
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY experiment_id, {value_col}) AS tie_size,
           rank() OVER (PARTITION BY experiment_id ORDER BY {value_col}) + (tie_size - 1) / 2 AS mid_rank
    FROM {table} WHERE {value_col} IS NOT NULL
)"""


_BUCKET_CTES = f"""{UNIT_CTES},
buckets AS (
    SELECT experiment_id, exp_group, is_control, (h % 50)::INT AS bucket, count(*) AS units,
           {_POOLED_CTR} AS bucket_ctr, list(ctr ORDER BY ctr NULLS LAST)[9 * count(ctr) // 10 + 1] AS ctr9
    FROM {_with_hash("units")} GROUP BY ALL
)"""

_ENRICHED_CTE = """
enriched AS (
    SELECT *, sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS arm_ctr,
           (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr,
           sum(likes) FILTER (is_control) OVER trial
               / nullif(sum(views) FILTER (is_control) OVER trial, 0) AS control_ctr,
           if(abs(likes - control_ctr * views) < 1e-9, 0, likes - control_ctr * views) AS linearized_likes
    FROM units
    WINDOW arm AS (PARTITION BY experiment_id, exp_group), trial AS (PARTITION BY experiment_id)
)"""

EXPERIMENT_UNITS = f"WITH {UNIT_CTES} SELECT experiment_id, exp_group, user_id, likes, views, ctr FROM units"

ARM_SUMMARY = f"""
WITH {UNIT_CTES}
SELECT experiment_id, exp_group, count(*) AS units, count(ctr) AS n, avg(ctr) AS mean_ctr,
       stddev_samp(ctr) AS std_ctr, min(ctr) AS min_ctr, quantile_cont(ctr, 0.25) AS q25,
       quantile_cont(ctr, 0.5) AS q50, quantile_cont(ctr, 0.75) AS q75, max(ctr) AS max_ctr, {_POOLED_CTR} AS pooled_ctr
FROM units GROUP BY ALL"""

CTR_HISTOGRAM = f"""
WITH {UNIT_CTES},
binned AS (
    SELECT *, min(ctr) OVER trial AS lo, max(ctr) OVER trial AS hi,
           if(hi = lo, 0, least(49, floor(50 * (ctr - lo) / (hi - lo) + 1e-9))) AS unit_bin
    FROM units WHERE ctr IS NOT NULL
    WINDOW trial AS (PARTITION BY experiment_id)
)
SELECT experiment_id, exp_group, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_end, count(*) FILTER (unit_bin = bin) AS units
FROM (SELECT *, unnest(range(50)) AS bin FROM binned)
GROUP BY experiment_id, exp_group, bin, lo, hi"""

# The sorted values whose quantiles `ctr_quantiles_approx` estimates.
WEEKLY_USER_CTR = f"""
WITH {LOG_CTES}
SELECT week_start, exp_group, list(ctr ORDER BY ctr) AS ctrs
FROM (SELECT {WEEK} AS week_start, exp_group, user_id, {FEED_COUNTS} FROM feed GROUP BY ALL)
WHERE exp_group IS NOT NULL AND ctr IS NOT NULL GROUP BY ALL"""

CTR_MID_RANKS = f"""
WITH {UNIT_CTES}
SELECT experiment_id, exp_group, user_id, ctr, mid_rank, tie_size FROM {_with_mid_ranks("units", "ctr")}"""

WELCH_TEST = f"""
WITH {UNIT_CTES}
SELECT * FROM {welch("experiments LEFT JOIN units USING (experiment_id)", "ctr", "experiment_id")}"""

MANN_WHITNEY_TEST = f"WITH {UNIT_CTES} SELECT * FROM {mann_whitney('units', 'ctr')}"

WELCH_TEST_BY_SEGMENT = f"""
WITH {UNIT_CTES},
segments AS (
    SELECT experiment_id, dimension, dimension_value, is_control, user_id, {FEED_COUNTS}
    FROM {unpivot_dimensions("assigned", ["os", "gender", "country", "source"])} GROUP BY ALL
)
SELECT * FROM {welch("segments", "ctr", "experiment_id, dimension, dimension_value")}"""

EXPERIMENT_DAILY_READOUT = f"""
WITH {UNIT_CTES},
days AS (
    SELECT experiment_id,
           unnest(generate_series(start_date, least(end_date, {LATEST_DATE}), INTERVAL 1 DAY))::DATE AS day
    FROM experiments WHERE start_date <= {LATEST_DATE}
),
so_far AS (
    SELECT d.experiment_id, day AS event_date, is_control, user_id, {FEED_COUNTS}
    FROM days d LEFT JOIN assigned a ON a.experiment_id = d.experiment_id AND a.event_date <= day
    GROUP BY ALL
)
SELECT * EXCLUDE (dof) FROM {welch("so_far", "ctr", "experiment_id, event_date")}"""

SMOOTHED_CTR = f"""
WITH {UNIT_CTES}, {_ENRICHED_CTE}
SELECT experiment_id, exp_group, user_id, likes, views, arm_ctr, smoothed_ctr FROM enriched"""

LINEARIZED_LIKES = f"""
WITH {UNIT_CTES}, {_ENRICHED_CTE}
SELECT experiment_id, exp_group, user_id, likes, views, control_ctr, linearized_likes FROM enriched"""

LINEARIZATION_STUDY = f"""
WITH {UNIT_CTES}, {_ENRICHED_CTE},
studied AS (SELECT * FROM experiments e LEFT JOIN enriched USING (experiment_id) WHERE e.kind = 'ab'),
measured AS {unpivot_metrics("studied", "experiment_id, is_control", ["ctr", "linearized_likes"])}
SELECT * EXCLUDE (mean_control, mean_treatment), p_value < 0.05 AS significant
FROM {welch("measured", "value", "experiment_id, metric")}"""

BUCKET_CTR = f"WITH {_BUCKET_CTES} SELECT * EXCLUDE (is_control) FROM buckets"

BUCKET_TESTS = f"""
WITH {_BUCKET_CTES}
SELECT experiment_id, w.n_control, w.n_treatment, t, dof, w.p_value AS welch_p,
       if(least(w.n_control, w.n_treatment) >= 2, u, NULL) AS u, m.p_value AS mann_whitney_p
FROM {welch("experiments LEFT JOIN buckets USING (experiment_id)", "bucket_ctr", "experiment_id")} w
JOIN {mann_whitney("buckets", "bucket_ctr")} m USING (experiment_id)"""

# The columns of `ab_test_study` that do not depend on random sampling.
AB_TEST_FIGURES = f"""
WITH {UNIT_CTES}, {_ENRICHED_CTE},
pooled AS (
    SELECT experiment_id, max(arm_ctr) FILTER (NOT is_control) - max(arm_ctr) FILTER (is_control) AS ctr_difference
    FROM enriched WHERE kind = 'ab' GROUP BY ALL
)
SELECT experiment_id, ctr_difference, w.p_value AS welch_p, m.p_value AS mann_whitney_p, s.p_value AS smoothed_p,
       b.welch_p AS bucket_welch_p, b.mann_whitney_p AS bucket_mann_whitney_p
FROM pooled
JOIN {welch("units", "ctr", "experiment_id")} w USING (experiment_id)
JOIN {mann_whitney("units", "ctr")} m USING (experiment_id)
JOIN {welch("enriched", "smoothed_ctr", "experiment_id")} s USING (experiment_id)
JOIN ({BUCKET_TESTS}) b USING (experiment_id)
WHERE least(w.n_control, w.n_treatment) >= 2"""
