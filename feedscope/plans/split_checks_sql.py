"""DuckDB reference queries for the parts of the `split_checks` results that involve no random sampling."""

from feedscope.plans.experiments_sql import NORMAL_P, UNIT_CTES, mann_whitney, welch

ARM_BALANCE_CHECK = f"""
WITH {UNIT_CTES},
shares AS (SELECT *, views / nullif(sum(views) OVER (PARTITION BY experiment_id, exp_group), 0) AS share FROM units),
sizes AS (
    SELECT experiment_id, count(*) FILTER (is_control) AS n_control, count(*) FILTER (NOT is_control) AS n_treatment,
           count(*) - count(DISTINCT user_id) AS users_in_both, max(share) AS top_user_share,
           (n_control - n_treatment) / sqrt(count(*)) AS z
    FROM shares GROUP BY experiment_id
)
SELECT * EXCLUDE (z), {NORMAL_P} AS split_p FROM sizes"""

WHOLE_ARM_TESTS = f"""
WITH {UNIT_CTES}
SELECT experiment_id, w.n_control, w.n_treatment, w.p_value AS welch_p, m.p_value AS mann_whitney_p
FROM {welch("experiments LEFT JOIN units USING (experiment_id)", "ctr", "experiment_id")} w
JOIN {mann_whitney("units", "ctr")} m USING (experiment_id)
JOIN experiments USING (experiment_id)
WHERE kind = 'aa'"""
