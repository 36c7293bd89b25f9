"""DuckDB SQL for the expected output of the prediction streams after all input is processed."""

from gustline.plans.monitoring_sql import SCORED_BASELINE
from gustline.plans.shared_sql import (
    ACCEPTED_RECORDS,
    CHAMPION,
    CONDITIONS,
    LATEST_ENTRIES,
    union_with_baseline,
    ks_tests,
    mean_shifts,
    parsed_lines,
    score_rows,
)

LOGGED_PREDICTIONS = f"""
SELECT request_id, record_no, {CONDITIONS}, num_turbines::BIGINT AS num_turbines,
       score AS prediction_kw, version_no
FROM {score_rows(ACCEPTED_RECORDS, CHAMPION)}"""

ARCHIVED_DAYS = f"""
SELECT logged_at::DATE AS log_date, count(*) AS n_entries, min(line_no) AS first_line,
       max(line_no) AS last_line, sum(prediction_kw) FILTER (isfinite(prediction_kw)) AS total_kw
FROM {parsed_lines("log_lines")} WHERE logged_at IS NOT NULL GROUP BY ALL"""

DAILY_MEAN_SHIFTS = mean_shifts(
    "(SELECT *, logged_at::DATE AS log_date FROM prediction_log)", "log_date"
)

RECENT_DRIFT = f"""
SELECT feature, (SELECT min(logged_at) FROM {LATEST_ENTRIES}) AS window_start, n AS n_ref,
       m AS n_cur, ks_d, p_value, coalesce(p_value < 0.05, false) AS drifted
FROM {ks_tests(union_with_baseline(LATEST_ENTRIES), "feature")}"""


def _build_scope_drift_sql(scope: str, limit_clause: str) -> str:
    return f"""(
    WITH records AS (
        SELECT *, '{scope}' AS scope FROM served
        ORDER BY received_at DESC, request_id DESC, record_no DESC {limit_clause})
    SELECT scope, feature, n AS n_ref, n_cur, ref_mean, cur_mean, delta_pct, shifted, ks_d, p_value,
           coalesce(p_value < 0.05, false) AS drifted, few_rows
    FROM ({mean_shifts("records", "scope")})
    JOIN {ks_tests(union_with_baseline("records"), "feature")} USING (feature))"""


SERVED_TRAFFIC_DRIFT = f"""
WITH drift_baseline AS MATERIALIZED ({SCORED_BASELINE}),
served AS MATERIALIZED (
    SELECT * FROM ({LOGGED_PREDICTIONS})
    JOIN (SELECT DISTINCT request_id, received_at FROM api_requests) USING (request_id))
SELECT * FROM {_build_scope_drift_sql("all", "")}
UNION ALL SELECT * FROM {_build_scope_drift_sql("recent", "LIMIT 10000")}"""
