"""DuckDB SQL reference queries for the expected output of the monitoring jobs."""

from gustline.plans.shared_sql import (
    CHAMPION,
    INPUTS,
    MONITORED,
    LATEST_ENTRIES,
    union_with_baseline,
    all_finite,
    unpivot,
    format_columns,
    ks_tests,
    mean_shifts,
    parsed_lines,
    score_rows,
)

_TRAIN_INPUTS = (
    f"(SELECT * FROM model_inputs WHERE split = 'train' AND {all_finite(INPUTS)})"
)

SCORED_BASELINE = f"""
SELECT row_id, {format_columns("{0}::DOUBLE AS {0}", INPUTS)}, score AS prediction_kw
FROM {score_rows(_TRAIN_INPUTS, CHAMPION)}"""

PARSED_LINES = f"SELECT * EXCLUDE (any_turbines) FROM {parsed_lines('log_lines')}"

_LAST_LINES = "(SELECT * FROM log_lines ORDER BY line_no DESC LIMIT 10000)"

LIVE_LOG_DRIFT = f"""
WITH records AS (
    SELECT * REPLACE (any_turbines AS num_turbines) FROM {parsed_lines(_LAST_LINES)}
    WHERE NOT malformed)
SELECT feature, n AS n_ref, n_cur, ref_mean, cur_mean, delta_pct, shifted, ks_d, p_value,
       coalesce(p_value < 0.05, false) AS drifted, few_rows
FROM ({mean_shifts("records", "malformed")})
JOIN {ks_tests(union_with_baseline("records"), "feature")} USING (feature)"""

RANKED_LATEST_ENTRIES = f"""
SELECT entry_id, row_number() OVER (ORDER BY logged_at DESC, entry_id DESC)::INT AS place,
       * EXCLUDE (entry_id)
FROM {LATEST_ENTRIES}"""

DAILY_OUTPUT = f"""
SELECT logged_at::DATE AS log_date, coalesce(model_version, 'unknown') AS model_version,
       count(*) AS n_entries, count(line_no) AS n_live,
       count(*) FILTER (prediction_kw = 0) AS n_zero,
       avg(prediction_kw / 1000) FILTER (isfinite(prediction_kw)) AS mean_mw,
       avg(prediction_kw / num_turbines) FILTER (isfinite(prediction_kw) AND num_turbines > 0)
           AS mean_kw_per_turbine
FROM (SELECT * FROM prediction_log UNION ALL BY NAME {PARSED_LINES})
WHERE logged_at IS NOT NULL GROUP BY 1, 2"""

ARCHIVE_DRIFT = f"""
SELECT feature, if(feature = 'prediction_kw', 'prediction', 'input') AS feature_role,
       n AS n_ref, m AS n_cur, ks_d, p_value, coalesce(p_value < 0.05, false) AS drifted,
       avg(drifted::INT) OVER () AS drifted_share
FROM {ks_tests(union_with_baseline("prediction_log"), "feature")}"""

WEEKLY_DRIFT = f"""
WITH runs AS (
    SELECT unnest(generate_series(min(next_run), max(next_run), INTERVAL 7 DAY)) AS run_at
    FROM (SELECT date_trunc('week', logged_at - INTERVAL 2 HOUR) + INTERVAL '7 days 2 hours'
                     AS next_run FROM prediction_log)),
seen AS (
    SELECT * FROM runs JOIN prediction_log ON logged_at < run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_at ORDER BY logged_at DESC, entry_id DESC) <= 10000),
sides AS (
    SELECT run_at, feature, true AS is_base, x FROM runs, {unpivot("drift_baseline", MONITORED)}
    UNION ALL SELECT run_at, feature, false, x FROM {unpivot("seen", MONITORED)})
SELECT run_at, feature, m AS n_cur, ks_d, p_value, coalesce(p_value < 0.05, false) AS drifted,
       few_rows
FROM {ks_tests("sides", "run_at, feature")}
JOIN (SELECT run_at, count(*) < 50 AS few_rows FROM seen GROUP BY run_at) USING (run_at)"""

VERSION_MEAN_SHIFTS = mean_shifts(
    "(SELECT * REPLACE (coalesce(model_version, 'unknown') AS model_version) FROM prediction_log)",
    "model_version",
)

QUALITY_BY_DATASET = f"""
SELECT side, feature, count(*) AS n_rows,
       count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
       count(*) FILTER (isinf(value)) AS n_infinite,
       count(*) FILTER (x < 0 OR feature = 'wind_direction' AND x > 360
                        OR feature = 'turbulence_intensity' AND x > 1
                        OR feature = 'num_turbines' AND x = 0) AS n_out_of_range,
       count(DISTINCT x) AS n_distinct, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean_value
FROM (SELECT 'reference' AS side, feature, value, x FROM {unpivot("drift_baseline", MONITORED)}
      UNION ALL SELECT 'current', feature, value, x FROM {unpivot("prediction_log", MONITORED)})
GROUP BY ALL"""
