"""DuckDB reference queries for the expected output of the scoring jobs."""

from gustline.plans.shared_sql import (
    ACCEPTED_RECORDS,
    REQUEST_STATUSES,
    REQUESTS,
    CHAMPION,
    DERIVED_FEATURES,
    FEATURES,
    INPUTS,
    RECORD_FIELDS,
    RECORDS,
    all_finite,
    format_columns,
    score_rows,
)

RESPONSES = f"""
SELECT request_id, status_code, coalesce(len(predictions_kw), 0)::INT AS n_predictions,
       predictions_kw, version_no
FROM {REQUEST_STATUSES}
LEFT JOIN (SELECT request_id, version_no, list(score ORDER BY record_no) AS predictions_kw
           FROM {score_rows(ACCEPTED_RECORDS, CHAMPION)} GROUP BY ALL) USING (request_id)"""

REQUEST_VIOLATIONS = f"""
SELECT request_id, 0 AS record_no, 'body' AS field_name, 'malformed' AS reason
FROM {REQUESTS} WHERE records IS NULL
UNION ALL
SELECT request_id, record_no, 'record', 'malformed'
FROM {RECORDS} WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT request_id, record_no, field_name, reason
FROM {RECORD_FIELDS} WHERE json_type(record) = 'OBJECT' AND reason IS NOT NULL"""

_FINITE_ENTRIES = f"(SELECT * FROM prediction_log WHERE {all_finite(INPUTS)})"

FEATURE_VECTORS = f"""
SELECT entry_id, version_no, list_transform(feature_names, lambda name:
           CASE name {format_columns("WHEN '{0}' THEN {0}::DOUBLE", FEATURES, " ")} END) AS feature_vector
FROM (SELECT *, {DERIVED_FEATURES} FROM {_FINITE_ENTRIES}), {CHAMPION}"""

_VALID_INPUTS = f"""(
    SELECT * FROM model_inputs
    WHERE {all_finite(INPUTS)} AND wind_speed >= 0 AND wind_direction BETWEEN 0 AND 360
      AND turbulence_intensity BETWEEN 0 AND 1
      AND num_turbines > 0 AND num_turbines = floor(num_turbines))"""

SCORED_INPUTS = f"""
SELECT row_id, version_no, score AS prediction_kw, score / 1000 AS prediction_mw,
       score / num_turbines AS kw_per_turbine
FROM {score_rows(_VALID_INPUTS, CHAMPION)}"""

_FARM_CONFIG_COLUMNS = "wind_direction, turbulence_intensity, num_turbines"
_SINGLE_RECORD_REQUESTS = (
    f"(SELECT * FROM {ACCEPTED_RECORDS} WHERE endpoint = '/predict')"
)
_CURVE_POINTS = f"""(
    SELECT *, unnest(range(51)) / 2 AS wind_speed
    FROM (SELECT DISTINCT {_FARM_CONFIG_COLUMNS} FROM {_SINGLE_RECORD_REQUESTS}))"""

POWER_CURVES = f"""
SELECT wind_direction, turbulence_intensity, num_turbines::BIGINT AS num_turbines, wind_speed,
       score AS prediction_kw
FROM {score_rows(_CURVE_POINTS, CHAMPION)}"""

CURVE_KPIS = f"""
SELECT request_id, list_max(points) AS peak_kw,
       if(wind_speed >= 25.5, 0, points[floor(2 * wind_speed)::BIGINT + 1]) AS at_speed_kw,
       cut_in_speed, if(peak_kw = 0, 0, 100 * list_sum(points) / (51 * peak_kw)) AS capacity_factor
FROM {_SINGLE_RECORD_REQUESTS}
JOIN (SELECT {_FARM_CONFIG_COLUMNS}, list(prediction_kw ORDER BY wind_speed) AS points,
             min(wind_speed) FILTER (prediction_kw > 0) AS cut_in_speed
      FROM ({POWER_CURVES}) GROUP BY ALL) USING ({_FARM_CONFIG_COLUMNS})"""

_LATEST_MODEL = "(SELECT * FROM model_registry ORDER BY version_no DESC LIMIT 1)"

DAILY_SCORE_CHANGE = f"""
SELECT before.logged_at::DATE AS log_date, before.version_no AS old_version,
       after.version_no AS new_version, count(*) AS n_rows, avg(before.score) AS old_mean_kw,
       avg(after.score) AS new_mean_kw, avg(abs(after.score - before.score)) AS mean_abs_change_kw
FROM {score_rows(_FINITE_ENTRIES, CHAMPION)} AS before
JOIN {score_rows(_FINITE_ENTRIES, _LATEST_MODEL)} AS after USING (entry_id)
GROUP BY ALL"""
