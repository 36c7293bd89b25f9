"""DuckDB SQL reference queries for the expected output of the raw export jobs."""

from gustline.plans.shared_sql import CONDITIONS, format_columns

_ARRAYS = "turbine_power, turbine_wind_speed, yaw_angles"
_SCALAR_DATASET = (
    "{{field_name: '{0}', is_array: false, numbers: if({0} IS NULL, NULL, [{0}])}}"
)

LANDED_LAYOUTS = """
SELECT layout_id, count(*) AS n_records, count(DISTINCT scenario_id) AS n_scenarios,
       sum(coalesce(len(turbine_power), 0))::BIGINT AS n_power_values,
       min(exported_at) AS first_export, max(exported_at) AS last_export
FROM raw_scenarios GROUP BY layout_id"""

_DATASETS = f"""(
    SELECT layout_id, scenario_id, record_id, unnest([
        {format_columns(_SCALAR_DATASET, CONDITIONS)},
        {format_columns("{{field_name: '{0}', is_array: true, numbers: {0}}}", _ARRAYS)}], max_depth := 2)
    FROM raw_scenarios WHERE scenario_id IS NOT NULL)"""

SHAPE_SUMMARY = f"""
SELECT if(is_array, '(' || len(numbers) || ',)', '()') AS shape, 'float32' AS dtype,
       count(*) AS n_datasets, count(DISTINCT layout_id) AS n_layouts,
       list_sort(list(DISTINCT layout_id || '/Scenarios/' || scenario_id || '/' || field_name))[:3]
           AS examples
FROM {_DATASETS} WHERE numbers IS NOT NULL GROUP BY ALL"""

_FINDINGS = f"""(
    SELECT layout_id, scenario_id, record_id, field_name, check_name, n_values,
           if(is_array AND check_name = 'out_of_range', 'warning', 'error') AS severity
    FROM (SELECT *, unnest(['missing', 'empty', 'nan', 'infinite', 'out_of_range']) AS check_name,
                 unnest([
                     (numbers IS NULL)::INT,
                     (len(numbers) = 0)::INT,
                     len(list_filter(numbers, lambda x: x IS NULL OR isnan(x))),
                     len(list_filter(numbers, lambda x: isinf(x))),
                     len(list_filter(numbers, lambda x:
                         NOT isnan(x) AND (is_array OR isfinite(x)) AND (x < low OR x > high)))
                 ]) AS n_values
          FROM {_DATASETS} JOIN (VALUES
              ('wind_speed', 0, 50), ('wind_direction', 0, 360), ('turbulence_intensity', 0, 1),
              ('turbine_power', 0, NULL), ('turbine_wind_speed', 0, 50), ('yaw_angles', -180, 180)
          ) ranges(field_name, low, high) USING (field_name))
    WHERE n_values > 0 AND starts_with(layout_id, 'Layout')
    UNION ALL
    SELECT layout_id, NULL, NULL, 'scenario_id', 'no_scenarios', 1, 'error' FROM raw_scenarios
    WHERE starts_with(layout_id, 'Layout') GROUP BY layout_id HAVING count(scenario_id) = 0)"""

FINDINGS_BY_LAYOUT = f"""
SELECT layout_id, field_name, check_name, severity, count(*) AS n_findings,
       sum(n_values)::BIGINT AS n_values
FROM {_FINDINGS} GROUP BY ALL"""

FIRST_FINDINGS = f"""
SELECT severity,
       row_number() OVER (PARTITION BY severity
           ORDER BY layout_id, scenario_id, record_id, field_name, check_name)::INT AS place,
       layout_id, scenario_id, record_id, field_name, check_name,
       count(*) OVER (PARTITION BY severity) AS n_total,
       if(bool_or(severity = 'error') OVER (), 'FAIL', 'PASS') AS status
FROM {_FINDINGS} QUALIFY place <= 10"""

LAYOUT_COUNTS = """
SELECT count(DISTINCT layout_id) AS total_keys,
       count(DISTINCT layout_id) FILTER (is_layout) AS total_layouts,
       total_layouts - count(DISTINCT layout_id) FILTER (is_scenario) AS empty_layouts,
       count(DISTINCT (layout_id, scenario_id)) FILTER (is_scenario) AS total_scenarios,
       total_layouts >= 1 AS enough_layouts
FROM (SELECT *, starts_with(layout_id, 'Layout') AS is_layout,
             is_layout AND scenario_id IS NOT NULL AS is_scenario FROM raw_scenarios)"""

LAYOUT_DIMENSIONS = f"""
SELECT layout_id, count(scenario_id) AS n_records, count(DISTINCT scenario_id) AS n_scenarios,
       min(n_fields) AS min_fields, max(n_fields) AS max_fields,
       min(lengths[1])::INT AS min_turbines, max(lengths[1])::INT AS max_turbines,
       count(*) FILTER (list_unique(lengths) > 1) AS n_ragged
FROM (SELECT DISTINCT layout_id FROM raw_scenarios)
LEFT JOIN (SELECT layout_id, scenario_id, [{format_columns("len({0})", _ARRAYS)}] AS lengths,
                  {format_columns("({0} IS NOT NULL)::INT", f"{CONDITIONS}, {_ARRAYS}", " + ")} AS n_fields
           FROM raw_scenarios WHERE scenario_id IS NOT NULL) USING (layout_id)
GROUP BY layout_id"""

FIRST_SCENARIOS = f"""
SELECT layout_id, scenario_id, record_id, {CONDITIONS}, len(turbine_power)::INT AS num_turbines,
       turbine_power[:5] AS power_head, turbine_wind_speed[:5] AS wind_speed_head,
       yaw_angles[:5] AS yaw_head
FROM raw_scenarios
WHERE scenario_id IS NOT NULL AND layout_id IN (
    SELECT DISTINCT layout_id FROM raw_scenarios WHERE starts_with(layout_id, 'Layout')
    ORDER BY layout_id LIMIT 10)
QUALIFY row_number() OVER (PARTITION BY layout_id ORDER BY scenario_id, record_id) = 1"""

SAMPLE_VALIDATION_RESULTS = f"""
SELECT first.layout_id, first.scenario_id, record_id,
       coalesce(list(finding ORDER BY finding) FILTER (severity = 'error'), []) AS errors,
       coalesce(list(finding ORDER BY finding) FILTER (severity = 'warning'), []) AS warnings,
       if(len(errors) = 0, 'PASS', 'FAIL') AS status
FROM ({FIRST_SCENARIOS}) AS first
LEFT JOIN (SELECT record_id, severity, field_name || ':' || check_name AS finding FROM {_FINDINGS})
USING (record_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT layout_id, NULL, record_id, ['scenario_id:no_scenarios'], [], 'FAIL'
FROM (SELECT layout_id, min(record_id) AS record_id, count(scenario_id) AS n FROM raw_scenarios
      WHERE starts_with(layout_id, 'Layout') GROUP BY layout_id ORDER BY layout_id LIMIT 10)
WHERE n = 0"""

AGGREGATED_POWER = """
SELECT record_id, layout_id, scenario_id, len(power) AS num_turbines,
       CASE WHEN spoilt THEN nan WHEN len(power) = 0 THEN 0 ELSE list_sum(power) END AS power_sum,
       if(spoilt, nan, list_sum(power) / len(power)) AS power_mean,
       if(spoilt, nan, list_max(power)) AS power_max,
       if(spoilt, nan, list_min(power)) AS power_min
FROM (SELECT *, turbine_power::DOUBLE[] AS power, 'NaN'::DOUBLE AS nan,
             len(list_filter(turbine_power, lambda x: x IS NULL OR isnan(x))) > 0 AS spoilt
      FROM raw_scenarios WHERE scenario_id IS NOT NULL)"""

TURBINE_ROWS = f"""
SELECT record_id, no::INT AS turbine_no, layout_id, scenario_id,
       turbine_power[no + 1] AS turbine_power, turbine_wind_speed[no + 1] AS turbine_wind_speed,
       yaw_angles[no + 1] AS yaw_angle
FROM (SELECT *, unnest(range(greatest({format_columns("len({0})", _ARRAYS)}))) AS no
      FROM raw_scenarios WHERE scenario_id IS NOT NULL)"""

_CURRENT_READINGS = """(
    SELECT * FROM turbine_readings
    QUALIFY row_number() OVER (PARTITION BY layout_id, scenario_id, turbine_no
                               ORDER BY reported_at DESC, reading_id DESC) = 1)"""

NESTED_READINGS = f"""
SELECT layout_id, scenario_id,
       {format_columns("first({0} ORDER BY turbine_no) FILTER ({0} IS NOT NULL) AS {0}", CONDITIONS)},
       list(turbine_no ORDER BY turbine_no) AS turbine_nos,
       list(turbine_power ORDER BY turbine_no) AS turbine_power,
       list(turbine_wind_speed ORDER BY turbine_no) AS turbine_wind_speed,
       list(yaw_angle ORDER BY turbine_no) AS yaw_angles
FROM {_CURRENT_READINGS} GROUP BY layout_id, scenario_id"""

TURBINE_TOTALS = f"""
SELECT layout_id, scenario_id, count(*) AS num_turbines,
       count(*) - count(*) FILTER (isfinite(turbine_power)) AS n_bad,
       if(n_bad = 0, sum(turbine_power::DOUBLE), NULL) AS total_power,
       max(reported_at) AS last_report
FROM {_CURRENT_READINGS} GROUP BY layout_id, scenario_id"""
