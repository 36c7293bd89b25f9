"""DuckDB reference queries for the expected output of the scenario table jobs."""

from gustline.plans.raw_source_sql import NESTED_READINGS
from gustline.plans.shared_sql import (
    FIELD_RANGES,
    MEASURES,
    DEDUPLICATED_SCENARIOS,
    unpivot,
)

EXTRACTED_SCENARIOS = f"SELECT * FROM {DEDUPLICATED_SCENARIOS}"

SCENARIOS_FROM_READINGS = f"""
WITH nested AS (SELECT *, list_max(turbine_nos) AS last_no FROM ({NESTED_READINGS})),
farms AS (
    SELECT layout_id, last_no AS usual_last_no FROM nested GROUP BY layout_id, last_no
    QUALIFY row_number() OVER (PARTITION BY layout_id ORDER BY count(*) DESC, last_no DESC) = 1),
raw_scenarios AS (
    SELECT *, 0 AS record_id, 0 AS exported_at FROM nested JOIN farms USING (layout_id)
    WHERE turbine_nos = range(last_no + 1) AND last_no >= usual_last_no)
{EXTRACTED_SCENARIOS}"""

DEVELOPMENT_SCENARIOS = f"""
SELECT * FROM {DEDUPLICATED_SCENARIOS}
WHERE layout_id IN (SELECT DISTINCT layout_id FROM raw_scenarios ORDER BY layout_id LIMIT 10)"""


def _scalar_violation(column: str, max_value: int) -> str:
    return f"""'{column}:' || CASE WHEN {column} IS NULL OR isnan({column}) THEN 'missing'
        WHEN {column} < 0 THEN 'below_min' WHEN {column} > {max_value} THEN 'above_max' END"""


REJECTED_DELIVERIES = f"""
SELECT * FROM (
    SELECT record_id, layout_id, scenario_id, list_filter([
        {_scalar_violation("wind_speed", 50)},
        {_scalar_violation("wind_direction", 360)},
        {_scalar_violation("turbulence_intensity", 1)},
        'turbine_power:' || CASE
            WHEN turbine_power IS NULL THEN 'missing'
            WHEN len(turbine_power) = 0 THEN 'empty'
            WHEN len(list_filter(turbine_power, lambda p: isfinite(p))) < len(turbine_power)
                THEN 'not_finite'
            WHEN list_sum(turbine_power::DOUBLE[]) < 0 THEN 'below_min' END
    ], lambda violation: violation IS NOT NULL) AS violations
    FROM raw_scenarios WHERE scenario_id IS NOT NULL)
WHERE len(violations) > 0"""

COMPACTED_SCENARIOS = f"""
SELECT layout_id, scenario_id, {MEASURES} FROM stored_scenarios
QUALIFY row_number() OVER (PARTITION BY layout_id, scenario_id ORDER BY file_no DESC) = 1"""

MERGED_SCENARIOS = f"""
WITH stored AS ({COMPACTED_SCENARIOS}), winners AS {DEDUPLICATED_SCENARIOS}
SELECT *, 'kept' AS change_kind FROM stored ANTI JOIN winners USING (layout_id, scenario_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN stored USING (layout_id, scenario_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (layout_id, scenario_id)"""

REPLACED_LAYOUTS = f"""
SELECT layout_id,
       CASE WHEN n_new IS NULL THEN 'untouched' WHEN n_old IS NULL THEN 'added' ELSE 'replaced' END
           AS change_kind,
       coalesce(n_old, 0) AS rows_before, coalesce(n_new, n_old) AS rows_after,
       coalesce(new_power, old_power) AS power_after
FROM (SELECT layout_id, count(*) AS n_old,
             sum(total_power) FILTER (isfinite(total_power)) AS old_power
      FROM stored_scenarios GROUP BY layout_id)
FULL JOIN (SELECT layout_id, count(*) AS n_new, sum(total_power) AS new_power
           FROM {DEDUPLICATED_SCENARIOS} GROUP BY layout_id) USING (layout_id)"""

MISSING_SCENARIOS = f"""
SELECT * FROM {DEDUPLICATED_SCENARIOS} ANTI JOIN stored_scenarios USING (layout_id, scenario_id)"""

_VIOLATIONS = f"""(
    SELECT layout_id, feature AS field_name, count(*) AS n_rows,
           count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (isnan(value)) AS n_nan,
           count(*) FILTER (value < low) AS n_below,
           count(*) FILTER (value > high AND NOT isnan(value)) AS n_above
    FROM {unpivot("stored_scenarios", MEASURES)} JOIN {FIELD_RANGES} USING (feature) GROUP BY ALL)"""

TABLE_AUDIT_RESULT = f"""
SELECT *, CASE WHEN duplicate_primary_keys > 0 THEN 'duplicates'
               WHEN null_violations > 0 THEN 'nulls'
               WHEN range_violations > 0 THEN 'ranges' END AS first_failure,
       if(first_failure IS NULL, 'PASS', 'FAIL') AS status
FROM (SELECT count(*) AS total_rows, count(DISTINCT (layout_id, file_no)) AS files_checked,
             count(*) - count(DISTINCT (layout_id, scenario_id)) AS duplicate_primary_keys
      FROM stored_scenarios),
     (SELECT sum(n_null + n_nan)::BIGINT AS null_violations,
             sum(n_below + n_above)::BIGINT AS range_violations, 0::BIGINT AS dtype_violations
      FROM {_VIOLATIONS})"""

VIOLATIONS_BY_FIELD = f"""
SELECT *, (n_null + n_nan) / n_rows AS missing_share, missing_share > 0.05 AS too_many_missing
FROM {_VIOLATIONS} WHERE n_null + n_nan + n_below + n_above > 0"""

DUPLICATE_KEYS = f"""
SELECT layout_id, scenario_id, count(*) AS n_rows, count(DISTINCT file_no) AS n_files,
       min(file_no) AS first_file, max(file_no) AS last_file,
       count(DISTINCT ({MEASURES})) AS n_variants
FROM stored_scenarios GROUP BY layout_id, scenario_id HAVING count(*) > 1"""

LAYOUT_INVENTORY = """
SELECT layout_id, count(DISTINCT file_no) AS n_files, count(*) AS n_rows,
       count(DISTINCT scenario_id) AS n_scenarios, max(file_rows) AS largest_file_rows,
       count(*) / (SELECT count(*) FROM stored_scenarios) AS row_share
FROM (SELECT *, count(*) OVER (PARTITION BY layout_id, file_no) AS file_rows FROM stored_scenarios)
GROUP BY layout_id"""
