"""DuckDB reference queries for the jobs that join training inputs to targets."""

from gustline.plans.shared_sql import INPUTS, USABLE_ROWS, format_columns

PAIRED_ROWS = f"SELECT * FROM {USABLE_ROWS}"

LAYOUT_ALIGNMENT = f"""
SELECT *, CASE WHEN n_inputs = 0 THEN 'no_inputs' WHEN n_targets = 0 THEN 'no_targets'
               WHEN n_inputs <> n_targets THEN 'count_mismatch'
               WHEN n_paired < n_inputs THEN 'unpaired' WHEN n_bad_inputs > 0 THEN 'bad_inputs'
               WHEN n_bad_targets > 0 THEN 'bad_targets' ELSE 'ok' END AS status
FROM (SELECT split, layout_id, count(*) FILTER (is_input) AS n_inputs,
             count(*) FILTER (NOT is_input) AS n_targets,
             count(*) - count(DISTINCT row_id) AS n_paired,
             count(*) FILTER (is_input AND is_bad) AS n_bad_inputs,
             count(*) FILTER (NOT is_input AND is_bad) AS n_bad_targets
      FROM (SELECT row_id, split, layout_id, true AS is_input,
                   {format_columns("{0} IS NULL OR isnan({0})", INPUTS, " OR ")} AS is_bad
            FROM model_inputs
            UNION ALL
            SELECT row_id, split, layout_id, false, power_kw IS NULL OR isnan(power_kw)
            FROM model_targets)
      GROUP BY ALL)"""
