"""DuckDB SQL reference queries for the expected output of the feature jobs."""

from gustline.plans.shared_sql import (
    FEATURES,
    FIELD_RANGES,
    MEASURES,
    SPLIT_FEATURES,
    unpivot,
    with_gate_flags,
    model_ready,
)

_GATED_ROWS = with_gate_flags("split_scenarios")

FEATURE_TABLE = f"SELECT * FROM {SPLIT_FEATURES}"

MODEL_READY_ROWS = model_ready("split_scenarios")

GATE_RESULTS_BY_SPLIT = f"""
SELECT split, count(DISTINCT layout_id) AS layouts_total,
       count(DISTINCT layout_id) FILTER (NOT passed) AS layouts_failed,
       count(power) AS rows_validated,
       count(DISTINCT layout_id) FILTER (layout_std < 0.01) AS low_variance_layouts,
       stddev_pop(power) AS target_std, coalesce(target_std < 0.01, false) AS target_alert,
       if(layouts_failed > 0, 'FAIL', 'PASS') AS status
FROM (SELECT *, if(passed, total_power, NULL) AS power,
             stddev_samp(power) OVER (PARTITION BY split, layout_id) AS layout_std FROM {_GATED_ROWS})
GROUP BY split"""

BUILD_TOTALS = f"""
SELECT coalesce(split, 'all') AS split, count(*) FILTER (passed) AS layouts_built,
       count(*) FILTER (NOT passed) AS layouts_failed,
       coalesce(sum(n) FILTER (passed), 0)::BIGINT AS rows_built,
       coalesce(sum(n) FILTER (NOT passed), 0)::BIGINT AS rows_dropped,
       9 AS n_features, 40 * rows_built AS bytes_saved
FROM (SELECT split, layout_id, passed, count(*) AS n FROM {_GATED_ROWS} GROUP BY ALL)
GROUP BY ROLLUP (split)"""

GATE_FAILURES = f"""
SELECT * FROM (
    SELECT split, layout_id, feature AS field_name,
           unnest(['not_finite', 'out_of_range', 'low_variance']) AS check_name,
           unnest([n_not_finite, n_outside,
                   if(varies OR feature IN ('num_turbines', 'total_power'), 0, n)])
               AS n_rows
    FROM (SELECT split, layout_id, feature, count(*) AS n, count(*) - count(x) AS n_not_finite,
                 count(*) FILTER (x < low OR x > high) AS n_outside,
                 stddev_samp(x) > 0.0001 AS varies
          FROM {unpivot("split_scenarios", MEASURES)} JOIN {FIELD_RANGES} USING (feature)
          GROUP BY ALL))
WHERE n_rows > 0"""

REJECTED_ROWS = f"""
SELECT * EXCLUDE (sound, passed), NOT sound AS row_at_fault FROM {_GATED_ROWS} WHERE NOT passed"""

FLAT_TARGET_LAYOUTS = """
SELECT split, layout_id, count(*) AS n_values,
       if(min(total_power) = max(total_power), 0, stddev_samp(total_power)) AS target_std,
       min(total_power) AS target_min, max(total_power) AS target_max
FROM split_scenarios WHERE isfinite(total_power)
GROUP BY split, layout_id HAVING n_values > 1 AND target_std < 0.01"""

FEATURE_PROFILE = f"""
SELECT split, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       count(*) FILTER (x = 0) AS n_zero, 100 * n_zero / n_rows AS zero_pct, avg(x) AS mean_value,
       stddev_pop(x) AS std_value, min(x) AS min_value, max(x) AS max_value
FROM {unpivot(SPLIT_FEATURES, f"{FEATURES}, total_power")} GROUP BY split, feature"""

OUTLIER_SHARES = f"""
WITH cells AS {unpivot("split_scenarios", MEASURES)}
SELECT split, feature, count(*) AS n_rows, q1, q3,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers,
       n_outliers / n_rows AS outlier_share
FROM cells JOIN (SELECT split, feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
                 FROM cells GROUP BY ALL) USING (split, feature)
GROUP BY split, feature, q1, q3"""
