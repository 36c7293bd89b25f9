"""DuckDB reference queries for the expected output of the dataset split jobs."""

from gustline.plans.shared_sql import (
    FEATURES,
    SPLIT_FEATURES,
    unpivot,
    format_columns,
    ks_tests,
    with_split,
)

LAYOUT_SPLITS = f"""
SELECT layout_id, split, count(*) AS n_rows, count(DISTINCT scenario_id) AS n_scenarios
FROM {with_split("stored_scenarios")} GROUP BY ALL"""

LEAKING_LAYOUTS = f"""
SELECT layout_id, {format_columns("count(*) FILTER (split = '{0}') AS n_{0}", "train, validation, test")},
       count(DISTINCT scenario_id) FILTER (n_splits > 1) AS shared_scenarios
FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY layout_id, scenario_id) AS n_splits
      FROM split_scenarios)
GROUP BY layout_id HAVING count(DISTINCT split) > 1"""

_COMPARISON_SAMPLES = f"""(
    SELECT feature, x, split = 'train' AS is_base,
           unnest(if(split = 'train', ['validation', 'test'], [split])) AS other_split
    FROM {unpivot(SPLIT_FEATURES, f"{FEATURES}, total_power")})"""

SPLIT_SIMILARITY = f"""
SELECT feature, other_split, n AS n_train, m AS n_other, ks_d, p_value,
       p_value > 0.01 AS is_similar,
       if(p_value < 0.01, if(other_split = 'test', 'CRITICAL', 'WARNING'), NULL) AS alert_level
FROM {ks_tests(_COMPARISON_SAMPLES, "feature, other_split")}
WHERE (SELECT count(DISTINCT split) FROM split_scenarios) = 3"""
