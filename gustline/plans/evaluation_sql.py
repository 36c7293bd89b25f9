"""DuckDB reference queries for the model evaluation jobs."""

from gustline.plans.shared_sql import (
    CHAMPION,
    USABLE_ROWS,
    histogram_bounds,
    score_rows,
)

_GROUP_KEYS = "run_id, model_name, split"
_RANKING_ORDER = """round(val_r2, 9) DESC NULLS LAST,
    list_position(['baseline', 'linear', 'random_forest', 'gboost'], model_name)"""


def _metrics_sql(relation: str, keys: str, actual: str, predicted: str) -> str:
    return f"""(
    SELECT {keys}, count(*) AS n_rows, count(*) FILTER ({predicted} < 0) AS n_negative,
           sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS mean_residual,
           stddev_pop(e) AS std_residual, 100 * avg(2 * abs(e) / (abs(y) + p + 1e-8)) AS smape,
           CASE WHEN count(y) < 2 THEN NULL
                WHEN count(DISTINCT y) = 1 THEN bool_and(e = 0)::DOUBLE
                ELSE 1 - sum(e * e) / (count(*) * var_pop(y)) END AS r2
    FROM (SELECT *, if(sound, {actual}::DOUBLE, NULL) AS y, greatest({predicted}, 0) AS p,
                 y - p AS e
          FROM (SELECT *, bool_and(isfinite({actual}) AND isfinite({predicted}))
                              OVER (PARTITION BY {keys}) AS sound FROM {relation}))
    GROUP BY {keys})"""


_RUN_METRICS = _metrics_sql(
    "candidate_predictions", _GROUP_KEYS, "actual_kw", "predicted_kw"
)

RUN_METRICS = f"SELECT * EXCLUDE (n_negative) FROM {_RUN_METRICS}"

PREDICTION_CHECKS = f"""
SELECT {_GROUP_KEYS}, count(*) AS n_rows, count(*) FILTER (isnan(predicted_kw)) AS n_nan,
       count(*) FILTER (predicted_kw < 0) AS n_negative,
       if(bool_and(isfinite(r)), count(*) FILTER (abs(r) > 3 * deviation), 0) AS n_extreme,
       100 * n_extreme > n_rows AS too_many_extreme,
       n_nan > 0 OR n_negative > 0 OR too_many_extreme AS has_issues
FROM (SELECT *, actual_kw - predicted_kw AS r,
             stddev_pop(if(isfinite(r), r, NULL)) OVER (PARTITION BY {_GROUP_KEYS}) AS deviation
      FROM candidate_predictions)
GROUP BY {_GROUP_KEYS}"""

_FINITE_RESIDUALS = "(SELECT *, actual_kw - predicted_kw AS r FROM candidate_predictions WHERE isfinite(r))"

RESIDUAL_BINS = f"""
SELECT {_GROUP_KEYS}, least(49, floor(50 * (r - lo) / (hi - lo)))::INT AS bin_no,
       lo + bin_no * ((hi - lo) / 50) AS bin_low, (hi - lo) / 50 AS bin_width, count(*) AS n_rows
FROM (SELECT *, {histogram_bounds("r", _GROUP_KEYS)} FROM {_FINITE_RESIDUALS}) GROUP BY {_GROUP_KEYS}, bin_no, lo, hi"""

PREDICTION_BINS = f"""
SELECT {_GROUP_KEYS}, least(49, floor(50 * (predicted_kw - lo) / (hi - lo)))::INT AS bin_no,
       count(*) AS n_rows, avg(predicted_kw) AS mean_predicted_kw, avg(actual_kw) AS mean_actual_kw,
       min(r) AS min_residual, max(r) AS max_residual
FROM (SELECT *, {histogram_bounds("predicted_kw", _GROUP_KEYS)} FROM {_FINITE_RESIDUALS}) GROUP BY ALL"""

LEADERBOARD = f"""
SELECT *, train_r2 - val_r2 AS overfit_gap, coalesce(overfit_gap > 0.1, false) AS overfit,
       if(val_r2 IS NULL, NULL,
          row_number() OVER (PARTITION BY run_id ORDER BY {_RANKING_ORDER}))::INT AS place
FROM (SELECT run_id, model_name, max(r2) FILTER (split = 'train') AS train_r2,
             max(r2) FILTER (split = 'validation') AS val_r2,
             max(r2) FILTER (split = 'test') AS test_r2
      FROM {_RUN_METRICS} GROUP BY ALL)"""

GATED_RUNS = f"""
SELECT *, if(passed, (SELECT max(version_no) FROM model_registry)
                     + count(*) FILTER (passed) OVER (ORDER BY run_id), NULL) AS new_version_no
FROM (SELECT *, coalesce(val_r2 >= 0.85 AND val_smape <= 20, false) AS passed
      FROM (SELECT DISTINCT run_id FROM candidate_predictions)
      LEFT JOIN (SELECT run_id, model_name AS best_model, r2 AS val_r2, smape AS val_smape
                 FROM {_RUN_METRICS} WHERE split = 'validation' AND r2 IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {_RANKING_ORDER}) = 1)
      USING (run_id))"""

VERSION_METRICS = f"""
SELECT version_no, split, n_rows, n_negative, rmse, mae, smape, r2
FROM {_metrics_sql(score_rows(USABLE_ROWS, "model_registry"), "version_no, split", "power_kw", "output")}"""

CHAMPION_METRICS_BY_LAYOUT = f"""
SELECT split, layout_id, n_rows, mean_residual, rmse, smape, r2,
       coalesce(r2 >= 0.85 AND smape <= 20, false) AS meets_gate
FROM {_metrics_sql(score_rows(USABLE_ROWS, CHAMPION), "split, layout_id", "power_kw", "output")}"""
