"""DuckDB reference queries for the exploratory analysis jobs."""

from gustline.plans.shared_sql import (
    INPUTS,
    MEASURES,
    histogram_bounds,
    unpivot,
    format_columns,
)

MEASURE_STATISTICS = f"""
SELECT feature, count(x) AS n_values, count(*) FILTER (value IS NULL OR isnan(value)) AS n_missing,
       count(*) FILTER (isinf(value)) AS n_infinite, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
       quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM {unpivot("stored_scenarios", MEASURES)} GROUP BY feature"""

MISSING_PATTERNS = f"""
SELECT {format_columns("if({0} IS NULL OR isnan({0}), '1', '0')", MEASURES, " || ")} AS missing_pattern,
       count(*) AS n_rows, count(DISTINCT layout_id) AS n_layouts,
       count(*) / (SELECT count(*) FROM stored_scenarios) AS row_share
FROM stored_scenarios GROUP BY missing_pattern"""

INPUT_HISTOGRAMS = f"""
WITH counts AS (
    SELECT feature, lo, hi, least(99, floor(100 * (x - lo) / (hi - lo)))::INT AS bin_no,
           count(*) AS n
    FROM (SELECT feature, x, {histogram_bounds("x", "feature")}
          FROM {unpivot("stored_scenarios", INPUTS)} WHERE x IS NOT NULL)
    GROUP BY ALL)
SELECT feature, bin_no, lo + bin_no * ((hi - lo) / 100) AS bin_low, (hi - lo) / 100 AS bin_width,
       coalesce(n, 0) AS n_values
FROM (SELECT DISTINCT feature, lo, hi, unnest(range(100))::INT AS bin_no FROM counts)
LEFT JOIN counts USING (feature, lo, hi, bin_no)"""

_CORRELATION_LEFT_SIDE = f"""(
    SELECT {MEASURES}, feature AS feature_a, x AS a FROM {unpivot("stored_scenarios", MEASURES)})"""

CORRELATIONS = f"""
SELECT feature_a, feature AS feature_b, count(a + x) AS n_pairs,
       if(count(DISTINCT a + 0 * x) > 1 AND count(DISTINCT x + 0 * a) > 1, corr(a, x), NULL)
           AS pearson_r
FROM {unpivot(_CORRELATION_LEFT_SIDE, MEASURES)} GROUP BY ALL"""

SCATTER_GRIDS = f"""
SELECT feature, least(99, floor(100 * (x - lo) / (hi - lo)))::INT AS feature_bin,
       least(99, floor(100 * (total_power - power_lo) / (power_hi - power_lo)))::INT AS power_bin,
       count(*) AS n_rows, avg(x) AS mean_feature, avg(total_power) AS mean_power
FROM (SELECT *, {histogram_bounds("x", "feature")}, {histogram_bounds("total_power", "feature", "power_")}
      FROM {unpivot("stored_scenarios", INPUTS)} WHERE x IS NOT NULL AND isfinite(total_power))
GROUP BY ALL"""

POWER_BOX_PLOTS = """
WITH powers AS (
    SELECT layout_id, total_power AS x FROM stored_scenarios WHERE isfinite(total_power)),
boxes AS (
    SELECT layout_id, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
           quantile_cont(x, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM powers GROUP BY layout_id)
SELECT layout_id, count(*) AS n_values, least(q1, min(x) FILTER (x >= low)) AS whisker_low,
       q1, q2, q3, greatest(q3, max(x) FILTER (x <= high)) AS whisker_high,
       count(*) FILTER (x < low OR x > high) AS n_outliers
FROM powers JOIN boxes USING (layout_id) GROUP BY layout_id, q1, q2, q3"""

LAYOUT_REGRESSIONS = """
SELECT layout_id, n_rows,
       if(n_speeds = 1, NULL, if(n_powers = 1, 0, slope)) AS slope,
       if(n_speeds = 1, NULL, if(n_powers = 1, some_power, intercept)) AS intercept,
       if(n_speeds = 1 OR n_powers = 1, NULL, pearson_r) AS pearson_r
FROM (SELECT layout_id, count(*) AS n_rows, count(DISTINCT wind_speed) AS n_speeds,
             count(DISTINCT total_power) AS n_powers, min(total_power) AS some_power,
             regr_slope(total_power, wind_speed) AS slope,
             regr_intercept(total_power, wind_speed) AS intercept,
             corr(total_power, wind_speed) AS pearson_r
      FROM stored_scenarios WHERE isfinite(wind_speed) AND isfinite(total_power)
      GROUP BY layout_id)"""
