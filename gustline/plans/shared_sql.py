"""DuckDB SQL fragments shared by the reference queries.

The queries read the input tables as views of the same names and assume the default settings.
They prioritize readability over performance and share no code with the jobs they verify.
"""

CONDITIONS = "wind_speed, wind_direction, turbulence_intensity"
INPUTS = f"{CONDITIONS}, num_turbines"
MEASURES = f"{INPUTS}, total_power"
MONITORED = f"{INPUTS}, prediction_kw"
FEATURES = (
    f"{INPUTS}, wind_direction_sin, wind_direction_cos, wind_speed_squared, wind_speed_cubed, "
    "wake_adjusted_wind"
)

# DuckDB raises an error for sin(infinity), which IEEE arithmetic defines as NaN.
_ANGLE = "radians(if(isinf(wind_direction), 'NaN'::DOUBLE, wind_direction::DOUBLE))"

DERIVED_FEATURES = f"""
    sin({_ANGLE}) AS wind_direction_sin,
    cos({_ANGLE}) AS wind_direction_cos,
    wind_speed::DOUBLE * wind_speed AS wind_speed_squared,
    wind_speed::DOUBLE * wind_speed * wind_speed AS wind_speed_cubed,
    wind_speed * (1 - turbulence_intensity::DOUBLE) AS wake_adjusted_wind"""

FIELD_RANGES = """(VALUES
    ('wind_speed', 0, 50), ('wind_direction', 0, 360), ('turbulence_intensity', 0, 1),
    ('num_turbines', 1, NULL), ('total_power', 0, NULL)) ranges(feature, low, high)"""


def format_columns(template: str, columns: str, separator: str = ", ") -> str:
    """Format the template with each column name as `{0}` and join the results."""
    return separator.join(template.format(name) for name in columns.split(", "))


def all_finite(columns: str) -> str:
    return format_columns("isfinite({0}::DOUBLE)", columns, " AND ")


def unpivot(table: str, columns: str) -> str:
    """Unpivot columns into `feature` (column name), `value` and `x` (value if finite, else null)."""
    structs = format_columns("{{feature: '{0}', value: {0}::DOUBLE + 0}}", columns)
    return f"""(SELECT *, if(isfinite(value), value, NULL) AS x
                FROM (SELECT *, unnest([{structs}], recursive := true) FROM {table}))"""


def histogram_bounds(value: str, partition_by: str, prefix: str = "") -> str:
    """Return expressions for the histogram bounds `lo` and `hi` of the value in each partition."""
    low, high = (
        f"{agg}({value}) OVER (PARTITION BY {partition_by})" for agg in ("min", "max")
    )
    margin = f"if({low} = {high}, 0.5, 0)"
    return f"{low} - {margin} AS {prefix}lo, {high} + {margin} AS {prefix}hi"


def ks_tests(samples: str, keys: str) -> str:
    """Build a two-sample Kolmogorov-Smirnov test per key over rows of (keys, is_base, x).

    The query returns the sample sizes `n` and `m`, the statistic `ks_d` and `p_value`.
    """
    return f"""(
    WITH steps AS (
        SELECT {keys}, x, count(x) FILTER (is_base) AS a, count(x) FILTER (NOT is_base) AS b
        FROM {samples} GROUP BY ALL),
    curves AS (
        SELECT {keys}, sum(a) OVER whole AS n, sum(b) OVER whole AS m,
               sum(a) OVER rising AS a_upto, sum(b) OVER rising AS b_upto
        FROM steps
        WINDOW whole AS (PARTITION BY {keys}), rising AS (PARTITION BY {keys} ORDER BY x)),
    gaps AS (
        SELECT {keys}, n::BIGINT AS n, m::BIGINT AS m,
               max(abs(a_upto / nullif(n, 0) - b_upto / nullif(m, 0))) AS ks_d
        FROM curves GROUP BY ALL)
    SELECT * EXCLUDE (z),
           if(z < 0.1, 1, least(1, 2 * list_sum(list_transform(
               range(1, 201), lambda k: pow(-1, k - 1) * exp(-2 * k * k * z * z)))) + 0 * z)
               AS p_value
    FROM (SELECT *, ks_d * sqrt(n * m / nullif(n + m, 0)) AS z FROM gaps))"""


def union_with_baseline(current_table: str) -> str:
    """Union the drift baseline and the current table as rows of (feature, is_base, x)."""
    return f"""(SELECT feature, true AS is_base, x FROM {unpivot("drift_baseline", MONITORED)}
                UNION ALL SELECT feature, false, x FROM {unpivot(current_table, MONITORED)})"""


def mean_shifts(current_table: str, key: str) -> str:
    return f"""
    SELECT {key}, feature, n_cur, ref_mean, cur_mean,
           100 * (cur_mean - ref_mean) / nullif(abs(ref_mean), 0) AS delta_pct,
           coalesce(abs(delta_pct) > 20, false) AS shifted, n_rows < 50 AS few_rows
    FROM (SELECT {key}, feature, count(*) AS n_rows, count(x) AS n_cur, avg(x) AS cur_mean
          FROM {unpivot(current_table, MONITORED)} GROUP BY ALL)
    LEFT JOIN (SELECT feature, avg(x) AS ref_mean
               FROM {unpivot("drift_baseline", MONITORED)} GROUP BY ALL) USING (feature)"""


def score_rows(table: str, models: str) -> str:
    """Score each row with each model, adding `version_no`, unclipped `output` and served `score`."""
    feature_cases = format_columns("WHEN '{0}' THEN {0}::DOUBLE", FEATURES, " ")
    return f"""(
    SELECT *, round_even(greatest(output, 0), 2) AS score FROM (
        SELECT * EXCLUDE (x, intercept, weights, trees), intercept
            + coalesce(list_sum(list_transform(weights, lambda w, j: w * x[j])), 0)
            + coalesce(list_sum(list_transform(trees, lambda t: t.leaves[
                1 - len(t.thresholds) + list_reduce(
                    range(1 + ceil(log2(len(t.leaves)))::INT),
                    lambda i, step: CASE
                        WHEN i >= len(t.thresholds) THEN i
                        WHEN x[t.feature_nos[i + 1] + 1] <= t.thresholds[i + 1] THEN 2 * i + 1
                        ELSE 2 * i + 2 END)])), 0) AS output
        FROM (SELECT r.*, version_no, intercept, weights, trees,
                     list_transform(feature_names, lambda name: CASE name {feature_cases} END) AS x
              FROM (SELECT *, {DERIVED_FEATURES} FROM {table}) r, {models})))"""


CHAMPION = (
    "(SELECT * FROM model_registry WHERE is_champion ORDER BY version_no DESC LIMIT 1)"
)

SPLIT_FEATURES = f"(SELECT *, {DERIVED_FEATURES} FROM split_scenarios)"

VALID_DELIVERIES = f"""(
    SELECT record_id, layout_id, scenario_id, exported_at, {format_columns("{0}::DOUBLE AS {0}", CONDITIONS)},
           len(turbine_power) AS num_turbines, list_sum(turbine_power::DOUBLE[]) AS total_power
    FROM raw_scenarios
    WHERE scenario_id IS NOT NULL
      AND wind_speed BETWEEN 0 AND 50 AND wind_direction BETWEEN 0 AND 360
      AND turbulence_intensity BETWEEN 0 AND 1 AND {all_finite(CONDITIONS)}
      AND len(list_filter(turbine_power, lambda p: isfinite(p))) = len(turbine_power)
      AND list_sum(turbine_power::DOUBLE[]) >= 0)"""

DEDUPLICATED_DELIVERIES = f"""(
    SELECT * FROM {VALID_DELIVERIES}
    QUALIFY row_number() OVER (
        PARTITION BY layout_id, scenario_id ORDER BY exported_at DESC, record_id DESC) = 1)"""

DEDUPLICATED_SCENARIOS = (
    f"(SELECT layout_id, scenario_id, {MEASURES} FROM {DEDUPLICATED_DELIVERIES})"
)

USABLE_ROWS = f"""(
    SELECT i.*, power_kw FROM model_inputs i JOIN model_targets USING (row_id)
    WHERE {all_finite(f"{INPUTS}, power_kw")})"""

LATEST_ENTRIES = (
    "(SELECT * FROM prediction_log ORDER BY logged_at DESC, entry_id DESC LIMIT 10000)"
)


def with_split(table: str) -> str:
    return f"""(
    SELECT * FROM {table} JOIN (
        SELECT layout_id, CASE WHEN place <= floor(0.7::DOUBLE * n) THEN 'train'
                               WHEN place <= floor(0.85::DOUBLE * n) THEN 'validation'
                               ELSE 'test' END AS split
        FROM (SELECT layout_id, row_number() OVER (ORDER BY md5('42:' || layout_id)) AS place,
                     count(*) OVER () AS n
              FROM (SELECT DISTINCT layout_id FROM {table}))) USING (layout_id))"""


def with_gate_flags(table: str) -> str:
    """Add the flags `sound` (the row is valid) and `passed` (its layout passed feature validation)."""
    has_variance = format_columns(
        "stddev_samp(if(sound, {0}, NULL)) OVER layout > 0.0001", CONDITIONS, " AND "
    )
    return f"""(
    SELECT *, coalesce(bool_and(sound) OVER layout AND {has_variance}, false) AS passed
    FROM (SELECT *, coalesce(
              {all_finite(MEASURES)} AND wind_speed BETWEEN 0 AND 50
              AND wind_direction BETWEEN 0 AND 360 AND turbulence_intensity BETWEEN 0 AND 1
              AND num_turbines >= 1 AND total_power >= 0, false) AS sound
          FROM {table})
    WINDOW layout AS (PARTITION BY split, layout_id))"""


def model_ready(table: str) -> str:
    return f"""
    SELECT layout_id, scenario_id, split, {format_columns("{0}::FLOAT AS {0}", FEATURES)},
           (total_power / 1000)::FLOAT AS power_kw
    FROM (SELECT *, {DERIVED_FEATURES} FROM {with_gate_flags(table)} WHERE passed)"""


def strict_json(text: str) -> str:
    """Parse text as strict JSON, or null if invalid.

    DuckDB's own parser would accept NaN, Infinity and trailing commas.
    """
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_nonstandard = rf"regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"if({is_nonstandard}, NULL, TRY_CAST({text} AS JSON))"


def json_field(document: str, key: str) -> str:
    """Extract a top-level field from a JSON object, using the last value for duplicate keys."""
    reversed_keys = f"list_reverse(json_keys({document}))"
    return f"json_extract({document}, '$.*')[-list_position({reversed_keys}, {key})]"


def json_number(value: str) -> str:
    numeric_types = "('BIGINT', 'UBIGINT', 'DOUBLE')"
    return (
        f"if(json_type({value}) IN {numeric_types}, TRY_CAST({value} AS DOUBLE), NULL)"
    )


REQUESTS = f"""(
    SELECT request_id, endpoint,
           CASE WHEN endpoint = '/predict' AND json_type(document) = 'OBJECT' THEN [document]
                WHEN endpoint = '/predict_batch' AND json_type(document) = 'ARRAY'
                THEN json_extract(document, '$[*]') END AS records
    FROM (SELECT *, {strict_json("body")} AS document FROM (SELECT DISTINCT * FROM api_requests))
    WHERE endpoint IN ('/predict', '/predict_batch'))"""

RECORDS = f"""(
    SELECT request_id, unnest(records) AS record, unnest(range(len(records)))::INT AS record_no
    FROM {REQUESTS})"""

RECORD_FIELDS = rf"""(
    SELECT *, CASE
        WHEN coalesce(json_type(value), 'NULL') = 'NULL' THEN 'missing'
        WHEN NOT coalesce(isfinite(x), false) THEN 'not_a_number'
        WHEN field_name = 'num_turbines' AND x <> floor(x) THEN 'not_whole'
        WHEN x < low OR x > high THEN 'out_of_range' END AS reason
    FROM (SELECT *, if(
              regexp_full_match(value ->> '$', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
              TRY_CAST(value ->> '$' AS DOUBLE), NULL) AS x
          FROM (SELECT *, {json_field("record", "field_name")} AS value
                FROM {RECORDS}, (VALUES
                    ('wind_speed', 0, NULL), ('wind_direction', 0, 360),
                    ('turbulence_intensity', 0, 1), ('num_turbines', 1, NULL)
                ) limits(field_name, low, high))))"""

REQUEST_STATUSES = f"""(
    SELECT request_id, endpoint, CASE
        WHEN records IS NULL THEN 422
        WHEN request_id IN (SELECT request_id FROM {RECORD_FIELDS} WHERE reason IS NOT NULL)
            THEN 422
        WHEN len(records) NOT BETWEEN 1 AND 500 THEN 400
        ELSE 200 END AS status_code
    FROM {REQUESTS})"""

ACCEPTED_RECORDS = f"""(
    SELECT request_id, endpoint, record_no,
           {format_columns("max(x + 0) FILTER (field_name = '{0}') AS {0}", INPUTS)}
    FROM {RECORD_FIELDS} JOIN {REQUEST_STATUSES} USING (request_id)
    WHERE status_code = 200 GROUP BY ALL)"""


def parsed_lines(lines_table: str) -> str:
    field_exprs = ", ".join(
        f"{json_field('document', repr(key))} AS {key}_json"
        for key in f"{MONITORED}, model_version, timestamp".split(", ")
    )
    num_turbines = json_number("num_turbines_json")
    iso_timestamp_pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    )
    return rf"""(
    SELECT line_no, json_type(document) IS DISTINCT FROM 'OBJECT' AS malformed,
           {format_columns(json_number("{0}_json") + " AS {0}", CONDITIONS)},
           if({num_turbines} = floor({num_turbines}), TRY_CAST({num_turbines} AS BIGINT), NULL) AS num_turbines,
           {num_turbines} AS any_turbines,
           {json_number("prediction_kw_json")} AS prediction_kw,
           if(json_type(model_version_json) = 'VARCHAR', model_version_json ->> '$', NULL)
               AS model_version,
           if(regexp_full_match(timestamp_json ->> '$', '{iso_timestamp_pattern}'),
              TRY_CAST(timestamp_json ->> '$' AS TIMESTAMP), NULL) AS logged_at
    FROM (SELECT *, {field_exprs}
          FROM (SELECT line_no, {strict_json("line_text")} AS document FROM {lines_table}
                WHERE regexp_matches(line_text, '[^ \t\r\n]'))))"""
