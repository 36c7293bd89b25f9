"""Declared table schemas. Timestamps are in UTC and stored without a time zone."""

from gustline.columns import SCENARIO_KEY, LABEL_COLUMN
from gustline.functions.sql import comma_join
from gustline.settings import DEFAULTS, Extraction, FeatureSpec, Settings

_KEY_SCHEMA = comma_join(f"{name} string" for name in SCENARIO_KEY)
_CONDITIONS_32 = "wind_speed float, wind_direction float, turbulence_intensity float"
_CONDITIONS_64 = "wind_speed double, wind_direction double, turbulence_intensity double"

MODEL_SCHEMA = (
    "model_name string, feature_names array<string>, intercept double, weights array<double>, "
    "trees array<struct<feature_nos: array<int>, thresholds: array<double>, leaves: array<double>>>"
)

_STATIC_SCHEMAS = {
    "turbine_readings": (
        "reading_id bigint, layout_id string, scenario_id string, turbine_no int, "
        f"reported_at timestamp_ntz, {_CONDITIONS_32}, turbine_power float, "
        "turbine_wind_speed float, yaw_angle float"
    ),
    "model_inputs": (
        f"row_id bigint, layout_id string, split string, {_CONDITIONS_32}, num_turbines float"
    ),
    "model_targets": "row_id bigint, layout_id string, split string, power_kw float",
    "candidate_predictions": (
        "run_id bigint, model_name string, split string, layout_id string, scenario_id string, "
        "actual_kw float, predicted_kw double"
    ),
    "model_registry": (
        f"version_no bigint, is_champion boolean, registered_at timestamp_ntz, {MODEL_SCHEMA}"
    ),
    "api_requests": "request_id string, received_at timestamp_ntz, endpoint string, body string",
    "log_lines": "line_no bigint, line_text string",
    "prediction_log": (
        f"entry_id bigint, logged_at timestamp_ntz, {_CONDITIONS_64}, num_turbines bigint, "
        "prediction_kw double, model_version string"
    ),
    "drift_baseline": (
        f"layout_id string, {_CONDITIONS_64}, num_turbines double, prediction_kw double"
    ),
}


def _measures_schema(rules: Extraction) -> str:
    return comma_join(f"{field.name} {field.dtype}" for field in rules.fields)


def input_schemas(settings: Settings) -> dict[str, str]:
    """Return all input table schemas. Export value columns and measures depend on the settings."""
    value_schema = comma_join(
        f"{name} {dtype}" for name, dtype in settings.raw_audit.column_types.items()
    )
    export_schema = (
        f"record_id bigint, {_KEY_SCHEMA}, exported_at timestamp_ntz, {value_schema}"
    )
    return {
        "raw_scenarios": export_schema,
        "raw_second_delivery": export_schema,
        "stored_scenarios": f"{_KEY_SCHEMA}, file_no int, {_measures_schema(settings.extraction)}",
        "split_scenarios": f"{_KEY_SCHEMA}, split string, {_measures_schema(settings.extraction)}",
        **_STATIC_SCHEMAS,
    }


TABLE_SCHEMAS = input_schemas(DEFAULTS)


def scenario_schema(rules: Extraction) -> str:
    """Return the scenario table schema defined by the extraction rules."""
    return f"{_KEY_SCHEMA}, {_measures_schema(rules)}"


def dataset_schemas(spec: FeatureSpec) -> tuple[str, str]:
    """Return the schemas of the model input and target tables, which join on `row_id`."""
    common_columns = [
        "row_id bigint",
        *(f"{name} string" for name in spec.identifiers),
        "split string",
    ]
    features = [f"{name} float" for name in spec.names]
    return comma_join([*common_columns, *features]), comma_join(
        [*common_columns, f"{LABEL_COLUMN} float"]
    )
