"""Column names and constants shared by all tables."""

SCENARIO_KEY = ("layout_id", "scenario_id")
# Deduplication order: for each scenario, keep the record that sorts highest on these columns.
VERSION_COLUMNS = ("exported_at", "record_id")

CONDITION_COLUMNS = ("wind_speed", "wind_direction", "turbulence_intensity")
INPUT_COLUMNS = (*CONDITION_COLUMNS, "num_turbines")
LABEL_COLUMN = "power_kw"
PREDICTION_COLUMN = "prediction_kw"
MONITORED_COLUMNS = (*INPUT_COLUMNS, PREDICTION_COLUMN)

SPLITS = ("train", "validation", "test")

# Candidate models in order of increasing complexity. Ties go to the simpler model.
CANDIDATE_MODELS = ("baseline", "linear", "random_forest", "gboost")
