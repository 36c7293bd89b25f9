"""Test that, on empty input, each job returns no rows, returns a fixed-size report or raises GustlineError."""

import pytest

from gustline.catalog import discover_jobs
from gustline.errors import GustlineError
from gustline.sources.schemas import TABLE_SCHEMAS
from tests.support import DataFolder, make_registry_row

JOBS_REJECTING_EMPTY_INPUT = {
    "validate_processed",
    "prepare_training_data",
    "rebuild_changed_stages",
    "retrain_end_to_end",
    "train_models",
    "fit_linear",
    "fit_random_forest",
    "fit_gradient_boosting",
    "boosting_error_by_round",
    "top_feature_importance",
    "parse_log_lines",
    "monitor_drift",
    "monitor_served_traffic",
    "release_model",
    "stream_deliveries_to_dataset",
}
FIXED_ROW_COUNTS = {
    "discover_layouts": 1,
    "dataset_build_summary": 1,
    "describe_scenarios": 5,
    "log_drift": 5,
    "stream_recent_drift": 5,
    "quality_comparison": 10,
    "correlation_matrix": 25,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("empty"))
    for table in TABLE_SCHEMAS:
        data.add(table, [make_registry_row(1)] if table == "model_registry" else [])
    return data.path


@pytest.mark.parametrize("name", discover_jobs())
def test_job_on_empty_tables(spark, empty_dir, name):
    job = discover_jobs()[name]
    if name in JOBS_REJECTING_EMPTY_INPUT:
        with pytest.raises(GustlineError):
            job(spark, empty_dir)
    else:
        assert len(job(spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)
