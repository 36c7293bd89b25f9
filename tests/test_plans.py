"""Check the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from gustline.operators.extraction import (
    get_affected_scenarios,
    validate_raw_records,
    get_latest_valid_scenarios,
)
from gustline.operators.prediction_log import parse_lines
from gustline.plans import (
    evaluation,
    exploration,
    features,
    raw_source,
    scenario_store,
    serving,
    workflow,
)
from gustline.settings import DEFAULTS
from gustline.sources import export
from gustline.sources.tables import read_as_stored, read_table
from gustline.streaming import scenarios


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (raw_source.discover_layouts, ["layout_id", "scenario_id"]),
        (
            exploration.layout_speed_regression,
            ["layout_id", "wind_speed", "total_power"],
        ),
        (exploration.approx_layout_quartiles, ["layout_id", "turbine_power"]),
    ],
)
def test_scan_prunes_unused_columns(spark, tiny_dir, plan_of, job, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job(spark, tiny_dir)))
    assert re.findall(r"(\w+):", schema) == columns


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (raw_source.aggregate_turbine_power, 0),
        (raw_source.explode_turbines, 0),
        (serving.serving_feature_vectors, 0),
        (serving.bulk_score, 0),
        (raw_source.nest_turbine_readings, 1),
        (scenario_store.field_violations, 1),
        (features.feature_profile, 1),
        (features.feature_gate_failures, 1),
        (exploration.correlation_matrix, 1),
        (evaluation.regression_metrics, 1),
    ],
)
def test_plan_has_single_scan_and_expected_shuffles(
    spark, tiny_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


def test_extraction_deduplicates_and_drops_arrays_before_shuffle(
    spark, tiny_dir, plan_of
):
    raw_df = read_table(spark, tiny_dir, "raw_scenarios")
    latest_df = get_latest_valid_scenarios(
        validate_raw_records(raw_df, DEFAULTS.extraction), DEFAULTS.extraction
    )
    post_shuffle, pre_shuffle = plan_of(latest_df).split("Exchange")
    assert "partial_max_by" in pre_shuffle
    assert "turbine_power" not in post_shuffle
    assert "yaw_angles" not in pre_shuffle


def test_filter_on_parsed_fields_does_not_reparse_json(spark, tiny_dir, plan_of):
    parsed_df = parse_lines(read_table(spark, tiny_dir, "log_lines"))
    assert (
        plan_of(parsed_df.filter("wind_speed > 3 AND NOT malformed")).count("parseJson")
        == 1
    )


def test_invalid_line_filter_decodes_only_timestamp(spark, tiny_dir, plan_of):
    parsed_df = parse_lines(read_table(spark, tiny_dir, "log_lines"), origin=True)
    plan = plan_of(
        parsed_df.filter("logged_at IS NULL").select("line_text", "malformed")
    )
    assert "StructsToJson" in plan_of(parsed_df)
    assert "StructsToJson" not in plan
    assert (
        plan_of(parsed_df.filter("logged_at IS NOT NULL")).count("regexp_extract") == 1
    )


def test_backtest_scores_all_versions_in_single_python_udf_pass(
    spark, tiny_dir, plan_of
):
    assert (
        plan_of(evaluation.backtest_registry(spark, tiny_dir)).count("EvalPython") == 1
    )


def test_upsert_prunes_unaffected_layout_partitions(spark, tiny_dir, plan_of):
    scenarios_df = scenario_store.extract_scenarios(spark, tiny_dir)
    plan = plan_of(get_affected_scenarios(scenarios_df, scenarios_df.limit(1)))
    assert re.search(r"PartitionFilters: \[[^]]*dynamicpruning", plan)
    assert "GreaterThanOrEqual(scenario_id" in plan


@pytest.mark.parametrize(
    "job",
    [
        scenario_store.extract_scenarios,
        scenario_store.upsert_scenarios,
        workflow.prepare_training_data,
        scenarios.stream_extract_scenarios,
        scenarios.stream_dedup_scenarios,
    ],
)
def test_raw_export_is_read_once(spark, tiny_dir, monkeypatch, job):
    rows_read = spark.sparkContext.accumulator(0)
    original_fn = export.with_doubtful_file

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def with_row_counter(df):
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(
        export, "with_doubtful_file", lambda *args: with_row_counter(original_fn(*args))
    )
    monkeypatch.setattr(
        workflow,
        "read_as_stored",
        lambda *args: with_row_counter(read_as_stored(*args)),
    )
    job(spark, tiny_dir).collect()
    assert rows_read.value == read_table(spark, tiny_dir, "raw_scenarios").count()
