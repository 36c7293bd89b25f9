from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import udf

from gustline.errors import DataQualityError, SettingsError
from gustline.functions.features import FORMULAS, Formula
from gustline.plans import (
    evaluation,
    features,
    monitoring,
    raw_source,
    scenario_store,
    serving,
    splits,
    training,
    workflow,
)
from gustline.settings import (
    DEFAULTS,
    Extraction,
    FeatureSpec,
    Field,
    Gate,
    Promotion,
    RawAudit,
    RawColumn,
    Settings,
    Split,
    TableAudit,
)
from gustline.sources.models import ModelRegistry
from gustline.sources.schemas import input_schemas
from gustline.sources.tables import read_as_stored
from tests.odd_tables import REQUEST_RECORD
from tests.support import (
    FAST_TRAINING_SETTINGS,
    assert_same_table,
    index_by_key,
    make_api_request,
    make_raw_scenario,
    collect_dicts,
    read_rows,
)

LENIENT_PROMOTION_SETTINGS = replace(
    FAST_TRAINING_SETTINGS, promotion=Promotion(min_r2=-100, max_smape=200)
)
PREPARATION_STAGES = [
    "land",
    "audit_raw",
    "extract",
    "audit_table",
    "split",
    "gate",
    "dataset",
]


@pytest.fixture
def export(data, tiny_dir):
    data.add(
        "raw_scenarios", [*read_rows(tiny_dir, "raw_scenarios"), make_raw_scenario(1)]
    )
    return data


def test_rebuilds_only_stages_affected_by_change(spark, export, out, monkeypatch):
    def rebuild_stages(settings: Settings = DEFAULTS) -> list[str]:
        stages_df = workflow.rebuild_changed_stages(
            spark, export.path, out.path, settings
        )
        return [
            row["stage"] for row in collect_dicts(stages_df) if row["action"] == "built"
        ]

    assert rebuild_stages() == PREPARATION_STAGES
    assert rebuild_stages() == []
    assert rebuild_stages(
        Settings(features=FeatureSpec(derived=("wind_speed_cubed",)))
    ) == ["dataset"]
    assert rebuild_stages(Settings(split=Split(seed=1))) == ["split", "gate", "dataset"]
    assert rebuild_stages(Settings(gate=Gate(min_feature_std=0.00011))) == ["gate"]
    assert rebuild_stages() == []
    unused_overrides = Settings(
        raw_audit=RawAudit(sampled_layouts=3),
        extraction=Extraction(max_layouts=3),
        table_audit=TableAudit(max_missing_share=0.5),
    )
    assert rebuild_stages(unused_overrides) == []
    with monkeypatch.context() as patch:
        patch.setitem(
            FORMULAS, "wind_speed_cubed", Formula(("wind_speed",), "pow({0}, 3)")
        )
        assert rebuild_stages() == ["dataset"]

    export.add("raw_scenarios", [make_raw_scenario(2)])
    assert rebuild_stages() == ["land", "audit_raw", "extract"]
    export.add("raw_scenarios", [make_raw_scenario(3, turbine_power=[1.0])])
    assert rebuild_stages() == PREPARATION_STAGES


def test_staged_workflow_matches_single_job_output(spark, export, out):
    workflow.rebuild_changed_stages(spark, export.path, out.path)
    inputs_df, targets_df = (
        read_as_stored(spark, out.path, f"model_{suffix}", DEFAULTS)
        for suffix in ("inputs", "targets")
    )
    staged_df = inputs_df.join(targets_df.select("row_id", "power_kw"), "row_id").drop(
        "row_id"
    )
    prepared_df = workflow.prepare_training_data(spark, export.path, out.path)
    assert_same_table(staged_df.select(prepared_df.columns), prepared_df)
    report_names = (
        "raw_audit",
        "extraction",
        "table_audit",
        "split",
        "feature_gate",
        "dataset",
    )
    assert all(out.read_report(name) for name in report_names)


def test_failed_stage_blocks_downstream_stages(spark, export, out, tmp_path):
    with pytest.raises(DataQualityError):
        workflow.retrain_end_to_end(spark, export.path, out.path, Settings(strict=True))
    assert {stage_dir.name for stage_dir in (tmp_path / "out/stages").iterdir()} == {
        "land",
        "audit_raw",
    }
    resumed_stages_df = workflow.retrain_end_to_end(
        spark, export.path, out.path, until="extract"
    )
    assert [row["action"] for row in collect_dicts(resumed_stages_df)] == [
        "reused",
        "built",
        "built",
    ]


def test_unknown_stage_raises_settings_error(spark, export):
    with pytest.raises(SettingsError, match="deploy"):
        workflow.retrain_end_to_end(spark, export.path, until="deploy")


def test_rerun_after_interruption_does_not_register_duplicate_version(
    spark, export, out, monkeypatch
):
    settings = LENIENT_PROMOTION_SETTINGS
    original_register = ModelRegistry.register

    def register_then_interrupt(*args):
        original_register(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ModelRegistry, "register", register_then_interrupt)
        workflow.retrain_end_to_end(spark, export.path, out.path, settings)

    scores = index_by_key(
        workflow.retrain_end_to_end(spark, export.path, out.path, settings),
        "model_name",
    )
    ((model,),) = ModelRegistry(export.path, out).model_groups()
    assert model.name == max(scores, key=lambda name: scores[name]["val_r2"])
    for name, row in scores.items():
        assert row["is_best"] == row["registered"] == (name == model.name)
    prepared_df = workflow.prepare_training_data(spark, export.path)
    expected_counts = (
        prepared_df.count(),
        prepared_df.select("layout_id").distinct().count(),
    )
    assert {(row["n_rows"], row["n_layouts"]) for row in scores.values()} == {
        expected_counts
    }
    assert scores["baseline"]["train_r2"] == pytest.approx(0, abs=1e-9)
    assert scores["random_forest"]["train_r2"] > 0.7

    stricter_settings = replace(settings, promotion=Promotion(min_r2=2))
    stages_df = workflow.rebuild_changed_stages(
        spark, export.path, out.path, stricter_settings, "register"
    )
    assert [
        row["stage"] for row in collect_dicts(stages_df) if row["action"] == "built"
    ] == ["register"]


def test_each_job_consumes_upstream_job_output(spark, export, out):
    raw_source.ingest_raw_scenarios(spark, export.path, out.path)
    work_dir = out.path
    extracted_df = scenario_store.extract_scenarios(spark, work_dir, work_dir)
    assert (
        scenario_store.validate_processed(spark, work_dir, work_dir).first().status
        == "PASS"
    )
    assert_same_table(
        scenario_store.compact_scenario_store(spark, work_dir, work_dir), extracted_df
    )
    splits.split_dataset(spark, work_dir, work_dir)
    assert splits.sampled_split_drift(spark, work_dir).count() == 20
    dataset_df = features.build_dataset(spark, work_dir, work_dir)
    assert_same_table(dataset_df, workflow.prepare_training_data(spark, export.path))

    metrics_df = training.train_models(
        spark, work_dir, work_dir, LENIENT_PROMOTION_SETTINGS
    )
    metrics_df = metrics_df.drop("is_best", "registered")
    assert_same_table(
        evaluation.regression_metrics(spark, work_dir).select(metrics_df.columns),
        metrics_df,
    )
    assert serving.promote_champion(spark, work_dir, work_dir).isEmpty()
    baseline_df = monitoring.build_drift_baseline(spark, work_dir, work_dir)

    export.add("api_requests", [make_api_request("a", [REQUEST_RECORD] * 60)])
    assert serving.serve_requests(spark, export.path, work_dir).first().version_no == 1
    drift_rows = monitoring.monitor_drift(spark, work_dir, work_dir).collect()
    assert {(row.n_ref, row.n_cur, row.drifted) for row in drift_rows} == {
        (baseline_df.count(), 60, True)
    }


def test_configured_raw_column_propagates_to_dataset(spark, data):
    density_spec = {"name": "air_density", "min": 1.0, "max": 1.5}
    settings = Settings(
        raw_audit=RawAudit(
            columns=(*RawAudit().columns, RawColumn(dtype="float", **density_spec))
        ),
        extraction=Extraction(
            fields=(
                *Extraction().fields,
                Field(source="air_density", dtype="double", **density_spec),
            )
        ),
        features=FeatureSpec(numerical=("air_density",), derived=()),
    )
    rows = [
        make_raw_scenario(i, scenario_id=f"S{i}", air_density=1 + i / 4)
        for i in range(4)
    ]
    data.add("raw_scenarios", rows, input_schemas(settings)["raw_scenarios"])
    dataset_df = workflow.prepare_training_data(spark, data.path, None, settings)
    assert sorted(row[3:] for row in dataset_df.collect()) == [
        (1, 3),
        (1.25, 3),
        (1.5, 3),
    ]


def count_reads(spark, monkeypatch, module, factory_name: str):
    """Patch the named table factory in `module` and return an accumulator counting rows read."""
    rows_read = spark.sparkContext.accumulator(0)
    original_factory = getattr(module, factory_name)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    def make_instrumented_table(*args):
        df = original_factory(*args).read().filter(count_row.asNondeterministic()())
        return SimpleNamespace(read=lambda: df)

    monkeypatch.setattr(module, factory_name, make_instrumented_table)
    return rows_read


def test_audit_and_extraction_share_single_scan_of_landed_table(
    spark, export, out, monkeypatch
):
    workflow.retrain_end_to_end(spark, export.path, out.path, until="land")
    rows_read = count_reads(spark, monkeypatch, raw_source, "landed_table")
    run = workflow.WorkflowRun(spark, export.path, out.path, Settings())
    run.advance("extract")
    assert rows_read.value == run.output("land").read_report("landing")["records"]


def test_split_gate_and_profile_share_single_scan_of_scenario_table(
    spark, export, out, monkeypatch
):
    first_run = workflow.WorkflowRun(spark, export.path, out.path, Settings())
    first_run.advance("audit_table")
    scenarios_df = scenario_store.scenario_table(
        first_run.output("extract"), Settings()
    ).read()
    scenario_store.audit(scenarios_df.drop("file_no"), out, Settings())
    assert first_run.output("audit_table").read_report(
        "table_audit"
    ) == out.read_report("table_audit")

    rows_read = count_reads(spark, monkeypatch, scenario_store, "scenario_table")
    workflow.retrain_end_to_end(spark, export.path, out.path, until="profile")
    # Allow a second scan for writing the dataset.
    assert 0 < rows_read.value <= 2 * scenarios_df.count()
