"""Incremental pipeline from the raw export to a registered model.

A stage's fingerprint covers the settings it reads, the source code of its operators and the content
of its inputs. Its tables and reports are written to `stages/<stage>/<fingerprint>`, with a final
report as the completion marker. A later run with the same fingerprint reuses that directory. A
restart therefore resumes where the previous run stopped, and a change stops invalidating downstream
stages as soon as a stage's output is unchanged.
"""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from operator import attrgetter
from types import ModuleType
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gustline import __version__
from gustline.errors import SettingsError
from gustline.functions.features import get_formulas
from gustline.functions.sql import summarize
from gustline.functions.statistics import content_digest
from gustline.operators import (
    drift,
    evaluation,
    extraction,
    feature_gate,
    features,
    least_squares,
    profiling,
    raw_audit,
    splitting,
    table_audit,
)
from gustline.operators import training as fitting
from gustline.plans import raw_source, scenario_store, training
from gustline.plans.features import (
    dataset_tables,
    profile_splits,
    write_gate_results,
    write_dataset,
)
from gustline.plans.policy import run_with_check, log, fail_or_warn
from gustline.settings import DEFAULTS, Settings, digest
from gustline.sources.models import ModelRegistry
from gustline.sources.scratch import Workspace, spool
from gustline.sources.store import Output
from gustline.sources.tables import (
    create_local_dataframe,
    read_as_stored,
    table_signature,
)

ASSIGNMENT_SCHEMA = "layout_id string, split string, group_rows bigint"
GATE_RESULT_SCHEMA = "split string, layout_id string, group_rows bigint, passed boolean"


class StageResult(NamedTuple):
    """`changed` lists the dependencies changed since the last run; `content` identifies the output."""

    stage: str
    action: str
    changed: list[str]
    content: str
    folder: str


class WorkflowRun:
    """A single workflow run. Gives each stage access to the outputs of upstream stages."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        settings: Settings,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.home = Output(spark, out_dir)
        self.work = Workspace(spark, "stages")
        self.results: dict[str, StageResult] = {}

    def advance(self, until: str) -> None:
        """Build or reuse each stage in order, up to and including `until`. Stops at the first failure."""
        stage_names = [stage.name for stage in STAGES]
        if until not in stage_names:
            raise SettingsError(f"Unknown stage {until!r}; choose from {stage_names}")
        history = self.home.read_report("stages") or {}
        try:
            with self.work:
                for stage in STAGES[: stage_names.index(until) + 1]:
                    previous_hashes = history.get(stage.name, {}).get("causes", {})
                    history[stage.name] = self._settle(stage, previous_hashes)
        finally:
            vars(self).pop("screened", None)
            self.home.write_report("stages", history)

    def _settle(self, stage: "Stage", previous_hashes: dict[str, str]) -> dict:
        """Reuse or build one stage, and return its entry for the `stages` report."""
        hashes = self._causes(stage)
        fingerprint = digest(hashes)
        out = Output(self.spark, f"{self.home.path}/stages/{stage.name}/{fingerprint}")
        completion_marker = out.read_report("finished")
        action = "reused"
        if completion_marker is None:
            completion_marker = {"content": stage.build(self, out) or fingerprint}
            action = "built"
            out.write_report("finished", completion_marker)
        log.info("Stage %s: %s", stage.name, action)
        changed = [
            name for name, value in hashes.items() if previous_hashes.get(name) != value
        ]
        self.results[stage.name] = StageResult(
            stage.name, action, changed, completion_marker["content"], out.path
        )
        return {"action": action, "fingerprint": fingerprint, "causes": hashes}

    def _causes(self, stage: "Stage") -> dict[str, str]:
        """Return a hash for each dependency of the stage's output."""
        hashes = {
            "code": digest(
                __version__, *map(inspect.getsource, [stage.build, *stage.code])
            )
        }
        if "features" in stage.settings:
            hashes["formulas"] = digest(get_formulas(self.settings.features.derived))
        hashes |= {
            f"setting {s}": digest(attrgetter(s)(self.settings)) for s in stage.settings
        }
        hashes |= {f"stage {name}": self.results[name].content for name in stage.inputs}
        if not stage.inputs:
            hashes["export"] = table_signature(
                self.spark, self.data_dir, "raw_scenarios"
            )
        return hashes

    def output(self, stage_name: str) -> Output:
        return Output(self.spark, self.results[stage_name].folder)

    def summary(self) -> DataFrame:
        rows = [
            (stage_no, *result)
            for stage_no, result in enumerate(self.results.values(), 1)
        ]
        result_schema = "stage string, action string, changed array<string>, content string, folder string"
        return create_local_dataframe(
            self.spark, rows, f"stage_no int, {result_schema}"
        )

    @cached_property
    def raw(self) -> DataFrame:
        return raw_source.landed_table(self.output("land"), self.settings).read()

    @cached_property
    def screened(self) -> scenario_store.ValidatedExport:
        """The validated export: one scan of the landed arrays, shared by the audit and extraction."""
        raw_df = scenario_store.apply_layout_limit(self.raw, self.settings)
        audit_predicate = raw_audit.may_have_findings(self.settings.raw_audit.columns)
        return scenario_store.validate_export(
            raw_df, self.work, self.settings, also_keep=audit_predicate
        )

    @cached_property
    def stored_scenarios(self) -> DataFrame:
        table = scenario_store.scenario_table(self.output("extract"), self.settings)
        return table.read().drop("file_no")

    @cached_property
    def scenarios(self) -> DataFrame:
        """A compacted copy, since opening each layout's small file costs more than reading its rows."""
        return spool(self.stored_scenarios)

    @cached_property
    def assignment(self) -> DataFrame:
        return self.output("split").table("layout_splits", ASSIGNMENT_SCHEMA).read()

    @cached_property
    def split_rows(self) -> DataFrame:
        return splitting.with_split(self.scenarios, self.assignment)

    @cached_property
    def feature_rows(self) -> DataFrame:
        return features.build_feature_table(self.split_rows, self.settings.features)

    @cached_property
    def verdicts(self) -> DataFrame:
        return self.output("gate").table("layout_verdicts", GATE_RESULT_SCHEMA).read()


def _compute_content_digest(rows: DataFrame) -> str:
    return rows.selectExpr(content_digest(rows.columns)).collect()[0][0]


def _write_split_assignment(
    scenarios_df: DataFrame, out: Output, settings: Settings
) -> DataFrame:
    """Write the layout-to-split mapping, which avoids storing a second copy of the rows."""
    assignment_df = out.publish(
        "layout_splits", splitting.deal_layouts(scenarios_df, settings.split)
    )
    split_sizes_df = summarize(
        assignment_df, ["split"], n_layouts="count(*)", n_rows="sum(group_rows)"
    )
    out.write_report("split", {"splits": sorted(split_sizes_df.collect())})
    return assignment_df


def _evaluate_feature_gate(
    split_df: DataFrame, out: Output, settings: Settings
) -> DataFrame:
    """Run the feature gate on each layout, and write the results and failure reasons."""
    gate_results_df = out.publish(
        "layout_verdicts", feature_gate.layout_verdicts(split_df, settings)
    )
    _, n_failed = write_gate_results(gate_results_df, out, settings)
    fail_or_warn(n_failed, "Layouts that fail the feature gate", settings)
    return gate_results_df


def _land(run: WorkflowRun, out: Output) -> None:
    landed_df = raw_source.land(run.data_dir, out, run.settings)
    out.write_report("landing", {"records": landed_df.count()})


def _audit_raw(run: WorkflowRun, out: Output) -> None:
    n_bytes = raw_source.source_bytes(run.spark, run.data_dir)
    # Development mode validates only a subset of layouts, but the audit covers all of them.
    validated_df = (
        None if run.settings.extraction.development_mode else run.screened.rows
    )
    raw_source.audit(run.raw, n_bytes, out, run.settings, validated_df)


def _extract(run: WorkflowRun, out: Output) -> str:
    scenarios_df = scenario_store.extract_validated(run.screened, out, run.settings)
    run.work.release(run.screened.rows)
    return _compute_content_digest(scenarios_df)


def _audit_table(run: WorkflowRun, out: Output) -> None:
    scenario_store.audit(run.stored_scenarios, out, run.settings)


def _split(run: WorkflowRun, out: Output) -> str:
    return _compute_content_digest(
        _write_split_assignment(run.scenarios, out, run.settings)
    )


def _validate_features(run: WorkflowRun, out: Output) -> str:
    gate_results_df = _evaluate_feature_gate(run.split_rows, out, run.settings)
    return _compute_content_digest(
        gate_results_df.select(*feature_gate.GROUP, "passed")
    )


def _build_dataset(run: WorkflowRun, out: Output) -> None:
    # Row IDs are assigned in read order and determine which rows each tree samples.
    split_df = splitting.with_split(run.stored_scenarios, run.assignment)
    features_df = features.build_feature_table(split_df, run.settings.features)
    write_dataset(features_df, run.verdicts, out, run.settings)


def _profile(run: WorkflowRun, out: Output) -> None:
    profile_splits(
        feature_gate.get_accepted_rows(run.feature_rows, run.verdicts),
        out,
        run.settings,
    )


def _train(run: WorkflowRun, out: Output) -> None:
    spec = run.settings.features
    inputs_table, targets_table = dataset_tables(run.output("dataset"), spec)
    training.train_and_select_best(
        inputs_table.read(), targets_table.read(), spec.names, out, run.settings
    )


def _register(run: WorkflowRun, out: Output) -> None:
    registry = ModelRegistry(run.data_dir, run.home)
    training.register_best(run.output("train"), out, registry, run.settings.promotion)


@dataclass(frozen=True)
class Stage:
    """A workflow stage. `build` may return a hash of its output; otherwise the fingerprint is used."""

    name: str
    build: Callable[[WorkflowRun, Output], str | None]
    inputs: tuple[str, ...]
    settings: tuple[str, ...]
    code: tuple[ModuleType, ...] = ()


_PREPARATION_STAGES = ("extract", "split", "gate")
_VALIDATION_SETTINGS = ("strict", "extraction.fields")
_KEYED_VALIDATION_SETTINGS = (*_VALIDATION_SETTINGS, "extraction.primary_key")
_STORAGE_SETTINGS = (
    "extraction.layout_limit",
    "extraction.partition_key",
    "extraction.compression",
)
_RAW_AUDIT_SETTINGS = tuple(
    f"raw_audit.{s}" for s in ("layout_pattern", "min_layouts", "min_bytes", "columns")
)

STAGES = (
    Stage("land", _land, (), ("raw_audit.column_types",)),
    Stage(
        "audit_raw",
        _audit_raw,
        ("land",),
        ("strict", *_RAW_AUDIT_SETTINGS),
        (raw_audit,),
    ),
    Stage(
        "extract",
        _extract,
        ("land",),
        (*_KEYED_VALIDATION_SETTINGS, *_STORAGE_SETTINGS),
        (extraction,),
    ),
    Stage(
        "audit_table",
        _audit_table,
        ("extract",),
        (*_KEYED_VALIDATION_SETTINGS, "table_audit.min_rows"),
        (table_audit,),
    ),
    Stage("split", _split, ("extract",), ("split",), (splitting,)),
    Stage(
        "gate",
        _validate_features,
        ("extract", "split"),
        (*_VALIDATION_SETTINGS, "features.measures", "gate"),
        (feature_gate,),
    ),
    Stage("dataset", _build_dataset, _PREPARATION_STAGES, ("features",), (features,)),
    Stage(
        "profile",
        _profile,
        _PREPARATION_STAGES,
        ("features", "similarity.alpha"),
        (profiling, drift),
    ),
    Stage(
        "train", _train, ("dataset",), ("strict", "training"), (fitting, least_squares)
    ),
    Stage("register", _register, ("train",), ("promotion",), (evaluation,)),
)


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the split, validated training dataset from the raw export in a single job.

    The export is read once for both the audit and extraction. Only the scenario table and the
    dataset are fully materialized; the steps between them form a single query plan.
    """
    out = Output(spark, out_dir)
    n_bytes = raw_source.source_bytes(spark, data_dir)
    source_df = read_as_stored(spark, data_dir, "raw_scenarios", settings)
    raw_df = scenario_store.apply_layout_limit(
        scenario_store.read_export(spark, data_dir, settings), settings
    )
    audit_predicate = raw_audit.may_have_findings(settings.raw_audit.columns)
    with Workspace(spark, "preparation") as workspace:
        validated_export = scenario_store.validate_export(
            raw_df, workspace, settings, also_keep=audit_predicate
        )
        # Development mode validates only a subset of layouts, but the audit covers all of them.
        validated_df = (
            None if settings.extraction.development_mode else validated_export.rows
        )
        _, scenarios_df = run_with_check(
            spark,
            settings,
            lambda: raw_source.audit(source_df, n_bytes, out, settings, validated_df),
            lambda: scenario_store.extract_validated(validated_export, out, settings),
        )
    _, assignment_df = run_with_check(
        spark,
        settings,
        lambda: scenario_store.audit(scenarios_df, out, settings),
        lambda: _write_split_assignment(scenarios_df, out, settings),
    )
    split_df = splitting.with_split(scenarios_df, assignment_df)
    gate_results_df = _evaluate_feature_gate(split_df, out, settings)
    return write_dataset(
        features.build_feature_table(split_df, settings.features),
        gate_results_df,
        out,
        settings,
    )


def rebuild_changed_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    until: str = "dataset",
) -> DataFrame:
    """Rebuild the stale stages in `out_dir`, and report which were built and which were reused."""
    run = WorkflowRun(spark, data_dir, out_dir, settings)
    run.advance(until)
    return run.summary()


def retrain_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    until: str = "register",
) -> DataFrame:
    """Run all stages from landing to model registration, and return each candidate's metrics.

    If the run ends before registration, return the stage summary instead.
    """
    run = WorkflowRun(spark, data_dir, out_dir, settings)
    run.advance(until)
    if "register" not in run.results:
        return run.summary()
    split_stats = run.output("dataset").read_report("dataset")["splits"]
    totals = next(stats for stats in split_stats if stats["split"] == "all")
    report = run.output("register").read_report("best_model")
    metric_names = ["train_r2", "val_r2", "val_smape", "test_r2", "test_rmse"]
    rows = [
        (
            scorecard["model_name"],
            totals["rows_built"],
            totals["layouts_built"],
            *(scorecard[metric] for metric in metric_names),
            scorecard["model_name"] == report["model_name"],
            scorecard["model_name"] == report["model_name"]
            and report["version_no"] is not None,
        )
        for scorecard in report["scorecards"]
    ]
    schema = ", ".join(
        [
            "model_name string, n_rows bigint, n_layouts bigint",
            *(f"{metric} double" for metric in metric_names),
            "is_best boolean, registered boolean",
        ]
    )
    return create_local_dataframe(spark, rows, schema)
