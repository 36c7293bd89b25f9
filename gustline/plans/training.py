"""Jobs that load the training tables, fit models, and select the one to register."""

from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession

from gustline.columns import (
    CANDIDATE_MODELS,
    INPUT_COLUMNS,
    LABEL_COLUMN,
    PREDICTION_COLUMN,
    SPLITS,
)
from gustline.errors import DataQualityError
from gustline.functions.features import get_formulas
from gustline.functions.model import Model
from gustline.functions.sql import extend, quoted
from gustline.functions.statistics import content_digest
from gustline.operators import evaluation, pairing, scoring, training
from gustline.operators.training import TrainingSet
from gustline.plans.policy import log, fail_or_warn
from gustline.plans.serving import bulk_score
from gustline.session import run_concurrently
from gustline.settings import DEFAULTS, Promotion, Settings, digest
from gustline.sources.models import ModelRegistry, load_model, save_model
from gustline.sources.scratch import materialize_with_metrics
from gustline.sources.store import Output
from gustline.sources.tables import create_local_dataframe, read_table

TOP_FEATURES = 5
IS_PAIRED = f"outcome = '{pairing.PAIRED}'"


def read_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "model_inputs"), read_table(
        spark, data_dir, "model_targets"
    )


def pair(
    inputs_df: DataFrame,
    targets_df: DataFrame,
    columns: Sequence[str],
    out: Output,
    settings: Settings,
) -> tuple[DataFrame, dict]:
    """Write all joined rows partitioned by outcome; return the paired rows and the `pairing` report."""
    joined_df, report = materialize_with_metrics(
        lambda df: out.publish("training_rows", df, partition_by="outcome"),
        pairing.join_inputs_and_targets(inputs_df, targets_df, columns),
        **{split: f"count_if({IS_PAIRED} AND split = '{split}')" for split in SPLITS},
        unpaired="count_if(outcome IN ('no_input', 'no_target'))",
        not_finite="count_if(outcome IN ('input_not_finite', 'target_not_finite'))",
        data_hash=content_digest(["split", *columns, LABEL_COLUMN]),
    )
    out.write_report("pairing", report)
    fail_or_warn(report["unpaired"], "Training rows without a partner", settings)
    fail_or_warn(
        report["not_finite"], "Training rows with a value that is not finite", settings
    )
    return joined_df.filter(IS_PAIRED).drop("outcome"), report


def train_and_select_best(
    inputs_df: DataFrame,
    targets_df: DataFrame,
    columns: Sequence[str],
    out: Output,
    settings: Settings,
) -> None:
    """Fit and evaluate all candidate models, and save the one with the highest validation R-squared.

    Also writes every candidate's predictions and metrics, and a `training` report describing the run.
    """
    paired_df, pairing_report = pair(inputs_df, targets_df, columns, out, settings)
    data = TrainingSet(
        paired_df,
        settings.features.names,
        {split: pairing_report[split] for split in SPLITS},
    )
    models = training.fit_candidates(data, settings.training)

    run_id, predictions_df = _append_predictions(
        scoring.score_candidates(paired_df, models), out
    )
    metrics, checks = _evaluate_predictions(predictions_df, out)
    for check in checks:
        if check.has_issues:
            log.warning(
                "%(model_name)s on %(split)s: %(n_nan)d NaN, %(n_negative)d negative and "
                "%(n_extreme)d extreme predictions",
                check.asDict(),
            )
    validation_r2 = {
        row.model_name: row.r2 for row in metrics if row.split == "validation"
    }
    scored_names = [
        name for name in CANDIDATE_MODELS if validation_r2.get(name) is not None
    ]
    if best_name := max(scored_names, key=validation_r2.get, default=None):
        save_model(out, "best", models[CANDIDATE_MODELS.index(best_name)])
    formulas = get_formulas(data.feature_names)
    out.write_report(
        "training",
        {
            "run_id": run_id,
            "run_key": digest(
                pairing_report["data_hash"],
                settings.features,
                formulas,
                settings.training,
            ),
            "features": data.feature_names,
            "parameters": asdict(settings.training),
            "metrics": metrics,
            "best_model": best_name,
            "prediction_checks": checks,
        },
    )


def register_best(
    training_out: Output, out: Output, registry: ModelRegistry, thresholds: Promotion
) -> dict:
    """Register the best model of the latest run in `training_out` if it passes the quality gate.

    Writes and returns the `best_model` report. Registration is idempotent for the same data and
    settings, so a run that stopped after registering is safe to retry.
    """
    training_report = training_out.read_report("training")
    version_no = None
    scorecards = evaluation.scorecards(
        training_out.table("candidate_metrics").read(), [], thresholds
    ).collect()
    scorecards = sorted(
        map(Row.asDict, scorecards),
        key=lambda scorecard: CANDIDATE_MODELS.index(scorecard["model_name"]),
    )
    for scorecard in scorecards:
        if scorecard["overfit"]:
            log.warning(
                "%(model_name)s overfits: R-squared drops by %(overfit_gap).3f",
                scorecard,
            )
    best_scorecard = next(
        (
            scorecard
            for scorecard in scorecards
            if scorecard["model_name"] == training_report["best_model"]
        ),
        None,
    )
    if best_scorecard and best_scorecard["meets_gate"]:
        version_no = registry.register(
            load_model(training_out, "best"), training_report["run_key"]
        )
        registry.record_run(training_report["run_id"], version_no, best_scorecard)
    elif best_scorecard:
        log.warning(
            "The best model, %s, misses the gate and is not registered",
            training_report["best_model"],
        )
    report = {
        "run_id": training_report["run_id"],
        "model_name": training_report["best_model"],
        "version_no": version_no,
        "splits": [
            row
            for row in training_report["metrics"]
            if row["model_name"] == training_report["best_model"]
        ],
        "scorecards": scorecards,
    }
    out.write_report("best_model", report)
    return report


def _train_and_register(data_dir: str, out: Output, settings: Settings) -> dict:
    train_and_select_best(
        *read_training_tables(out.spark, data_dir), INPUT_COLUMNS, out, settings
    )
    return register_best(out, out, ModelRegistry(data_dir, out), settings.promotion)


def _evaluate_predictions(
    predictions_df: DataFrame, out: Output
) -> tuple[list[Row], list[Row]]:
    """Return the metrics and sanity checks for each model and split. Also writes the metrics."""
    group_keys = ["model_name", "split"]
    metrics, checks = run_concurrently(
        out.spark,
        lambda: out.publish(
            "candidate_metrics", evaluation.metrics(predictions_df, group_keys)
        ).collect(),
        lambda: evaluation.run_sanity_checks(predictions_df, group_keys).collect(),
    )
    return sorted(metrics), sorted(checks)


def _append_predictions(
    predictions_df: DataFrame, out: Output
) -> tuple[int, DataFrame]:
    """Append the predictions as a new run to `candidate_predictions`, which the evaluation jobs read."""
    table = out.table("candidate_predictions")
    run_id = table.next_version_no()
    columns = [
        "model_name",
        "split",
        "layout_id",
        "row_id",
        "float(actual_kw) AS actual_kw",
    ]
    run_df = predictions_df.selectExpr(f"{run_id}L AS run_id", *columns, "predicted_kw")
    return run_id, table.append(run_df)


def _load_training_set(
    spark: SparkSession, data_dir: str, settings: Settings
) -> TrainingSet:
    valid_df = pairing.get_valid_labelled_rows(
        *read_training_tables(spark, data_dir), INPUT_COLUMNS
    )
    return TrainingSet.of(valid_df.drop("layout_id"), settings.features.names)


def _fit_and_predict(
    data: TrainingSet, fit_fn: Callable[[TrainingSet], Model], out_dir: str | None
) -> DataFrame:
    """Fit and save a model, then score all rows with the reloaded copy."""
    model = fit_fn(data)
    reloaded_model = save_model(Output(data.spark, out_dir), model.name, model)
    predictions_df = scoring.score_candidates(data.rows, [reloaded_model])
    return predictions_df.select("row_id", "split", "actual_kw", "predicted_kw")


def pair_inputs_targets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join inputs and labels into one training table, quarantining invalid rows by reason."""
    inputs_df, targets_df = read_training_tables(spark, data_dir)
    return pair(inputs_df, targets_df, INPUT_COLUMNS, Output(spark, out_dir), settings)[
        0
    ]


def input_target_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each layout's inputs and labels are aligned and have no missing values."""
    return pairing.summarize_alignment(
        *read_training_tables(spark, data_dir), INPUT_COLUMNS
    )


def train_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train four candidates and register the best on validation if it passes the quality gate.

    Registration never changes which version is served; use `promote_champion` for that.
    """
    out = Output(spark, out_dir)
    report = _train_and_register(data_dir, out, settings)
    is_best = f"model_name = {quoted(report['model_name'] or '')}"
    metrics_df = out.table("candidate_metrics").read()
    return extend(
        metrics_df.select(
            "model_name", "split", "n_rows", "rmse", "mae", "r2", "smape"
        ),
        is_best=is_best,
        registered="false" if report["version_no"] is None else is_best,
    )


def release_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train, validate, register and promote a model, then compare training and serving predictions.

    If the model fails the quality gate, the current champion keeps serving. Scoring reloads the
    champion from the stored registry, so the two prediction columns show that serialization
    preserves a model and its feature order.
    """
    out = Output(spark, out_dir)
    report = _train_and_register(data_dir, out, settings)
    registry = ModelRegistry(data_dir, out)
    if report["model_name"] is None:
        raise DataQualityError(
            "No model has a validation score, so none can be released"
        )
    promoted = report["version_no"] is not None
    if promoted:
        registry.promote(report["version_no"])
    registry.make_copy()

    served_df = bulk_score(spark, data_dir, out.path, settings).select(
        "row_id", PREDICTION_COLUMN
    )
    is_best = (
        f"run_id = {report['run_id']} AND model_name = {quoted(report['model_name'])}"
    )
    best_predictions_df = out.table("candidate_predictions").read().filter(is_best)
    return best_predictions_df.join(served_df, "row_id", "left").selectExpr(
        "row_id",
        "split",
        "double(actual_kw) AS actual_kw",
        "model_name AS best_model",
        "predicted_kw AS trained_kw",
        f"{promoted} AS promoted",
        f"{registry.champion().version_no}L AS version_no",
        f"{PREDICTION_COLUMN} AS served_kw",
    )


def fit_linear(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the least-squares model, and score every labelled row."""
    return _fit_and_predict(
        _load_training_set(spark, data_dir, settings), training.fit_line, out_dir
    )


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the random forest, and score every labelled row."""
    data = _load_training_set(spark, data_dir, settings)
    return _fit_and_predict(
        data, lambda d: training.fit_forest(d, settings.training), out_dir
    )


def fit_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and save the gradient-boosted trees, and score every labelled row."""
    data = _load_training_set(spark, data_dir, settings)
    return _fit_and_predict(
        data, lambda d: training.fit_boosting(d, settings.training), out_dir
    )


def boosting_error_by_round(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return train and validation RMSE per boosting round, to show where the model stops improving."""
    data = _load_training_set(spark, data_dir, settings)
    rmse_by_split = training.boosting_rmse_by_iteration(data, settings.training)
    rows = [
        (round_no, data.sizes["train"], data.sizes["validation"], train_rmse, val_rmse)
        for round_no, (train_rmse, val_rmse) in enumerate(
            zip(rmse_by_split["train"], rmse_by_split["validation"]), 1
        )
    ]
    schema = "round_no int, n_train bigint, n_validation bigint, train_rmse double, val_rmse double"
    return create_local_dataframe(spark, rows, schema)


def top_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five features by random forest feature importance."""
    data = _load_training_set(spark, data_dir, settings)
    importances = training.forest_importances(data, settings.training)
    top_features = sorted(importances, key=importances.get, reverse=True)[:TOP_FEATURES]
    rows = [
        (rank, name, importances[name]) for rank, name in enumerate(top_features, 1)
    ]
    return create_local_dataframe(
        spark, rows, "place int, feature string, importance double"
    )
