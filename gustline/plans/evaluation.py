"""Jobs that evaluate candidate models from past training runs and registered model versions."""

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import INPUT_COLUMNS
from gustline.functions.model import Model
from gustline.functions.sql import extend, union_all
from gustline.operators import evaluation, pairing, scoring
from gustline.operators.ranking import number_rows
from gustline.plans.training import read_training_tables
from gustline.settings import DEFAULTS, Settings
from gustline.sources.models import ModelRegistry
from gustline.sources.scratch import pin
from gustline.sources.store import Output
from gustline.sources.tables import read_table

SPLIT_GROUP_KEYS = ["run_id", "model_name", "split"]


def _build_scorecards(predictions: DataFrame, settings: Settings) -> DataFrame:
    metrics = evaluation.metrics(predictions, SPLIT_GROUP_KEYS)
    return evaluation.scorecards(metrics, ["run_id"], settings.promotion)


def _score_labelled_rows(
    spark: SparkSession, data_dir: str, models: list[Model]
) -> DataFrame:
    valid_df = pairing.get_valid_labelled_rows(
        *read_training_tables(spark, data_dir), INPUT_COLUMNS
    )
    return scoring.score_candidates(valid_df, models)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error metrics of every candidate in every training run and split."""
    predictions = read_table(spark, data_dir, "candidate_predictions")
    return evaluation.metrics(predictions, SPLIT_GROUP_KEYS).drop("n_negative")


def prediction_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check unclipped predictions for NaN, negative values and too many extreme errors."""
    return evaluation.run_sanity_checks(
        read_table(spark, data_dir, "candidate_predictions"), SPLIT_GROUP_KEYS
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin residual histogram for every run, model and split."""
    return evaluation.bin_residuals(
        read_table(spark, data_dir, "candidate_predictions"), SPLIT_GROUP_KEYS
    )


def residuals_by_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual power and residuals by predicted power bin, to show a model's bias."""
    predictions = read_table(spark, data_dir, "candidate_predictions")
    return evaluation.bin_predictions(predictions, SPLIT_GROUP_KEYS)


def model_leaderboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the candidates of each run by validation score, and flag those that overfit."""
    scorecards = _build_scorecards(
        read_table(spark, data_dir, "candidate_predictions"), settings
    )
    return evaluation.rank_models(scorecards, ["run_id"]).drop(
        "val_smape", "test_rmse", "meets_gate"
    )


def champion_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply the promotion gate to each run's best model, and assign versions to the runs that pass.

    Passing runs are appended to the `registered_runs` table. A run that is already registered,
    by an earlier gate check or by training, keeps its version number.
    """
    registry = ModelRegistry(data_dir, Output(spark, out_dir))
    scorecards = _build_scorecards(
        read_table(spark, data_dir, "candidate_predictions"), settings
    )
    runs = pin(evaluation.select_best_models(scorecards, ["run_id"]))

    new_runs = registry.numbered(runs).filter("passed AND version_no IS NULL")
    numbered_runs, _ = number_rows(new_runs, ["run_id"])
    registry.runs.append(
        numbered_runs.selectExpr(
            "run_id",
            f"{registry.next_version_no()} + place - 1 AS version_no",
            "best_model AS model_name",
            "val_r2",
            "val_smape",
        )
    )
    versioned_runs = extend(
        registry.numbered(runs), new_version_no="if(passed, version_no, NULL)"
    )
    return versioned_runs.drop("version_no")


def backtest_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate every registered version on the current labelled data, to choose a champion.

    The versions are scored in batches of bounded size, with one pass over the rows per batch.
    """
    batch_metrics = []
    for models in ModelRegistry(data_dir, Output(spark, out_dir)).model_groups():
        batch_metrics[-1:] = map(pin, batch_metrics[-1:])
        predictions = _score_labelled_rows(spark, data_dir, models)
        batch_metrics.append(evaluation.metrics(predictions, ["version_no", "split"]))
    return union_all(*batch_metrics).drop("mean_residual", "std_residual")


def champion_error_by_layout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the champion's error metrics per split and layout, and check them against the gate."""
    champion = ModelRegistry(data_dir, Output(spark, out_dir)).champion()
    predictions = _score_labelled_rows(spark, data_dir, [champion])
    metrics = evaluation.metrics(predictions, ["split", "layout_id"]).select(
        "split", "layout_id", "n_rows", "mean_residual", "rmse", "smape", "r2"
    )
    return extend(
        metrics, meets_gate=evaluation.meets_gate("r2", "smape", settings.promotion)
    )
