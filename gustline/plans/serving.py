"""Jobs that score captured requests, batch inputs and power curves with the champion model."""

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import INPUT_COLUMNS, PREDICTION_COLUMN
from gustline.errors import SPARK_ERRORS
from gustline.functions.model import Model
from gustline.operators import prediction_log, requests, scoring
from gustline.plans.policy import log, fail_or_warn
from gustline.settings import DEFAULTS, Settings
from gustline.sources.log_files import append_entries, served_log_path
from gustline.sources.models import ModelRegistry
from gustline.sources.schemas import TABLE_SCHEMAS
from gustline.sources.scratch import materialize_with_metrics
from gustline.sources.store import Output
from gustline.sources.tables import (
    find_table,
    create_local_dataframe,
    read_table,
    spread,
)

FARM_CONFIG_COLUMNS = [name for name in INPUT_COLUMNS if name != "wind_speed"]


def _load_champion(spark: SparkSession, data_dir: str, out_dir: str | None) -> Model:
    return ModelRegistry(data_dir, Output(spark, out_dir)).champion()


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "api_requests"), requests.distinct_calls)


def serve_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score captured prediction requests as the service would, and log the predictions.

    A request is rejected if any of its records is invalid. Responses are persisted before the log
    is written, so they survive a logging failure. Records already in the log are not logged again.
    """
    out = Output(spark, out_dir)
    champion = _load_champion(spark, data_dir, out_dir)
    requests_df = _read_requests(spark, data_dir)
    responses_df = out.publish(
        "answers", requests.score_requests(requests_df, champion, settings.serving)
    )
    scored_df = responses_df.selectExpr(*requests.REQUEST_COLUMNS, "inline(records)")
    entries_df = prediction_log.build_log_entries(scored_df, champion)
    try:
        append_entries(entries_df, served_log_path(out))
    except SPARK_ERRORS as error:
        log.warning("The predictions could not be logged: %s", error)
    return requests.build_responses(responses_df, champion)


def validate_request_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the validation errors in prediction requests by record, field and rule."""
    return requests.find_request_violations(
        _read_requests(spark, data_dir), settings.serving
    )


def serving_feature_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the feature vector of each logged request in the champion model's feature order."""
    champion = _load_champion(spark, data_dir, out_dir)
    entries_df = scoring.with_feature_vector(
        read_table(spark, data_dir, "prediction_log"), champion
    )
    return entries_df.selectExpr(
        "entry_id", f"{champion.version_no}L AS version_no", "feature_vector"
    )


def bulk_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Batch score the model inputs, returning predictions in kW, MW and kW per turbine.

    Rows that the service would reject are written to `unscored_rows` with their rejection reasons.
    """
    out = Output(spark, out_dir)
    champion = _load_champion(spark, data_dir, out_dir)
    inputs_df = read_table(spark, data_dir, "model_inputs")
    _, rejection_metrics = materialize_with_metrics(
        lambda invalid_df: out.publish("unscored_rows", invalid_df),
        requests.invalid_inputs(inputs_df, settings.serving),
        n="count(*)",
    )
    fail_or_warn(rejection_metrics["n"], "Rows that cannot be scored", settings)
    scored_df = scoring.score(
        requests.valid_inputs(inputs_df, settings.serving), champion
    )
    return scoring.with_reporting_units(scored_df).selectExpr(
        "row_id",
        f"{champion.version_no}L AS version_no",
        PREDICTION_COLUMN,
        "prediction_mw",
        "kw_per_turbine",
    )


def power_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the power curve from 0 to 25 m/s for each requested farm configuration."""
    requests_df = requests.single_record_requests(
        _read_requests(spark, data_dir), settings.serving
    )
    farm_configs_df = requests_df.select(FARM_CONFIG_COLUMNS).distinct()
    curves_df = scoring.compute_power_curves(
        farm_configs_df, FARM_CONFIG_COLUMNS, _load_champion(spark, data_dir, out_dir)
    )
    return curves_df.selectExpr(
        "wind_direction",
        "turbulence_intensity",
        "try_cast(num_turbines AS bigint) AS num_turbines",
        "wind_speed",
        PREDICTION_COLUMN,
    )


def power_curve_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute power curve KPIs for each single-record request.

    The KPIs are peak power, power at the requested wind speed, cut-in speed and capacity factor.
    """
    requests_df = requests.single_record_requests(
        _read_requests(spark, data_dir), settings.serving
    )
    return scoring.curve_kpis(requests_df, _load_champion(spark, data_dir, out_dir))


def promote_champion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version_no: int | None = None,
) -> DataFrame:
    """Promote the latest or given model version and compare old and new scores on logged traffic.

    Subsequent jobs with the same `out_dir` load the new champion. The result is empty if there is
    no previous champion or no log archive to compare against.
    """
    registry = ModelRegistry(data_dir, Output(spark, out_dir))
    old_champion = registry.find_champion()
    if old_champion is None or find_table(spark, data_dir, "prediction_log") is None:
        traffic_df = create_local_dataframe(spark, [], TABLE_SCHEMAS["prediction_log"])
    else:
        traffic_df = read_table(spark, data_dir, "prediction_log")
    registry.promote(registry.newest_version_no() if version_no is None else version_no)
    new_champion = registry.champion()
    return scoring.daily_score_change(
        traffic_df, old_champion or new_champion, new_champion
    )
