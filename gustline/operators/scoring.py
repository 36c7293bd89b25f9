"""Scoring with stored models. All row-level transformations support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from gustline.columns import INPUT_COLUMNS, LABEL_COLUMN, PREDICTION_COLUMN
from gustline.functions.features import feature_exprs
from gustline.functions.model import Model
from gustline.functions.numeric import (
    all_finite,
    clamp_non_negative,
    round_two_decimals,
)
from gustline.functions.sql import (
    extend,
    comma_join,
    quoted,
    explode_records,
    summarize,
)

KILOWATTS_PER_MEGAWATT = 1000

# A power curve runs from 0 to 25 m/s in steps of 0.5.
CURVE_POINTS = 51
POINTS_PER_SPEED_UNIT = 2


def model_features(rows: DataFrame, model: Model) -> list[str]:
    """Return the feature expressions in the order the model expects.

    If a feature cannot be derived, raise an error that names it.
    """
    return feature_exprs(model.feature_names, rows.columns)


def raw_prediction(rows: DataFrame, model: Model) -> Column:
    return model.output(model_features(rows, model))


def with_predictions(rows: DataFrame, **models: Model) -> DataFrame:
    """Add a prediction column per keyword argument, clipped at zero and rounded to two decimals."""
    predictions_df = rows.withColumns(
        {name: raw_prediction(rows, model) for name, model in models.items()}
    )
    return extend(
        predictions_df,
        **{name: round_two_decimals(clamp_non_negative(name)) for name in models},
    )


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Add the model's prediction as `prediction_kw`."""
    return with_predictions(rows, **{PREDICTION_COLUMN: model})


def with_reporting_units(scored_df: DataFrame) -> DataFrame:
    return extend(
        scored_df,
        prediction_mw=f"{PREDICTION_COLUMN} / {KILOWATTS_PER_MEGAWATT}",
        kw_per_turbine=f"try_divide({PREDICTION_COLUMN}, num_turbines)",
    )


def with_feature_vector(rows: DataFrame, model: Model) -> DataFrame:
    """Filter to rows with finite inputs and add the model's `feature_vector`."""
    vector_expr = (
        f"array({comma_join(feature_exprs(model.feature_names, INPUT_COLUMNS))})"
    )
    return extend(rows.filter(all_finite(INPUT_COLUMNS)), feature_vector=vector_expr)


def score_candidates(labelled_df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row per labelled row and model, with `actual_kw` and the unclipped `predicted_kw`.

    All models are evaluated in a single pass over the data.
    """
    predictions = {
        f"output_{i}": raw_prediction(labelled_df, model)
        for i, model in enumerate(models)
    }
    records = [
        {
            "model_name": quoted(model.name),
            "version_no": f"bigint({'NULL' if model.version_no is None else model.version_no})",
            "predicted_kw": column,
        }
        for model, column in zip(models, predictions)
    ]
    return labelled_df.withColumns(predictions).selectExpr(
        *labelled_df.columns,
        f"double({LABEL_COLUMN}) AS actual_kw",
        explode_records(records),
    )


def daily_score_change(
    log_df: DataFrame, old_model: Model, new_model: Model
) -> DataFrame:
    """Score logged traffic with two model versions and compare their predictions per day."""
    inputs_df = log_df.filter(all_finite(INPUT_COLUMNS)).selectExpr(
        "date(logged_at) AS log_date", *INPUT_COLUMNS
    )
    return summarize(
        with_predictions(inputs_df, old_kw=old_model, new_kw=new_model),
        ["log_date"],
        old_version=f"{old_model.version_no}L",
        new_version=f"{new_model.version_no}L",
        n_rows="count(*)",
        old_mean_kw="avg(old_kw)",
        new_mean_kw="avg(new_kw)",
        mean_abs_change_kw="avg(abs(new_kw - old_kw))",
    )


def compute_power_curves(
    farms_df: DataFrame, keys: Sequence[str], model: Model
) -> DataFrame:
    """Compute each row's power curve as one scored row per `point_no`. `keys` must be unique.

    Adaptive query execution sizes tasks by their input and cannot see that each row explodes
    into 51, so the input is repartitioned across all cores first.
    """
    repartitioned_df = farms_df.repartition(
        farms_df.sparkSession.sparkContext.defaultParallelism, *keys
    )
    points_df = extend(
        repartitioned_df, point_no=f"explode(sequence(0, {CURVE_POINTS - 1}))"
    )
    return score(
        extend(points_df, wind_speed=f"point_no / {POINTS_PER_SPEED_UNIT}"), model
    )


def curve_kpis(requests_df: DataFrame, model: Model) -> DataFrame:
    """Compute peak power, power at the requested speed, cut-in speed and capacity factor.

    Returns one row per `request_id`, which must be unique in the input.
    """
    curves_df = compute_power_curves(
        requests_df.withColumnRenamed("wind_speed", "asked"), ["request_id"], model
    )
    is_requested_speed = f"point_no = floor({POINTS_PER_SPEED_UNIT} * asked)"
    return summarize(
        curves_df,
        ["request_id"],
        peak_kw=f"max({PREDICTION_COLUMN})",
        at_speed_kw=f"max(if({is_requested_speed}, {PREDICTION_COLUMN}, 0D))",
        cut_in_speed=f"min(if({PREDICTION_COLUMN} > 0, wind_speed, NULL))",
        capacity_factor=f"coalesce(try_divide(100 * avg({PREDICTION_COLUMN}), max({PREDICTION_COLUMN})), 0D)",
    )
