"""Model evaluation on DataFrames with `actual_kw` and unclipped `predicted_kw` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.columns import CANDIDATE_MODELS
from gustline.functions.numeric import (
    all_finite,
    histogram_upper_bound,
    histogram_lower_bound,
    bin_index,
    is_finite,
)
from gustline.functions.sql import (
    double_literal,
    extend,
    null_as_false,
    comma_join,
    position_in,
    summarize,
)
from gustline.functions.statistics import is_constant, population_std
from gustline.operators.joins import join_group_summary
from gustline.settings import Promotion

# Keeps SMAPE at 0 when actual and predicted power are both 0.
SMAPE_EPSILON = 1e-8

EXTREME_DEVIATIONS = 3
MAX_EXTREME_PERCENT = 1

# Validation scores that agree to this many decimals count as a tie.
TIE_DECIMALS = 9


def metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute error metrics per key, clipping negative predictions to 0 to match serving.

    All metrics of a group are null if any of its values is NaN or infinite.
    """
    errors = extend(
        predictions,
        y="double(actual_kw)",
        p="greatest(predicted_kw, 0D)",
        e="double(actual_kw) - greatest(predicted_kw, 0D)",
    )
    metric_exprs = {
        "rmse": "sqrt(avg(e * e))",
        "mae": "avg(abs(e))",
        "mean_residual": "avg(e)",
        "std_residual": population_std("e"),
        "smape": f"100 * avg(2 * abs(e) / (abs(y) + p + {double_literal(SMAPE_EPSILON)}))",
        "r2": f"""CASE WHEN count(*) = 1 THEN NULL
                       WHEN {is_constant("y")} THEN if(max(abs(e)) = 0, 1D, 0D)
                       ELSE 1 - try_divide(avg(e * e), var_pop(y)) END""",
    }
    is_valid = f"bool_and({all_finite(['actual_kw', 'predicted_kw'])})"
    return summarize(
        errors,
        keys,
        n_rows="count(*)",
        n_negative="count_if(predicted_kw < 0)",
        **{
            name: f"if({is_valid}, {expr}, NULL)" for name, expr in metric_exprs.items()
        },
    )


def meets_gate(r2: str, smape: str, settings: Promotion) -> str:
    """Build the promotion predicate. SMAPE catches low-power errors that barely move R-squared."""
    return null_as_false(
        f"{r2} >= {double_literal(settings.min_r2)} AND {smape} <= {double_literal(settings.max_smape)}"
    )


def _with_residual(predictions: DataFrame) -> DataFrame:
    return extend(predictions, residual="double(actual_kw) - predicted_kw")


def run_sanity_checks(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count NaN or negative predictions and residuals beyond three standard deviations, per key."""
    rows = _with_residual(predictions)
    std_expr = (
        f"if(bool_and({is_finite('residual')}), {population_std('residual')}, NULL)"
    )
    group_stats = summarize(rows, keys, group_rows="count(*)", deviation=std_expr)
    counts = summarize(
        join_group_summary(rows, group_stats, keys),
        keys,
        n_rows="count(*)",
        n_nan="count_if(isnan(predicted_kw))",
        n_negative="count_if(predicted_kw < 0)",
        n_extreme=f"count_if(abs(residual) > {EXTREME_DEVIATIONS} * deviation)",
    )
    too_many_outliers = f"100 * n_extreme > {MAX_EXTREME_PERCENT} * n_rows"
    return extend(
        counts,
        too_many_extreme=too_many_outliers,
        has_issues=f"n_nan > 0 OR n_negative > 0 OR {too_many_outliers}",
    )


def _assign_bins(
    rows: DataFrame, keys: Sequence[str], column: str, bins: int
) -> DataFrame:
    """Add each row's `bin_no` for `column`, along with its group's `low` and `high` bounds."""
    bound_exprs = {
        "low": histogram_lower_bound(column),
        "high": histogram_upper_bound(column),
    }
    bounds = summarize(rows, keys, group_rows="count(*)", **bound_exprs)
    return extend(
        join_group_summary(rows, bounds, keys),
        bin_no=bin_index(column, "low", "high", bins),
    )


def bin_residuals(
    predictions: DataFrame, keys: Sequence[str], bins: int = 50
) -> DataFrame:
    """Compute a histogram of finite residuals per key, omitting empty bins."""
    rows = (
        _with_residual(predictions)
        .filter(is_finite("residual"))
        .select(*keys, "residual")
    )
    width = f"max((high - low) / {bins})"
    return summarize(
        _assign_bins(rows, keys, "residual", bins),
        [*keys, "bin_no"],
        bin_low=f"max(low) + bin_no * {width}",
        bin_width=width,
        n_rows="count(*)",
    )


def bin_predictions(
    predictions: DataFrame, keys: Sequence[str], bins: int = 50
) -> DataFrame:
    """Compute mean actual power and the residual range per key and non-empty prediction bin."""
    rows = _with_residual(predictions.filter(all_finite(["actual_kw", "predicted_kw"])))
    return summarize(
        _assign_bins(rows, keys, "predicted_kw", bins),
        [*keys, "bin_no"],
        n_rows="count(*)",
        mean_predicted_kw="avg(predicted_kw)",
        mean_actual_kw="avg(actual_kw)",
        min_residual="min(residual)",
        max_residual="max(residual)",
    )


def scorecards(
    split_metrics: DataFrame, keys: Sequence[str], settings: Promotion
) -> DataFrame:
    """Pivot per-split `metrics` into one row per key and model, and flag overfitting."""

    def metric_expr(split: str, metric: str) -> str:
        return f"max(if(split = '{split}', {metric}, NULL))"

    r2_gap = f"{metric_expr('train', 'r2')} - {metric_expr('validation', 'r2')}"
    return summarize(
        split_metrics,
        [*keys, "model_name"],
        train_r2=metric_expr("train", "r2"),
        val_r2=metric_expr("validation", "r2"),
        val_smape=metric_expr("validation", "smape"),
        test_r2=metric_expr("test", "r2"),
        test_rmse=metric_expr("test", "rmse"),
        overfit_gap=r2_gap,
        overfit=null_as_false(f"{r2_gap} > {double_literal(settings.max_overfit_gap)}"),
        meets_gate=meets_gate(
            metric_expr("validation", "r2"),
            metric_expr("validation", "smape"),
            settings,
        ),
    )


def rank_models(scorecard_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each model's rank within its key as `place`, or null if it has no validation score."""
    complexity_rank = position_in("model_name", CANDIDATE_MODELS)
    order = f"round(val_r2, {TIE_DECIMALS}) DESC NULLS LAST, {complexity_rank}"
    rank_expr = f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY {order})"
    return extend(scorecard_df, place=f"if(val_r2 IS NULL, NULL, {rank_expr})")


def select_best_models(scorecard_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's best model (null if none has a score) and whether it `passed` the gate."""

    def best_model_expr(column: str) -> str:
        return f"max(if(place = 1, {column}, NULL))"

    return summarize(
        rank_models(scorecard_df, keys),
        keys,
        best_model=best_model_expr("model_name"),
        val_r2=best_model_expr("val_r2"),
        val_smape=best_model_expr("val_smape"),
        passed=null_as_false(best_model_expr("meets_gate")),
    )
