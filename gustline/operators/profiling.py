"""Column profiling: summary statistics, quartiles, outliers and fingerprints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.functions.numeric import (
    finite_or_null,
    is_finite,
    is_infinite,
    is_missing,
)
from gustline.functions.sql import extend, comma_join, quoted, summarize
from gustline.functions.statistics import content_digest, population_std, sample_std
from gustline.operators.joins import join_group_summary
from gustline.operators.order_statistics import QUARTILES, exact_quantiles
from gustline.operators.reshape import (
    feature_numbers_to_names,
    column_statistics,
    melt_finite,
    melt,
    join_feature_stats,
)
from gustline.settings import FeatureSpec, digest

OUTER_QUARTILES = {"q1": 0.25, "q3": 0.75}

# Tukey's fences.
LOW_FENCE = "(q1 - 1.5D * (q3 - q1))"
HIGH_FENCE = "(q3 + 1.5D * (q3 - q1))"
IS_OUTLIER = f"(value < {LOW_FENCE} OR value > {HIGH_FENCE})"

# When grouping by layout, a coarse first pass keeps the cell count well below the row count.
PER_LAYOUT_BITS = 3


def profile(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], **group_aggs: str
) -> DataFrame:
    """Profile the finite values per key and column in one pass. Supports streaming DataFrames."""

    def build_stat_exprs(column: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "n_missing": f"count(*) - count({column})",
            "n_zero": f"count_if({column} = 0)",
            "zero_pct": f"100 * count_if({column} = 0) / count(*)",
            "mean_value": f"avg({column})",
            "std_value": population_std(column),
            "min_value": f"min({column})",
            "max_value": f"max({column})",
        }

    values = extend(rows, **{name: finite_or_null(name) for name in columns})
    return column_statistics(values, keys, columns, build_stat_exprs, **group_aggs)


def fingerprint_hashes(spec: FeatureSpec) -> dict[str, str]:
    """Build aggregate expressions that hash the measures and `spec` to detect any changed value."""
    measures = [f"double({name})" for name in spec.measures]
    return {"data_hash": content_digest(measures), "spec_hash": quoted(digest(spec))}


def fingerprints(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    return summarize(rows, ["split"], n_rows="count(*)", **fingerprint_hashes(spec))


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per column."""

    def build_stat_exprs(column: str) -> dict[str, str]:
        finite_expr = finite_or_null(column)
        return {
            "n_values": f"count({finite_expr})",
            "n_missing": f"count_if({is_missing(column)})",
            "n_infinite": f"count_if({is_infinite(column)})",
            "mean_value": f"avg({finite_expr})",
            "std_value": sample_std(finite_expr),
            "min_value": f"min({finite_expr})",
            "max_value": f"max({finite_expr})",
        }

    stats_df = column_statistics(rows, [], columns, build_stat_exprs)
    quartiles_df = exact_quantiles(
        melt_finite(rows, [], columns), ["feature_no"], QUARTILES
    )
    summary_df = join_feature_stats(
        stats_df,
        feature_numbers_to_names(quartiles_df.drop("n_values"), columns),
        "left",
    )
    return summary_df.select(*stats_df.columns[:-1], *QUARTILES, "max_value")


def estimated_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: dict[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max of `value` per key.

    Uses a mergeable sketch with half of `rank_error`, leaving room for rounding to integer ranks.
    """
    probabilities = comma_join(f"{q}D" for q in quantiles.values())
    percentiles_expr = (
        f"percentile_approx(value, array({probabilities}), {round(2 / rank_error)})"
    )
    return summarize(
        values,
        keys,
        n_values="count(*)",
        min_value="min(value)",
        **{name: f"{percentiles_expr}[{i}]" for i, name in enumerate(quantiles)},
        max_value="max(value)",
    )


def compute_outlier_shares(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rank_error: float | None = None,
) -> DataFrame:
    """Compute Tukey outlier rates per key and column. Exact unless `rank_error` is set."""
    group_keys = [*keys, "feature_no"]
    values = melt_finite(rows, keys, columns)
    if rank_error is None:
        quartiles_df = exact_quantiles(values, group_keys, OUTER_QUARTILES)
    else:
        quartiles_df = estimated_quantiles(
            values, group_keys, OUTER_QUARTILES, rank_error
        )
    quartiles_df = quartiles_df.selectExpr(
        *group_keys, "q1", "q3", "n_values AS group_rows"
    )
    melted_df = extend(melt(rows, keys, columns), value=finite_or_null("value"))
    shares_df = summarize(
        join_group_summary(melted_df, quartiles_df, group_keys, "left"),
        group_keys,
        n_rows="count(*)",
        n_values="count(value)",
        q1="max(q1)",
        q3="max(q3)",
        n_outliers=f"count_if({IS_OUTLIER})",
        outlier_share=f"count_if({IS_OUTLIER}) / count(*)",
    )
    return feature_numbers_to_names(shares_df, columns)


def select_layout_values(rows: DataFrame, column: str) -> DataFrame:
    """Select `layout_id` and the finite values of `column`, aliased as `value`."""
    return rows.filter(is_finite(column)).selectExpr(
        "layout_id", f"double({column}) AS value"
    )


def compute_box_plot_stats(rows: DataFrame, column: str) -> DataFrame:
    """Compute exact quartiles, whiskers (most extreme non-outliers) and outlier counts per layout."""
    values = select_layout_values(rows, column)
    quartiles_df = exact_quantiles(values, ["layout_id"], QUARTILES, PER_LAYOUT_BITS)
    return summarize(
        join_group_summary(
            values,
            quartiles_df.withColumnRenamed("n_values", "group_rows"),
            ["layout_id"],
        ),
        ["layout_id"],
        n_values="count(*)",
        whisker_low=f"min(if(value >= {LOW_FENCE}, least(value, q1), q1))",
        **{name: f"max({name})" for name in QUARTILES},
        whisker_high=f"max(if(value <= {HIGH_FENCE}, greatest(value, q3), q3))",
        n_outliers=f"count_if({IS_OUTLIER})",
    )
