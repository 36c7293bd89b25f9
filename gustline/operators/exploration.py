"""Aggregations for exploratory charts. Output size depends on the chart, not on the input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.functions.numeric import (
    all_finite,
    histogram_upper_bound,
    histogram_lower_bound,
    bin_index,
    finite_or_null,
    is_finite,
)
from gustline.functions.sql import double_literal, extend, summarize, union_all
from gustline.functions.statistics import is_constant, pearson
from gustline.operators.reshape import (
    feature_numbers_to_names,
    feature_names_to_numbers,
    column_statistics,
    feature_name_expr,
    melt_finite,
    melt,
    add_placeholder_row,
    join_feature_stats,
)
from gustline.sources.scratch import pin

# Bin width in bandwidths. Each bin is reduced to its mean; the error is second order in the width.
KERNEL_STEP = 1 / 64
# Kernel cutoff in bandwidths. Beyond it, the weight is less than 3e-18 of the peak.
KERNEL_RADIUS = 9


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram over each column's finite range, including empty bins."""

    def bound_exprs(name: str) -> dict[str, str]:
        return {
            "low": histogram_lower_bound(finite_or_null(name)),
            "high": histogram_upper_bound(finite_or_null(name)),
        }

    bounds = feature_names_to_numbers(
        column_statistics(df, [], columns, bound_exprs), columns
    )
    values = join_feature_stats(melt_finite(df, [], columns), bounds)
    binned = extend(values, bin_no=bin_index("value", "low", "high", bins))
    counts = summarize(binned, [*bounds.columns, "bin_no"], n="count(*)")
    count_maps = summarize(
        counts, bounds.columns, n="map_from_entries(collect_list(struct(bin_no, n)))"
    )
    all_bins = extend(
        feature_numbers_to_names(count_maps, columns),
        bin_no=f"explode(sequence(0, {bins - 1}))",
    )
    return all_bins.selectExpr(
        "feature",
        "bin_no",
        f"low + bin_no * ((high - low) / {bins}) AS bin_low",
        f"(high - low) / {bins} AS bin_width",
        "coalesce(n[bin_no], 0) AS n_values",
    )


def estimate_densities(
    df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Estimate the Gaussian kernel density of each non-constant column at evenly spaced points.

    The bandwidth follows Scott's rule. Values are first aggregated into narrow bins, so the kernel
    is evaluated per bin and nearby grid point rather than per row.
    """

    def agg_exprs(name: str) -> dict[str, str]:
        x = finite_or_null(name)
        return {
            "n_values": f"count({x})",
            "low": f"min({x})",
            "span": f"max({x}) - min({x})",
            "bandwidth": f"stddev_samp({x}) * pow(count({x}), -0.2D)",
        }

    stats = feature_names_to_numbers(
        column_statistics(df, [], columns, agg_exprs), columns
    )
    stats = pin(stats.filter("span > 0 AND bandwidth > 0"))
    values = join_feature_stats(melt_finite(df, [], columns), stats)
    binned = extend(
        values,
        bin_no=f"floor((value - low) / (bandwidth * {double_literal(KERNEL_STEP)}))",
    )
    bin_weights = summarize(
        binned, ["feature_no", "bin_no"], mass="count(*)", centre="avg(value - low)"
    )

    last_idx = n_points - 1
    radius = f"{KERNEL_RADIUS} * bandwidth"
    nearby_points = (
        f"sequence(greatest(0, floor((centre - {radius}) / span * {last_idx})),"
        f" least({last_idx}, ceil((centre + {radius}) / span * {last_idx})))"
    )
    kernels = extend(
        join_feature_stats(bin_weights, stats), point_no=f"explode({nearby_points})"
    )
    grid = extend(stats, point_no=f"explode(sequence(0L, {last_idx}))")
    distance = f"(point_no * span / {last_idx} - centre) / bandwidth"
    norm_factor = f"n_values * bandwidth * {double_literal(math.sqrt(2 * math.pi))}"
    densities = summarize(
        extend(union_all(kernels, grid), point_no="int(point_no)"),
        ["feature_no", "point_no"],
        x_value=f"max(low + point_no * span / {last_idx})",
        density=f"coalesce(sum(mass * exp(-pow({distance}, 2) / 2) / ({norm_factor})), 0D)",
    )
    return feature_numbers_to_names(densities, columns)


def compute_scatter_grids(
    df: DataFrame, columns: Sequence[str], target: str, bins: int = 100
) -> DataFrame:
    """Bin each column against the target on a `bins` by `bins` grid, omitting empty cells."""
    labelled = extend(df.filter(is_finite(target)), power=f"double({target})")

    def bound_exprs(name: str) -> dict[str, str]:
        power = f"if({is_finite(name)}, power, NULL)"
        return {
            "low": histogram_lower_bound(finite_or_null(name)),
            "high": histogram_upper_bound(finite_or_null(name)),
            "power_low": histogram_lower_bound(power),
            "power_high": histogram_upper_bound(power),
        }

    bounds = feature_names_to_numbers(
        column_statistics(labelled, [], columns, bound_exprs), columns
    )
    binned = extend(
        join_feature_stats(melt_finite(labelled, ["power"], columns), bounds),
        feature_bin=bin_index("value", "low", "high", bins),
        power_bin=bin_index("power", "power_low", "power_high", bins),
    )
    cells = summarize(
        binned,
        ["feature_no", "feature_bin", "power_bin"],
        n_rows="count(*)",
        mean_feature="avg(value)",
        mean_power="avg(power)",
    )
    return feature_numbers_to_names(cells, columns)


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations over the rows where both columns are finite.

    The upper triangle is computed and then mirrored, so the matrix is exactly symmetric.
    """
    melted = melt(
        add_placeholder_row(df, **dict.fromkeys(columns, "NULL")), columns, columns
    )
    pairs = melt(
        melted.withColumnsRenamed({"feature_no": "a", "value": "x"}),
        ["a", "x"],
        columns,
    )
    both_finite = all_finite(["x", "value"])
    points = extend(
        pairs,
        b="feature_no",
        x=f"if({both_finite}, x, NULL)",
        y=f"if({both_finite}, value, NULL)",
    )
    upper_triangle = summarize(
        points.filter("a <= b"), ["a", "b"], n_pairs="count(x)", r=pearson("x", "y")
    )
    mirrored = extend(
        upper_triangle, pair="explode(array_distinct(array(array(a, b), array(b, a))))"
    )
    return mirrored.selectExpr(
        f"{feature_name_expr('pair[0]', columns)} AS feature_a",
        f"{feature_name_expr('pair[1]', columns)} AS feature_b",
        "n_pairs",
        "if(a = b, sign(r), r) AS pearson_r",
    )


def fit_layout_regressions(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a least-squares regression of `y` on `x` per layout and compute their correlation."""

    def handle_constant_columns(estimate: str, fallback: str) -> str:
        return (
            f"if({is_constant(x)}, NULL, if({is_constant(y)}, {fallback}, {estimate}))"
        )

    slope = f"try_divide(covar_pop({x}, {y}), var_pop({x}))"
    return summarize(
        df.filter(all_finite([x, y])),
        ["layout_id"],
        n_rows="count(*)",
        slope=handle_constant_columns(slope, "0D"),
        intercept=handle_constant_columns(
            f"avg({y}) - {slope} * avg({x})", f"min({y})"
        ),
        pearson_r=pearson(x, y),
    )
