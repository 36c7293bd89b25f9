"""Exact quantiles and Kolmogorov-Smirnov (KS) statistics without a global sort.

Both depend on the ranks of only a few values. The first pass counts values in coarse histogram
cells, using partial aggregation before the shuffle. Cumulative sums identify the cells that may
contain the result, and a second pass ranks individual values in those cells only. Cells too large
for one task are subdivided first. A window therefore never spans more than the cells of one group
or the values of one small cell, regardless of group size or the number of ties.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gustline.functions.numeric import DOUBLE_BITS, round_to_significant_bits
from gustline.functions.sql import (
    any_of,
    double_literal,
    extend,
    null_as_false,
    comma_join,
    summarize,
    union_all,
)
from gustline.operators.joins import Summary, row_size_expr
from gustline.sources.scratch import materialize_with_metrics, pin

MAX_CELL_ROWS = 2_000_000
INITIAL_BITS = 8
REFINEMENT_BITS = 12
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def build_ranked_cells(
    values: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    should_refine: Callable[[str], str],
    bits: int = INITIAL_BITS,
) -> DataFrame:
    """Bin each group's finite `value`s into cells, refining selected cells to one distinct value.

    A cell spans `low` to `high`. For each weight column w, it has its own sum `w`, the sum over
    lower cells `w_below` and the group total `w_total`. `should_refine` takes a window spec over
    sibling cells and returns a SQL predicate on these columns. `bits` sets the initial precision.
    """
    rank_columns = [f"{w}_{suffix}" for w in weights for suffix in ("below", "total")]
    output_columns = [*keys, "low", "high", *weights, *rank_columns]
    path, finalized_dfs = list(keys), []
    while True:
        cell_column = f"cell_{len(finalized_dfs)}"
        sibling_window = f"PARTITION BY {comma_join(path)}"
        path = [*path, cell_column]
        values = extend(
            values, **{cell_column: round_to_significant_bits("value", bits)}
        )
        cells_df = _count_cells(
            values, path, weights, inherited=rank_columns if finalized_dfs else []
        )
        if bits >= DOUBLE_BITS:
            return union_all(*finalized_dfs, cells_df.select(output_columns))

        cells_df = extend(
            cells_df,
            group_rows=" + ".join(weights),
            is_open=null_as_false(f"low < high AND {should_refine(sibling_window)}"),
        )
        cells_df, metrics = materialize_with_metrics(
            pin,
            cells_df,
            fullest="max(if(is_open, group_rows, 0))",
            n_bytes=f"sum(if(is_open, {row_size_expr(cells_df)}, 0))",
        )
        finalized_dfs.append(cells_df.filter("NOT is_open").select(output_columns))
        if not metrics["fullest"]:
            return union_all(*finalized_dfs)

        candidate_cells_df = cells_df.filter("is_open").select(
            *path, *rank_columns, "group_rows"
        )
        values = values.select(*path, "value", *weights)
        values = Summary(candidate_cells_df, path, metrics["n_bytes"]).join_to(values)
        bits = (
            DOUBLE_BITS
            if metrics["fullest"] <= MAX_CELL_ROWS
            else bits + REFINEMENT_BITS
        )


def _count_cells(
    values: DataFrame,
    path: Sequence[str],
    weights: Sequence[str],
    inherited: Sequence[str],
) -> DataFrame:
    """Sum the weights per cell and compute cumulative ranks, offset by the parent cell's ranks."""
    sum_exprs = {w: f"sum({w})" for w in weights}
    cells_df = summarize(
        values, [*path, *inherited], low="min(value)", high="max(value)", **sum_exprs
    )
    *parent_keys, cell_column = path
    window_prefix = f"PARTITION BY {comma_join(parent_keys)} ORDER BY {cell_column} ROWS BETWEEN UNBOUNDED PRECEDING"
    rank_exprs = {}
    for w in weights:
        preceding_sum = f"sum({w}) OVER ({window_prefix} AND CURRENT ROW) - {w}"
        if inherited:
            rank_exprs[f"{w}_below"] = f"{w}_below + {preceding_sum}"
        else:
            rank_exprs[f"{w}_below"] = preceding_sum
            rank_exprs[f"{w}_total"] = (
                f"sum({w}) OVER ({window_prefix} AND UNBOUNDED FOLLOWING)"
            )
    return extend(cells_df, **rank_exprs)


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: dict[str, float],
    bits: int = INITIAL_BITS,
) -> DataFrame:
    """Return `n_values` and one column per quantile of the finite `value`s for each key.

    Quantile q is interpolated linearly at position (n-1)*q of the sorted values.
    """

    def contains_rank(rank: str) -> str:
        return f"(n_below <= {rank} AND {rank} < n_below + n)"

    rank_conditions, quantile_exprs = [], {}
    for name, q in quantiles.items():
        position = f"((n_total - 1) * {double_literal(q)})"
        has_lower = contains_rank(f"floor({position})")
        has_upper = contains_rank(f"ceil({position})")
        rank_conditions += [has_lower, has_upper]
        low = f"max(if({has_lower}, low, NULL))"
        high = f"max(if({has_upper}, low, NULL))"
        quantile_exprs[name] = (
            f"{low} + ({high} - {low}) * max({position} - floor({position}))"
        )

    weighted_df = values.selectExpr(*keys, "value", "1L AS n")
    cells_df = build_ranked_cells(
        weighted_df, keys, ["n"], lambda _: any_of(rank_conditions), bits
    )
    return summarize(
        cells_df.filter(any_of(rank_conditions)),
        keys,
        n_values="max(n_total)",
        **quantile_exprs,
    )


def exact_ks_statistics(
    values: DataFrame,
    keys: Sequence[str],
    baseline: str,
    others: Sequence[str],
    max_rows: float = math.inf,
) -> DataFrame:
    """Compute the exact KS statistic between `baseline` and each sample in `others`, per key.

    Each sample is a weight column alongside the finite `value`s. The result has each sample's size
    under its name and the statistic in `<other>_gap`, which is null if either sample is empty. A
    cell is refined only if the CDF distance within it could exceed the maximum at cell boundaries.
    If `max_rows`, an upper bound on group size, is at most `MAX_CELL_ROWS`, ranking takes one pass.
    """

    def cdf_start(sample: str) -> str:
        return f"try_divide({sample}_below, {sample}_total)"

    def cdf_end(sample: str) -> str:
        return f"try_divide({sample}_below + {sample}, {sample}_total)"

    def cdf_distance(other: str) -> str:
        return f"abs({cdf_end(baseline)} - {cdf_end(other)})"

    def may_contain_maximum(sibling_window: str) -> str:
        return any_of(
            f"greatest({cdf_end(baseline)} - {cdf_start(other)}, {cdf_end(other)} - {cdf_start(baseline)})"
            f" > max({cdf_distance(other)}) OVER ({sibling_window})"
            for other in others
        )

    samples = [baseline, *others]
    bits = DOUBLE_BITS if max_rows <= MAX_CELL_ROWS else INITIAL_BITS
    return summarize(
        build_ranked_cells(values, keys, samples, may_contain_maximum, bits),
        keys,
        **{sample: f"max({sample}_total)" for sample in samples},
        **{f"{other}_gap": f"max({cdf_distance(other)})" for other in others},
    )
