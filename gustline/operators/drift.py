"""Drift: between the splits of a dataset, and between served traffic and the training baseline."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from gustline.columns import SPLITS
from gustline.functions.numeric import (
    finite_or_null,
    is_finite,
    is_infinite,
    is_missing,
    is_out_of_range,
)
from gustline.functions.sql import (
    any_of,
    double_literal,
    extend,
    null_as_false,
    comma_join,
    aliased_columns,
    quoted,
    explode_records,
    summarize,
    union_all,
)
from gustline.functions.statistics import ks_p_value
from gustline.operators.order_statistics import exact_ks_statistics, build_ranked_cells
from gustline.operators.reshape import (
    feature_numbers_to_names,
    feature_names_to_numbers,
    column_statistics,
    melt_finite,
    melt,
    add_placeholder_row,
    join_feature_stats,
)
from gustline.settings import Limits, Monitor
from gustline.sources.scratch import spool

# A test split that differs from train makes the final score meaningless, so it is the graver case.
ALERT_LEVELS = {"validation": "WARNING", "test": "CRITICAL"}

# The rows to set against a baseline: one table, or several by the name of their scope.
CurrentData = DataFrame | Mapping[str, DataFrame]


def _by_scope(current: CurrentData) -> Mapping[str, DataFrame]:
    return current if isinstance(current, Mapping) else {"current": current}


def _compute_ks_statistics(
    sides: DataFrame,
    columns: Sequence[str],
    base: str,
    others: Sequence[str],
    max_rows: float = math.inf,
) -> DataFrame:
    """`distribution_gaps` of every column, also of one without any finite value."""
    samples = [base, *others]
    weightless = dict.fromkeys([*columns, *samples], "0")
    values = melt_finite(add_placeholder_row(sides, **weightless), samples, columns)
    return feature_numbers_to_names(
        exact_ks_statistics(values, ["feature_no"], base, others, max_rows), columns
    )


def compare_splits(
    rows: DataFrame,
    columns: Sequence[str],
    alpha: float,
    max_rows: float = math.inf,
    check_splits: bool = True,
) -> DataFrame:
    """Per column, the Kolmogorov-Smirnov tests of validation and of test against train.

    There is nothing to compare, and no row, unless all three splits have rows. Finding that out
    takes a pass, so a caller that sees to it turns `check_splits` off. Knowing that there are at
    most `max_rows` can save another.
    """
    sides = extend(rows, **{split: f"int(split = '{split}')" for split in SPLITS})
    gaps = _compute_ks_statistics(sides, columns, "train", list(ALERT_LEVELS), max_rows)
    if check_splits:
        complete = " * ".join(f"max({split})" for split in SPLITS) + " = 1"
        gaps = gaps.filter(sides.selectExpr(complete).scalar())
    pairs = [
        {
            "other_split": quoted(split),
            "n_train": "train",
            "n_other": split,
            "ks_d": f"{split}_gap",
        }
        for split in ALERT_LEVELS
    ]
    tests = gaps.selectExpr("feature", explode_records(pairs))
    level = " ".join(
        f"WHEN '{split}' THEN '{level}'" for split, level in ALERT_LEVELS.items()
    )
    return extend(
        extend(tests, p_value=ks_p_value("ks_d", "n_train", "n_other")),
        is_similar=f"p_value > {double_literal(alpha)}",
        alert_level=f"if(p_value < {double_literal(alpha)}, CASE other_split {level} END, NULL)",
    )


def _with_drift_flag(gaps: DataFrame, rule: Monitor) -> DataFrame:
    tested = extend(gaps, p_value=ks_p_value("ks_d", "n_ref", "n_cur"))
    return extend(
        tested, drifted=null_as_false(f"p_value < {double_literal(rule.alpha)}")
    )


def compare_distributions(
    baseline: DataFrame, current: CurrentData, columns: Sequence[str], rule: Monitor
) -> DataFrame:
    """Per column, the exact two-sample Kolmogorov-Smirnov test over all finite values.

    Named scopes get a test each, with their `scope`, and share the passes over the baseline.
    """
    scopes = _by_scope(current)
    weights = {scope: f"n_cur_{no}" for no, scope in enumerate(scopes)}
    samples = {"n_ref": baseline} | {
        weights[scope]: rows for scope, rows in scopes.items()
    }
    sides = [
        rows.select(
            *columns, *aliased_columns(**{n: "1" if n == own else "0" for n in samples})
        )
        for own, rows in samples.items()
    ]
    gaps = _compute_ks_statistics(
        union_all(*sides), columns, "n_ref", list(weights.values())
    )
    pairs = [
        {"scope": quoted(s), "n_cur": n, "ks_d": f"{n}_gap"} for s, n in weights.items()
    ]
    tests = _with_drift_flag(
        gaps.selectExpr("feature", "n_ref", explode_records(pairs)), rule
    )
    return tests if isinstance(current, Mapping) else tests.drop("scope")


def _with_running_counts(
    steps: DataFrame, group: Sequence[str], order: str
) -> DataFrame:
    """Add `n_upto` and `n_total` to the counts `n` of a group's steps, whose number is bounded."""
    ordered = f"PARTITION BY {comma_join(group)} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING"
    return extend(
        steps,
        n_upto=f"sum(n) OVER ({ordered} AND CURRENT ROW)",
        n_total=f"sum(n) OVER ({ordered} AND UNBOUNDED FOLLOWING)",
    )


def _ks_statistic_expr(share_below: str, share_upto: str) -> str:
    """Aggregate over running counts: the greatest gap to the baseline, before or after any step."""
    before = f"abs(try_divide(n_upto - n, n_total) - {share_below})"
    after = f"abs(try_divide(n_upto, n_total) - {share_upto})"
    return f"max(greatest({before}, {after}))"


def compare_windows(
    baseline: DataFrame,
    windows: DataFrame,
    key: str,
    columns: Sequence[str],
    rule: Monitor,
) -> DataFrame:
    """The exact test of many windows, each of a bounded size, against one baseline of any size.

    The greatest gap lies just at or just before one of a window's values. So the baseline is not
    repeated per window: it is ranked once, at the values that occur in any window.
    """
    group = [key, "feature_no"]
    cells = extend(melt(windows, [key], columns), value=finite_or_null("value"))
    steps = spool(
        summarize(cells, [*group, "value"], n_entries="count(*)", n="count(value)")
    )
    values = union_all(
        extend(melt_finite(baseline, [], columns), ref="1", probes="0"),
        steps.filter("n > 0").selectExpr(
            "feature_no", "value", "0 AS ref", "1 AS probes"
        ),
    )
    ranks = build_ranked_cells(
        values, ["feature_no"], ["ref", "probes"], lambda _: "probes > 0"
    )
    ranks = ranks.filter("probes > 0").withColumnRenamed("low", "value")

    ranked = steps.join(ranks, ["feature_no", "value"], "left")
    shares = (
        "try_divide(ref_below, ref_total)",
        "try_divide(ref_below + ref, ref_total)",
    )
    gaps = summarize(
        _with_running_counts(ranked, group, "value"),
        group,
        n_ref="coalesce(max(ref_total), 0)",
        n_cur="sum(n)",
        ks_d=_ks_statistic_expr(*shares),
        few_rows=f"sum(n_entries) < {rule.min_rows}",
    )
    tested = _with_drift_flag(feature_numbers_to_names(gaps, columns), rule)
    return tested.select(
        key, "feature", "n_cur", "ks_d", "p_value", "drifted", "few_rows"
    )


def estimate_ks_statistics(
    baseline: DataFrame,
    current: DataFrame,
    key: str,
    columns: Sequence[str],
    error: float,
) -> DataFrame:
    """Per key and column, the Kolmogorov-Smirnov gap to the baseline within `error`, in one pass.

    The baseline shrinks to a sketch of evenly spaced quantiles, its marks. Their spacing and the
    sketch each move its distribution function by at most a quarter of `error`, ties included.
    Current values are counted exactly, by how many marks lie below and at them.
    """
    steps = math.ceil(math.log2(2 / error + 1))
    size = 2**steps - 1
    accuracy = math.ceil(4 / error)
    points = f"array({comma_join(f'{(no + 0.5) / size}D' for no in range(size))})"

    def sketch(name: str) -> dict[str, str]:
        x = finite_or_null(name)
        return {
            "n_ref": f"count({x})",
            "marks": f"percentile_approx({x}, {points}, {accuracy})",
        }

    values = join_feature_stats(
        extend(
            melt(current, [key], columns),
            value=finite_or_null("value"),
            below="0",
            upto="0",
        ),
        feature_names_to_numbers(
            column_statistics(baseline, [], columns, sketch), columns
        ),
    )
    # Two binary searches, unrolled so that they compile.
    for step in (2**power for power in reversed(range(steps))):
        values = extend(
            values,
            below=f"below + if(marks[below + {step - 1}] < value, {step}, 0)",
            upto=f"upto + if(marks[upto + {step - 1}] <= value, {step}, 0)",
        )

    group = [key, "feature_no", "n_ref"]
    counts = summarize(values, [*group, "below", "upto"], n="count(value)")
    gap = _ks_statistic_expr(f"below / {size}", f"upto / {size}")
    gaps = summarize(
        _with_running_counts(counts, group, "below, upto"),
        group,
        n_cur="sum(n)",
        ks_d=f"if(n_ref = 0, NULL, {gap})",
    )
    return feature_numbers_to_names(gaps, columns)


def compute_feature_means(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Per key and column: rows, finite values and their mean. Works on streams too."""

    def statistics(name: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "n": f"count({finite_or_null(name)})",
            "mean": f"avg({finite_or_null(name)})",
        }

    return column_statistics(rows, keys, columns, statistics)


def compute_mean_shifts(
    baseline_means: DataFrame, current_means: DataFrame, rule: Monitor
) -> DataFrame:
    """Set `feature_means` of current groups against the baseline's, in percent of the latter."""
    means = join_feature_stats(
        current_means.withColumnsRenamed({"n": "n_cur", "mean": "cur_mean"}),
        baseline_means.selectExpr("feature", "mean AS ref_mean"),
    )
    keys = current_means.columns[: current_means.columns.index("feature")]
    delta = "try_divide(100 * (cur_mean - ref_mean), abs(ref_mean))"
    return means.selectExpr(
        *keys,
        "feature",
        "n_cur",
        "ref_mean",
        "cur_mean",
        f"{delta} AS delta_pct",
        f"{null_as_false(f'abs({delta}) > {double_literal(rule.max_shift_pct)}')} AS shifted",
        f"n_rows < {rule.min_rows} AS few_rows",
    )


def compare_quality(
    baseline: DataFrame, current: CurrentData, ranges: Sequence[Limits]
) -> DataFrame:
    """Per side and column: missing, infinite, out-of-range and distinct values, and their range.

    The sides are 'reference', and 'current' or else the named scopes.
    """
    columns = [limits.name for limits in ranges]
    sides = []
    for side, rows in {"reference": baseline, **_by_scope(current)}.items():
        weighted = add_placeholder_row(rows.selectExpr(*columns, "1 AS n"), n="0")
        sides.append(extend(weighted, side=quoted(side)))
    values = melt(union_all(*sides), ["side", "n"], columns)
    counts = feature_numbers_to_names(
        summarize(values, ["side", "feature_no", "value"], n="sum(n)"), columns
    )
    outside = any_of(
        f"feature = '{r.name}' AND {is_out_of_range('value', r)}" for r in ranges
    )

    def rows_where(condition: str) -> str:
        return f"sum(if({condition}, n, 0))"

    return summarize(
        extend(counts, x=finite_or_null("value")),
        ["side", "feature"],
        n_rows="sum(n)",
        n_missing=rows_where(is_missing("value")),
        n_infinite=rows_where(is_infinite("value")),
        n_out_of_range=rows_where(f"{is_finite('value')} AND {outside}"),
        n_distinct="count(x)",
        min_value="min(x)",
        max_value="max(x)",
        mean_value=f"try_divide(sum(x * n), {rows_where('x IS NOT NULL')})",
    )


def with_drifted_share(tests: DataFrame) -> DataFrame:
    """Add to each feature's test the share of all features that drifted."""
    report = tests.agg(
        collect_list(struct(*tests.columns)).alias("tests"),
        expr("avg(int(drifted)) AS drifted_share"),
    )
    return report.selectExpr("inline(tests)", "drifted_share")
