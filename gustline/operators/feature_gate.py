"""Feature quality gate that accepts or rejects entire layouts within each split.

A layout passes if all its measures are finite and in range, and its numerical features vary. A
single aggregation validates every layout; rows are then filtered by joining to the failed layouts.
"""

from pyspark.sql import DataFrame

from gustline.functions.numeric import (
    finite_or_null,
    is_finite,
    is_out_of_range,
    is_finite_in_range,
)
from gustline.functions.sql import (
    all_of,
    double_literal,
    extend,
    null_as_false,
    quoted,
    explode_records,
    summarize,
)
from gustline.functions.statistics import sample_std
from gustline.operators.joins import join_group_summary
from gustline.operators.reshape import add_placeholder_row
from gustline.settings import Limits, Settings

GROUP = ["split", "layout_id"]
BYTES_SAVED_PER_NUMBER = 4


def _get_measure_limits(settings: Settings) -> list[Limits]:
    """Return the allowed range of each measure from the field rules."""
    fields = {field.name: field for field in settings.extraction.fields}
    return [fields.get(name, Limits(name=name)) for name in settings.features.measures]


def _build_check_exprs(settings: Settings) -> dict[tuple[str, str], str]:
    """Map each (field, check) pair to an aggregate expression that counts failing rows."""
    gate, checks = settings.gate, {}
    for limits in _get_measure_limits(settings):
        name = limits.name
        checks[name, "not_finite"] = f"count_if(NOT {is_finite(name)})"
        checks[name, "out_of_range"] = (
            f"count_if({is_finite(name)} AND {is_out_of_range(name, limits)})"
        )
        if name in settings.features.numerical and name not in gate.may_be_constant:
            has_variance = f"{sample_std(finite_or_null(name))} > {double_literal(gate.min_feature_std)}"
            checks[name, "low_variance"] = f"if({has_variance}, 0, count(*))"
    return checks


def layout_verdicts(rows: DataFrame, settings: Settings) -> DataFrame:
    """Compute `group_rows`, `target_std`, failure counts and `passed` per split and layout."""
    count_exprs = {
        f"{name}__{check}": expr
        for (name, check), expr in _build_check_exprs(settings).items()
    }
    target_std = sample_std(finite_or_null(settings.features.target))
    layouts_df = summarize(
        rows, GROUP, group_rows="count(*)", target_std=target_std, **count_exprs
    )
    return extend(layouts_df, passed=" + ".join(count_exprs) + " = 0")


def get_gate_failures(verdicts: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per layout, field and failed check."""
    records = [
        {
            "field_name": quoted(name),
            "check_name": quoted(check),
            "n_rows": f"{name}__{check}",
        }
        for name, check in _build_check_exprs(settings)
    ]
    return verdicts.selectExpr(*GROUP, explode_records(records)).filter("n_rows > 0")


def _join_failed_layouts(rows: DataFrame, verdicts: DataFrame, how: str) -> DataFrame:
    failed_df = verdicts.filter("NOT passed").select(*GROUP, "group_rows")
    return join_group_summary(rows, failed_df, GROUP, how).select(rows.columns)


def get_accepted_rows(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    return _join_failed_layouts(rows, verdicts, "left_anti")


def get_rejected_rows(
    rows: DataFrame, verdicts: DataFrame, settings: Settings
) -> DataFrame:
    """Return all rows of failed layouts. `row_at_fault` flags rows that have an invalid measure."""
    is_valid = all_of(
        is_finite_in_range(limits.name, limits)
        for limits in _get_measure_limits(settings)
    )
    return extend(
        _join_failed_layouts(rows, verdicts, "left_semi"),
        row_at_fault=f"NOT {is_valid}",
    )


def find_flat_target_layouts(rows: DataFrame, settings: Settings) -> DataFrame:
    """Return layouts whose finite target values have low variance, regardless of gate result."""
    target = settings.features.target
    layouts_df = summarize(
        rows.filter(is_finite(target)),
        GROUP,
        n_values="count(*)",
        target_std=sample_std(target),
        target_min=f"min({target})",
        target_max=f"max({target})",
    )
    return layouts_df.filter(
        f"target_std < {double_literal(settings.gate.min_target_std)}"
    )


def summarize_gate(verdicts: DataFrame, settings: Settings) -> DataFrame:
    """Count layouts, failed layouts, accepted rows and accepted low-variance layouts per split."""
    is_low_variance = null_as_false(
        f"target_std < {double_literal(settings.gate.min_target_std)}"
    )
    return summarize(
        verdicts,
        ["split"],
        layouts_total="count(*)",
        layouts_failed="count_if(NOT passed)",
        rows_validated="sum(if(passed, group_rows, 0))",
        low_variance_layouts=f"count_if(passed AND {is_low_variance})",
    )


def summarize_build(verdicts: DataFrame, settings: Settings) -> DataFrame:
    """Count the layouts and rows a dataset build keeps and drops per split, plus an 'all' total."""
    spec = settings.features
    rows_built = "coalesce(sum(if(passed, group_rows, 0)), 0)"
    exploded_df = extend(verdicts, split="explode(array(split, 'all'))")
    return summarize(
        add_placeholder_row(exploded_df, split="'all'", group_rows="0L"),
        ["split"],
        layouts_built="count_if(passed)",
        layouts_failed="count_if(NOT passed)",
        rows_built=rows_built,
        rows_dropped=f"sum(group_rows) - {rows_built}",
        n_features=str(len(spec.names)),
        bytes_saved=f"{BYTES_SAVED_PER_NUMBER * len(spec.profiled)} * {rows_built}",
    )
