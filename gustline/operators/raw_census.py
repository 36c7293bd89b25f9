"""Profiling of the raw nested export: layouts, shapes and dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from gustline.columns import CONDITION_COLUMNS, SCENARIO_KEY
from gustline.functions.sql import (
    extend,
    comma_join,
    quoted,
    explode_records,
    summarize,
)
from gustline.operators.extraction import limit_layouts
from gustline.settings import RawAudit, RawColumn

# Maps Spark numeric types to the dtype names used by the simulation tools.
NUMERIC_TYPE_NAMES = {
    "float": "float32",
    "double": "float64",
    "int": "int32",
    "bigint": "int64",
}


def is_layout(settings: RawAudit) -> str:
    """Return a SQL predicate that matches top-level keys for layouts rather than metadata.

    The pattern is anchored to the start of the key.
    """
    return f"(layout_id RLIKE {quoted(f'^(?:{settings.layout_pattern})')})"


def count_layouts(raw_df: DataFrame, settings: RawAudit) -> DataFrame:
    """Return a single row with the counts of keys, layouts and distinct scenarios."""
    keys_df = summarize(
        raw_df, ["layout_id"], n_scenarios="count(DISTINCT scenario_id)"
    )
    return summarize(
        extend(keys_df, is_layout=is_layout(settings)),
        [],
        total_keys="count(*)",
        total_layouts="count_if(is_layout)",
        empty_layouts="count_if(is_layout AND n_scenarios = 0)",
        total_scenarios="coalesce(sum(if(is_layout, n_scenarios, 0)), 0)",
        enough_layouts=f"count_if(is_layout) >= {settings.min_layouts}",
    )


def layout_dimensions(raw_df: DataFrame, columns: Sequence[RawColumn]) -> DataFrame:
    """Summarize scenario, non-null field, turbine and ragged row counts per top-level key."""
    lengths_expr = (
        f"array({comma_join(f'array_size({c.name})' for c in columns if c.is_array)})"
    )
    size_exprs = {
        "n_fields": " + ".join(f"int({column.name} IS NOT NULL)" for column in columns),
        "n_turbines": "array_size(turbine_power)",
        "is_ragged": f"array_min({lengths_expr}) < array_max({lengths_expr})",
    }
    sizes_df = extend(
        raw_df,
        **{n: f"if(scenario_id IS NULL, NULL, {sql})" for n, sql in size_exprs.items()},
    )
    return summarize(
        sizes_df,
        ["layout_id"],
        n_records="count(scenario_id)",
        n_scenarios="count(DISTINCT scenario_id)",
        min_fields="min(n_fields)",
        max_fields="max(n_fields)",
        min_turbines="min(n_turbines)",
        max_turbines="max(n_turbines)",
        n_ragged="count_if(is_ragged)",
    )


def scenario_shapes(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its shape, then group identical rows and count them as `n_records`."""

    def shape_expr(name: str) -> str:
        if isinstance(raw_df.schema[name].dataType, ArrayType):
            return f"'(' || array_size({name}) || ',)'"
        return f"if({name} IS NULL, NULL, '()')"

    shapes_df = raw_df.selectExpr(
        *SCENARIO_KEY, *(f"{shape_expr(name)} AS {name}" for name in columns)
    )
    return summarize(shapes_df, shapes_df.columns, n_records="count(*)")


def get_numeric_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the numeric dtype of each column, using the element type for arrays."""
    spark_types = {name: raw_df.schema[name].dataType for name in columns}
    dtypes = {
        name: getattr(t, "elementType", t).simpleString()
        for name, t in spark_types.items()
    }
    return {
        name: NUMERIC_TYPE_NAMES.get(dtype, dtype) for name, dtype in dtypes.items()
    }


def summarize_shapes(
    shapes_df: DataFrame, dtypes: dict[str, str], max_examples: int = 3
) -> DataFrame:
    """Count datasets and layouts per shape and dtype in the output of `scenario_shapes`.

    The first `max_examples` paths in sort order are included as examples.
    """
    records = [
        {"name": quoted(n), "dtype": quoted(t), "shape": n} for n, t in dtypes.items()
    ]
    datasets_df = shapes_df.selectExpr(
        *SCENARIO_KEY, "n_records", explode_records(records)
    ).filter("scenario_id IS NOT NULL AND shape IS NOT NULL")
    counts_df = summarize(
        datasets_df,
        ["shape", "dtype"],
        n_datasets="sum(n_records)",
        n_layouts="count(DISTINCT layout_id)",
    )
    # Spark applies a rank limit this small within each task before the shuffle.
    paths_df = extend(
        datasets_df, path="concat_ws('/', layout_id, 'Scenarios', scenario_id, name)"
    )
    ranked_df = extend(
        paths_df, place="dense_rank() OVER (PARTITION BY shape, dtype ORDER BY path)"
    )
    examples_df = summarize(
        ranked_df.filter(f"place <= {max_examples}"),
        ["shape", "dtype"],
        examples="sort_array(collect_set(path))",
    )
    return counts_df.join(examples_df, ["shape", "dtype"])


def first_scenarios(raw_df: DataFrame, settings: RawAudit) -> DataFrame:
    """Return the first record of the first scenario in each of the first `sampled_layouts` layouts.

    For a layout without scenarios, return its first row, which has a null `scenario_id`.
    """
    sampled_df = limit_layouts(
        raw_df.filter(is_layout(settings)), settings.sampled_layouts
    )
    sort_key = "struct(scenario_id IS NULL, scenario_id, record_id)"
    first_row_expr = f"min_by(struct({comma_join(raw_df.columns)}), {sort_key})"
    return summarize(sampled_df, ["layout_id"], first=first_row_expr).select("first.*")


def truncate_arrays(raw_df: DataFrame, max_elements: int = 5) -> DataFrame:
    """Return each record with its turbine count and its arrays truncated to `max_elements`."""
    return raw_df.selectExpr(
        *SCENARIO_KEY,
        "record_id",
        *CONDITION_COLUMNS,
        "array_size(turbine_power) AS num_turbines",
        f"slice(turbine_power, 1, {max_elements}) AS power_head",
        f"slice(turbine_wind_speed, 1, {max_elements}) AS wind_speed_head",
        f"slice(yaw_angles, 1, {max_elements}) AS yaw_head",
    )
