"""Train, validation and test splits, grouped so that each farm layout belongs to only one split."""

from pyspark.sql import DataFrame

from gustline.columns import SCENARIO_KEY, SPLITS
from gustline.functions.sql import extend, case_when, summarize
from gustline.operators.extraction import get_distinct_layouts
from gustline.operators.joins import join_group_summary
from gustline.operators.ranking import number_rows
from gustline.settings import Split


def deal_layouts(scenarios_df: DataFrame, settings: Split) -> DataFrame:
    """Assign each layout to a `split` and return it with its `group_rows`.

    Layouts are sorted by a seeded hash of their IDs and divided by count, so the split ratios are
    exact and the result is independent of row order and row count.
    """
    hashed_df = extend(
        get_distinct_layouts(scenarios_df), draw=f"md5('{settings.seed}:' || layout_id)"
    )
    ranked_df, n_layouts = number_rows(hashed_df, ["draw", "layout_id"])
    boundaries = {"train": settings.train_end, "validation": settings.validation_end}
    conditions = [
        (name, f"place <= {int(fraction * n_layouts)}")
        for name, fraction in boundaries.items()
    ]
    return ranked_df.selectExpr(
        "layout_id", f"{case_when(conditions, 'test')} AS split", "group_rows"
    )


def with_split(scenarios_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Add the `split` that `deal_layouts` assigned to each row's layout."""
    return join_group_summary(scenarios_df, assignments_df, ["layout_id"]).select(
        *scenarios_df.columns, "split"
    )


def find_split_leakage(rows: DataFrame) -> DataFrame:
    """Return layouts found in multiple splits, with per-split row counts and shared scenario counts."""
    in_multiple_splits = " + ".join(f"int(n_{split} > 0)" for split in SPLITS) + " > 1"
    scenarios_df = summarize(
        rows, SCENARIO_KEY, **{f"n_{s}": f"count_if(split = '{s}')" for s in SPLITS}
    )
    layouts_df = summarize(
        scenarios_df,
        ["layout_id"],
        **{f"n_{split}": f"sum(n_{split})" for split in SPLITS},
        shared_scenarios=f"count_if({in_multiple_splits})",
    )
    return layouts_df.filter(in_multiple_splits)
