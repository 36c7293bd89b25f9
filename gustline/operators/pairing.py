"""Join the input and target tables on `row_id`, without relying on row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.columns import LABEL_COLUMN
from gustline.functions.numeric import all_finite, is_finite, is_missing
from gustline.functions.sql import any_of, extend, case_when, summarize

PAIRED = "paired"


def join_inputs_and_targets(
    inputs_df: DataFrame, targets_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join the tables on `row_id`. `outcome` is 'paired' or the rejection reason."""
    outcome_expr = case_when(
        [
            ("no_input", "x.row_id IS NULL"),
            ("no_target", "y.row_id IS NULL"),
            ("input_not_finite", f"NOT {all_finite(columns)}"),
            ("target_not_finite", f"NOT {is_finite(LABEL_COLUMN)}"),
        ],
        PAIRED,
    )
    return (
        inputs_df.alias("x")
        .join(targets_df.alias("y"), "row_id", "full")
        .selectExpr(
            "row_id",
            "coalesce(x.layout_id, y.layout_id) AS layout_id",
            "coalesce(x.split, y.split) AS split",
            *columns,
            LABEL_COLUMN,
            f"{outcome_expr} AS outcome",
        )
    )


def get_valid_labelled_rows(
    inputs_df: DataFrame, targets_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join inputs to their labels, keeping rows where the label and all `columns` are finite."""
    labels_df = targets_df.filter(is_finite(LABEL_COLUMN)).select(
        "row_id", LABEL_COLUMN
    )
    return inputs_df.filter(all_finite(columns)).join(labels_df, "row_id")


def summarize_alignment(
    inputs_df: DataFrame, targets_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report row, match and missing-value counts and the first failed check per split and layout."""
    join_keys = ["row_id", "split", "layout_id"]
    left_df = inputs_df.selectExpr(
        *join_keys, f"{any_of(map(is_missing, columns))} AS bad_input"
    )
    right_df = targets_df.selectExpr(
        *join_keys, f"{is_missing(LABEL_COLUMN)} AS bad_target"
    )
    layouts_df = summarize(
        left_df.join(right_df, join_keys, "full"),
        ["split", "layout_id"],
        n_inputs="count(bad_input)",
        n_targets="count(bad_target)",
        n_paired="count(bad_input, bad_target)",
        n_bad_inputs="count_if(bad_input)",
        n_bad_targets="count_if(bad_target)",
    )
    checks = [
        ("no_inputs", "n_inputs = 0"),
        ("no_targets", "n_targets = 0"),
        ("count_mismatch", "n_inputs <> n_targets"),
        ("unpaired", "n_paired < n_inputs"),
        ("bad_inputs", "n_bad_inputs > 0"),
        ("bad_targets", "n_bad_targets > 0"),
    ]
    return extend(layouts_df, status=case_when(checks, "ok"))
