"""Data quality checks for the scenario table: primary keys, missing values, ranges and types."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gustline.columns import SCENARIO_KEY
from gustline.functions.numeric import (
    is_above_max,
    is_below_min,
    is_missing,
    is_out_of_range,
)
from gustline.functions.sql import (
    extend,
    case_when,
    comma_join,
    aliased_columns,
    summarize,
)
from gustline.operators.reshape import column_statistics
from gustline.operators.schema_checks import (
    NUMBER_TYPES,
    mistyped_columns,
    require_columns,
)
from gustline.settings import Extraction, Field, TableAudit


def audit_table(df: DataFrame, settings: Extraction) -> DataFrame:
    """Return a single row with all violation counts, the first failed check and a PASS/FAIL status.

    Files are identified by layout and `file_no` if that column exists, otherwise by path.
    """
    expected_types = dict.fromkeys(SCENARIO_KEY, "string") | {
        field.name: field.dtype for field in settings.fields
    }
    require_columns(df, list(expected_types))
    actual_types = dict(df.dtypes)
    numeric_fields = [
        field for field in settings.fields if actual_types[field.name] in NUMBER_TYPES
    ]
    missing_exprs = [
        is_missing(n) if actual_types[n] in NUMBER_TYPES else f"{n} IS NULL"
        for n in expected_types
    ]

    def total_violations_expr(conditions: Sequence[str]) -> str:
        return (
            f"coalesce(sum({' + '.join(['0', *(f'int({c})' for c in conditions)])}), 0)"
        )

    file_expr = (
        "struct(layout_id, file_no)"
        if "file_no" in actual_types
        else "input_file_name()"
    )
    counts_df = summarize(
        extend(df, file=file_expr),
        [],
        total_rows="count(*)",
        files_checked="count(DISTINCT file)",
        duplicate_primary_keys=f"count(*) - count(DISTINCT struct({comma_join(settings.primary_key)}))",
        null_violations=total_violations_expr(missing_exprs),
        range_violations=total_violations_expr(
            [is_out_of_range(field.name, field) for field in numeric_fields]
        ),
        dtype_violations=f"{len(mistyped_columns(df, expected_types))}L",
    )
    first_failure_expr = case_when(
        [
            ("duplicates", "duplicate_primary_keys > 0"),
            ("nulls", "null_violations > 0"),
            ("ranges", "range_violations > 0"),
            ("dtypes", "dtype_violations > 0"),
        ]
    )
    status_expr = f"if({first_failure_expr} IS NULL, 'PASS', 'FAIL')"
    return extend(counts_df, first_failure=first_failure_expr, status=status_expr)


def find_duplicate_keys(df: DataFrame, settings: Extraction) -> DataFrame:
    """Return each duplicated primary key with its counts of rows, files and distinct variants.

    A file holds only one variant of a key, so the per-variant file counts sum to the key's total.
    """
    variants_df = summarize(
        df,
        [*dict.fromkeys([*settings.primary_key, *settings.measures])],
        n_rows="count(*)",
        n_files="count(DISTINCT file_no)",
        first_file="min(file_no)",
        last_file="max(file_no)",
    )
    keys_df = summarize(
        variants_df,
        settings.primary_key,
        n_rows="sum(n_rows)",
        n_files="sum(n_files)",
        first_file="min(first_file)",
        last_file="max(last_file)",
        n_variants="count(*)",
    )
    return keys_df.filter("n_rows > 1")


def violations_by_field(
    df: DataFrame, fields: Sequence[Field], settings: TableAudit
) -> DataFrame:
    """Count missing and out-of-range values for each layout and field that has violations."""
    fields_by_name = {field.name: field for field in fields}

    def violation_aggs(name: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "n_null": f"count_if({name} IS NULL)",
            "n_nan": f"count_if(isnan({name}))",
            "n_below": f"count_if({is_below_min(name, fields_by_name[name])})",
            "n_above": f"count_if({is_above_max(name, fields_by_name[name])})",
        }

    counts_df = column_statistics(
        df, ["layout_id"], list(fields_by_name), violation_aggs
    )
    violations_df = counts_df.filter("n_null + n_nan + n_below + n_above > 0")
    missing_ratio_expr = "(n_null + n_nan) / n_rows"
    return extend(
        violations_df.withColumnRenamed("feature", "field_name"),
        missing_share=missing_ratio_expr,
        too_many_missing=f"{missing_ratio_expr} > {settings.max_missing_share}D",
    )


def inventory(df: DataFrame) -> DataFrame:
    """Return each layout's file, row and scenario counts, and its share of the table's rows."""
    file_keys = ["layout_id", "file_no"]
    scenario_keys = list(SCENARIO_KEY)
    counts_df = df.groupingSets(
        [file_keys, scenario_keys], *file_keys, "scenario_id"
    ).agg(*aliased_columns(n="count(*)", is_file="grouping(file_no) = 0"))
    layouts_df = summarize(
        counts_df,
        ["layout_id"],
        n_files="count_if(is_file)",
        n_rows="sum(if(is_file, n, 0))",
        n_scenarios="count(scenario_id)",
        largest_file_rows="max(if(is_file, n, 0))",
    )
    return with_row_share(layouts_df, df)


def with_row_share(groups_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Add `row_share`, each group's `n_rows` divided by the table's total row count.

    Counting the table does not read any columns.
    """
    return groups_df.withColumn(
        "row_share", col("n_rows") / table_df.groupBy().count().scalar()
    )
