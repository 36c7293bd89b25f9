"""Schema and value validation for the raw nested export."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from gustline.columns import SCENARIO_KEY
from gustline.functions.arrays import count_elements, has_invalid_element
from gustline.functions.numeric import (
    is_infinite,
    is_missing,
    is_out_of_range,
    is_finite_in_range,
)
from gustline.functions.sql import (
    any_of,
    extend,
    comma_join,
    quoted,
    explode_records,
    struct_of,
    summarize,
    union_all,
)
from gustline.operators.raw_census import is_layout
from gustline.operators.schema_checks import NUMBER_TYPES
from gustline.settings import RawAudit, RawColumn

FINDING_ORDER = "layout_id, scenario_id, record_id, field_name, check_name"


class SourceFinding(NamedTuple):
    """An audit finding that applies to the whole source rather than to a single row."""

    severity: str
    message: str


def check_columns(
    raw_df: DataFrame, settings: RawAudit
) -> tuple[list[RawColumn], list[SourceFinding]]:
    """Return the columns whose values can be validated, along with any schema findings."""
    actual_types = dict(raw_df.dtypes)
    checkable_columns = []
    findings = []
    for column in settings.columns:
        dtype = actual_types.get(column.name)
        if dtype is None and column.required:
            findings.append(
                SourceFinding("error", f"The required column {column.name} is absent")
            )
        elif dtype not in (None, column.dtype):
            findings.append(
                SourceFinding("error", f"{column.name} is {dtype}, not {column.dtype}")
            )
        if dtype in [
            f"array<{num_type}>" if column.is_array else num_type
            for num_type in NUMBER_TYPES
        ]:
            checkable_columns.append(column)
        else:
            findings.append(
                SourceFinding("warning", f"No values of {column.name} were checked")
            )
    return checkable_columns, findings


def _violation_count_exprs(column: RawColumn) -> dict[str, str]:
    """Map each check on the column to a SQL expression that counts failing values in a row."""
    name = column.name
    count_exprs = {"missing": f"int({name} IS NULL)"} if column.required else {}
    if column.is_array:
        count_exprs |= {
            "empty": f"int(array_size({name}) = 0)",
            "nan": count_elements(name, is_missing("x")),
            "infinite": count_elements(name, is_infinite("x")),
            "out_of_range": count_elements(name, is_out_of_range("x", column)),
        }
    else:
        count_exprs |= {
            "nan": f"int(isnan({name}))",
            "infinite": f"int({is_infinite(name)})",
            "out_of_range": f"int({is_out_of_range(name, column)} AND NOT {is_infinite(name)})",
        }
    allowed = {"nan": column.allow_nan, "infinite": column.allow_inf}
    return {
        check: expr for check, expr in count_exprs.items() if not allowed.get(check)
    }


def _check_definitions(columns: Sequence[RawColumn]) -> list[dict[str, str]]:
    """Build the SQL expressions for each column and check.

    An out-of-range turbine value is only a warning, since the scenario may still be usable.
    """
    return [
        {
            "field_name": quoted(column.name),
            "check_name": quoted(check),
            "severity": (
                "'warning'"
                if column.is_array and check == "out_of_range"
                else "'error'"
            ),
            "n_values": count_expr,
        }
        for column in columns
        for check, count_expr in _violation_count_exprs(column).items()
    ]


def _is_invalid(column: RawColumn) -> str:
    if column.is_array:
        return f"coalesce(array_size({column.name}), 0) = 0 OR {has_invalid_element(column.name, column)}"
    return f"NOT {is_finite_in_range(column.name, column)}"


def may_have_findings(columns: Sequence[RawColumn]) -> str:
    """Return a pre-filter predicate that is false only for rows with no findings."""
    return any_of(map(_is_invalid, columns))


def count_rows_per_layout(raw_df: DataFrame, settings: RawAudit) -> DataFrame:
    """Count the rows with a non-null `scenario_id` in each layout."""
    return summarize(raw_df, ["layout_id"], n_records="count(scenario_id)").filter(
        is_layout(settings)
    )


def audit_findings(
    raw_df: DataFrame,
    columns: Sequence[RawColumn],
    settings: RawAudit,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Return one finding per raw row, field and failed check, plus one per layout without scenarios.

    A compiled pre-filter skips valid rows, so array elements are counted only in the few that
    remain. If `keys` holds the keys of all rows, `raw_df` may omit rows that need no checking.
    """
    empty_layouts_df = count_rows_per_layout(
        raw_df if keys is None else keys, settings
    ).filter("n_records = 0")
    empty_layouts_df = empty_layouts_df.selectExpr(
        "layout_id",
        "string(NULL) AS scenario_id",
        "bigint(NULL) AS record_id",
        "'scenario_id' AS field_name",
        "'no_scenarios' AS check_name",
        "'error' AS severity",
        "1 AS n_values",
    )
    if not columns:
        return empty_layouts_df
    candidates_df = raw_df.filter(
        f"scenario_id IS NOT NULL AND {may_have_findings(columns)} AND {is_layout(settings)}"
    )
    checks_df = candidates_df.selectExpr(
        *SCENARIO_KEY, "record_id", explode_records(_check_definitions(columns))
    )
    return union_all(checks_df.filter("n_values > 0"), empty_layouts_df)


def validate_rows(raw_df: DataFrame, columns: Sequence[RawColumn]) -> DataFrame:
    """Return each raw row's errors and warnings as 'field:check', and its PASS/FAIL status.

    A null `scenario_id` represents a layout without scenarios and is reported as an error.
    """
    checks_df = extend(
        raw_df,
        checks=f"array({comma_join(map(struct_of, _check_definitions(columns)))})",
    )

    def failed_checks_expr(severity: str) -> str:
        failed_checks = (
            f"filter(checks, c -> c.n_values > 0 AND c.severity = '{severity}')"
        )
        return f"sort_array(transform({failed_checks}, c -> c.field_name || ':' || c.check_name))"

    results_df = extend(
        checks_df,
        errors=f"if(scenario_id IS NULL, array('scenario_id:no_scenarios'), {failed_checks_expr('error')})",
        warnings=f"if(scenario_id IS NULL, array(), {failed_checks_expr('warning')})",
    )
    status_expr = "if(array_size(errors) = 0, 'PASS', 'FAIL') AS status"
    return results_df.selectExpr(
        *SCENARIO_KEY, "record_id", "errors", "warnings", status_expr
    )


def summarize_findings(findings_df: DataFrame) -> DataFrame:
    """Count findings and failing values per layout, field and check."""
    keys = ["layout_id", "field_name", "check_name", "severity"]
    return summarize(findings_df, keys, n_findings="count(*)", n_values="sum(n_values)")


def limit_findings_per_severity(findings_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` findings of each severity.

    Spark applies the limit within each task before the shuffle.
    """
    rank_expr = f"row_number() OVER (PARTITION BY severity ORDER BY {FINDING_ORDER})"
    limited_df = extend(findings_df, place=rank_expr).filter(f"place <= {limit}")
    return limited_df.select(
        "severity", "place", *SCENARIO_KEY, "record_id", "field_name", "check_name"
    )
