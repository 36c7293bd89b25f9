"""Validate nested raw records and flatten them to one row per scenario using the field rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gustline.columns import VERSION_COLUMNS, SCENARIO_KEY
from gustline.functions.arrays import has_non_finite, reduce_array
from gustline.functions.numeric import is_above_max, is_below_min, is_missing
from gustline.functions.sql import extend, case_when, comma_join, struct_of, summarize
from gustline.operators.joins import Summary, join_group_summary
from gustline.operators.ranking import latest_per_key
from gustline.settings import Extraction, Field


def _measure_expr(field: Field) -> str:
    if field.length:
        return f"array_size({field.source})"
    return (
        reduce_array(field.source, field.aggregation)
        if field.aggregation
        else field.source
    )


def _is_too_low(field: Field) -> str:
    below_min = is_below_min(_measure_expr(field), field)
    if (
        field.aggregation
        and field.min is not None
        and field.min <= 0
        and not field.exclusive_min
    ):
        # The aggregate can only be negative if an element is, which is much cheaper to check first.
        return f"array_min({field.source}) < 0 AND {below_min}"
    return below_min


def _violation_exprs(rules: Extraction, columns: Sequence[str]) -> list[str]:
    """Build one expression per raw column: 'column:rule' for its first violation, or null."""
    violations = []
    for source in rules.sources:
        fields = [field for field in rules.fields if field.source == source]
        checks = []
        if not all(field.nullable for field in fields):
            missing_expr = (
                f"{source} IS NULL" if fields[0].from_array else is_missing(source)
            )
            checks.append(("missing", missing_expr))
        if fields[0].from_array:
            checks.append(("empty", f"array_size({source}) = 0"))
        if fields[0].from_array and "is_incomplete" in columns:
            checks.append(("incomplete", "is_incomplete"))
        if any(field.aggregation for field in fields):
            checks.append(("not_finite", has_non_finite(source)))
        checks += [("below_min", _is_too_low(field)) for field in fields]
        checks += [
            ("above_max", is_above_max(_measure_expr(field), field)) for field in fields
        ]
        violations.append(
            case_when((f"{source}:{rule}", condition) for rule, condition in checks)
        )
    return violations


def validate_raw_records(
    raw_df: DataFrame, rules: Extraction, also_keep: str = "false"
) -> DataFrame:
    """Validate raw records and extract their measures in one pass, so arrays are read only once.

    Valid records are reduced to a `measures` struct. Rejected records get `violations` and retain
    the original record in `whole`. Records matching `also_keep` retain `whole` too. Columns not
    covered by a rule, such as the keys, pass through. Supports streaming DataFrames.
    """
    violations_expr = (
        f"concat_ws(',', {comma_join(_violation_exprs(rules, raw_df.columns))})"
    )
    measures_expr = struct_of(
        {f.name: f"CAST({_measure_expr(f)} AS {f.dtype})" for f in rules.fields}
    )
    record_expr = f"struct({comma_join(name for name in raw_df.columns if name != 'doubtful_file')})"
    validated_df = extend(
        extend(raw_df, faults=f"if(scenario_id IS NULL, NULL, {violations_expr})"),
        measures=f"if(faults = '', {measures_expr}, NULL)",
        violations="if(faults != '', split(faults, ','), NULL)",
        whole=f"if(faults != '' OR {also_keep}, {record_expr}, NULL)",
    )
    array_columns = [name for name, dtype in raw_df.dtypes if dtype.startswith("array")]
    return validated_df.drop("faults", *rules.sources, *array_columns)


def get_valid_scenarios(validated_df: DataFrame) -> DataFrame:
    """Return the key, version and measures of each record that passed validation."""
    valid_df = validated_df.filter("scenario_id IS NOT NULL AND violations IS NULL")
    return valid_df.select(*SCENARIO_KEY, *VERSION_COLUMNS, "measures.*")


def get_rejected_scenarios(validated_df: DataFrame) -> DataFrame:
    """Return the original records that failed validation, with their `violations`."""
    return validated_df.filter("violations IS NOT NULL").select("whole.*", "violations")


def get_latest_records(deliveries: DataFrame, rules: Extraction) -> DataFrame:
    return latest_per_key(deliveries, rules.primary_key, VERSION_COLUMNS)


def get_latest_valid_scenarios(validated_df: DataFrame, rules: Extraction) -> DataFrame:
    """Return the latest valid record for each scenario, without shuffling array columns."""
    return get_latest_records(get_valid_scenarios(validated_df), rules).drop(
        *VERSION_COLUMNS
    )


def get_distinct_layouts(rows: DataFrame) -> DataFrame:
    """Return the distinct layouts and their row counts, for use with `join_group_summary`."""
    return summarize(rows, ["layout_id"], group_rows="count(*)")


def count_raw_records(raw_df: DataFrame) -> DataFrame:
    """Return a single row counting scenario records and layouts with no scenarios."""
    layouts_df = summarize(raw_df, ["layout_id"], n="count(scenario_id)")
    return summarize(
        layouts_df,
        [],
        deliveries="coalesce(sum(n), 0)",
        layouts_without_scenarios="count_if(n = 0)",
    )


def limit_layouts(rows: DataFrame, limit: int) -> DataFrame:
    """Return the rows of the first `limit` layouts, ordered by `layout_id`."""
    layouts_df = get_distinct_layouts(rows).orderBy("layout_id").limit(limit)
    return join_group_summary(rows, layouts_df, ["layout_id"], "left_semi").select(
        rows.columns
    )


def get_affected_scenarios(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Filter a table partitioned by layout to the scenarios in `changes_df`.

    Partition pruning limits the scan to the affected layouts. Because the files are sorted, only
    pages between the minimum and maximum changed `scenario_id` are read.
    """
    id_bounds = {"first": "min(scenario_id)", "last": "max(scenario_id)"}
    layouts_df = summarize(
        changes_df, ["layout_id"], group_rows="count(*)", **id_bounds
    )
    summary = Summary.of(
        layouts_df, ["layout_id"], first="min(first)", last="max(last)"
    )
    in_range_df = stored_df.filter(
        stored_df.scenario_id.between(summary.facts["first"], summary.facts["last"])
    )
    return summary.join_to(in_range_df, "left_semi").join(
        changes_df.select(*SCENARIO_KEY).distinct(), list(SCENARIO_KEY)
    )


def deduplicate_stored_scenarios(stored_df: DataFrame, rules: Extraction) -> DataFrame:
    """Deduplicate scenarios appended by re-runs, keeping the row with the highest `file_no`."""
    return latest_per_key(stored_df, rules.primary_key, ["file_no"])


def get_new_scenarios(
    incoming_df: DataFrame, stored_df: DataFrame, rules: Extraction
) -> DataFrame:
    """Return incoming rows with a new key. Stored keys are deduplicated before the anti join."""
    join_keys = list(rules.primary_key)
    return incoming_df.join(
        stored_df.select(join_keys).distinct(), join_keys, "left_anti"
    ).select(incoming_df.columns)
