"""Jobs that load, update and validate the scenario table (one row per scenario, partitioned by layout)."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import SCENARIO_KEY
from gustline.errors import DataQualityError, SourceError
from gustline.functions.numeric import finite_or_null
from gustline.functions.sql import extend, case_when, comma_join, summarize, union_all
from gustline.operators import extraction, table_audit, turbines
from gustline.operators.schema_checks import require_columns
from gustline.plans.policy import run_with_check, log, fail_or_warn
from gustline.settings import DEFAULTS, Settings
from gustline.sources.export import (
    SUSPECT_FILES_EXPR,
    required_columns,
    read_export,
    require_columns_in_files,
)
from gustline.sources.schemas import scenario_schema
from gustline.sources.scratch import Workspace, pin
from gustline.sources.store import Output, Table
from gustline.sources.tables import read_as_stored, read_table


class ValidatedExport(NamedTuple):
    """Materialized output of `extraction.validate_raw_records` and its rejected row count."""

    rows: DataFrame
    n_refused: int


def storage_options(settings: Settings) -> dict:
    """Return the partitioning, sort order and compression options for scenario tables."""
    config = settings.extraction
    return {
        "partition_by": config.partition_key,
        "sort_by": config.primary_key,
        "options": {"compression": config.compression},
    }


def scenario_table(out: Output, settings: Settings) -> Table:
    """Return the scenario table. `file_no` increases with each update and acts as a row version."""
    schema = f"{scenario_schema(settings.extraction)}, file_no int"
    return out.table("stored_scenarios", schema, **storage_options(settings))


def validate_export(
    raw_df: DataFrame,
    workspace: Workspace,
    settings: Settings,
    also_keep: str = "false",
) -> ValidatedExport:
    """Validate the raw export and materialize the result.

    This is the only scan of the array columns. Fails before any output is written if a source file
    is missing a required column.
    """
    validated_df, metrics = workspace.keep_measured(
        extraction.validate_raw_records(raw_df, settings.extraction, also_keep),
        n_refused="count(violations)",
        **({"files": SUSPECT_FILES_EXPR} if "doubtful_file" in raw_df.columns else {}),
    )
    require_columns_in_files(
        workspace.spark, metrics.get("files", []), required_columns(settings)
    )
    return ValidatedExport(validated_df, metrics["n_refused"])


def apply_layout_limit(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Keep only the first layouts in development mode; otherwise return all rows."""
    limit = settings.extraction.layout_limit
    return extraction.limit_layouts(raw_df, limit) if limit else raw_df


def _write_quarantine(validated: ValidatedExport, out: Output) -> DataFrame:
    return out.publish(
        "quarantined_scenarios", extraction.get_rejected_scenarios(validated.rows)
    )


def _handle_rejected_rows(
    validated: ValidatedExport, out: Output, settings: Settings
) -> None:
    _write_quarantine(validated, out)
    fail_or_warn(validated.n_refused, "Deliveries that break the field rules", settings)


def extract(raw_df: DataFrame, out: Output, settings: Settings) -> DataFrame:
    """Publish the scenario table, the quarantine table and the `extraction` report."""
    with Workspace(out.spark, "extraction") as workspace:
        return extract_validated(
            validate_export(apply_layout_limit(raw_df, settings), workspace, settings),
            out,
            settings,
        )


def extract_validated(
    validated: ValidatedExport, out: Output, settings: Settings
) -> DataFrame:
    config = settings.extraction
    n_rejected = validated.n_refused

    def write_scenarios() -> tuple[DataFrame, int]:
        latest_df = extend(
            extraction.get_latest_valid_scenarios(validated.rows, config), file_no="0"
        )
        stored_df = scenario_table(out, settings).publish(latest_df).drop("file_no")
        return stored_df, stored_df.count()

    _, (scenarios_df, n_written), counts = run_with_check(
        out.spark,
        settings,
        lambda: _handle_rejected_rows(validated, out, settings),
        write_scenarios,
        lambda: extraction.count_raw_records(validated.rows).collect()[0],
    )
    if counts.layouts_without_scenarios:
        log.warning("Layouts without scenarios: %d", counts.layouts_without_scenarios)
    out.write_report(
        "extraction",
        {
            "development_mode": config.development_mode,
            **counts.asDict(),
            "written": n_written,
            "quarantined": n_rejected,
            "superseded": counts.deliveries - n_written - n_rejected,
        },
    )
    return scenarios_df


def audit(scenarios_df: DataFrame, out: Output, settings: Settings) -> DataFrame:
    """Audit a scenario table, write the `table_audit` report and return it as a single row."""
    audit_df = pin(table_audit.audit_table(scenarios_df, settings.extraction))
    result = audit_df.collect()[0]
    out.write_report("table_audit", result.asDict())
    if result.total_rows < settings.table_audit.min_rows:
        raise SourceError(f"The scenario table holds only {result.total_rows} rows")
    if result.first_failure and settings.strict:
        raise DataQualityError(f"The scenario table fails on {result.first_failure}")
    return audit_df


def _get_or_init_table(
    data_dir: str, out: Output, settings: Settings, unique: bool
) -> Table:
    """Return the job's scenario table, initializing it from `stored_scenarios` on the first run."""
    table = scenario_table(out, settings)
    if not table.exists():
        stored_df = read_table(out.spark, data_dir, "stored_scenarios", settings)
        table.publish(
            extraction.deduplicate_stored_scenarios(stored_df, settings.extraction)
            if unique
            else stored_df
        )
    return table


@contextmanager
def _prepare_update(
    data_dir: str, out: Output, settings: Settings, unique: bool = False
) -> Iterator[tuple[Table, DataFrame, DataFrame]]:
    """Yield the target table, its existing rows and the updates to apply.

    The updates are the export's latest valid record per scenario, tagged with the next `file_no`.
    """
    with Workspace(out.spark, "update") as workspace:
        validated = validate_export(
            read_export(out.spark, data_dir, settings), workspace, settings
        )
        _, table = run_with_check(
            out.spark,
            settings,
            lambda: _handle_rejected_rows(validated, out, settings),
            lambda: _get_or_init_table(data_dir, out, settings, unique),
        )
        existing_df = table.read()
        next_file_no = existing_df.selectExpr("coalesce(max(file_no) + 1, 0)").first()[
            0
        ]
        latest_df = extraction.get_latest_valid_scenarios(
            validated.rows, settings.extraction
        )
        yield table, existing_df, extend(latest_df, file_no=str(next_file_no))


def extract_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the scenario table from the latest valid record for each scenario.

    Records that fail field validation are quarantined and never supersede a valid record.
    """
    return extract(
        read_export(spark, data_dir, settings), Output(spark, out_dir), settings
    )


def extract_dev_layouts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract only the first layouts (development mode) to test downstream stages quickly."""
    dev_settings = replace(
        settings, extraction=replace(settings.extraction, development_mode=True)
    )
    return extract_scenarios(spark, data_dir, out_dir, dev_settings)


def extract_turbine_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the scenario table from flat turbine readings, using the export's validation rules.

    A scenario with a missing turbine is quarantined as `turbine_power:incomplete`.
    """
    readings_df = read_table(spark, data_dir, "turbine_readings")
    require_columns(
        read_as_stored(spark, data_dir, "turbine_readings", settings),
        readings_df.columns,
    )
    with Workspace(spark, "nested") as workspace:
        raw_df = turbines.flag_incomplete_scenarios(
            workspace.keep(turbines.nest_readings(readings_df))
        )
        return extract(raw_df, Output(spark, out_dir), settings)


def quarantine_raw_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Quarantine raw records that fail validation and return the violations for each."""
    with Workspace(spark, "quarantine") as workspace:
        validated = validate_export(
            read_export(spark, data_dir, settings), workspace, settings
        )
        rejected_df = _write_quarantine(validated, Output(spark, out_dir))
    return rejected_df.select("record_id", *SCENARIO_KEY, "violations")


def upsert_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the export into the scenario table and return each row with its `change_kind`.

    Only the incoming scenarios are written, regardless of the size of their layout partitions.
    """
    primary_key = list(settings.extraction.primary_key)
    with _prepare_update(data_dir, Output(spark, out_dir), settings, True) as (
        table,
        existing_df,
        updates_df,
    ):
        written_df = table.replace(updates_df, by=primary_key)
    combined_df = union_all(
        extend(existing_df, is_new="false"), extend(written_df, is_new="true")
    )
    change_cases = [("kept", "NOT bool_or(is_new)"), ("inserted", "bool_and(is_new)")]
    latest_row_expr = (
        f"max_by(struct({comma_join(existing_df.drop('file_no').columns)}), file_no)"
    )
    merged_df = summarize(
        combined_df,
        primary_key,
        row=latest_row_expr,
        change_kind=case_when(change_cases, "updated"),
    )
    return merged_df.select("row.*", "change_kind")


def replace_layouts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the partition of each incoming layout and return a change summary for all layouts."""
    with _prepare_update(data_dir, Output(spark, out_dir), settings) as (
        table,
        existing_df,
        updates_df,
    ):
        written_df = table.replace(updates_df, by=["layout_id"])
    states_df = union_all(
        existing_df.selectExpr("layout_id", "'before' AS state"),
        written_df.selectExpr("layout_id", "'delivered' AS state"),
        table.read().selectExpr(
            "layout_id",
            "'after' AS state",
            f"{finite_or_null(settings.features.target)} AS power",
        ),
    )
    change_cases = [
        ("untouched", "count_if(state = 'delivered') = 0"),
        ("added", "count_if(state = 'before') = 0"),
    ]
    return summarize(
        states_df,
        ["layout_id"],
        change_kind=case_when(change_cases, "replaced"),
        rows_before="count_if(state = 'before')",
        rows_after="count_if(state = 'after')",
        power_after="sum(power)",
    )


def resume_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the scenarios missing after an interrupted extraction and return only those rows."""
    with _prepare_update(data_dir, Output(spark, out_dir), settings) as (
        table,
        existing_df,
        updates_df,
    ):
        missing_df = extraction.get_new_scenarios(
            updates_df, existing_df, settings.extraction
        )
        return table.append(missing_df).drop("file_no")


def compact_scenario_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compact a table that re-runs have appended to, keeping the latest version of each scenario."""
    stored_df = read_table(spark, data_dir, "stored_scenarios", settings)
    table = scenario_table(Output(spark, out_dir), settings)
    return table.publish(
        extraction.deduplicate_stored_scenarios(stored_df, settings.extraction)
    ).drop("file_no")


def validate_processed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the stored table for duplicate keys, missing values, and range and type violations."""
    stored_df = read_as_stored(spark, data_dir, "stored_scenarios", settings)
    return audit(stored_df, Output(spark, out_dir), settings)


def duplicate_scenario_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates from conflicting versions."""
    stored_df = read_table(spark, data_dir, "stored_scenarios", settings)
    return table_audit.find_duplicate_keys(stored_df, settings.extraction)


def field_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing and out-of-range values in the stored table by layout and field."""
    stored_df = read_table(spark, data_dir, "stored_scenarios", settings)
    return table_audit.violations_by_field(
        stored_df, settings.extraction.fields, settings.table_audit
    )


def layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file and row counts per layout to detect skew and data left over from re-runs."""
    return table_audit.inventory(read_table(spark, data_dir, "stored_scenarios"))
