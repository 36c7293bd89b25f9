"""Jobs on the nested export as it is delivered: landing, inspecting and auditing it."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gustline.columns import SCENARIO_KEY
from gustline.errors import SPARK_ERRORS, SourceError
from gustline.functions.sql import extend, summarize
from gustline.operators import raw_audit, raw_census, turbines
from gustline.operators.raw_audit import SourceFinding
from gustline.operators.schema_checks import require_columns
from gustline.plans.policy import log, fail_or_warn
from gustline.session import run_concurrently
from gustline.settings import DEFAULTS, Settings
from gustline.sources.export import (
    SUSPECT_FILES_EXPR,
    require_columns_in_files,
    with_doubtful_file,
)
from gustline.sources.filesystem import Location
from gustline.sources.schemas import input_schemas
from gustline.sources.scratch import materialize_with_metrics, spool
from gustline.sources.store import Output, Table
from gustline.sources.tables import read_as_stored, read_table, require_table

SEVERITIES = ("error", "warning")


def landed_table(out: Output, settings: Settings) -> Table:
    return out.table("raw_scenarios", input_schemas(settings)["raw_scenarios"])


def _read_full_export(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """The declared columns and all further ones. It fails if a required column is absent."""
    declared = read_table(spark, data_dir, "raw_scenarios", settings)
    source = require_table(spark, data_dir, "raw_scenarios")
    if source.format != "parquet":
        return declared
    optional = [
        column.name for column in settings.raw_audit.columns if not column.required
    ]
    required = declared.drop(*optional).columns
    stored = spark.read.parquet(source.path, mergeSchema=True)
    require_columns(stored, required)
    further = stored.drop(*declared.columns).schema
    if not further:
        return declared
    # A further column may be a required one that only some of the files have renamed.
    whole = spark.read.schema(StructType([*declared.schema, *further])).parquet(
        source.path
    )
    doubtful = (
        with_doubtful_file(whole, required).selectExpr(SUSPECT_FILES_EXPR).first()[0]
    )
    require_columns_in_files(spark, doubtful, required)
    return whole


def land(data_dir: str, out: Output, settings: Settings) -> DataFrame:
    """Copy the export to the output folder. An attempt that fails leaves nothing visible."""
    rule = settings.landing
    table = landed_table(out, settings)
    for attempt in range(1, rule.attempts + 1):
        try:
            return table.publish(_read_full_export(out.spark, data_dir, settings))
        except (SourceError, *SPARK_ERRORS) as error:
            if attempt == rule.attempts:
                raise SourceError(
                    f"Landing failed in all {attempt} attempts"
                ) from error
            log.warning("Landing attempt %d failed: %s", attempt, error)
            time.sleep(rule.pause_seconds * attempt)


def source_bytes(spark: SparkSession, data_dir: str) -> int:
    return Location(spark, require_table(spark, data_dir, "raw_scenarios").path).size()


def audit(
    raw: DataFrame,
    n_bytes: int,
    out: Output,
    settings: Settings,
    screened: DataFrame | None = None,
) -> DataFrame:
    """Store the findings per layout and the report `raw_audit`, and return the findings.

    If extraction has `screened` the rows and kept those that need a look, `raw` is not read again.
    """
    rules = settings.raw_audit
    keys = raw if screened is None else screened
    suspects = (
        raw
        if screened is None
        else screened.filter("whole IS NOT NULL").select("whole.*")
    )
    require_columns(raw, ["record_id", *SCENARIO_KEY])
    columns, faults = raw_audit.check_columns(raw, rules)
    sizes = summarize(
        raw_audit.count_rows_per_layout(keys, rules),
        [],
        layouts="count(*)",
        records="coalesce(sum(n_records), 0)",
        fewest_records="min(n_records)",
        most_records="max(n_records)",
    )
    (tally, counts), statistics = run_concurrently(
        out.spark,
        lambda: materialize_with_metrics(
            lambda rows: out.publish("raw_findings", rows),
            raw_audit.summarize_findings(
                raw_audit.audit_findings(suspects, columns, rules, keys)
            ),
            **{
                s: f"coalesce(sum(if(severity = '{s}', n_findings, 0)), 0)"
                for s in SEVERITIES
            },
        ),
        lambda: sizes.collect()[0],
    )
    if statistics.layouts < rules.min_layouts:
        faults.append(SourceFinding("error", f"Fewer than {rules.min_layouts} layouts"))
    if n_bytes < rules.min_bytes:
        faults.append(
            SourceFinding(
                "error", f"The source is smaller than {rules.min_bytes} bytes"
            )
        )
    for fault in faults:
        counts[fault.severity] += 1
        log.warning("Raw audit %s: %s", fault.severity, fault.message)
    out.write_report(
        "raw_audit",
        {
            "status": "FAIL" if counts["error"] else "PASS",
            "errors": counts["error"],
            "warnings": counts["warning"],
            "source_findings": [fault._asdict() for fault in faults],
            "statistics": {"bytes": n_bytes, **statistics.asDict()},
        },
    )
    fail_or_warn(counts["error"], "Errors in the raw audit", settings)
    return tally


def ingest_raw_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Land the export unchanged in the job's own storage, and summarise the copy per layout."""
    return summarize(
        land(data_dir, Output(spark, out_dir), settings),
        ["layout_id"],
        n_records="count(*)",
        n_scenarios="count(DISTINCT scenario_id)",
        n_power_values="sum(coalesce(array_size(turbine_power), 0))",
        first_export="min(exported_at)",
        last_export="max(exported_at)",
    )


def inspect_raw_structure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the export's datasets by shape and number type, with example paths.

    The totals go to the report `raw_structure`.
    """
    out = Output(spark, out_dir)
    raw = read_as_stored(spark, data_dir, "raw_scenarios", settings)
    names = [
        column.name
        for column in settings.raw_audit.columns
        if column.name in raw.columns
    ]
    dtypes = raw_census.get_numeric_types(raw, names)
    shapes = spool(raw_census.scenario_shapes(raw, names))
    census, totals = run_concurrently(
        spark,
        lambda: out.publish(
            "raw_structure", raw_census.summarize_shapes(shapes, dtypes)
        ),
        lambda: raw_census.count_layouts(shapes, settings.raw_audit).collect()[0],
    )
    # There is one shape per farm size.
    by_shape = sorted(census.select("shape", "dtype", "n_datasets").collect())
    out.write_report(
        "raw_structure",
        {
            **totals.asDict(),
            "total_datasets": sum(shape.n_datasets for shape in by_shape),
            "types": dtypes,
            "shapes": by_shape,
        },
    )
    return census


def validate_raw(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Audit every row of the export, and count the findings per layout, field and check.

    The verdict goes to the report `raw_audit`; in strict mode an error then fails the job.
    """
    raw = read_as_stored(spark, data_dir, "raw_scenarios", settings)
    return audit(raw, source_bytes(spark, data_dir), Output(spark, out_dir), settings)


def first_raw_findings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Give the audit in brief: its first ten errors and warnings, their totals and the verdict."""
    raw = read_table(spark, data_dir, "raw_scenarios", settings)
    rules = settings.raw_audit
    found, totals = materialize_with_metrics(
        spool,
        raw_audit.audit_findings(raw, rules.columns, rules),
        **{severity: f"count_if(severity = '{severity}')" for severity in SEVERITIES},
    )
    return extend(
        raw_audit.limit_findings_per_severity(found),
        n_total=f"if(severity = 'error', {totals['error']}L, {totals['warning']}L)",
        status="'FAIL'" if totals["error"] else "'PASS'",
    )


def discover_layouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the top-level keys that are layouts, and tell whether there are enough to go on."""
    raw = read_table(spark, data_dir, "raw_scenarios", settings)
    return raw_census.count_layouts(raw, settings.raw_audit)


def profile_raw_layouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Give the dimensions of each layout, and count the rows whose arrays differ in length."""
    raw = read_table(spark, data_dir, "raw_scenarios", settings)
    return raw_census.layout_dimensions(raw, settings.raw_audit.columns)


def sample_raw_slices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Spot-check a delivery: the first scenario of the first ten layouts, with its array heads."""
    raw = read_table(spark, data_dir, "raw_scenarios", settings)
    first = raw_census.first_scenarios(raw, settings.raw_audit)
    return raw_census.truncate_arrays(first.filter("scenario_id IS NOT NULL"))


def validate_raw_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit the first scenario of the first ten layouts, and give a verdict on each.

    A fault of the whole export, such as a wrong unit, shows here in a few readable rows. A layout
    without scenarios fails.
    """
    raw = read_table(spark, data_dir, "raw_scenarios", settings)
    rules = settings.raw_audit
    return raw_audit.validate_rows(
        raw_census.first_scenarios(raw, rules), rules.columns
    )


def aggregate_turbine_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each delivery's turbine power in every way that the field rules can choose."""
    return turbines.aggregate_power(read_table(spark, data_dir, "raw_scenarios"))


def explode_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the export to one row per turbine."""
    return turbines.flatten_turbines(read_table(spark, data_dir, "raw_scenarios"))


def nest_turbine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble flat turbine reports into nested scenarios, from each turbine's latest report."""
    nested = turbines.nest_readings(read_table(spark, data_dir, "turbine_readings"))
    return nested.drop("record_id", "exported_at")


def turbine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the flat reports per scenario without nesting them, from each turbine's latest."""
    readings = read_table(spark, data_dir, "turbine_readings")
    return turbines.scenario_totals(turbines.current_readings(readings))
