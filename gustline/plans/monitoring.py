"""Jobs that read the prediction log and compare served traffic with the training baseline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import INPUT_COLUMNS, MONITORED_COLUMNS, PREDICTION_COLUMN
from gustline.errors import SourceError
from gustline.functions.numeric import all_finite
from gustline.functions.sql import extend, quoted, union_all
from gustline.operators import drift, prediction_log, scoring
from gustline.operators.reshape import join_feature_stats
from gustline.operators.schema_checks import common_columns
from gustline.plans.policy import log, fail_or_warn
from gustline.session import run_concurrently
from gustline.settings import DEFAULTS, Limits, Monitor, Settings
from gustline.sources.baseline import baseline_table, read_baseline
from gustline.sources.log_files import read_log_lines
from gustline.sources.models import ModelRegistry
from gustline.sources.scratch import materialize_with_metrics, pin, spool
from gustline.sources.store import Output
from gustline.sources.tables import read_table

# Maximum absolute error of the approximate Kolmogorov-Smirnov (KS) statistic.
KS_DISTANCE_ERROR = 0.005


def warn_if_small_sample(n_entries: int, config: Monitor) -> None:
    if n_entries < config.min_rows:
        log.warning(
            "Only %d entries; drift tests need %d to be reliable",
            n_entries,
            config.min_rows,
        )


def _serving_limits(columns: list[str], settings: Settings) -> list[Limits]:
    """Return the service's valid input and prediction ranges for the given columns."""
    ranges = [*settings.serving.inputs, Limits(name=PREDICTION_COLUMN, min=0.0)]
    return [limits for limits in ranges if limits.name in columns]


def _quarantine_malformed_lines(
    parsed: DataFrame, out: Output, settings: Settings
) -> tuple[DataFrame, int]:
    """Materialize lines and quarantine malformed ones. Return all rows and the valid row count."""
    parsed, counts = materialize_with_metrics(
        spool,
        extend(parsed, line_text="if(malformed, line_text, NULL)"),
        malformed="count_if(malformed)",
        records="count_if(NOT malformed)",
    )
    out.publish(
        "quarantined_lines", parsed.filter("malformed").select("line_no", "line_text")
    )
    fail_or_warn(counts["malformed"], "Malformed lines in the prediction log", settings)
    if not counts["records"]:
        raise SourceError("The prediction log holds no record")
    return parsed.drop("line_text"), counts["records"]


def compare_with_baseline(
    baseline: DataFrame, scopes: Mapping[str, DataFrame], settings: Settings
) -> tuple[DataFrame, dict[str, dict]]:
    """Compare the mean and distribution of each shared monitored column with the baseline.

    `scopes` maps names to DataFrames of current rows with the same columns. All scopes share each
    baseline scan. Return a drift table and report details that add quality metrics, both per scope.
    """
    config = settings.monitor
    columns = common_columns(baseline, union_all(*scopes.values()), MONITORED_COLUMNS)
    baseline_means = drift.compute_feature_means(baseline, [], columns)
    scope_means = [
        drift.compute_feature_means(df, [], columns).selectExpr(
            f"{quoted(scope)} AS scope", "*"
        )
        for scope, df in scopes.items()
    ]
    # Run one query first so the concurrent queries don't each compute a lazily cached baseline.
    shifts = pin(
        drift.compute_mean_shifts(baseline_means, union_all(*scope_means), config)
    )
    ks_results, quality = run_concurrently(
        baseline.sparkSession,
        lambda: drift.compare_distributions(baseline, scopes, columns, config),
        lambda: drift.compare_quality(
            baseline, scopes, _serving_limits(columns, settings)
        ).collect(),
    )
    drift_stats = join_feature_stats(ks_results, shifts.drop("n_cur"), keys=["scope"])
    mean_fields = ["ref_mean", "cur_mean", "delta_pct", "shifted"]
    ks_fields = ["ks_d", "p_value", "drifted"]
    fields = ["feature", "n_ref", "n_cur", *mean_fields, *ks_fields, "few_rows"]
    report = pin(drift_stats.select("scope", *fields))
    features, quality = sorted(report.collect()), sorted(quality)

    def build_scope_details(scope: str) -> dict:
        current = [
            row.asDict() | {"side": "current"} for row in quality if row.side == scope
        ]
        return {
            "features": [
                {f: row[f] for f in fields} for row in features if row.scope == scope
            ],
            "quality": current
            + [row.asDict() for row in quality if row.side == "reference"],
        }

    return report, {scope: build_scope_details(scope) for scope in scopes}


def _read_baseline_and_log(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the baseline, the log archive and the monitored columns present in both."""
    baseline = read_baseline(spark, data_dir, out_dir)
    archive = read_table(spark, data_dir, "prediction_log")
    return baseline, archive, common_columns(baseline, archive, MONITORED_COLUMNS)


def build_drift_baseline(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the training rows with the champion model and write them as the CSV drift baseline."""
    out = Output(spark, out_dir)
    inputs = read_table(spark, data_dir, "model_inputs")
    train = inputs.filter(f"split = 'train' AND {all_finite(INPUT_COLUMNS)}")
    features = train.selectExpr(
        "row_id", *(f"double({name}) AS {name}" for name in INPUT_COLUMNS)
    )
    return baseline_table(out).publish(
        scoring.score(features, ModelRegistry(data_dir, out).champion())
    )


def parse_log_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the JSON Lines log into typed rows, skipping blank lines and flagging malformed ones."""
    parsed = prediction_log.parse_lines(read_log_lines(spark, data_dir))
    return _quarantine_malformed_lines(parsed, Output(spark, out_dir), settings)[0]


def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check the latest live log lines for mean shift and distribution drift from the baseline.

    The `drift` report also includes missing value counts and value ranges for both datasets.
    """
    out = Output(spark, out_dir)
    config = settings.monitor
    baseline = read_baseline(spark, data_dir, out_dir)
    lines = read_log_lines(spark, data_dir, at_least=config.window_rows)
    recent_lines = prediction_log.get_last_lines(lines, config.window_rows)
    parsed = prediction_log.parse_lines(recent_lines, whole_turbines=False)
    parsed, n_records = _quarantine_malformed_lines(parsed, out, settings)
    scopes = {"recent": parsed.filter("NOT malformed")}
    report, details = compare_with_baseline(baseline, scopes, settings)
    warn_if_small_sample(n_records, config)
    out.write_report("drift", {"records": n_records, **details["recent"]})
    return report.drop("scope")


def latest_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest log archive entries, which make up the monitoring window."""
    archive = read_table(spark, data_dir, "prediction_log")
    latest_entries = prediction_log.get_latest_entries(
        archive, settings.monitor.window_rows
    )
    # Only rows in the monitoring window are ranked, so a single partition is enough.
    return latest_entries.selectExpr(
        "entry_id",
        f"row_number() OVER (ORDER BY {prediction_log.NEWEST_FIRST}) AS place",
        *archive.columns[1:],
    )


def daily_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the live log and the archive into a daily report of output per model version."""
    live = prediction_log.parse_lines(
        read_log_lines(spark, data_dir), whole_turbines=False
    )
    return prediction_log.summarize_daily_output(
        live, read_table(spark, data_dir, "prediction_log")
    )


def log_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test each input and the prediction in the full log archive for drift from the baseline."""
    baseline, archive, columns = _read_baseline_and_log(spark, data_dir, out_dir)
    ks_results = drift.compare_distributions(
        baseline, archive, columns, settings.monitor
    )
    role = f"if(feature = '{PREDICTION_COLUMN}', 'prediction', 'input') AS feature_role"
    return drift.with_drifted_share(
        ks_results.selectExpr("feature", role, *ks_results.columns[1:])
    )


def weekly_drift_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill the weekly drift results for each Monday's monitoring run."""
    baseline, archive, columns = _read_baseline_and_log(spark, data_dir, out_dir)
    entries = archive.select("entry_id", "logged_at", *columns)
    windows = prediction_log.build_weekly_windows(entries, settings.monitor.window_rows)
    return drift.compare_windows(baseline, windows, "run_at", columns, settings.monitor)


def approx_log_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the KS statistic against the baseline for each monitored column and log week."""
    baseline, archive, columns = _read_baseline_and_log(spark, data_dir, out_dir)
    by_week = extend(archive, week_start="trunc(date(logged_at), 'week')")
    return drift.estimate_ks_statistics(
        baseline, by_week, "week_start", columns, KS_DISTANCE_ERROR
    )


def version_mean_shift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the mean inputs and predictions of each served model version with the baseline."""
    baseline, archive, columns = _read_baseline_and_log(spark, data_dir, out_dir)
    versioned_entries = extend(archive, model_version=prediction_log.MODEL_VERSION)
    return drift.compute_mean_shifts(
        drift.compute_feature_means(baseline, [], columns),
        drift.compute_feature_means(versioned_entries, ["model_version"], columns),
        settings.monitor,
    )


def quality_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare missing values, out-of-range values and ranges between the log and the baseline."""
    baseline, archive, columns = _read_baseline_and_log(spark, data_dir, out_dir)
    return drift.compare_quality(baseline, archive, _serving_limits(columns, settings))
