"""Streaming jobs that score requests, archive the prediction log, and monitor it for drift."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.columns import INPUT_COLUMNS, MONITORED_COLUMNS, PREDICTION_COLUMN
from gustline.errors import SourceError
from gustline.functions.sql import extend, union_all
from gustline.operators import drift, prediction_log, requests, scoring
from gustline.operators.schema_checks import common_columns
from gustline.plans.monitoring import (
    build_drift_baseline,
    compare_with_baseline,
    warn_if_small_sample,
)
from gustline.session import run_concurrently
from gustline.settings import DEFAULTS, Settings
from gustline.sources.baseline import read_baseline
from gustline.sources.log_files import (
    ENTRY_OPTIONS,
    LIVE_LOG,
    stream_log_lines,
    read_entries,
)
from gustline.sources.models import ModelRegistry
from gustline.sources.scratch import Workspace, held, materialize_with_metrics, pin
from gustline.streaming.runner import Streams, get_large_state_options, read_or_empty

# Matches the input name that the monitoring jobs expect.
ARCHIVE = "prediction_log.parquet"


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by request ID, with no watermark so late requests and duplicates are handled.

    On a stream, Spark would shuffle every duplicate of a request to one task, so each Arrow batch
    is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["request_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return requests_df.mapInArrow(
        deduplicate_batches, requests_df.schema
    ).dropDuplicates(["request_id"])


def _archive_log_stream(streams: Streams, lines: DataFrame) -> DataFrame:
    """Archive a stream of log lines, quarantine invalid lines, and return the archive."""
    lines = prediction_log.parse_lines(lines, origin=True)
    entries = lines.filter("logged_at IS NOT NULL").selectExpr(
        "line_no AS entry_id",
        "logged_at",
        *MONITORED_COLUMNS,
        "model_version",
        "request_id",
        "record_no",
    )
    rejected_df = lines.filter("logged_at IS NULL").selectExpr(
        "line_no", "line_text", "if(malformed, 'malformed', 'no_valid_time') AS reason"
    )
    streams.run(
        {
            "log_archive": streams.file_sink(entries, ARCHIVE),
            "refused_lines": streams.file_sink(rejected_df, "refused_lines"),
        }
    )
    return streams.spark.read.schema(entries.schema).parquet(streams.path(ARCHIVE))


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score requests as they arrive, and log each record of an accepted request exactly once."""
    streams = Streams(spark, data_dir, out_dir, settings)
    champion = ModelRegistry(data_dir, streams.out).champion()
    requests_df = _deduplicate_requests(streams.follow("api_requests"))
    scored_df = scoring.score(
        requests.accepted_records(requests_df, settings.serving), champion
    )
    sink = streams.file_sink(
        prediction_log.build_log_entries(scored_df, champion), LIVE_LOG, "json"
    )
    streams.run(
        {"scored_calls": sink.options(**ENTRY_OPTIONS)}, get_large_state_options(spark)
    )
    return read_entries(spark, streams.path(LIVE_LOG)).selectExpr(
        "request_id",
        "record_no",
        *INPUT_COLUMNS,
        PREDICTION_COLUMN,
        "bigint(model_version) AS version_no",
    )


def stream_ingest_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Archive the live log as typed rows, quarantine invalid lines, and return a daily summary.

    Reads the `log_lines` table, falling back to the files that scoring wrote to `data_dir`.
    """
    streams = Streams(spark, data_dir, out_dir, settings)
    archive = _archive_log_stream(streams, stream_log_lines(spark, data_dir, settings))
    return prediction_log.summarize_archive_by_day(archive)


def monitor_served_traffic(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score incoming requests, archive the log, and test for drift from the champion's baseline.

    The `all` scope covers every entry; `recent` covers the latest by timestamp, request and record.
    The `served_drift` report adds missing values and ranges for both baseline and current data.
    """
    streams = Streams(spark, data_dir, out_dir, settings)
    monitor_config = settings.monitor
    output_path = streams.out.path
    baseline = build_drift_baseline(spark, data_dir, output_path)
    stream_score_requests(spark, data_dir, output_path, settings)
    archive = _archive_log_stream(
        streams, stream_log_lines(spark, f"{output_path}/live", settings)
    )
    if archive.isEmpty():
        raise SourceError("No call was accepted, so there is no traffic to monitor")

    recent_df = prediction_log.get_latest_entries(
        archive, monitor_config.window_rows, ["request_id", "record_no"]
    )
    scopes = {"all": archive, "recent": pin(recent_df)}
    # Cache the baseline to avoid re-parsing its CSV on every pass.
    with held(baseline.select(*MONITORED_COLUMNS)) as cached_baseline:
        report, details = compare_with_baseline(cached_baseline, scopes, settings)
    n_records = next(
        row["n_rows"] for row in details["all"]["quality"] if row["side"] == "current"
    )
    warn_if_small_sample(n_records, monitor_config)
    streams.out.write_report("served_drift", {"records": n_records, **details})
    return report


def stream_daily_mean_shift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag days where a feature mean shifts from the baseline, updating as entries arrive."""
    streams = Streams(spark, data_dir, out_dir, settings)
    baseline = read_baseline(spark, data_dir, out_dir)
    entries = streams.follow("prediction_log")
    columns = common_columns(baseline, entries, MONITORED_COLUMNS)
    baseline_means = pin(drift.compute_feature_means(baseline, [], columns))
    return streams.keep_report(
        "daily_mean_shift",
        drift.compute_feature_means(
            extend(entries, log_date="date(logged_at)"), ["log_date"], MONITORED_COLUMNS
        ),
        lambda daily_means: drift.compute_mean_shifts(
            baseline_means, daily_means, settings.monitor
        ),
    )


def stream_recent_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test a sliding window of the latest entries for drift from the baseline.

    The stored window is the only state. Each micro-batch is merged in, then the window is trimmed.
    """
    streams = Streams(spark, data_dir, out_dir, settings)
    monitor_config = settings.monitor
    baseline = read_baseline(spark, data_dir, out_dir)
    entries = streams.follow("prediction_log")
    columns = common_columns(baseline, entries, MONITORED_COLUMNS)
    window_table = streams.out.table("recent_entries", entries.schema)
    report_table = streams.out.table(
        "recent_drift",
        "feature string, window_start timestamp_ntz, n_ref bigint, n_cur bigint, ks_d double, "
        "p_value double, drifted boolean",
    )

    def trim_to_window(df: DataFrame) -> DataFrame:
        return prediction_log.get_latest_entries(df, monitor_config.window_rows)

    def update_drift_report(batch_df: DataFrame, _: int, workspace: Workspace) -> None:
        window_df = workspace.keep(trim_to_window(batch_df))
        if window_table.exists():
            window_df = trim_to_window(
                union_all(window_table.read(), window_df).dropDuplicates(["entry_id"])
            )
        recent_df, metrics = materialize_with_metrics(
            window_table.publish, window_df, n="count(*)"
        )
        warn_if_small_sample(metrics["n"], monitor_config)
        drift_df = drift.compare_distributions(
            baseline, recent_df, columns, monitor_config
        )
        window_start = recent_df.agg(F.min("logged_at")).scalar().alias("window_start")
        report_table.publish(
            drift_df.select("feature", window_start, *drift_df.columns[1:])
        )

    streams.run({"recent_drift": streams.batch_sink(entries, update_drift_report)})
    return read_or_empty(report_table)
