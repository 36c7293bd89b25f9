"""Streaming jobs that update scenario tables and their statistics as deliveries arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gustline.columns import SCENARIO_KEY, LABEL_COLUMN
from gustline.functions.sql import (
    double_literal,
    extend,
    null_as_false,
    quoted,
    summarize,
    union_all,
)
from gustline.operators import extraction, feature_gate, profiling, turbines
from gustline.plans import features, scenario_store, splits
from gustline.plans.scenario_store import (
    ValidatedExport,
    validate_export,
    storage_options,
)
from gustline.session import run_concurrently
from gustline.settings import DEFAULTS, Settings
from gustline.sources.export import flag_suspect_files
from gustline.sources.schemas import scenario_schema
from gustline.sources.scratch import Workspace, held, pin
from gustline.sources.store import Output, Table
from gustline.sources.tables import (
    STREAMED_SCENARIOS,
    create_local_dataframe,
    read_table,
)
from gustline.streaming.runner import Streams, read_or_empty

LAYOUT_PARTITIONING = {"partition_by": "layout_id", "sort_by": SCENARIO_KEY}


def _get_latest_records_table(out: Output, settings: Settings) -> Table:
    """Return the table of each batch's latest records. `delivery_no` is null unless tracked."""
    metadata_schema = "exported_at timestamp_ntz, record_id bigint, delivery_no int"
    schema = f"{scenario_schema(settings.extraction)}, {metadata_schema}"
    return out.table(STREAMED_SCENARIOS, schema, **storage_options(settings))


def _store(
    valid_df: DataFrame,
    table: Table,
    batch: ValidatedExport,
    batch_id: int,
    out: Output,
) -> None:
    """Append a batch's valid rows to `table` and its rejected rows to `refused_deliveries`."""
    rejected_df = extraction.get_rejected_scenarios(batch.rows)
    run_concurrently(
        out.spark,
        lambda: table.append_once(valid_df, batch_id),
        lambda: out.table("refused_deliveries").append_once(rejected_df, batch_id),
    )


def _merge_delivery_batches(
    streams: Streams,
    exports: Sequence[str],
    delivery_no: int | None,
    settings: Settings,
) -> None:
    """Append each batch's latest records to the scenario table and layout counts to `arrivals`."""
    out = streams.out
    delivery_no_expr = f"int({delivery_no or 'NULL'})"

    def merge_batch(raw_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        batch = validate_export(raw_df, workspace, settings)
        valid_df = extend(
            extraction.get_valid_scenarios(batch.rows), delivery_no=delivery_no_expr
        )
        latest_df = extraction.get_latest_records(valid_df, settings.extraction)
        counts = summarize(
            extend(batch.rows, delivery_no=delivery_no_expr),
            ["delivery_no", "layout_id"],
            n_arrived="count(scenario_id)",
            n_refused="count(violations)",
        )
        run_concurrently(
            out.spark,
            lambda: _store(
                latest_df,
                _get_latest_records_table(out, settings),
                batch,
                batch_id,
                out,
            ),
            lambda: out.table("arrivals").append_once(counts, batch_id),
        )

    sink = streams.batch_sink(
        flag_suspect_files(streams.follow(*exports), settings), merge_batch
    )
    streams.run({STREAMED_SCENARIOS: sink})


def stream_extract_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append valid incoming records to a table partitioned by layout, and quarantine the rest."""
    streams = Streams(spark, data_dir, out_dir, settings)
    schema = f"record_id bigint, {scenario_schema(settings.extraction)}"
    table = streams.out.table("deliveries", schema, **storage_options(settings))

    def append_batch(raw_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        batch = validate_export(raw_df, workspace, settings)
        valid_df = extraction.get_valid_scenarios(batch.rows).drop("exported_at")
        _store(valid_df, table, batch, batch_id, streams.out)

    raw_df = flag_suspect_files(streams.follow("raw_scenarios"), settings)
    streams.run({"deliveries": streams.batch_sink(raw_df, append_batch)})
    return read_or_empty(table)


def stream_dedup_scenarios(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a table with the latest valid record for each scenario as corrections arrive.

    Each batch appends its latest records with their export times, without reading the table.
    Readers deduplicate by key (merge-on-read), so a late-arriving record never replaces a newer
    one. Batch jobs read the table this way when given the output directory as their data directory.
    """
    streams = Streams(spark, data_dir, out_dir, settings)
    extraction_config = settings.extraction
    _merge_delivery_batches(streams, ["raw_scenarios"], None, settings)
    ingested_df = read_or_empty(_get_latest_records_table(streams.out, settings))
    return extraction.get_latest_records(ingested_df, extraction_config).select(
        *SCENARIO_KEY, "record_id", *extraction_config.measures
    )


def stream_deliveries_to_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
    exports: Sequence[str] = ("raw_scenarios", "raw_second_delivery"),
) -> DataFrame:
    """Ingest successive deliveries into the dataset, and report what each one changed.

    The stream is restarted for each additional table in `exports`. Once it finishes, the batch jobs
    validate and split its table, then build, validate and downcast the features. Each stage reads
    the previous stage's stored output. Deliveries already recorded in the `delivery_ledger` table
    are skipped.
    """
    streams = Streams(spark, data_dir, out_dir, settings)
    ledger = streams.out.table("delivery_ledger")
    for delivery_no in range(1, len(exports) + 1):
        if not ledger.has_batch(delivery_no):
            _merge_delivery_batches(
                streams, exports[:delivery_no], delivery_no, settings
            )
            labels = _run_downstream_stages(streams.out, settings)
            ledger.append_once(
                _build_delivery_ledger(delivery_no, labels, streams.out, settings),
                delivery_no,
            )
    count_columns = [name for name in ledger.read().columns if name.startswith("n_")]
    totals = summarize(
        ledger.read(),
        ["delivery_no"],
        **{name: f"sum({name})" for name in count_columns},
    )
    streams.out.write_report("extraction", {"deliveries": sorted(totals.collect())})
    return ledger.read()


def _run_downstream_stages(out: Output, settings: Settings) -> DataFrame:
    """Build the dataset from the stream's output table, and return the stored labels.

    Deduplication runs once and is reused for validation and splitting. Layout validation results
    are computed once and reused for the split sizes, the feature quality gate and the dataset.
    """
    job_args = (out.spark, out.path, out.path, settings)
    with held(read_table(out.spark, out.path, "stored_scenarios", settings)):
        scenario_store.validate_processed(*job_args)
        splits.split_dataset(*job_args)
    features_df = features.build_features(*job_args)
    validation_df = pin(feature_gate.layout_verdicts(features_df, settings))
    split_sizes = summarize(
        validation_df, ["split"], n_layouts="count(*)", n_rows="sum(group_rows)"
    ).collect()
    out.write_report("split", {"splits": sorted(split_sizes)})
    n_rows = sum(size.n_rows for size in split_sizes)
    out.write_report("features", {"columns": features_df.columns, "rows": n_rows})
    features.validate_features(*job_args, verdicts=validation_df)
    features.build_dataset(*job_args, verdicts=validation_df.filter("passed"))
    return features.dataset_tables(out, settings.features)[1].read()


def _build_delivery_ledger(
    delivery_no: int, labels: DataFrame, out: Output, settings: Settings
) -> DataFrame:
    """Return this delivery's row counts by outcome and stored totals for each layout seen so far."""
    latest_by_key = summarize(
        _get_latest_records_table(out, settings).read(),
        settings.extraction.primary_key,
        winner="max_by(struct(layout_id, delivery_no), struct(exported_at, record_id))",
        is_new=f"bool_and(delivery_no <=> {delivery_no})",
    )
    combined_df = union_all(
        out.table("arrivals").read(),
        latest_by_key.select("winner.*", "is_new"),
        labels.selectExpr("layout_id", f"double({LABEL_COLUMN}) AS kw"),
    )
    is_current_delivery = f"delivery_no = {delivery_no}"
    n_valid = f"coalesce(sum(if({is_current_delivery}, n_arrived - n_refused, 0)), 0)"
    layout_stats = summarize(
        combined_df,
        ["layout_id"],
        n_refused=f"coalesce(sum(if({is_current_delivery}, n_refused, 0)), 0)",
        n_inserted=f"count_if({is_current_delivery} AND is_new)",
        n_replaced=f"count_if({is_current_delivery} AND NOT is_new)",
        n_superseded=f"{n_valid} - count_if({is_current_delivery} AND is_new IS NOT NULL)",
        n_stored="count(is_new)",
        n_ready="count(kw)",
        ready_kw="sum(kw)",
    )
    return layout_stats.selectExpr(f"{delivery_no} AS delivery_no", "*")


def stream_turbine_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update each scenario's turbine count and total power as individual readings arrive.

    Corrections can arrive at any time, so readings are appended to a table rather than held in
    memory. Each batch then recomputes and upserts totals for the affected scenarios only.
    """
    streams = Streams(spark, data_dir, out_dir, settings)
    readings_df = streams.follow("turbine_readings").select(
        *SCENARIO_KEY, "turbine_no", "reported_at", "reading_id", "turbine_power"
    )
    history_table = streams.out.table(
        "turbine_history", readings_df.schema, **LAYOUT_PARTITIONING
    )
    totals_schema = turbines.scenario_totals(readings_df).schema
    totals_table = streams.out.table(
        "turbine_totals", totals_schema, **LAYOUT_PARTITIONING
    )

    def upsert_totals(batch_df: DataFrame, batch_id: int, workspace: Workspace) -> None:
        latest_df = workspace.keep(turbines.current_readings(batch_df))
        history_table.append_once(latest_df, batch_id)
        if batch_id:
            affected_df = extraction.get_affected_scenarios(
                history_table.read(), latest_df
            )
            latest_df = turbines.current_readings(affected_df)
        totals_table.replace(turbines.scenario_totals(latest_df), by=SCENARIO_KEY)

    streams.run({"turbine_totals": streams.batch_sink(readings_df, upsert_totals)})
    return read_or_empty(totals_table)


def compact_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compact each table written by update or streaming jobs into one version for faster reads.

    `data_dir` is the output directory of those jobs. Run this only while they are stopped.
    """
    out = Output(spark, data_dir)
    extraction_config = settings.extraction
    compaction_specs = {
        "stored_scenarios": (storage_options(settings), lambda df: df),
        "deliveries": (storage_options(settings), lambda df: df),
        STREAMED_SCENARIOS: (
            storage_options(settings),
            lambda df: extraction.get_latest_records(df, extraction_config),
        ),
        "refused_deliveries": ({}, lambda df: df),
        "arrivals": ({}, lambda df: df),
        "turbine_history": (LAYOUT_PARTITIONING, turbines.current_readings),
        "turbine_totals": (LAYOUT_PARTITIONING, lambda df: df),
    }
    results = []
    for name, (table_options, transform) in compaction_specs.items():
        table = out.table(name, **table_options)
        if n_versions := len(table.versions()):
            table.compact(transform)
            results.append((name, n_versions, table.superseded()))
    return create_local_dataframe(
        spark, results, "table string, versions_before int, removable array<string>"
    )


def stream_feature_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain running statistics for each split, and alert on low target variance."""
    streams = Streams(spark, data_dir, out_dir, settings)
    feature_config = settings.features
    profile = profiling.profile(
        streams.follow("split_scenarios"), ["split"], feature_config.measures
    )
    is_low_variance = f"feature = {quoted(feature_config.target)} AND std_value < {double_literal(settings.gate.min_target_std)}"
    return streams.keep_report(
        "running_profile",
        profile.drop("zero_pct"),
        lambda statistics: extend(
            statistics, target_alert=null_as_false(is_low_variance)
        ),
    )
