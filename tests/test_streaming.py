"""Test that streaming results match the reference SQL across micro-batches, stops and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import StorageLevel

from gustline.errors import SchemaError
from gustline.operators import drift, feature_gate, splitting, table_audit
from gustline.plans import features, monitoring, scenario_store, splits
from gustline.settings import Monitor, Settings, Streaming
from gustline.sources.schemas import TABLE_SCHEMAS
from gustline.sources.store import Output
from gustline.sources.tables import read_table
from gustline.streaming import predictions, predictions_sql, scenarios, scenarios_sql
from tests.odd_tables import REQUEST_RECORD
from tests.support import (
    assert_same_table,
    index_by_key,
    make_api_request,
    make_raw_scenario,
    run_duckdb_query,
    compute_exact_ks_statistic,
    make_registry_row,
    count_last_write_rows,
    scenario,
    read_rows,
)

ONE_FILE_PER_BATCH = Streaming(files_per_batch=1)

STREAMS = [
    (
        scenarios.stream_extract_scenarios,
        "raw_scenarios",
        scenarios_sql.APPENDED_DELIVERIES,
    ),
    (
        scenarios.stream_dedup_scenarios,
        "raw_scenarios",
        scenarios_sql.CURRENT_SCENARIOS,
    ),
    (scenarios.stream_turbine_totals, "turbine_readings", scenarios_sql.TURBINE_TOTALS),
    (
        scenarios.stream_feature_profile,
        "split_scenarios",
        scenarios_sql.RUNNING_PROFILE,
    ),
    (
        predictions.stream_score_requests,
        "api_requests",
        predictions_sql.LOGGED_PREDICTIONS,
    ),
    (predictions.stream_ingest_log, "log_lines", predictions_sql.ARCHIVED_DAYS),
    (
        predictions.stream_daily_mean_shift,
        "prediction_log",
        predictions_sql.DAILY_MEAN_SHIFTS,
    ),
    (predictions.stream_recent_drift, "prediction_log", predictions_sql.RECENT_DRIFT),
]

for_each_stream = pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[job.__name__ for job, _, _ in STREAMS]
)


@pytest.fixture
def landing(data, odd_dir):
    for table in ("model_registry", "drift_baseline"):
        data.add(table, read_rows(odd_dir, table))
    return data


def delete_last_commit(out) -> None:
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    for commits_dir in Path(out.path).glob("checkpoints/*/commits"):
        last_commit = max(
            commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@for_each_stream
def test_stream_matches_sql_after_replay_and_restart(
    spark, odd_dir, landing, out, job, table, sql
):
    rows = read_rows(odd_dir, table)
    settings = Settings(streaming=ONE_FILE_PER_BATCH)
    landing.add(table, rows[0::3])
    landing.add(table, rows[1::3])
    job(spark, landing.path, out.path, settings)
    delete_last_commit(out)
    scenarios.compact_tables(spark, out.path)
    landing.add(table, rows[2::3])
    for _ in range(2):
        assert_same_table(
            job(spark, landing.path, out.path, settings), run_duckdb_query(sql, odd_dir)
        )


@for_each_stream
def test_stream_starts_with_empty_source(spark, odd_dir, landing, job, table, sql):
    (landing.folder / f"{table}.parquet").mkdir()
    assert_same_table(
        job(spark, landing.path), run_duckdb_query(sql, odd_dir).slice(0, 0)
    )


def test_each_record_is_written_or_quarantined_exactly_once(spark, odd_dir, out):
    valid_df = scenarios.stream_extract_scenarios(spark, odd_dir, out.path)
    quarantined_df = out.table("refused_deliveries").read()
    input_rows = [
        row for row in read_rows(odd_dir, "raw_scenarios") if row["scenario_id"]
    ]
    output_ids = [
        *index_by_key(valid_df, "record_id"),
        *index_by_key(quarantined_df, "record_id"),
    ]
    assert sorted(output_ids) == sorted(row["record_id"] for row in input_rows)


def test_each_non_blank_line_is_archived_or_quarantined(spark, odd_dir, out):
    predictions.stream_ingest_log(spark, odd_dir, out.path)
    archived = index_by_key(read_table(spark, out.path, "prediction_log"), "entry_id")
    quarantined = index_by_key(
        spark.read.parquet(f"{out.path}/refused_lines"), "line_no"
    )
    lines = {
        row["line_no"]: row["line_text"] for row in read_rows(odd_dir, "log_lines")
    }
    assert sorted([*archived, *quarantined]) == sorted(
        i for i in lines if lines[i].strip(" \t\r\n")
    )
    assert all(row["line_text"] == lines[i] for i, row in quarantined.items())


def test_monitor_consumes_archive_written_by_another_stream(spark, odd_dir, landing):
    days = index_by_key(
        predictions.stream_ingest_log(spark, odd_dir, landing.path), "log_date"
    )
    shifts = index_by_key(
        predictions.stream_daily_mean_shift(spark, landing.path), "log_date", "feature"
    )
    assert {day for day, _ in shifts} == days.keys()


def test_window_retains_latest_entries_across_restarts(spark, odd_dir, landing, out):
    entries = read_rows(odd_dir, "prediction_log")
    settings = Settings(monitor=Monitor(window_rows=60))
    for part in range(2):
        landing.add("prediction_log", entries[part::2])
        report_df = predictions.stream_recent_drift(
            spark, landing.path, out.path, settings
        )
    latest = sorted(entries, key=lambda entry: (entry["logged_at"], entry["entry_id"]))[
        -60:
    ]
    for feature, row in index_by_key(report_df, "feature").items():
        baseline = read_rows(odd_dir, "drift_baseline")
        samples = (
            [entry[feature] for entry in sample] for sample in (baseline, latest)
        )
        assert (row["window_start"], row["ks_d"]) == (
            latest[0]["logged_at"],
            compute_exact_ks_statistic(*samples),
        )


def test_late_request_is_logged_once_after_future_dated_request(spark, data, out):
    data.add("model_registry", [make_registry_row(1)])
    future = make_api_request("future", REQUEST_RECORD, day=9000)
    late = make_api_request("late", REQUEST_RECORD, day=-400)
    for requests in ([future], [late, future], [late]):
        data.add("api_requests", requests)
        logged_df = predictions.stream_score_requests(spark, data.path, out.path)
    assert sorted(index_by_key(logged_df, "request_id")) == ["future", "late"]


def test_served_traffic_is_archived_and_monitored(spark, data, out):
    data.add("model_registry", [make_registry_row(1)])
    data.add("model_inputs", [REQUEST_RECORD | {"row_id": 1, "split": "train"}])
    monitoring.build_drift_baseline(spark, data.path, out.path)
    for speeds in ([10], [10, 20, 30]):
        data.add(
            "api_requests",
            [
                make_api_request(f"r{v}", REQUEST_RECORD | {"wind_speed": v}, -v)
                for v in speeds
            ],
        )
        predictions.stream_score_requests(spark, data.path, out.path)
        daily_df = predictions.stream_ingest_log(spark, out.path, out.path)
    assert sorted(day.total_kw for day in daily_df.collect()) == [1000, 2000, 3000]
    for monitor in (monitoring.log_drift, monitoring.monitor_drift):
        stats = index_by_key(monitor(spark, out.path), "feature")["wind_speed"]
        assert (stats["n_ref"], stats["n_cur"], stats["ks_d"]) == (
            1,
            3,
            pytest.approx(2 / 3),
        )

    settings = Settings(monitor=Monitor(window_rows=2))
    report_df = predictions.monitor_served_traffic(spark, data.path, out.path, settings)
    speeds = report_df.filter("feature = 'wind_speed'").select(
        "scope", "n_cur", "cur_mean"
    )
    assert sorted(speeds.collect()) == [("all", 3, 20), ("recent", 2, 15)]
    assert len(out.read_report("served_drift")["recent"]["quality"]) == 10


def test_baseline_is_read_once_for_both_scopes(spark, data, out, monkeypatch, caplog):
    rows_read = spark.sparkContext.accumulator(0)
    build_baseline = predictions.build_drift_baseline

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def build_instrumented_baseline(*args):
        baseline_df = build_baseline(*args)
        return baseline_df.mapInArrow(count_rows, baseline_df.schema)

    monkeypatch.setattr(
        predictions, "build_drift_baseline", build_instrumented_baseline
    )
    data.add("model_registry", [make_registry_row(1)])
    data.add(
        "model_inputs",
        [REQUEST_RECORD | {"row_id": i, "split": "train"} for i in range(7)],
    )
    requests = [
        make_api_request(name, REQUEST_RECORD) for name in ("a", "a", "b", None, None)
    ]
    data.add(
        "api_requests",
        [
            *requests,
            make_api_request("empty", []),
            make_api_request("bare", {}) | {"body": None},
        ],
    )
    settings = Settings(monitor=Monitor(window_rows=2))
    predictions.monitor_served_traffic(spark, data.path, out.path, settings).collect()
    assert out.read_report("served_drift")["records"] == 3
    assert "Only 3 entries" in caplog.text
    assert rows_read.value == 7


def test_upsert_writes_only_changed_row_and_removes_temp_files(spark, data, out):
    def make_reading(record_id: int, name: str) -> dict:
        return make_raw_scenario(
            record_id,
            scenario_id=name,
            turbine_power=float(record_id),
            reading_id=record_id,
            turbine_no=0,
        )

    names = [f"S{i}" for i in range(500)]
    for batch in (list(enumerate(names)), [(900, "S7")]):
        data.add(
            "raw_scenarios",
            [make_raw_scenario(i, scenario_id=name) for i, name in batch],
        )
        data.add(
            "turbine_readings",
            [make_reading(*row) | {"turbine_wind_speed": 9} for row in batch],
        )
        current = index_by_key(
            scenarios.stream_dedup_scenarios(spark, data.path, out.path), "scenario_id"
        )
        totals = index_by_key(
            scenarios.stream_turbine_totals(spark, data.path, out.path), "scenario_id"
        )
    assert (len(current), current["S7"]["record_id"]) == (500, 900)
    assert (len(totals), totals["S7"]["total_power"]) == (500, 900)
    for name in ("current_scenarios", "turbine_history", "turbine_totals"):
        assert count_last_write_rows(out.table(name)) == 1
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("batch-*"))

    audit_result = scenario_store.validate_processed(spark, out.path).first()
    assert (audit_result.total_rows, audit_result.status) == (500, "PASS")


def test_delivery_counts_reconcile_after_failure_and_restart(spark, data, out):
    def make_record(record_id: int, scenario_id: str, hour: int, speed: float) -> dict:
        overrides = {
            "wind_speed": speed,
            "wind_direction": record_id,
            "turbulence_intensity": record_id / 100,
        }
        return make_raw_scenario(record_id, "A", scenario_id, hour, **overrides)

    data.add("raw_scenarios", [make_record(1, "1", 5, 1), make_record(2, "1", 4, 2)])
    data.add("raw_scenarios", [make_raw_scenario(3, "B", None)])
    second_delivery = [
        make_record(4, "1", 6, 3),
        make_record(5, "1", 7, 99),
        make_record(6, "2", 0, 4),
    ]
    second_delivery.append(make_record(7, "1", 0, 5))
    renamed_schema = TABLE_SCHEMAS["raw_scenarios"].replace("turbine_power", "power")
    data.add("raw_second_delivery", second_delivery, renamed_schema)
    with pytest.raises(SchemaError, match="turbine_power"):
        scenarios.stream_deliveries_to_dataset(spark, data.path, out.path)
    assert read_table(spark, out.path, "stored_scenarios").count() == 1

    (data.folder / "raw_second_delivery.parquet/part-000.parquet").unlink()
    data.add("raw_second_delivery", second_delivery)
    for _ in range(2):
        summary_df = scenarios.stream_deliveries_to_dataset(spark, data.path, out.path)
        assert sorted(summary_df.collect()) == [
            (1, "A", 0, 1, 0, 1, 1, 0, None),
            (1, "B", 0, 0, 0, 0, 0, 0, None),
            (2, "A", 1, 1, 1, 1, 2, 2, 6.0),
            (2, "B", 0, 0, 0, 0, 0, 0, None),
        ]
    stages = (
        "extraction",
        "table_audit",
        "split",
        "features",
        "feature_gate",
        "dataset",
    )
    assert all(out.read_report(name) for name in stages)


def test_pipeline_stages_reuse_intermediate_results(
    spark, tiny_dir, monkeypatch, capsys
):
    def spy_on(module, name: str) -> list[tuple]:
        operator, calls = getattr(module, name), []

        def wrapper(df, *args, **kwargs):
            calls.append((df, df.storageLevel, operator(df, *args, **kwargs)))
            return calls[-1][-1]

        monkeypatch.setattr(module, name, wrapper)
        return calls

    audit_calls = spy_on(table_audit, "audit_table")
    split_calls = spy_on(splitting, "deal_layouts")
    gate_calls = spy_on(feature_gate, "layout_verdicts")
    drift_calls = spy_on(drift, "compare_splits")
    scenarios.stream_deliveries_to_dataset(spark, tiny_dir, exports=["raw_scenarios"])
    assert (len(audit_calls), len(split_calls), len(gate_calls), len(drift_calls)) == (
        1,
        1,
        1,
        1,
    )
    for stored_df, level_at_call, _ in audit_calls + split_calls:
        assert (level_at_call, stored_df.storageLevel) == (
            StorageLevel.DISK_ONLY,
            StorageLevel.NONE,
        )
    drift_calls[0][-1].explain()
    assert "Subquery" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "layouts", ["A", "ABCDEFGHIJKLMNOPQ"], ids=["few_splits", "all_splits"]
)
def test_pipeline_matches_standalone_jobs_on_edge_cases(spark, data, out, layouts):
    keys = [
        (layout, name)
        for layout in [*layouts, None]
        for name in ("1", "2", "2", "", None)
    ]
    rows = [
        make_raw_scenario(
            i,
            *key,
            wind_speed=i % 20 + 1,
            wind_direction=i,
            turbulence_intensity=i / 500,
        )
        for i, key in enumerate(keys, 1)
    ]
    rows += [
        make_raw_scenario(200, "flat", "1"),
        make_raw_scenario(201, "flat", "2"),
        make_raw_scenario(202, wind_speed=None),
    ]
    data.add("raw_scenarios", rows * 2)
    scenarios.stream_deliveries_to_dataset(
        spark, data.path, out.path, exports=["raw_scenarios"]
    )

    batch_out = Output(spark)
    scenario_store.validate_processed(spark, out.path, batch_out.path)
    assignments = splits.split_dataset(spark, out.path, batch_out.path).collect()
    for job in (
        features.build_features,
        features.validate_features,
        features.build_dataset,
    ):
        job(spark, batch_out.path, batch_out.path)
    for name in ("table_audit", "feature_gate", "dataset"):
        assert out.read_report(name) == batch_out.read_report(name)
    assert out.read_report("feature_gate")["layouts_failed"] == 1
    assert out.read_report("features")["rows"] == sum(
        layout.n_rows for layout in assignments
    )
    for size in out.read_report("split")["splits"]:
        row_counts = [
            layout.n_rows for layout in assignments if layout["split"] == size["split"]
        ]
        assert (size["n_layouts"], size["n_rows"]) == (len(row_counts), sum(row_counts))
    assert bool(out.read_report("split_profile")["similarity"]) == (len(layouts) > 1)
    for name in ("model_inputs", "model_targets"):
        assert_same_table(
            *(output.table(name).read().drop("row_id") for output in (out, batch_out))
        )


def test_interval_trigger_updates_report_until_stopped(spark, data, out):
    report = out.table("running_profile", "n_rows bigint")
    settings = Settings(streaming=Streaming(interval="200 milliseconds"))
    data.add("split_scenarios", [scenario()])

    def wait_for_row_count(n_rows: int) -> None:
        deadline = time.monotonic() + 60
        while not (report.exists() and report.read().first().n_rows == n_rows):
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            scenarios.stream_feature_profile, spark, data.path, out.path, settings
        )
        try:
            wait_for_row_count(1)
            data.add("split_scenarios", [scenario()])
            wait_for_row_count(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().first().n_rows == 2
