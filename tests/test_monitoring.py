import json
import os
from datetime import timedelta
from pathlib import Path

import pytest

from gustline.columns import MONITORED_COLUMNS
from gustline.errors import DataQualityError, SourceError
from gustline.plans import monitoring
from gustline.settings import DEFAULTS, Monitor, Settings
from gustline.sources.tables import read_table
from tests.odd_tables import LOG_ENTRY
from tests.support import (
    MONDAY,
    assert_same_table,
    index_by_key,
    compute_exact_ks_statistic,
    read_rows,
)

# Synthetic log line that simulates a partial write.
TRUNCATED_JSON = '{"wind_speed": 1'


def write_log(data, *lines: str | dict) -> None:
    texts = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    (data.folder / "predictions.jsonl").write_text(
        "".join(f"{text}\n" for text in texts)
    )


def test_monitor_reads_csv_and_jsonl_and_compares_shared_columns(
    spark, data, out, caplog
):
    (data.folder / "drift_baseline.csv").write_text(
        "prediction_kw,site,wind_speed\n5,a,10\n6,b,\n"
    )
    write_log(
        data,
        LOG_ENTRY | {"wind_speed": 99},
        LOG_ENTRY | {"wind_speed": 13},
        "",
        TRUNCATED_JSON,
    )
    settings = Settings(monitor=Monitor(window_rows=3))
    actual = index_by_key(
        monitoring.monitor_drift(spark, data.path, out.path, settings), "feature"
    )
    assert {
        name: (row["delta_pct"], row["shifted"]) for name, row in actual.items()
    } == {
        "wind_speed": (30, True),
        "prediction_kw": (0, False),
    }
    assert "Only 1 entries" in caplog.text
    quarantine_df = out.table(
        "quarantined_lines", "line_no bigint, line_text string"
    ).read()
    assert quarantine_df.collect() == [(4, TRUNCATED_JSON)]
    quality = out.read_report("drift")["quality"]
    quality_stats = [(row["n_missing"], row["max_value"]) for row in quality]
    assert quality_stats == [(0, 5.5), (0, 13), (0, 6), (1, 10)]


def test_monitor_reads_only_files_in_window(spark, data):
    data.add("drift_baseline", [LOG_ENTRY])
    log_dir = data.folder / "predictions.jsonl"
    log_dir.mkdir()
    # The oldest file is deliberately invalid gzip, so reading it would fail the job.
    for age, name in enumerate(["e", "d", "c", "b", "a.gz"]):
        (log_dir / name).write_text(
            f"{json.dumps(LOG_ENTRY | {'wind_speed': age})}\n" * 2
        )
        os.utime(log_dir / name, (0, 1_000_000 - age))
    settings = Settings(monitor=Monitor(window_rows=5))
    speed_stats = index_by_key(
        monitoring.monitor_drift(spark, data.path, None, settings), "feature"
    )["wind_speed"]
    assert (speed_stats["n_cur"], speed_stats["cur_mean"]) == (5, 0.8)


def test_monitor_counts_finite_numbers_and_ignores_strings(spark, data):
    data.add("drift_baseline", [LOG_ENTRY])
    write_log(
        data, *(LOG_ENTRY | {"num_turbines": value} for value in (2.5, 3, "100", None))
    )
    turbine_stats = index_by_key(monitoring.monitor_drift(spark, data.path), "feature")[
        "num_turbines"
    ]
    assert (turbine_stats["n_cur"], turbine_stats["cur_mean"]) == (2, 2.75)


def test_monitor_requires_baseline_and_log_with_valid_record(spark, data):
    with pytest.raises(SourceError, match="drift_baseline"):
        monitoring.monitor_drift(spark, data.path)
    data.add("drift_baseline", [LOG_ENTRY])
    with pytest.raises(SourceError, match="log_lines"):
        monitoring.monitor_drift(spark, data.path)
    for lines in ([], ["", TRUNCATED_JSON]):
        write_log(data, *lines)
        with pytest.raises(SourceError, match="no record"):
            monitoring.monitor_drift(spark, data.path)


def test_strict_mode_rejects_malformed_lines_but_allows_blank_lines(spark, data):
    write_log(data, LOG_ENTRY, " ")
    assert (
        monitoring.parse_log_lines(
            spark, data.path, None, Settings(strict=True)
        ).count()
        == 1
    )
    write_log(data, LOG_ENTRY, TRUNCATED_JSON)
    with pytest.raises(DataQualityError, match="Malformed"):
        monitoring.parse_log_lines(spark, data.path, None, Settings(strict=True))


def test_rebuilt_baseline_overwrites_previous_and_is_used_for_drift(
    spark, odd_dir, out
):
    baseline_df = monitoring.build_drift_baseline(spark, odd_dir, out.path)
    assert_same_table(
        monitoring.build_drift_baseline(spark, odd_dir, out.path), baseline_df
    )
    csv_path = next(Path(out.path, "drift_baseline").glob("*/*.csv"))
    assert csv_path.read_text().startswith(",".join(["row_id", *MONITORED_COLUMNS]))
    drift_results = monitoring.log_drift(spark, odd_dir, out.path).collect()
    assert {row.n_ref for row in drift_results} == {baseline_df.count()}


def test_mean_shift_is_flagged_only_above_threshold_with_nonzero_baseline(spark, data):
    data.add(
        "drift_baseline",
        [{"wind_speed": 10, "wind_direction": 1000, "prediction_kw": 0}],
    )
    data.add(
        "prediction_log",
        [{"wind_speed": 12, "wind_direction": 799, "prediction_kw": 5}],
    )
    shifts = index_by_key(monitoring.version_mean_shift(spark, data.path), "feature")
    assert [shifts[name]["delta_pct"] for name in MONITORED_COLUMNS] == [
        20,
        -20.1,
        None,
        None,
        None,
    ]
    assert [name for name in MONITORED_COLUMNS if shifts[name]["shifted"]] == [
        "wind_direction"
    ]


@pytest.mark.parametrize("window_rows", [1, 45, 130])
def test_backfill_matches_weekly_monitor_runs(spark, odd_dir, window_rows):
    settings = Settings(monitor=Monitor(window_rows=window_rows))
    backfill_df = monitoring.weekly_drift_history(spark, odd_dir, None, settings)
    history = index_by_key(backfill_df, "run_at", "feature")
    baseline, entries = (
        read_rows(odd_dir, t) for t in ("drift_baseline", "prediction_log")
    )
    entries.sort(key=lambda entry: (entry["logged_at"], entry["entry_id"]))
    run_times = [MONDAY + timedelta(weeks=week, hours=2) for week in range(-1, 10)]
    assert history.keys() == {
        (run_at, feature) for run_at in run_times for feature in MONITORED_COLUMNS
    }
    for (run_at, feature), row in history.items():
        window = [entry for entry in entries if entry["logged_at"] < run_at][
            -window_rows:
        ]
        samples = ([entry[feature] for entry in rows] for rows in (baseline, window))
        assert (row["ks_d"], row["few_rows"]) == (
            compute_exact_ks_statistic(*samples),
            len(window) < 50,
        )


def test_baseline_comparison_is_independent_per_scope(spark, odd_dir):
    baseline_df, log_df = (
        read_table(spark, odd_dir, t) for t in ("drift_baseline", "prediction_log")
    )
    scopes = {
        "all": log_df,
        "gaps": log_df.filter("wind_speed IS NULL"),
        "none": log_df.filter("false"),
    }
    report_df, details = monitoring.compare_with_baseline(baseline_df, scopes, DEFAULTS)
    drift_results = index_by_key(report_df, "scope", "feature")
    baseline_rows = baseline_df.collect()
    for scope, scope_df in scopes.items():
        _, expected = monitoring.compare_with_baseline(
            baseline_df, {scope: scope_df}, DEFAULTS
        )
        for section in ("features", "quality"):
            assert details[scope][section] == [
                pytest.approx(row) for row in expected[scope][section]
            ]
        sides = [row["side"] for row in details[scope]["quality"]]
        assert sides == [
            side for side in ("current", "reference") for _ in MONITORED_COLUMNS
        ]
        entries = scope_df.collect()
        for feature in MONITORED_COLUMNS:
            samples = (
                [row[feature] for row in rows] for rows in (baseline_rows, entries)
            )
            assert drift_results[scope, feature]["ks_d"] == compute_exact_ks_statistic(
                *samples
            )
