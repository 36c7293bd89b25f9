from dataclasses import replace

import pytest

from gustline.errors import DataQualityError, SettingsError, SourceError
from gustline.operators import turbines
from gustline.operators.turbines import flatten_turbines, nest_readings, aggregate_power
from gustline.plans import raw_source
from gustline.settings import DEFAULTS, Landing, RawAudit, Settings
from gustline.sources.schemas import TABLE_SCHEMAS
from gustline.sources.tables import read_table
from tests.support import (
    INF,
    MONDAY,
    NAN,
    assert_same_table,
    index_by_key,
    make_raw_scenario,
)

NO_PAUSE_SETTINGS = Settings(landing=Landing(pause_seconds=0))


def test_ingestion_preserves_data_and_is_idempotent(spark, odd_dir, out):
    for _ in range(2):
        raw_source.ingest_raw_scenarios(spark, odd_dir, out.path)
    ingested_df = raw_source.landed_table(out, DEFAULTS).read()
    assert_same_table(ingested_df, read_table(spark, odd_dir, "raw_scenarios"))


@pytest.mark.parametrize("failures", [2, 3])
def test_ingestion_makes_up_to_three_attempts(spark, data, out, monkeypatch, failures):
    data.add("raw_scenarios", [make_raw_scenario(1), make_raw_scenario(2)])
    attempts = []

    def flaky_read_table(*args):
        attempts.append(args)
        reachable = len(attempts) > failures
        return read_table(*args).filter(
            f"assert_true({reachable} OR record_id < 2) IS NULL"
        )

    monkeypatch.setattr(raw_source, "read_table", flaky_read_table)
    if failures < 3:
        summary_df = raw_source.ingest_raw_scenarios(
            spark, data.path, out.path, NO_PAUSE_SETTINGS
        )
        assert summary_df.first().n_records == 2
    else:
        with pytest.raises(SourceError, match="all 3 attempts"):
            raw_source.ingest_raw_scenarios(
                spark, data.path, out.path, NO_PAUSE_SETTINGS
            )
        assert not raw_source.landed_table(out, DEFAULTS).exists()
    assert len(attempts) == 3


def test_audit_passes_with_only_warnings(spark, data, out):
    data.add(
        "raw_scenarios",
        [make_raw_scenario(1), make_raw_scenario(2, yaw_angles=[181.0, -181.0, 180.0])],
    )
    findings_df = raw_source.validate_raw(
        spark, data.path, out.path, Settings(strict=True)
    )
    assert findings_df.collect() == [
        ("Layout1", "yaw_angles", "out_of_range", "warning", 1, 2)
    ]
    report = out.read_report("raw_audit")
    assert (report["status"], report["errors"], report["warnings"]) == ("PASS", 0, 1)
    assert report["statistics"]["records"] == 2


def test_infinity_is_out_of_range_only_in_array_columns(spark, data):
    data.add(
        "raw_scenarios",
        [make_raw_scenario(1, wind_speed=INF, yaw_angles=[INF, NAN, None])],
    )
    findings = index_by_key(
        raw_source.validate_raw(spark, data.path), "field_name", "check_name"
    )
    assert {key: row["n_values"] for key, row in findings.items()} == {
        ("wind_speed", "infinite"): 1,
        ("yaw_angles", "infinite"): 1,
        ("yaw_angles", "out_of_range"): 1,
        ("yaw_angles", "nan"): 2,
    }


def test_strict_mode_fails_after_writing_report(spark, data, out):
    data.add("raw_scenarios", [make_raw_scenario(1, wind_speed=51.0)])
    with pytest.raises(DataQualityError):
        raw_source.validate_raw(spark, data.path, out.path, Settings(strict=True))
    assert out.read_report("raw_audit")["status"] == "FAIL"


def test_allow_nan_suppresses_nan_findings(spark, data):
    data.add("raw_scenarios", [make_raw_scenario(1, wind_speed=NAN, yaw_angles=[NAN])])
    column_specs = tuple(
        replace(column, allow_nan=True) for column in DEFAULTS.raw_audit.columns
    )
    settings = Settings(raw_audit=RawAudit(columns=column_specs))
    assert raw_source.validate_raw(spark, data.path, settings=settings).isEmpty()


def test_audit_reports_schema_errors_and_still_validates_values(spark, data, out):
    schema = TABLE_SCHEMAS["raw_scenarios"].replace(", yaw_angles array<float>", "")
    data.add(
        "raw_scenarios",
        [make_raw_scenario(1, wind_speed=-1.0)],
        schema.replace("d float", "d double"),
    )
    findings_df = raw_source.validate_raw(spark, data.path, out.path)
    assert list(index_by_key(findings_df, "field_name")) == ["wind_speed"]
    assert [
        tuple(f.values()) for f in out.read_report("raw_audit")["source_findings"]
    ] == [
        ("error", "wind_speed is double, not float"),
        ("error", "The required column yaw_angles is absent"),
        ("warning", "No values of yaw_angles were checked"),
    ]


@pytest.mark.parametrize(
    ("rows", "audit"),
    [
        ([], RawAudit()),
        (
            [make_raw_scenario(1, "Metadata"), make_raw_scenario(2, "MyLayout")],
            RawAudit(layout_pattern="Layout"),
        ),
        ([make_raw_scenario(1)], RawAudit(min_bytes=10**9)),
    ],
)
def test_audit_fails_when_source_has_no_layouts_or_is_too_small(
    spark, data, out, rows, audit
):
    data.add("raw_scenarios", rows)
    assert raw_source.validate_raw(
        spark, data.path, out.path, Settings(raw_audit=audit)
    ).isEmpty()
    assert out.read_report("raw_audit")["status"] == "FAIL"


def test_missing_or_unreadable_source_raises_source_error(spark, data):
    with pytest.raises(SourceError, match="No table"):
        raw_source.validate_raw(spark, data.path)
    # Simulate a corrupted Parquet file.
    (data.folder / "raw_scenarios.parquet").write_text("this is no Parquet file")
    with pytest.raises(SourceError, match="Cannot read"):
        raw_source.validate_raw(spark, data.path)


def test_inspect_raw_structure_reports_totals(spark, data, out):
    data.add(
        "raw_scenarios",
        [
            make_raw_scenario(1),
            make_raw_scenario(2),
            make_raw_scenario(3, "Metadata", None),
        ],
    )
    raw_source.inspect_raw_structure(spark, data.path, out.path)
    report = out.read_report("raw_structure")
    totals = [
        report[f"total_{name}"] for name in ("keys", "layouts", "scenarios", "datasets")
    ]
    assert totals == [2, 1, 1, 12]
    assert [shape["shape"] for shape in report["shapes"]] == ["()", "(2,)"]
    assert set(report["types"].values()) == {"float32"}


def test_unknown_aggregation_raises_settings_error(spark, odd_dir):
    with pytest.raises(SettingsError, match="median"):
        aggregate_power(read_table(spark, odd_dir, "raw_scenarios"), ["median"])


def test_flatten_and_nest_round_trip(spark, data):
    data.add(
        "raw_scenarios",
        [
            make_raw_scenario(1, turbine_power=[NAN, None]),
            make_raw_scenario(2, "Layout2"),
        ],
    )
    raw_df = read_table(spark, data.path, "raw_scenarios")
    scalars_df = raw_df.selectExpr(
        "record_id", "exported_at AS reported_at", *raw_df.columns[4:7]
    )
    flat_df = flatten_turbines(raw_df).join(scalars_df, "record_id")
    nested_df = nest_readings(flat_df.withColumnRenamed("record_id", "reading_id"))
    assert_same_table(nested_df.drop("turbine_nos"), raw_df)


def make_reading(
    reading_id: int,
    layout_id: str | None,
    scenario_id: str | None,
    turbine_no: int | None,
):
    key = {"layout_id": layout_id, "scenario_id": scenario_id, "turbine_no": turbine_no}
    return key | {
        "reading_id": reading_id,
        "reported_at": MONDAY,
        "turbine_power": float(reading_id),
    }


@pytest.mark.parametrize("crowded", [("A", "hot"), ("A", None), (None, None)])
def test_skewed_scenario_is_deduplicated_before_nesting(
    spark, data, monkeypatch, crowded
):
    n = turbines.SKEW_THRESHOLD_READINGS + 2
    data.add("turbine_readings", [make_reading(i, *crowded, i % 2) for i in range(n)])
    data.add("turbine_readings", [make_reading(n, "A", "calm", 0)] * 2)
    deduplicate = turbines.current_readings
    captured_dfs = []

    def spy_current_readings(readings_df):
        captured_dfs.append(readings_df)
        return deduplicate(readings_df)

    monkeypatch.setattr(turbines, "current_readings", spy_current_readings)
    nested = index_by_key(
        raw_source.nest_turbine_readings(spark, data.path), "layout_id", "scenario_id"
    )
    powers = {key: row["turbine_power"] for key, row in nested.items()}
    assert powers == {crowded: [n - 2, n - 1], ("A", "calm"): [n]}
    assert captured_dfs[-1].count() == 4


def test_nesting_preserves_and_deduplicates_null_and_empty_keys(spark, data):
    keys = [(None, None), ("A", None), (None, "A"), ("", "")]
    rows = [
        make_reading(i, *key, t)
        for key in keys
        for i, t in enumerate([1, 1, None, None])
    ]
    null_timestamp_rows = [
        make_reading(9, *key, 1) | {"reported_at": None} for key in keys
    ]
    data.add("turbine_readings", rows * 2 + null_timestamp_rows)
    nested = index_by_key(
        raw_source.nest_turbine_readings(spark, data.path), "layout_id", "scenario_id"
    )
    arrays = {
        key: (row["turbine_nos"], row["turbine_power"]) for key, row in nested.items()
    }
    assert arrays == dict.fromkeys(keys, ([None, 1], [3, 1]))
