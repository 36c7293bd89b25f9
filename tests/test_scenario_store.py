from dataclasses import replace
from pathlib import Path

import pytest

from gustline.errors import DataQualityError, SchemaError, SourceError
from gustline.plans import scenario_store as store
from gustline.plans.raw_source import ingest_raw_scenarios
from gustline.settings import DEFAULTS, Extraction, Field, Settings
from gustline.sources.schemas import TABLE_SCHEMAS
from tests.support import (
    NAN,
    DataFolder,
    make_raw_scenario,
    count_last_write_rows,
    scenario,
)

STRICT_SETTINGS = Settings(strict=True)


def read_scenario_powers(out) -> list[tuple]:
    df = store.scenario_table(out, DEFAULTS).read()
    return sorted(
        map(tuple, df.select("layout_id", "scenario_id", "total_power").collect())
    )


@pytest.fixture
def redelivery(data):
    """Create three layouts: A (stored and partly redelivered), B (stored only) and C (new)."""
    data.add(
        "stored_scenarios",
        [
            scenario(layout, name, total_power=1.0)
            for layout, name in ("A1", "A2", "B1")
        ],
    )
    keys = enumerate(["A1", "A3", "C1"])
    data.add(
        "raw_scenarios",
        [make_raw_scenario(i, *key, turbine_power=[2.0]) for i, key in keys],
    )
    data.add("raw_scenarios", [make_raw_scenario(9, "B", "1", wind_speed=NAN)])
    return data.path


def test_extraction_keeps_latest_valid_record_and_is_idempotent(
    spark, data, out, caplog
):
    data.add(
        "raw_scenarios",
        [
            make_raw_scenario(1, hour=5, turbine_power=[1.0]),
            make_raw_scenario(2, hour=5, turbine_power=[2.0]),
            make_raw_scenario(3, hour=1, turbine_power=[3.0]),
            make_raw_scenario(4, hour=9, turbine_power=[-4.0], wind_speed=51.0),
            make_raw_scenario(5, "LayoutHollow", None),
        ],
    )
    for _ in range(2):
        store.extract_scenarios(spark, data.path, out.path)
        assert read_scenario_powers(out) == [("Layout1", "S1", 2.0)]
    schema = f"{TABLE_SCHEMAS['raw_scenarios']}, violations array<string>"
    (quarantined,) = out.table("quarantined_scenarios", schema).read().collect()
    assert quarantined.violations == ["wind_speed:above_max", "turbine_power:below_min"]
    assert quarantined.yaw_angles == [0.0, 5.0]
    assert "Layouts without scenarios: 1" in caplog.text
    report = out.read_report("extraction")
    assert [
        report[outcome] for outcome in ("written", "quarantined", "superseded")
    ] == [1, 1, 2]


def test_strict_extraction_writes_no_table(spark, redelivery, out):
    with pytest.raises(DataQualityError):
        store.extract_scenarios(spark, redelivery, out.path, STRICT_SETTINGS)
    assert not store.scenario_table(out, STRICT_SETTINGS).exists()


def test_field_rules_define_output_columns(spark, data):
    fields = (
        replace(DEFAULTS.extraction.fields[0], nullable=True),
        Field(
            name="peak",
            source="turbine_power",
            dtype="double",
            aggregation="max",
            max=2500,
        ),
        Field(name="yaw", source="yaw_angles", dtype="double", aggregation="mean"),
    )
    rows = [
        make_raw_scenario(1, wind_speed=None),
        make_raw_scenario(2, "Layout2", turbine_power=[2501.0]),
    ]
    data.add("raw_scenarios", rows)
    settings = Settings(extraction=Extraction(fields=fields))
    extracted_df = store.extract_scenarios(spark, data.path, None, settings)
    assert extracted_df.columns[2:] == ["wind_speed", "peak", "yaw"]
    assert [tuple(row) for row in extracted_df.collect()] == [
        ("Layout1", "S1", None, 2000.0, 2.5)
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (store.upsert_scenarios, {"A1": 2, "A2": 1, "A3": 2, "B1": 1, "C1": 2}),
        (store.replace_layouts, {"A1": 2, "A3": 2, "B1": 1, "C1": 2}),
        (store.resume_extraction, {"A1": 1, "A2": 1, "A3": 2, "B1": 1, "C1": 2}),
    ],
)
def test_update_is_atomic_and_idempotent(spark, redelivery, out, job, expected):
    table, expected = store.scenario_table(out, DEFAULTS), [
        (*k, v) for k, v in expected.items()
    ]
    job(spark, redelivery, out.path)
    assert read_scenario_powers(out) == expected

    Path(table.path, table.versions()[-1], "_SUCCESS").unlink()
    assert [power for *_, power in read_scenario_powers(out)] == [1, 1, 1]
    for _ in range(2):
        job(spark, redelivery, out.path)
        assert read_scenario_powers(out) == expected
    assert len(list(Path(table.path).glob("*/layout_id=B/*.parquet"))) == 1


def test_upsert_into_large_layout_writes_only_changed_row(spark, data, out):
    data.add("stored_scenarios", [scenario(scenario_id=f"S{i}") for i in range(1000)])
    data.add(
        "raw_scenarios", [make_raw_scenario(1, scenario_id="S7", turbine_power=[5.0])]
    )
    merged_df = store.upsert_scenarios(spark, data.path, out.path)
    assert dict(merged_df.groupBy("change_kind").count().collect()) == {
        "kept": 999,
        "updated": 1,
    }
    assert count_last_write_rows(store.scenario_table(out, DEFAULTS)) == 1
    assert ("Layout1", "S7", 5.0) in read_scenario_powers(out)
    assert store.validate_processed(spark, out.path).first().total_rows == 1000


@pytest.mark.parametrize("order", [1, -1])
def test_resume_preserves_version_order(spark, data, out, order):
    versions = [
        scenario(file_no=file_no, total_power=float(file_no)) for file_no in (2, 5, 7)
    ]
    data.add("stored_scenarios", versions[::order])
    data.add("raw_scenarios", [make_raw_scenario(1, scenario_id="S2")])
    store.resume_extraction(spark, data.path, out.path)
    assert store.duplicate_scenario_keys(spark, out.path).first()[2:] == (3, 3, 2, 7, 3)
    assert store.layout_inventory(spark, out.path).first().n_files == 4
    store.compact_scenario_store(spark, out.path, out.path)
    assert read_scenario_powers(out) == [
        ("Layout1", "S1", 7.0),
        ("Layout1", "S2", 3000.0),
    ]


@pytest.mark.parametrize("sound_files", [0, 2])
@pytest.mark.parametrize("job", [store.extract_scenarios, ingest_raw_scenarios])
def test_renamed_column_raises_and_leaves_table_unchanged(
    spark, data, out, job, sound_files
):
    data.add("raw_scenarios", [make_raw_scenario(1)])
    job(spark, data.path, out.path)
    files = sorted(Path(out.path).rglob("*.parquet"))

    next_export = DataFolder(data.folder / "next export")
    for i in range(sound_files):
        next_export.add("raw_scenarios", [make_raw_scenario(i, turbine_power=None)])
    renamed_schema = TABLE_SCHEMAS["raw_scenarios"].replace("turbine_power", "power")
    next_export.add(
        "raw_scenarios", [make_raw_scenario(9, power=[1.0])], renamed_schema
    )
    with pytest.raises(SchemaError, match=r"absent.*turbine_power"):
        job(spark, next_export.path, out.path)
    assert sorted(Path(out.path).rglob("*.parquet")) == files


def test_ingestion_preserves_extra_column(spark, data, out):
    data.add(
        "raw_scenarios",
        [make_raw_scenario(1, note="x")],
        f"{TABLE_SCHEMAS['raw_scenarios']}, note string",
    )
    ingest_raw_scenarios(spark, data.path, out.path)
    assert out.table("raw_scenarios").read().first().note == "x"


def test_primary_key_partitioning_and_compression_are_configurable(spark, data, out):
    data.add(
        "raw_scenarios",
        [
            make_raw_scenario(1, "A"),
            make_raw_scenario(2, "B"),
            make_raw_scenario(3, "A", "S2"),
        ],
    )
    data.add("stored_scenarios", [scenario("A"), scenario("B")])
    extraction = Extraction(
        primary_key=("scenario_id",), partition_key=None, compression="zstd"
    )
    settings = Settings(extraction=extraction)
    store.extract_scenarios(spark, data.path, out.path, settings)
    assert [row[:2] for row in read_scenario_powers(out)] == [("A", "S2"), ("B", "S1")]
    assert list(Path(out.path).glob("stored_scenarios/*/*.zstd.parquet"))
    assert (
        store.validate_processed(spark, data.path, None, settings).first().status
        == "FAIL"
    )


def test_resuming_again_appends_nothing(spark, redelivery, out):
    assert store.resume_extraction(spark, redelivery, out.path).count() == 2
    assert store.resume_extraction(spark, redelivery, out.path).count() == 0


@pytest.mark.parametrize(
    ("rows", "first_failure"),
    [
        ([scenario(), scenario(file_no=1, wind_speed=NAN)], "duplicates"),
        ([scenario(wind_speed=NAN, num_turbines=0)], "nulls"),
        ([scenario(num_turbines=0)], "ranges"),
    ],
)
def test_audit_reports_first_failed_check(spark, data, out, rows, first_failure):
    data.add("stored_scenarios", rows)
    with pytest.raises(DataQualityError, match=first_failure):
        store.validate_processed(spark, data.path, out.path, STRICT_SETTINGS)
    assert out.read_report("table_audit")["first_failure"] == first_failure


def test_extracted_table_passes_audit(spark, odd_dir, out):
    extracted_df = store.extract_scenarios(spark, odd_dir, out.path)
    audit_result = store.audit(extracted_df, out, STRICT_SETTINGS).first()
    assert (audit_result.status, audit_result.first_failure) == ("PASS", None)
    n_files = len(list(Path(out.path).glob("stored_scenarios/*/*/*.parquet")))
    assert audit_result.files_checked == n_files
    # A layout only gets an extra file when it spans a range partition boundary.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        0
        <= n_files - extracted_df.select("layout_id").distinct().count()
        < n_partitions
    )


def test_audit_counts_dtype_violations(spark, data):
    schema = TABLE_SCHEMAS["stored_scenarios"].replace(
        "num_turbines bigint", "num_turbines double"
    )
    schema = schema.replace("total_power double", "total_power string")
    data.add("stored_scenarios", [scenario(total_power="much")], schema)
    audit_result = store.validate_processed(spark, data.path).first()
    assert (audit_result.dtype_violations, audit_result.first_failure) == (2, "dtypes")


def test_audit_raises_on_empty_table(spark, data):
    data.add("stored_scenarios", [])
    with pytest.raises(SourceError):
        store.validate_processed(spark, data.path)


def test_audit_raises_on_missing_column(spark, data):
    schema = TABLE_SCHEMAS["stored_scenarios"].replace(", total_power double", "")
    data.add("stored_scenarios", [scenario()], schema)
    with pytest.raises(SchemaError, match="total_power"):
        store.validate_processed(spark, data.path)
