import pytest

from gustline.errors import DataQualityError, SchemaError
from gustline.operators.features import build_feature_table, prepare_model_input
from gustline.plans import features
from gustline.settings import DEFAULTS, FeatureSpec, Settings
from gustline.sources.schemas import TABLE_SCHEMAS
from gustline.sources.tables import read_table
from tests.support import assert_same_table, index_by_key, collect_dicts, scenario


def make_valid_layout_rows(
    layout_id: str, split: str = "train", **overrides
) -> list[dict]:
    """Build three rows for a layout that passes feature validation by default."""
    return [
        scenario(
            layout_id, f"S{value}", split=split, wind_speed=value, wind_direction=value
        )
        | {"turbulence_intensity": value / 10, **overrides}
        for value in (1.0, 2.0, 3.0)
    ]


@pytest.mark.parametrize(
    ("inputs", "derived"),
    [
        ((10.0, 90.0, 0.1), (1, 0, 100, 1000, 9)),
        ((0.0, 0.0, 0.3), (0, 1, 0, 0, 0)),
        ((2.0, 180.0, None), (0, -1, 4, 8, None)),
    ],
)
def test_derived_features_match_closed_form_values(spark, data, inputs, derived):
    data.add(
        "split_scenarios", [scenario() | dict(zip(DEFAULTS.features.numerical, inputs))]
    )
    row = (
        features.build_features(spark, data.path)
        .select(*DEFAULTS.features.derived)
        .first()
    )
    assert tuple(row) == pytest.approx(derived, abs=1e-12)


def test_unknown_derived_feature_raises_schema_error(spark, odd_dir):
    settings = Settings(features=FeatureSpec(derived=("air_density",)))
    with pytest.raises(SchemaError, match="air_density"):
        features.build_features(spark, odd_dir, settings=settings)


@pytest.mark.parametrize("column", ["", "wind_speed string, "])
def test_missing_or_mistyped_column_raises_schema_error(spark, data, column):
    schema = TABLE_SCHEMAS["split_scenarios"].replace("wind_speed double, ", column)
    data.add("split_scenarios", [], schema)
    with pytest.raises(SchemaError, match="wind_speed"):
        features.build_features(spark, data.path)


def test_model_input_rejects_missing_and_extra_features(spark, odd_dir):
    df = build_feature_table(
        read_table(spark, odd_dir, "split_scenarios"), DEFAULTS.features
    )
    with pytest.raises(
        SchemaError, match=r"absent \['wind_speed_cubed'\], extra \['gusts'\]"
    ):
        prepare_model_input(
            df.withColumnRenamed("wind_speed_cubed", "gusts"), DEFAULTS.features
        )


def test_each_stage_reads_stored_upstream_output(spark, data, out):
    data.add(
        "split_scenarios", [*make_valid_layout_rows("A"), *make_valid_layout_rows("B")]
    )
    features_df = features.build_features(spark, data.path, out.path)
    out.publish(
        "features",
        features_df.withColumn("gusts", features_df.wind_speed),
        partition_by="split",
    )
    with pytest.raises(SchemaError, match=r"extra \['gusts'\]"):
        features.validate_features(spark, out.path, out.path)

    out.publish("features", features_df.filter("layout_id = 'B'"), partition_by="split")
    assert (
        features.validate_features(spark, out.path, out.path).first().rows_validated
        == 3
    )
    out.publish("features", features_df, partition_by="split")
    assert {
        row.layout_id for row in features.build_dataset(spark, out.path).collect()
    } == {"B"}


def test_inputs_and_targets_join_one_to_one_despite_duplicate_keys(spark, odd_dir, out):
    dataset_df = features.build_dataset(spark, odd_dir, out.path)
    inputs_df, targets_df = (
        table.read() for table in features.dataset_tables(out, DEFAULTS.features)
    )
    assert inputs_df.columns[-9:] == list(DEFAULTS.features.names)
    assert dataset_df.distinct().count() < dataset_df.count()
    joined_df = inputs_df.join(
        targets_df.select("row_id", "power_kw"), "row_id", "full"
    )
    assert_same_table(joined_df.drop("row_id"), dataset_df)
    totals = {split["split"]: split for split in out.read_report("dataset")["splits"]}
    assert totals == index_by_key(
        features.dataset_build_summary(spark, odd_dir), "split"
    )


def test_strict_validation_writes_tables_and_reports_before_failing(spark, data, out):
    rows = [
        *make_valid_layout_rows("A"),
        *make_valid_layout_rows("B", num_turbines=0),
        *make_valid_layout_rows("B", "validation"),
    ]
    data.add(
        "split_scenarios",
        [*rows, *make_valid_layout_rows("C", "test"), scenario("D", split="test")],
    )
    with pytest.raises(DataQualityError, match=": 2"):
        features.validate_features(spark, data.path, out.path, Settings(strict=True))

    schema = "split string, layout_id string, num_turbines double"
    valid_df = (
        out.table("validated_features", schema, partition_by="split").read().distinct()
    )
    assert set(valid_df.collect()) == {
        ("train", "A", 2),
        ("validation", "B", 2),
        ("test", "C", 2),
    }
    failures_df = out.table(
        "failed_layouts", "layout_id string, check_name string"
    ).read()
    assert set(failures_df.collect()) == {("B", "out_of_range"), ("D", "low_variance")}
    report = out.read_report("split_profile")
    assert [
        len(report[section]) for section in ("fingerprints", "profile", "similarity")
    ] == [3, 30, 20]
    split_results = out.read_report("feature_validation")["splits"]
    assert [split["status"] for split in split_results] == ["FAIL", "FAIL", "PASS"]


def test_reports_split_with_no_valid_layouts(spark, data):
    data.add("split_scenarios", [scenario()])
    assert features.validate_features(spark, data.path).collect() == [
        ("train", 1, 1, 0, 0, None, False, "FAIL")
    ]


def test_large_constant_target_has_zero_stddev_regardless_of_partitioning(spark, data):
    for n_copies in (3, 7, 11):
        data.add(
            "split_scenarios",
            make_valid_layout_rows("A", total_power=1e18 / 3) * n_copies,
        )
    (layout_stats,) = collect_dicts(features.low_variance_layouts(spark, data.path))
    assert layout_stats["target_std"] == 0
    result = features.validate_features(spark, data.path).first()
    assert (result.low_variance_layouts, result.target_std, result.target_alert) == (
        1,
        0,
        True,
    )
