"""Test reports on small datasets against hand-calculated expected results."""

import json
from datetime import timedelta

import pytest

from gustline.columns import INPUT_COLUMNS
from gustline.plans import (
    evaluation,
    exploration,
    features,
    monitoring,
    raw_source,
    scenario_store,
    serving,
    splits,
    training,
)
from tests.odd_tables import LOG_ENTRY, REQUEST_RECORD
from tests.support import (
    CONDITIONS,
    INF,
    MONDAY,
    NAN,
    make_api_request,
    make_raw_scenario,
    make_registry_row,
    scenario,
)


def assert_rows(df, *expected: tuple) -> None:
    """Assert that df matches the expected rows, which must be sorted by all columns, nulls first."""
    rows = df.orderBy(*df.columns).collect()
    assert len(rows) == len(expected), rows
    for row, expected_row in zip(rows, expected):
        approx_values = [
            pytest.approx(v, nan_ok=True) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(row) == approx_values


def make_reading(
    reading_id: int, scenario_id: str, turbine_no: int, power: float | None, hour=0
) -> dict:
    return {
        "reading_id": reading_id,
        "layout_id": "L",
        "scenario_id": scenario_id,
        "turbine_no": turbine_no,
        "reported_at": MONDAY + timedelta(hours=hour),
        "turbine_power": power,
        **CONDITIONS,
    }


def predicted(pairs, model_name="linear", split="validation") -> list[dict]:
    key = {"run_id": 1, "model_name": model_name, "split": split}
    return [
        key | {"actual_kw": actual, "predicted_kw": prediction}
        for actual, prediction in pairs
    ]


def make_speed_power_scenarios(pairs, layout_id="L") -> list[dict]:
    return [
        scenario(layout_id, wind_speed=speed, total_power=power)
        for speed, power in pairs
    ]


def test_first_raw_findings(spark, data):
    rows = [
        make_raw_scenario(i, "LayoutB", f"S{i:02d}", wind_speed=50.5) for i in range(11)
    ]
    rows += [
        make_raw_scenario(20, "LayoutA", None),
        make_raw_scenario(21, "Other", wind_speed=NAN),
    ]
    data.add(
        "raw_scenarios",
        [*rows, make_raw_scenario(22, wind_speed=50.0, yaw_angles=[180.0, -180.5])],
    )
    speed_violation = ("wind_speed", "out_of_range", 12, "FAIL")
    assert_rows(
        raw_source.first_raw_findings(spark, data.path),
        ("error", 1, "LayoutA", None, None, "scenario_id", "no_scenarios", 12, "FAIL"),
        *(("error", i + 2, "LayoutB", f"S0{i}", i, *speed_violation) for i in range(9)),
        ("warning", 1, "Layout1", "S1", 22, "yaw_angles", "out_of_range", 1, "FAIL"),
    )


def test_profile_raw_layouts(spark, data):
    row_with_nulls = make_raw_scenario(
        3, "A", "S2", wind_speed=None, turbine_power=None
    )
    rows = [
        make_raw_scenario(1, "A"),
        make_raw_scenario(2, "A", turbine_power=[]),
        row_with_nulls,
        make_raw_scenario(4, "B", None),
    ]
    data.add("raw_scenarios", rows)
    assert_rows(
        raw_source.profile_raw_layouts(spark, data.path),
        ("A", 3, 2, 4, 6, 0, 2, 1),
        ("B", 0, 0, None, None, None, None, 0),
    )


def test_raw_sampling_selects_first_scenario_of_ten_layouts(spark, data):
    powers = [1.0, None, 3.0, 4.0, 5.0, -6.0]
    rows = [make_raw_scenario(i, f"Layout{i}", None) for i in range(2, 10)]
    rows += [
        make_raw_scenario(10, "Layout0", "S2"),
        make_raw_scenario(12, "Layout0", "S10"),
        make_raw_scenario(13),
    ]
    rows += [
        make_raw_scenario(11, "Layout0", "S10", turbine_power=powers, yaw_angles=None)
    ]
    data.add(
        "raw_scenarios",
        [*rows, make_raw_scenario(14, "LayoutEleventh"), make_raw_scenario(15, "Key")],
    )
    assert_rows(
        raw_source.sample_raw_slices(spark, data.path),
        ("Layout0", "S10", 11, 10.0, 90.0, 0.125, 6, powers[:5], [9.0, 8.0], None),
        (
            "Layout1",
            "S1",
            13,
            10.0,
            90.0,
            0.125,
            2,
            [1000.0, 2000.0],
            [9.0, 8.0],
            [0.0, 5.0],
        ),
    )
    errors = ["turbine_power:nan", "yaw_angles:missing"]
    empty_layout_result = (["scenario_id:no_scenarios"], [], "FAIL")
    assert_rows(
        raw_source.validate_raw_sample(spark, data.path),
        ("Layout0", "S10", 11, errors, ["turbine_power:out_of_range"], "FAIL"),
        ("Layout1", "S1", 13, [], [], "PASS"),
        *((f"Layout{i}", None, i, *empty_layout_result) for i in range(2, 10)),
    )


def test_aggregate_turbine_power(spark, data):
    power_arrays = [[1.0, -3.0, 8.0], [1.0, None], [INF, -INF], [], None]
    rows = [
        make_raw_scenario(i, turbine_power=powers)
        for i, powers in enumerate(power_arrays)
    ]
    data.add("raw_scenarios", [*rows, make_raw_scenario(9, scenario_id=None)])
    assert_rows(
        raw_source.aggregate_turbine_power(spark, data.path).drop(
            "layout_id", "scenario_id"
        ),
        (0, 3, 6.0, 2.0, 8.0, -3.0),
        (1, 2, NAN, NAN, NAN, NAN),
        (2, 2, NAN, NAN, INF, -INF),
        (3, 0, 0.0, None, None, None),
        (4, None, None, None, None, None),
    )


def test_turbine_readings_are_aggregated_and_only_complete_scenarios_extracted(
    spark, data, out
):
    turbines_by_scenario = {
        "whole": [0, 1, 2],
        "gap": [0, 2],
        "head": [1, 2],
        "tail": [0, 1],
        "bad": [0, 1],
    }
    rows = [
        make_reading(i, scenario_id, i, 10.0)
        for scenario_id, turbine_nos in turbines_by_scenario.items()
        for i in turbine_nos
    ]
    rows += [
        make_reading(20, "whole", 1, -5.0, 2),
        make_reading(21, "whole", 1, 99.0, 1),
    ]
    data.add("turbine_readings", [*rows, rows[0], make_reading(22, "bad", 2, None)])
    assert_rows(
        raw_source.turbine_totals(spark, data.path),
        ("L", "bad", 3, 1, None, MONDAY),
        ("L", "gap", 2, 0, 20.0, MONDAY),
        ("L", "head", 2, 0, 20.0, MONDAY),
        ("L", "tail", 2, 0, 20.0, MONDAY),
        ("L", "whole", 3, 0, 15.0, MONDAY + timedelta(hours=2)),
    )
    assert_rows(
        scenario_store.extract_turbine_readings(spark, data.path, out.path),
        ("L", "whole", 10.0, 90.0, 0.125, 3, 15.0),
    )
    assert_rows(
        out.table("quarantined_scenarios").read().select("scenario_id", "violations"),
        ("bad", ["turbine_power:not_finite"]),
        *(
            (scenario_id, ["turbine_power:incomplete"])
            for scenario_id in ("gap", "head", "tail")
        ),
    )


def test_extract_dev_layouts(spark, data):
    rows = [make_raw_scenario(i, f"B{i}", wind_speed=None) for i in range(8)]
    data.add(
        "raw_scenarios",
        [
            *rows,
            make_raw_scenario(8, "0016"),
            make_raw_scenario(9, "Z"),
            make_raw_scenario(10, "a"),
        ],
    )
    assert_rows(
        scenario_store.extract_dev_layouts(spark, data.path),
        ("0016", "S1", 10.0, 90.0, 0.125, 2, 3000.0),
        ("Z", "S1", 10.0, 90.0, 0.125, 2, 3000.0),
    )


def test_quarantine_raw_scenarios(spark, data):
    data.add(
        "raw_scenarios",
        [
            make_raw_scenario(
                1, wind_speed=50.0, wind_direction=-0.0, turbine_power=[-1.0, 1.0]
            ),
            make_raw_scenario(
                2, wind_speed=NAN, wind_direction=INF, turbulence_intensity=-INF
            ),
            make_raw_scenario(3, wind_speed=None, turbine_power=[]),
            make_raw_scenario(4, turbine_power=[-1.0, None]),
            make_raw_scenario(5, turbine_power=[-2.0, 1.0]),
            make_raw_scenario(6, turbine_power=None),
            make_raw_scenario(7, scenario_id=None, wind_speed=None),
        ],
    )
    range_violations = ["wind_direction:above_max", "turbulence_intensity:below_min"]
    assert_rows(
        scenario_store.quarantine_raw_scenarios(spark, data.path).drop(
            "layout_id", "scenario_id"
        ),
        (2, ["wind_speed:missing", *range_violations]),
        (3, ["wind_speed:missing", "turbine_power:empty"]),
        (4, ["turbine_power:not_finite"]),
        (5, ["turbine_power:below_min"]),
        (6, ["turbine_power:missing"]),
    )


def test_duplicate_scenario_keys_and_layout_inventory(spark, data):
    file_speed_pairs = [(1, NAN), (1, NAN), (3, NAN), (4, None)]
    rows = [
        scenario("A", file_no=file_no, wind_speed=speed)
        for file_no, speed in file_speed_pairs
    ]
    data.add("stored_scenarios", [*rows, scenario("A", "S2", file_no=1), scenario("a")])
    duplicates_df = scenario_store.duplicate_scenario_keys(spark, data.path)
    assert_rows(duplicates_df, ("A", "S1", 4, 3, 1, 4, 2))
    assert_rows(
        scenario_store.layout_inventory(spark, data.path),
        ("A", 3, 5, 2, 3, 5 / 6),
        ("a", 1, 1, 1, 1, 1 / 6),
    )


def test_violations_and_missing_patterns(spark, data):
    rows = [scenario("A", wind_speed=speed) for speed in (NAN, -INF, 50.5, 50.0, 0.0)]
    rows += [
        scenario("A", wind_speed=None, total_power=NAN),
        scenario("A", total_power=INF),
    ]
    data.add("stored_scenarios", [*rows, *[scenario("A")] * 13, *[scenario("B")] * 5])
    assert_rows(
        scenario_store.field_violations(spark, data.path),
        ("A", "total_power", 20, 0, 1, 0, 0, 0.05, False),
        ("A", "wind_speed", 20, 1, 1, 1, 1, 0.1, True),
    )
    assert_rows(
        exploration.missing_patterns(spark, data.path),
        ("00000", 23, 2, 0.92),
        ("10000", 1, 1, 0.04),
        ("10001", 1, 1, 0.04),
    )


def test_describe_scenarios(spark, data):
    pairs = [
        (1, 7),
        (2, None),
        (4, None),
        (9, None),
        (NAN, None),
        (None, None),
        (-INF, INF),
    ]
    data.add(
        "stored_scenarios",
        [row | {"num_turbines": None} for row in make_speed_power_scenarios(pairs)],
    )
    assert_rows(
        exploration.describe_scenarios(spark, data.path),
        ("num_turbines", 0, 7, 0, None, None, None, None, None, None, None),
        ("total_power", 1, 5, 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        (
            "turbulence_intensity",
            7,
            0,
            0,
            0.125,
            0.0,
            0.125,
            0.125,
            0.125,
            0.125,
            0.125,
        ),
        ("wind_direction", 7, 0, 0, 90.0, 0.0, 90.0, 90.0, 90.0, 90.0, 90.0),
        ("wind_speed", 4, 2, 1, 4.0, (38 / 3) ** 0.5, 1.0, 1.75, 3.0, 5.25, 9.0),
    )


def test_histograms_and_grids(spark, data):
    pairs = [(0, 0), (1, 5), (2, 1000), (200, NAN), (INF, 3)]
    data.add(
        "stored_scenarios",
        [row | {"num_turbines": None} for row in make_speed_power_scenarios(pairs)],
    )
    histograms_df = exploration.feature_histograms(spark, data.path)
    assert histograms_df.count() == 300
    assert_rows(
        histograms_df.filter("n_values > 0"),
        ("turbulence_intensity", 50, 0.125, 0.01, 5),
        ("wind_direction", 50, 90.0, 0.01, 5),
        ("wind_speed", 0, 0.0, 2.0, 2),
        ("wind_speed", 1, 2.0, 2.0, 1),
        ("wind_speed", 99, 198.0, 2.0, 1),
    )
    assert_rows(
        exploration.feature_target_grid(spark, data.path).filter(
            "feature LIKE 'wind%'"
        ),
        ("wind_direction", 50, 0, 3, 90.0, 8 / 3),
        ("wind_direction", 50, 99, 1, 90.0, 1000.0),
        ("wind_speed", 0, 0, 1, 0.0, 0.0),
        ("wind_speed", 50, 0, 1, 1.0, 5.0),
        ("wind_speed", 99, 99, 1, 2.0, 1000.0),
    )


@pytest.mark.parametrize("scale", [1, 1e160])
def test_correlation_matrix(spark, data, scale):
    pairs = [
        (1 * scale, 3 * scale),
        (2 * scale, 1 * scale),
        (3 * scale, 2 * scale),
        (4, NAN),
    ]
    data.add("stored_scenarios", make_speed_power_scenarios(pairs))
    matrix_df = exploration.correlation_matrix(spark, data.path)
    assert matrix_df.count() == 25
    assert_rows(
        matrix_df.filter("pearson_r IS NOT NULL"),
        ("total_power", "total_power", 3, 1.0),
        ("total_power", "wind_speed", 3, -0.5),
        ("wind_speed", "total_power", 3, -0.5),
        ("wind_speed", "wind_speed", 4, 1.0),
    )


def test_layout_box_stats(spark, data):
    powers_by_layout = {
        "fence": [-1, 2, 3, 4, 7.5, NAN],
        "jump": [0, 0, 0, 8],
        "none": [None, INF],
    }
    rows = [
        scenario(layout_id, total_power=power)
        for layout_id, powers in powers_by_layout.items()
        for power in powers
    ]
    data.add("stored_scenarios", rows)
    assert_rows(
        exploration.layout_box_stats(spark, data.path),
        ("fence", 5, -1.0, 2.0, 3.0, 4.0, 4.0, 1),
        ("jump", 4, 0.0, 0.0, 0.0, 2.0, 2.0, 1),
    )


def test_layout_speed_regression(spark, data):
    layouts = {
        "flat": [(1, 5), (2, 5)],
        "line": [(1, 3), (2, 1), (3, 2), (INF, 9)],
        "none": [(None, 1)],
        "upright": [(4, 1), (4, 2)],
    }
    for layout_id, pairs in layouts.items():
        data.add("stored_scenarios", make_speed_power_scenarios(pairs, layout_id))
    assert_rows(
        exploration.layout_speed_regression(spark, data.path),
        ("flat", 2, 0.0, 5.0, None),
        ("line", 3, -0.5, 3.0, -0.5),
        ("upright", 2, None, None, None),
    )


def test_split_leakage(spark, data):
    split_specs = [
        "A1train",
        "A1train",
        "A1test",
        "A2test",
        "B1train",
        "B2validation",
        "a1test",
    ]
    data.add(
        "split_scenarios",
        [scenario(spec[0], spec[1], split=spec[2:]) for spec in split_specs],
    )
    assert_rows(
        splits.split_leakage(spark, data.path), ("A", 2, 0, 2, 1), ("B", 1, 1, 0, 0)
    )


def test_feature_gate_failures_and_rejected_layout_rows(spark, data):
    boundary_values = {
        "wind_speed": 50.0,
        "wind_direction": 0.0,
        "turbulence_intensity": 1.0,
    }
    rows = [scenario("A", split=split) for split in ("train", "validation", "test")]
    rows.append(scenario("A", "S2", **boundary_values, num_turbines=1, total_power=0.0))
    rows.append(
        scenario(
            "A", "S2", split="test", **boundary_values, num_turbines=0, total_power=-INF
        )
    )
    data.add("split_scenarios", rows)
    assert_rows(
        features.feature_gate_failures(spark, data.path),
        ("test", "A", "num_turbines", "out_of_range", 1),
        ("test", "A", "total_power", "not_finite", 1),
        *(
            ("validation", "A", column, "low_variance", 1)
            for column in sorted(CONDITIONS)
        ),
    )
    assert_rows(
        features.rejected_layout_rows(spark, data.path),
        ("A", "S1", "test", 10.0, 90.0, 0.125, 2, 3000.0, False),
        ("A", "S1", "validation", 10.0, 90.0, 0.125, 2, 3000.0, False),
        ("A", "S2", "test", 50.0, 0.0, 1.0, 0, -INF, True),
    )


def test_feature_profile(spark, data):
    pairs = [(-0.0, NAN), (2, None), (INF, INF), (None, NAN)]
    data.add("split_scenarios", make_speed_power_scenarios(pairs))
    assert_rows(
        features.feature_profile(spark, data.path).filter(
            "feature RLIKE 'cubed|wake|power'"
        ),
        ("train", "total_power", 4, 4, 0, 0.0, None, None, None, None),
        ("train", "wake_adjusted_wind", 4, 2, 1, 25.0, 0.875, 0.875, 0.0, 1.75),
        ("train", "wind_speed_cubed", 4, 2, 1, 25.0, 4.0, 4.0, 0.0, 8.0),
    )


def test_input_target_alignment(spark, data):
    def make_rows(row_ids: list[int], overrides: dict) -> list[dict]:
        valid_row = REQUEST_RECORD | {"split": "train", "power_kw": 1.0}
        return [
            valid_row | {"row_id": n, "layout_id": str(n // 10)} | overrides.get(n, {})
            for n in row_ids
        ]

    speed_overrides = {50: {"wind_speed": NAN}, 70: {"wind_speed": INF}}
    data.add("model_inputs", make_rows([20, 30, 31, 40, 50, 60, 70], speed_overrides))
    label_overrides = dict.fromkeys([50, 60], {"power_kw": None})
    data.add("model_targets", make_rows([10, 30, 41, 50, 60, 70], label_overrides))
    assert_rows(
        training.input_target_alignment(spark, data.path).drop("split"),
        ("1", 0, 1, 0, 0, 0, "no_inputs"),
        ("2", 1, 0, 0, 0, 0, "no_targets"),
        ("3", 2, 1, 1, 0, 0, "count_mismatch"),
        ("4", 1, 1, 0, 0, 0, "unpaired"),
        ("5", 1, 1, 1, 1, 1, "bad_inputs"),
        ("6", 1, 1, 1, 0, 1, "bad_targets"),
        ("7", 1, 1, 1, 0, 0, "ok"),
    )


def test_prediction_sanity(spark, data):
    rows = predicted([(5, 5)] * 99 + [(5, 0)], "baseline") + predicted(
        [(5, 4), (6, 5)], "gboost"
    )
    data.add(
        "candidate_predictions", rows + predicted([(5, NAN), (5, -INF), (5, -0.0)])
    )
    assert_rows(
        evaluation.prediction_sanity(spark, data.path).drop("run_id", "split"),
        ("baseline", 100, 0, 0, 1, False, False),
        ("gboost", 2, 0, 0, 2, True, True),
        ("linear", 3, 1, 1, 0, False, True),
    )


def test_residual_tables(spark, data):
    linear_rows = predicted([(0, 90), (0, 89), (0, -10), (1, NAN), (1, INF)])
    data.add("candidate_predictions", linear_rows + predicted([(7, 4)], "baseline"))
    assert_rows(
        evaluation.residual_histogram(spark, data.path).drop("run_id", "split"),
        ("baseline", 25, 3.0, 0.02, 1),
        ("linear", 0, -90.0, 2.0, 2),
        ("linear", 49, 8.0, 2.0, 1),
    )
    assert_rows(
        evaluation.residuals_by_prediction(spark, data.path).drop("run_id", "split"),
        ("baseline", 25, 1, 4.0, 7.0, 3.0, 3.0),
        ("linear", 0, 1, -10.0, 0.0, 10.0, 10.0),
        ("linear", 49, 2, 89.5, 0.0, -90.0, -89.0),
    )


def test_model_leaderboard(spark, data):
    rows = predicted([(0, -3), (4, 2)], "gboost") + predicted(
        [(0, 2), (4, 4)], "linear"
    )
    rows += predicted([(3, 3), (3, 3)], "gboost", "train") + predicted(
        [(1, 1)], "baseline"
    )
    rows += predicted([(3, 3), (3, 4)], "linear", "test")
    data.add(
        "candidate_predictions", rows + predicted([(0, 0), (4, NAN)], "random_forest")
    )
    assert_rows(
        evaluation.model_leaderboard(spark, data.path),
        (1, "baseline", None, None, None, None, False, None),
        (1, "gboost", 1.0, 0.5, None, 0.5, True, 2),
        (1, "linear", None, 0.5, 0.0, None, False, 1),
        (1, "random_forest", None, None, None, None, False, None),
    )


def test_champion_error_by_layout(spark, data):
    cases = [("A", -1, 0), ("A", 2, 200), ("B", 1, 300), ("B", 1, 100)]
    cases += [("C", 1, 100), ("D", 1, NAN)]
    rows = [
        REQUEST_RECORD
        | {
            "row_id": i,
            "split": "test",
            "layout_id": layout_id,
            "wind_speed": speed,
            "power_kw": kw,
        }
        for i, (layout_id, speed, kw) in enumerate(cases)
    ]
    data.add("model_inputs", rows)
    data.add("model_targets", rows)
    data.add(
        "model_registry",
        [make_registry_row(1), make_registry_row(2, False, intercept=5.0)],
    )
    assert_rows(
        evaluation.champion_error_by_layout(spark, data.path).drop("split"),
        ("A", 2, 0.0, 0.0, 0.0, 1.0, True),
        ("B", 2, 100.0, 20_000**0.5, 50.0, -1.0, False),
        ("C", 1, 0.0, 0.0, 0.0, None, False),
    )


def test_validate_request_records(spark, data):
    invalid_record = dict(zip(INPUT_COLUMNS, [None, "360.5", "0.1 ", -2.5]))
    valid_record = dict(zip(INPUT_COLUMNS, ["0", 360, 1, 64.0]))
    requests = [
        make_api_request("batch", [valid_record, invalid_record, 7]),
        make_api_request("sound", valid_record),
    ] * 2
    requests.append(
        make_api_request("shape", [valid_record]) | {"endpoint": "/predict"}
    )
    data.add(
        "api_requests",
        [*requests, make_api_request("other", {}) | {"endpoint": "/health"}],
    )
    assert_rows(
        serving.validate_request_records(spark, data.path),
        ("batch", 1, "num_turbines", "not_whole"),
        ("batch", 1, "turbulence_intensity", "not_a_number"),
        ("batch", 1, "wind_direction", "out_of_range"),
        ("batch", 1, "wind_speed", "missing"),
        ("batch", 2, "record", "malformed"),
        ("shape", 0, "body", "malformed"),
    )


def test_power_curves(spark, data):
    bodies = [
        REQUEST_RECORD,
        REQUEST_RECORD | {"wind_speed": 3, "num_turbines": "20.0"},
    ]
    bodies += [
        [REQUEST_RECORD | {"num_turbines": 5}],
        REQUEST_RECORD | {"num_turbines": 0},
    ]
    data.add(
        "api_requests",
        [make_api_request(str(i), body) for i, body in enumerate(bodies)],
    )
    data.add("model_registry", [make_registry_row(1, intercept=-99.875)])
    expected_curve = [0.0, 0.0, *(50 * step + 0.12 for step in range(49))]
    assert_rows(
        serving.power_curves(spark, data.path),
        *(
            (90.0, 0.125, 20, step / 2, power_kw)
            for step, power_kw in enumerate(expected_curve)
        ),
    )


def test_latest_predictions(spark, data):
    entries = [{"entry_id": i, "logged_at": MONDAY} for i in range(1, 10_002)]
    entries += [
        {"entry_id": i, "logged_at": MONDAY - timedelta(i - 1)} for i in (0, 20_000)
    ]
    data.add("prediction_log", entries)
    latest_df = monitoring.latest_predictions(spark, data.path).select(
        "place", "entry_id"
    )
    assert_rows(
        latest_df.filter("place < 3 OR place > 9999"), (1, 0), (2, 10_001), (10_000, 3)
    )


def test_daily_prediction_report(spark, data):
    line = LOG_ENTRY | {
        "timestamp": "2025-01-06T23:59:59.999999",
        "prediction_kw": 4000,
    }
    lines = [
        line,
        line | {"model_version": 7, "prediction_kw": "1"},
        line | {"timestamp": "today"},
    ]
    data.add(
        "log_lines",
        [{"line_no": n, "line_text": json.dumps(x)} for n, x in enumerate(lines)],
    )
    entry = {"logged_at": MONDAY, "model_version": "7"}
    outputs = [(0.0, 4), (-1000.0, 0), (NAN, 4)]
    entries = [entry | {"prediction_kw": kw, "num_turbines": n} for kw, n in outputs]
    data.add("prediction_log", entries)
    assert_rows(
        monitoring.daily_prediction_report(spark, data.path),
        (MONDAY.date(), "7", 4, 1, 1, 1.0, 100.0),
        (MONDAY.date(), "unknown", 1, 1, 0, None, None),
    )


def test_quality_comparison(spark, data):
    data.add(
        "drift_baseline",
        [{"num_turbines": n} for n in (0.0, -0.0, 6.0, NAN, None, -INF)],
    )
    data.add("prediction_log", [{"wind_speed": 1.0}])
    assert_rows(
        monitoring.quality_comparison(spark, data.path).filter(
            "feature = 'num_turbines'"
        ),
        ("current", "num_turbines", 1, 1, 0, 0, 0, None, None, None),
        ("reference", "num_turbines", 6, 2, 1, 2, 2, 0.0, 6.0, 2.0),
    )
