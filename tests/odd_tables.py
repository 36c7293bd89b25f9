"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import timedelta

from tests.support import (
    CONDITIONS,
    INF,
    MONDAY,
    NAN,
    DataFolder,
    make_raw_scenario,
    make_registry_row,
    scenario,
)

LAYOUTS = [
    "Layout1",
    "Layout1 ",
    "layout1",
    "Layout1/b",
    "Layout=a b%20",
    "Layout{*}[?]",
    "LayoutKüste風",
    "Layout:\"#'",
    "0016",
    "16",
    "_Layout",
    "Layout2",
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -0.0, 0.0, -1.5, 50.0, 360.0, 400.0]
EDGE_CASE_ARRAYS = [
    None,
    [],
    [None],
    [1.0, NAN],
    [INF, 1.0],
    [-INF, INF],
    [-5.0, 2.0],
    [-5.0, 5.0],
    [200.0, -200.0, None, 7.0, 8.0, 9.0],
]

REQUEST_RECORD = {**CONDITIONS, "num_turbines": 20}
LOG_ENTRY = {
    **REQUEST_RECORD,
    "prediction_kw": 5.5,
    "model_version": "7",
    "timestamp": "2025-03-09T02:30:00",
}


def _to_json_with_literal(record: dict, key: str, literal: str) -> str:
    """Serialise the record to JSON, inserting `literal` verbatim as the value of `key`."""
    return json.dumps({**record, key: "@"}).replace('"@"', literal)


def _make_malformed_json(valid: str) -> list[str]:
    return [
        *("", " \t", "null", "7", '"text"', "true", "words"),
        *(
            valid[:-9],
            valid + " x",
            valid + valid,
            valid + "," + valid,
            valid + "]",
            valid + ",1]",
        ),
        *(
            valid.replace('"', "'"),
            valid[:-1] + ",}",
            valid[:-1] + ', "x": NaN}',
            "\f" + valid,
        ),
    ]


def make_request_bodies() -> list[tuple[str, str | None]]:
    valid = json.dumps(REQUEST_RECORD)
    literals = [
        *(
            "null",
            "true",
            "[1]",
            '{"a": 1, "a": 2}',
            '"fast"',
            '""',
            '"7,5"',
            '" 7"',
            '"7\\n"',
        ),
        *(
            '"7d"',
            '"NaN"',
            '"Infinity"',
            '"0x10"',
            '"1e999"',
            '"1"',
            '"1e0"',
            '"\\u0031"',
        ),
        *(
            "0",
            "-0.0",
            "-1",
            "0.5",
            "1.0",
            "1E0",
            "25",
            "25.4",
            "25.5",
            "360",
            "361",
            "3000000000",
        ),
    ]
    single_bodies = [
        *_make_malformed_json(valid),
        *(
            None,
            "{}",
            f"[{valid}]",
            f" \r\n{valid}\t",
            valid.replace("wind_speed", "Wind_Speed"),
        ),
        *(valid[:-1] + ', "wind_speed": -1}', '{"wind_speed": -1, ' + valid[1:]),
        valid[:-1] + ', "site": {"name": "}, {", "wind_speed": -1, "name": 2}}',
        *(
            _to_json_with_literal(REQUEST_RECORD, key, literal)
            for key in REQUEST_RECORD
            for literal in literals
        ),
    ]
    batch_bodies = [
        *(
            "[]",
            "[[]]",
            "[null]",
            valid,
            f"[{valid},]",
            f"[{valid}]]",
            f"[{valid}, 5, [{valid}]]",
        ),
        json.dumps([valid]),
        json.dumps([{**REQUEST_RECORD, "wind_speed": i / 20} for i in range(500)]),
        json.dumps([REQUEST_RECORD] * 501),
        json.dumps([REQUEST_RECORD] * 501 + [{}]),
    ]
    return [
        *(("/predict", body) for body in single_bodies),
        *(("/predict_batch", body) for body in batch_bodies),
        *((endpoint, valid) for endpoint in ("/Predict", "/predict ", "/health")),
    ]


def make_log_lines() -> list[str]:
    valid = json.dumps(LOG_ENTRY)
    timestamps = [
        *(
            "2025-02-29T00:00:00",
            "2025-01-06T24:00:00",
            "2025-01-06T23:59:60",
            "2025-01-06",
        ),
        *("2025-01-06 10:00:00", "2025-01-06T10:00:00Z", "2025-01-06T10:00:00.1234567"),
        *(
            "2025-01-06T10:00:00\n",
            "2025-01-06T23:59:59.999999",
            "2025-01-07T00:00:00.5",
        ),
    ]
    literals = [
        "null",
        "true",
        '"12"',
        "[1]",
        "0",
        "-3",
        "64.0",
        "2.5",
        "1e2",
        '"pr\\u00fcf"',
    ]
    return [
        *_make_malformed_json(valid),
        *(
            "{}",
            f"[{valid}]",
            f"  {valid}\r",
            valid,
            valid,
            valid[:-1] + ', "prediction_kw": 9}',
        ),
        *(
            json.dumps({**LOG_ENTRY, "timestamp": timestamp})
            for timestamp in timestamps
        ),
        *(
            _to_json_with_literal(LOG_ENTRY, key, literal)
            for key in LOG_ENTRY
            for literal in literals
        ),
    ]


def _make_conditions(rng: random.Random) -> dict:
    return {
        "wind_speed": rng.randrange(100) / 4,
        "wind_direction": rng.uniform(0, 360),
        "turbulence_intensity": rng.randrange(32) / 128,
    }


def _inject_edge_cases(rng: random.Random, values: dict, probability: float) -> dict:
    return {
        name: rng.choice(EDGE_CASE_NUMBERS) if rng.random() < probability else value
        for name, value in values.items()
    }


def _make_raw_scenarios(rng: random.Random) -> list[dict]:
    overrides = [{name: value} for name in CONDITIONS for value in EDGE_CASE_NUMBERS]
    array_columns = ("turbine_power", "turbine_wind_speed", "yaw_angles")
    overrides += [{name: value} for name in array_columns for value in EDGE_CASE_ARRAYS]
    overrides += [dict.fromkeys(array_columns), dict.fromkeys(array_columns, [])]
    overrides += [{"turbine_power": [rng.randrange(9000) / 2] * 3} for _ in range(150)]
    rows = [
        make_raw_scenario(
            i,
            rng.choice(LAYOUTS),
            rng.choice(["S1", "S1 ", "s1", "S1/x", "S2", "Sé", "Sé", "S😀", "S￮"]),
            hour=rng.randrange(2),
            **_make_conditions(rng) | override,
        )
        for i, override in enumerate(overrides)
    ]
    edge_case_keys = [
        ("LayoutHollow", None),
        ("Metadata", None),
        ("Layout1", None),
        ("LayoutSingle", "S1"),
    ]
    return rows + [
        make_raw_scenario(1000 + i, *key) for i, key in enumerate(edge_case_keys)
    ]


def _make_turbine_readings(rng: random.Random) -> list[dict]:
    values = {"turbine_power": 500.0, "turbine_wind_speed": 8.0, "yaw_angle": 1.0}
    rows = [
        {
            "reading_id": i,
            "layout_id": rng.choice(LAYOUTS),
            "scenario_id": rng.choice(["S1", "s1"]),
            "turbine_no": rng.choice([0, 1, 2, 10]),
            "reported_at": MONDAY + timedelta(days=rng.randrange(2)),
            **_inject_edge_cases(rng, _make_conditions(rng), 0.6),
            **_inject_edge_cases(rng, values, 0.3),
        }
        for i in range(150)
    ]
    return rows + rows[:20]


def _make_scenarios(rng: random.Random) -> list[dict]:
    """Build rows for clean and dirty layouts, with duplicate keys across files and splits."""
    rows = []
    for layout_idx, layout_id in enumerate(LAYOUTS):
        for i in range(24):
            measures = _make_conditions(rng) | {
                "total_power": rng.lognormvariate(12, 1.5)
            }
            measures = _inject_edge_cases(
                rng, measures, 0.2 if layout_idx % 4 == 0 else 0
            )
            split = ("train", "validation", "test")[(layout_idx + i // 20) % 3]
            metadata = {"file_no": i // 10, "split": split}
            rows.append(scenario(layout_id, f"S{i % 10}", **metadata, **measures))
    for i in range(5):
        rows += [
            scenario(
                "LayoutFlat", f"S{i}", **_make_conditions(rng), total_power=7e8 + 0.1
            ),
            scenario("LayoutCalm", f"S{i}", total_power=float(i)),
            scenario(
                "LayoutDead", file_no=i, total_power=[None, NAN][i % 2], num_turbines=0
            ),
        ]
    return [
        *rows,
        *rows[::7],
        scenario("LayoutSingle"),
        scenario("LayoutBare", num_turbines=None),
    ]


def _make_training_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "row_id": i,
            "layout_id": LAYOUTS[i // 20],
            "split": ("train", "validation", "test")[i // 20 % 3],
            **_inject_edge_cases(
                rng,
                _make_conditions(rng)
                | {"num_turbines": 20.0, "power_kw": rng.randrange(999)},
                0.1 if i // 20 % 2 else 0,
            ),
        }
        for i in range(221)
    ]


def _make_candidate_predictions(rng: random.Random) -> list[dict]:
    accurate_pairs = [(100.0 * i, 100.0 * i + rng.uniform(-9, 9)) for i in range(1, 30)]
    cases = [
        accurate_pairs,
        accurate_pairs,
        [*accurate_pairs, (50.0, 9000.0)],
        *([*accurate_pairs, (5.0, invalid)] for invalid in (NAN, INF, -INF, -4.0)),
        [*accurate_pairs, (NAN, 1.0)],
        [(5.0, 5.0)] * 3,
        [(5.0, 5.0), (5.0, 6.0)],
        [(0.0, -1.0), (0.0, 0.0)],
        [(5.0, 6.0)],
        [],
    ]
    return [
        {
            "run_id": run_id,
            "model_name": model_name,
            "split": split,
            "layout_id": "Layout1",
            "scenario_id": "S1",
            "actual_kw": actual,
            "predicted_kw": predicted,
        }
        for run_id in (*range(-2, 12), 2**60, 2**60 + 1)
        for model_name in ("baseline", "linear", "random_forest", "gboost")[
            : 1 + run_id % 4
        ]
        for split in ("train", "validation", "test")
        for actual, predicted in rng.choice(cases)
    ]


def _make_model_registry(rng: random.Random) -> list[dict]:
    def make_tree(n_splits: int) -> dict:
        return {
            "feature_nos": [rng.randrange(2) for _ in range(n_splits)],
            "thresholds": [rng.randrange(50) / 2 for _ in range(n_splits)],
            "leaves": [rng.randrange(-8000, 8000) / 64 for _ in range(n_splits + 1)],
        }

    features = ["wake_adjusted_wind", "wind_speed"]
    return [
        make_registry_row(
            9,
            False,
            feature_names=features,
            weights=[],
            trees=[make_tree(63), make_tree(127)],
        ),
        make_registry_row(
            4,
            feature_names=features,
            intercept=-200.0,
            weights=[16.0, 8.0],
            trees=[make_tree(n_splits) for n_splits in (0, 1, 2, 5, 7, 100)],
        ),
        make_registry_row(
            2,
            feature_names=["wind_direction_cos", "num_turbines"],
            weights=[-50.0, 1.5],
        ),
        make_registry_row(1, False, model_name="baseline", intercept=3.0, weights=[]),
    ]


def _make_log_values(rng: random.Random) -> dict:
    values = _make_conditions(rng) | {"prediction_kw": float(rng.randrange(5))}
    return _inject_edge_cases(rng, values, 0.1) | {
        "num_turbines": rng.choice([None, 0, 9, 20])
    }


def _make_prediction_log(rng: random.Random) -> list[dict]:
    """Build log rows covering a weekly run boundary, two empty weeks and an hour skipped by DST in some zones."""
    hours = [1.99, 2, 2, 30, 170, 24 * 28 + 2, 24 * 62 + 2.5]
    rows = [
        {
            "entry_id": i,
            "logged_at": MONDAY + timedelta(hours=rng.choice(hours)),
            "model_version": rng.choice([None, "unknown", "v1", "V1"]),
            **_make_log_values(rng),
        }
        for i in range(300)
    ]
    metadata_only_row = {
        "entry_id": 999,
        "logged_at": MONDAY - timedelta(days=9),
        "model_version": "v0",
    }
    return [*rows, metadata_only_row]


def write_edge_case_tables(data: DataFolder) -> None:
    rng = random.Random(7)
    training_rows = _make_training_rows(random.Random(8))
    requests = [
        {
            "request_id": f"r{i}",
            "received_at": MONDAY,
            "endpoint": endpoint,
            "body": body,
        }
        for i, (endpoint, body) in enumerate(make_request_bodies())
    ]
    tables = {
        "raw_scenarios": _make_raw_scenarios(rng),
        "turbine_readings": _make_turbine_readings(rng),
        "stored_scenarios": _make_scenarios(rng),
        "split_scenarios": _make_scenarios(rng),
        "model_inputs": training_rows[25:45] + training_rows[46:],
        "model_targets": training_rows[:44]
        + training_rows[45:180]
        + training_rows[200:],
        "candidate_predictions": _make_candidate_predictions(rng),
        "model_registry": _make_model_registry(rng),
        "api_requests": requests + requests[::3],
        "log_lines": [
            {"line_no": 3 * i, "line_text": line}
            for i, line in enumerate(make_log_lines())
        ],
        "prediction_log": _make_prediction_log(rng),
        # The baseline has a mean prediction of 0 and no finite turbulence values.
        "drift_baseline": [
            _make_log_values(rng)
            | {"prediction_kw": (-1.0) ** i, "turbulence_intensity": NAN}
            for i in range(100)
        ],
    }
    second_delivery = _make_raw_scenarios(random.Random(9))[::2] + [
        make_raw_scenario(2000, "LayoutNew", hour=-1)
    ]
    tables["raw_second_delivery"] = [
        row | {"record_id": 5000 + row["record_id"]} for row in second_delivery
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        data.add(name, rows[::2])
        data.add(name, rows[1::2])
