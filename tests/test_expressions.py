"""Compare SQL parsing and rounding expressions with Python reference implementations."""

import json
import math
import random
import re
from datetime import datetime

import pyarrow as pa

from gustline.columns import CONDITION_COLUMNS
from gustline.functions.numeric import round_two_decimals
from gustline.operators.prediction_log import parse_lines
from gustline.operators.requests import accepted_records
from gustline.settings import DEFAULTS
from gustline.sources.tables import create_local_dataframe
from tests.odd_tables import LOG_ENTRY, REQUEST_RECORD
from tests.support import assert_same_table, collect_dicts

FRAGMENTS = [
    *'{}[],:"\\/-+.0159eE \t\r\n\x00\x7f\u00a0\u2028\ufeffé😀',
    *(
        "null",
        "true",
        "NaN",
        "e999",
        "e-999",
        "\\u0031",
        "\\u12",
        "\\n",
        "/**/",
        "0" * 40,
    ),
    *('"wind_speed":7,', '"num_turbines":"3",', '"x":{"a":[],"a":{}},', "},{"),
]


def generate_corrupted_texts(text: str, count: int) -> list[str]:
    """Generate synthetic fuzz inputs by applying random insertions and deletions to `text`."""
    rng, variants = random.Random(len(text)), []
    for _ in range(count):
        variant = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(variant) + 1)
            end = start + rng.choice([0, 0, 1, 3])
            variant = variant[:start] + rng.choice(["", *FRAGMENTS]) + variant[end:]
        variants.append(variant)
    return variants


def parse_strict_json(text: str) -> object:
    """Parse JSON with all numbers as floats, returning None if it is invalid.

    `parse_constant=int` rejects the NaN and Infinity literals.
    """
    try:
        return json.loads(text, parse_int=float, parse_constant=int)
    except ValueError:
        return None


def build_expected_entry(line_no: int, text: str) -> dict:
    parsed = parse_strict_json(text)
    entry = parsed if isinstance(parsed, dict) else {}

    def get_field(key: str, expected_type: type) -> object:
        return entry[key] if type(entry.get(key)) is expected_type else None

    n_turbines = get_field("num_turbines", float)
    timestamp = get_field("timestamp", str) or ""
    is_bigint = (
        n_turbines is not None and n_turbines.is_integer() and abs(n_turbines) < 2**63
    )
    try:
        is_iso = re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", timestamp)
        logged_at = datetime.fromisoformat(timestamp) if is_iso else None
    except ValueError:
        logged_at = None
    return {
        "line_no": line_no,
        "malformed": not isinstance(parsed, dict),
        **{name: get_field(name, float) for name in CONDITION_COLUMNS},
        "num_turbines": int(n_turbines) if is_bigint else None,
        "prediction_kw": get_field("prediction_kw", float),
        "model_version": get_field("model_version", str),
        "logged_at": logged_at,
    }


def parse_valid_inputs(record: object) -> list[float] | None:
    if not isinstance(record, dict):
        return None
    values = [record.get(name) for name in REQUEST_RECORD]
    values = [
        parse_strict_json(v) if isinstance(v, str) and v == v.strip() else v
        for v in values
    ]
    if not all(type(value) is float and math.isfinite(value) for value in values):
        return None
    speed, direction, turbulence, n_turbines = values
    in_range = (
        speed >= 0 and 0 <= direction <= 360 and 0 <= turbulence <= 1 and n_turbines > 0
    )
    return values if in_range and n_turbines.is_integer() else None


def test_corrupted_log_line_parsing_matches_python(spark):
    lines = list(enumerate(generate_corrupted_texts(json.dumps(LOG_ENTRY), 20_000)))
    parsed_df = parse_lines(
        create_local_dataframe(spark, lines, "line_no bigint, line_text string")
    )
    expected = [build_expected_entry(*line) for line in lines]
    assert 0.2 < sum(entry["malformed"] for entry in expected) / len(expected) < 0.8
    assert_same_table(parsed_df.drop("line_text"), pa.Table.from_pylist(expected))


def test_corrupted_batch_validation_matches_python(spark):
    bodies = generate_corrupted_texts(
        json.dumps([REQUEST_RECORD, {k: str(v) for k, v in REQUEST_RECORD.items()}]),
        20_000,
    )
    requests = [(str(i), "/predict_batch", body) for i, body in enumerate(bodies)]
    requests_df = create_local_dataframe(
        spark, requests, "request_id string, endpoint string, body string"
    )
    expected = set()
    for request_id, _, body in requests:
        batch = parse_strict_json(body)
        records = (
            [parse_valid_inputs(record) for record in batch]
            if isinstance(batch, list)
            else []
        )
        if all(records):
            expected |= {(request_id, i, *inputs) for i, inputs in enumerate(records)}
    assert len(expected) > 500
    actual = collect_dicts(accepted_records(requests_df, DEFAULTS.serving))
    assert {tuple(row.values()) for row in actual} == expected


def test_round_two_decimals_matches_python(spark):
    rng = random.Random(1)
    ties = [
        (10 * rng.randrange(10 ** rng.randrange(1, 13)) + 5) / 1000 for _ in range(5000)
    ]
    values = [
        x
        for tie in ties
        for x in (tie, math.nextafter(tie, 0), math.nextafter(tie, 1e99))
    ]
    rounded_df = create_local_dataframe(
        spark, [(x,) for x in values], "x double"
    ).selectExpr(round_two_decimals("x"))
    assert [row[0] for row in rounded_df.collect()] == [round(x, 2) for x in values]
