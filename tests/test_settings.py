import json
from dataclasses import asdict, replace
from pathlib import Path

import pytest

from gustline.errors import SettingsError
from gustline.settings import (
    DEFAULTS,
    FeatureSpec,
    digest,
    load_settings,
    parse_settings,
)

FIELD = {"name": "total_power", "source": "turbine_power", "dtype": "double"}


def test_partial_settings_file_is_merged_with_defaults(tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text("strict: true\ntraining:\n  forest: {trees: 20}\n")
    settings = load_settings(path)
    assert settings.strict
    assert settings.training.forest == replace(DEFAULTS.training.forest, trees=20)
    assert settings.features == DEFAULTS.features


def test_settings_round_trip_through_json(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(asdict(DEFAULTS)))
    assert load_settings(path) == DEFAULTS


def test_example_file_matches_defaults():
    example = load_settings(Path(__file__).parents[1] / "settings.example.yaml")
    assert example == DEFAULTS
    assert digest(example) == digest(DEFAULTS)


def test_missing_file_raises_settings_error(tmp_path):
    with pytest.raises(SettingsError, match="not found"):
        load_settings(tmp_path / "absent.yaml")


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({"stricter": True}, "unknown keys"),
        ({"strict": "yes"}, "type bool"),
        ({"landing": {"attempts": True}}, "type int"),
        ({"landing": {"attempts": 0}}, "positive"),
        ({"landing": 3}, "mapping"),
        ({"split": {"train_end": 0.9}}, "rise"),
        ({"features": {"derived": "wind_speed_cubed"}}, "list"),
        ({"features": {"numerical": ["wind_speed", "wind_speed"]}}, "repeats"),
        ({"features": {"target": "power; drop"}}, "column name"),
        ({"extraction": {"fields": []}}, "at least one"),
        (
            {"extraction": {"fields": [{"name": "x"}]}},
            r"lacks the keys \['dtype', 'source'\]",
        ),
        (
            {"extraction": {"fields": [FIELD | {"aggregation": "median"}]}},
            "Unsupported",
        ),
        ({"extraction": {"fields": [FIELD | {"min": 2, "max": 1}]}}, "above max"),
        ({"training": {"forest": {"depth": 30}}}, "at most"),
    ],
)
def test_invalid_settings_fail_fast(values, complaint):
    with pytest.raises(SettingsError, match=complaint):
        parse_settings(values)


def test_digest_depends_on_feature_order():
    reordered = FeatureSpec(derived=DEFAULTS.features.derived[::-1])
    assert digest(reordered) != digest(DEFAULTS.features) == digest(FeatureSpec())
