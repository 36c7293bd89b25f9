"""Compare approximate jobs with exact values computed by brute force."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from gustline.columns import INPUT_COLUMNS, MONITORED_COLUMNS
from gustline.plans.exploration import approx_layout_quartiles, feature_density
from gustline.plans.features import approx_outlier_share, build_features
from gustline.plans.monitoring import approx_log_drift
from tests.support import (
    index_by_key,
    collect_dicts,
    compute_exact_ks_statistic,
    filter_finite,
    scenario,
    read_rows,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_rows(rows: list[dict], key) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_rank_within(
    estimate: float, values: np.ndarray, q: float, tolerance: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (q + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (q - tolerance) * len(values) - 1


def assert_densities_close(spark, data_dir: str) -> None:
    estimates = collect_dicts(feature_density(spark, data_dir).sort("point_no"))
    curves = group_rows(estimates, lambda row: row["feature"])
    rows = read_rows(data_dir, "stored_scenarios")
    for feature in INPUT_COLUMNS:
        values = filter_finite(row[feature] for row in rows)
        if len(set(values)) < 2:
            assert feature not in curves
            continue
        points = np.linspace(values.min(), values.max(), 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-(((points[:, None] - values) / bandwidth) ** 2) / 2)
        exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert [row["x_value"] for row in curves[feature]] == pytest.approx(points)
        estimate = [row["density"] for row in curves[feature]]
        assert estimate == pytest.approx(exact, abs=exact.max() / 1000)


def test_density_curves_match_exact_kde(spark, data_dir):
    assert_densities_close(spark, data_dir)


def test_density_handles_extreme_outliers_and_constant_columns(spark, data):
    speeds = [*np.random.default_rng(1).normal(10, 2, 20_000), 1e6, -1e4]
    data.add(
        "stored_scenarios",
        [scenario(wind_speed=s, wind_direction=None) for s in speeds],
    )
    assert_densities_close(spark, data.path)


def test_approx_layout_quartiles_are_within_tolerance(spark, data_dir):
    layouts = group_rows(
        read_rows(data_dir, "turbine_readings"), lambda row: row["layout_id"]
    )
    powers = {
        k: filter_finite(r["turbine_power"] for r in rows)
        for k, rows in layouts.items()
    }
    actual = index_by_key(approx_layout_quartiles(spark, data_dir), "layout_id")
    assert actual.keys() == {
        layout_id for layout_id, values in powers.items() if len(values)
    }
    for layout_id, row in actual.items():
        values = powers[layout_id]
        assert row["n_values"] == len(values)
        assert (row["min_value"], row["max_value"]) == (values.min(), values.max())
        for name, q in {"q1": 0.25, "q2": 0.5, "q3": 0.75}.items():
            assert_rank_within(row[name], values, q, 0.01)


def test_approx_outlier_share_matches_iqr_rule(spark, data_dir):
    splits = group_rows(
        collect_dicts(build_features(spark, data_dir)), lambda row: row["split"]
    )
    actual = index_by_key(approx_outlier_share(spark, data_dir), "split", "feature")
    assert len(actual) == 10 * len(splits)
    for (split, feature), row in actual.items():
        values = filter_finite(record[feature] for record in splits[split])
        assert (row["n_rows"], row["n_values"]) == (len(splits[split]), len(values))
        assert_rank_within(row["q1"], values, 0.25, 0.001)
        assert_rank_within(row["q3"], values, 0.75, 0.001)
        margin = 1.5 * (row["q3"] - row["q1"])
        n_outliers = (
            (values < row["q1"] - margin) | (values > row["q3"] + margin)
        ).sum()
        assert (row["n_outliers"], row["outlier_share"]) == (
            n_outliers,
            n_outliers / row["n_rows"],
        )


def test_approx_weekly_ks_statistics_are_within_tolerance(spark, data_dir):
    baseline = read_rows(data_dir, "drift_baseline")
    weeks = group_rows(
        read_rows(data_dir, "prediction_log"),
        lambda row: row["logged_at"].date()
        - timedelta(days=row["logged_at"].weekday()),
    )
    actual = index_by_key(approx_log_drift(spark, data_dir), "week_start", "feature")
    assert actual.keys() == {
        (week, feature) for week in weeks for feature in MONITORED_COLUMNS
    }
    for (week, feature), row in actual.items():
        samples = [
            filter_finite(r[feature] for r in rows) for rows in (baseline, weeks[week])
        ]
        assert [row["n_ref"], row["n_cur"]] == [len(sample) for sample in samples]
        assert row["ks_d"] == pytest.approx(
            compute_exact_ks_statistic(*samples), abs=0.005
        )
