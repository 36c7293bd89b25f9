import random
import re
from collections import Counter

import pytest

from gustline.operators.splitting import deal_layouts, find_split_leakage
from gustline.plans import splits
from gustline.settings import FeatureSpec, Settings, Similarity, Split
from tests.support import (
    NAN,
    DataFolder,
    assert_same_table,
    index_by_key,
    collect_dicts,
    scenario,
    read_rows,
)

SMALL_SAMPLE_SETTINGS = Settings(similarity=Similarity(sample_rows=30))


@pytest.mark.parametrize(
    ("n_layouts", "sizes"),
    [(1, (0, 0, 1)), (3, (2, 0, 1)), (20, (14, 3, 3)), (501, (350, 75, 76))],
)
def test_split_sizes_depend_on_layout_count(spark, n_layouts, sizes):
    df = spark.range(2 * n_layouts).selectExpr(
        f"'Layout' || (id % {n_layouts}) AS layout_id"
    )
    counts = Counter(row.split for row in deal_layouts(df, Split()).collect())
    assert (counts["train"], counts["validation"], counts["test"]) == sizes


def test_new_split_assignment_overwrites_previous(spark, odd_dir, out):
    first = index_by_key(splits.split_dataset(spark, odd_dir, out.path), "layout_id")
    reseeded = Settings(split=Split(seed=1))
    second = index_by_key(
        splits.split_dataset(spark, odd_dir, out.path, reseeded), "layout_id"
    )
    assert first != second
    schema = "layout_id string, scenario_id string, split string"
    written_df = out.table("split_scenarios", schema, partition_by="split").read()
    assert written_df.count() == len(read_rows(odd_dir, "stored_scenarios"))
    assert find_split_leakage(written_df).isEmpty()


def test_fingerprints_depend_only_on_measure_values(spark, data):
    rows = [
        scenario(wind_speed=1.0, wind_direction=None),
        scenario(wind_speed=0.0),
        scenario(),
    ]
    variants = {
        "original": rows,
        "renamed": [row | {"layout_id": "Other"} for row in rows[::-1]],
        "signed_zero": [rows[0], scenario(wind_speed=-0.0), rows[2]],
        "swapped": [scenario(wind_speed=None, wind_direction=1.0), *rows[1:]],
        "nan": [rows[0] | {"wind_direction": NAN}, *rows[1:]],
        "nudged": [*rows[:2], scenario(total_power=3000.001)],
        "two_more_of_first": [*rows, rows[0], rows[0]],
        "two_more_of_last": [*rows, rows[2], rows[2]],
    }
    for name, variant in variants.items():
        data.add("split_scenarios", [row | {"split": name} for row in variant])
    fingerprints = index_by_key(splits.split_fingerprints(spark, data.path), "split")
    hashes = [fingerprints[name]["data_hash"] for name in variants]
    assert len(set(hashes[:3])) == 1
    assert len(set(hashes[2:])) == len(hashes[2:])
    (spec_hash,) = {row["spec_hash"] for row in fingerprints.values()}
    assert all(re.fullmatch("[0-9a-f]{32}", digest) for digest in [*hashes, spec_hash])
    other_spec = Settings(features=FeatureSpec(derived=()))
    assert (
        splits.split_fingerprints(spark, data.path, other_spec).first().spec_hash
        != spec_hash
    )


def test_sampling_uses_equal_layout_quotas_regardless_of_row_order(
    spark, data, tmp_path
):
    rows = [
        scenario(
            f"Layout{layout}", f"S{i % 6}", split=split, wind_speed=[None, 1.0][i % 2]
        )
        for split, n_layouts in {"train": 50, "validation": 7, "test": 2}.items()
        for layout in range(n_layouts)
        for i in range(4 if layout % 2 else 40)
    ]
    data.add("split_scenarios", rows)
    sample = splits.sample_splits(spark, data.path, SMALL_SAMPLE_SETTINGS).toArrow()

    available = Counter((row["split"], row["layout_id"]) for row in rows)
    sampled = Counter((row["split"], row["layout_id"]) for row in collect_dicts(sample))
    layouts_per_split = Counter(split for split, _ in sampled)
    assert layouts_per_split == {"train": 5, "validation": 3, "test": 2}
    assert sampled == {
        key: min(available[key], 30 // layouts_per_split[key[0]]) for key in sampled
    }
    input_rows = read_rows(data.path, "split_scenarios")
    assert Counter(map(str, collect_dicts(sample))) <= Counter(map(str, input_rows))

    reordered = DataFolder(tmp_path / "reordered")
    random.Random(1).shuffle(rows)
    for part in range(3):
        reordered.add("split_scenarios", rows[part::3])
    assert_same_table(
        splits.sample_splits(spark, reordered.path, SMALL_SAMPLE_SETTINGS), sample
    )


@pytest.fixture
def many_copies(data):
    """Create splits in which a third of the rows are duplicates of a single row."""
    rng = random.Random(2)
    rows = [
        scenario(split=split, wind_speed=rng.uniform(1, 20) if i % 3 else 0.0)
        for split in ("train", "validation", "test")
        for i in range(15_000)
    ]
    data.add("split_scenarios", rows)
    return data.path


def test_duplicates_are_sampled_proportionally(spark, many_copies):
    settings = Settings(similarity=Similarity(sample_rows=1500))
    sample = collect_dicts(splits.sample_splits(spark, many_copies, settings))
    assert len(sample) == 4500
    assert sum(row["wind_speed"] == 0 for row in sample) / 4500 == pytest.approx(
        1 / 3, abs=0.03
    )


def test_sampled_ks_statistic_is_deterministic_and_close_to_exact(spark, many_copies):
    sampled = index_by_key(
        splits.sampled_split_drift(spark, many_copies), "feature", "other_split"
    )
    assert sampled == index_by_key(
        splits.sampled_split_drift(spark, many_copies), "feature", "other_split"
    )
    for key, exact in index_by_key(
        splits.split_drift(spark, many_copies), "feature", "other_split"
    ).items():
        assert (sampled[key]["train_rows"], sampled[key]["other_rows"]) == (
            10_000,
            10_000,
        )
        assert sampled[key]["ks_d"] == pytest.approx(exact["ks_d"], abs=0.02)


def test_small_splits_are_not_downsampled(spark, odd_dir):
    sampled_df = splits.sampled_split_drift(spark, odd_dir).drop(
        "train_rows", "other_rows"
    )
    assert_same_table(
        sampled_df, splits.split_drift(spark, odd_dir).drop("alert_level")
    )


def test_drift_is_evaluated_per_split(spark, data):
    rows = [
        scenario(
            split=split, wind_speed=i / 10 + shift, total_power=NAN if shift else 1.0
        )
        for split, shift in {"train": 0, "validation": 0, "test": 20}.items()
        for i in range(50)
    ]
    data.add("split_scenarios", rows)
    drift_results = index_by_key(
        splits.split_drift(spark, data.path), "feature", "other_split"
    )

    def get_drift_result(*key: str) -> list:
        return [
            drift_results[key][column]
            for column in ("ks_d", "is_similar", "alert_level")
        ]

    assert get_drift_result("wind_speed", "validation") == [0, True, None]
    assert get_drift_result("wind_speed", "test") == [1, False, "CRITICAL"]
    assert get_drift_result("total_power", "test") == [None, None, None]


@pytest.mark.parametrize("job", [splits.split_drift, splits.sampled_split_drift])
def test_drift_returns_no_rows_when_any_split_is_empty(spark, data, job):
    data.add("split_scenarios", [scenario(split="train"), scenario(split="test")])
    assert job(spark, data.path).collect() == []
