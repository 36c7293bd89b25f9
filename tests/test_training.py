import random
from dataclasses import replace
from functools import partialmethod
from threading import Event

import numpy as np
import pytest
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql.functions import col, udf

from gustline.columns import CANDIDATE_MODELS, INPUT_COLUMNS
from gustline.errors import DataQualityError
from gustline.functions.model import Tree
from gustline.operators import least_squares, training
from gustline.operators.pairing import get_valid_labelled_rows
from gustline.operators.training import TrainingSet
from gustline.plans import evaluation
from gustline.plans import training as jobs
from gustline.session import scoped_conf
from gustline.settings import DEFAULTS, Boosting, Promotion, Training
from gustline.sources.models import ModelRegistry, load_model
from tests.support import (
    NAN,
    FAST_TRAINING_SETTINGS,
    DataFolder,
    assert_same_table,
    index_by_key,
    collect_dicts,
    make_registry_row,
    read_rows,
)


def make_labelled_rows(n_rows: int = 300, **overrides) -> list[dict]:
    """Generate rows for the input and target tables, labelled using a simple turbine power curve."""
    rng, rows = random.Random(3), []
    for i in range(n_rows):
        row = {
            "row_id": i,
            "layout_id": "Layout1",
            "split": ("train", "train", "validation", "test")[i % 4],
            "wind_speed": rng.randrange(24, 100) / 4,
            "wind_direction": float(rng.randrange(360)),
            "turbulence_intensity": rng.randrange(32) / 128,
            "num_turbines": float(rng.randrange(20, 30)),
        } | overrides
        rows.append(
            row | {"power_kw": row["num_turbines"] * min(row["wind_speed"], 13) ** 3}
        )
    return rows


def add_labelled_rows(data: DataFolder, rows: list[dict]) -> str:
    data.add("model_inputs", rows)
    data.add("model_targets", rows[::-1])
    return data.path


def build_feature_matrix(rows: list[dict]) -> np.ndarray:
    speed, direction, turbulence, turbines = (
        np.array([r[name] for r in rows]) for name in INPUT_COLUMNS
    )
    angle = np.radians(direction)
    derived = [
        np.sin(angle),
        np.cos(angle),
        speed**2,
        speed**3,
        speed * (1 - turbulence),
    ]
    return np.array([speed, direction, turbulence, turbines, *derived])


def collect_predictions(df) -> np.ndarray:
    return np.array([row["predicted_kw"] for row in collect_dicts(df.sort("row_id"))])


def r_squared(rows: list[dict]) -> float:
    actual, predicted = (
        np.array([r[c] for r in rows]) for c in ("actual_kw", "predicted_kw")
    )
    return 1 - np.mean((actual - predicted) ** 2) / actual.var()


@pytest.fixture
def training_set(spark, data):
    tables = jobs.read_training_tables(
        spark, add_labelled_rows(data, make_labelled_rows())
    )
    return TrainingSet.of(
        get_valid_labelled_rows(*tables, INPUT_COLUMNS), DEFAULTS.features.names
    )


@pytest.mark.parametrize("k", [0, 1, 2, 6, 7, 63, 64, 127, 300])
def test_tree_predict_matches_heap_order_traversal(k):
    rng = np.random.default_rng(k)
    tree = Tree(
        rng.integers(3, size=k), rng.integers(5, size=k) * 1.0, rng.random(k + 1)
    )
    x = rng.choice([0, 1, 2, 3, 4, 5, np.inf, np.nan], (3, 400))
    for row, prediction in zip(x.T, np.broadcast_to(tree.predict(x), 400)):
        node = 0
        while node < k:
            node = 2 * node + (
                1 if row[tree.feature_nos[node]] <= tree.thresholds[node] else 2
            )
        assert prediction == tree.leaves[node - k]


@pytest.mark.parametrize(
    "rows",
    [
        make_labelled_rows(),
        make_labelled_rows(
            turbulence_intensity=0.125, num_turbines=20.0, wind_direction=0.0
        ),
        make_labelled_rows(5),
        [
            *make_labelled_rows(),
            make_labelled_rows(1, row_id=300, wind_speed=9999.0)[0],
        ],
    ],
    ids=["plain", "collinear", "few_rows", "far_outlier"],
)
def test_linear_fit_matches_numpy_least_squares(spark, data, rows):
    predicted = collect_predictions(
        jobs.fit_linear(spark, add_labelled_rows(data, rows))
    )
    train_mask = np.array([row["split"] == "train" for row in rows])
    x = np.column_stack([np.ones(len(rows)), build_feature_matrix(rows).T])[train_mask]
    x /= np.maximum(np.abs(x).max(axis=0), 1)
    y = np.array([row["power_kw"] for row in rows])[train_mask]
    assert predicted[train_mask] == pytest.approx(
        x @ np.linalg.lstsq(x, y)[0], abs=0.001
    )


def test_linear_fit_is_independent_of_partitioning(spark, training_set, monkeypatch):
    expected_model = training.fit_line(training_set)
    monkeypatch.setattr(least_squares, "MAX_COLLECTED_FACTORS", 2)
    with scoped_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        repartitioned_model = training.fit_line(
            replace(training_set, rows=training_set.rows.repartition(9))
        )
    assert repartitioned_model.weights == pytest.approx(
        expected_model.weights, rel=1e-8
    )


def test_exported_trees_match_spark_ml_predictions(training_set):
    settings = FAST_TRAINING_SETTINGS.training
    vectors_df = training_set.vectors(training_set.rows)
    x = np.array([row.features.toArray() for row in vectors_df.collect()]).T

    def predict_with_spark(model) -> np.ndarray:
        return np.array(
            [row.prediction for row in model.transform(vectors_df).collect()]
        )

    subforests = training.fit_random_forest(training_set, settings)
    expected_forest = (
        sum(predict_with_spark(model) * model.getNumTrees for model in subforests)
        / settings.forest.trees
    )
    assert training.fit_forest(training_set, settings).predict(x) == pytest.approx(
        expected_forest
    )
    mean, trees = training.fit_gradient_boosting(training_set, settings)
    expected_boosting = mean + settings.boosting.learning_rate * sum(
        map(predict_with_spark, trees)
    )
    assert training.fit_boosting(training_set, settings).predict(x) == pytest.approx(
        expected_boosting
    )


def test_boosting_starts_from_mean_and_scales_residuals_by_learning_rate(training_set):
    model = training.fit_boosting(training_set, Training(boosting=Boosting(trees=12)))
    rows = collect_dicts(training_set.split("train"))
    x = build_feature_matrix(rows)
    y = np.array([row["power_kw"] for row in rows])
    assert model.intercept == pytest.approx(y.mean())
    residuals = y - y.mean()
    for tree in model.trees:
        updates = tree.predict(x)
        for leaf_value in set(updates):
            assert leaf_value == pytest.approx(
                0.1 * residuals[updates == leaf_value].mean()
            )
        residuals -= updates


def test_extra_boosting_rounds_do_not_rescan_input(spark, training_set, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    train_vectors = TrainingSet.train_vectors

    @udf("double")
    def record_read(label):
        read_count.add(1)
        return label

    def spy_train_vectors(*args):
        return train_vectors(*args).withColumn("label", record_read("label"))

    def count_rows_read(n_trees: int) -> int:
        read_count.value = 0
        training.fit_boosting(training_set, Training(boosting=Boosting(trees=n_trees)))
        return read_count.value

    monkeypatch.setattr(TrainingSet, "train_vectors", spy_train_vectors)
    assert count_rows_read(6) == count_rows_read(1) >= training_set.sizes["train"]


def test_boosting_reads_materialised_feature_vectors(training_set, monkeypatch, capsys):
    original_fit = GBTRegressor.fit

    def explain_and_fit(estimator, df):
        df.explain()
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", explain_and_fit)
    model = training.fit_boosting(training_set, FAST_TRAINING_SETTINGS.training)
    plan = capsys.readouterr().out
    assert "Scan ExistingRDD" in plan
    assert "UDF" not in plan
    assert model.feature_names == DEFAULTS.features.names


@pytest.mark.parametrize(
    "rows",
    [
        make_labelled_rows(split="train"),
        [row | {"power_kw": row["power_kw"] * -1e30} for row in make_labelled_rows(40)],
        [row | {"power_kw": 7.0} for row in make_labelled_rows(40)],
        [
            make_labelled_rows(2)[i % 2] | {"row_id": i, "power_kw": i / 7}
            for i in range(40)
        ],
    ],
    ids=["plain", "huge_labels", "equal_labels", "equal_inputs"],
)
def test_boosting_matches_sequential_decision_tree_fits(spark, data, rows):
    tables = jobs.read_training_tables(spark, add_labelled_rows(data, rows))
    dataset = TrainingSet.of(
        get_valid_labelled_rows(*tables, INPUT_COLUMNS), DEFAULTS.features.names
    )
    vectors_df = dataset.vectors(dataset.split("train"))
    x = np.array([row.features.toArray() for row in vectors_df.collect()]).T
    y = np.array([row.label for row in vectors_df.collect()])
    residuals_df = vectors_df.withColumn("label", col("label") - y.mean())
    for _ in range(FAST_TRAINING_SETTINGS.training.boosting.trees):
        tree = DecisionTreeRegressor(maxDepth=3, maxBins=128).fit(residuals_df)
        residuals_df = tree.transform(residuals_df).selectExpr(
            "features", "label - 0.1D * prediction AS label"
        )
    expected = y - [row.label for row in residuals_df.collect()]
    assert training.fit_boosting(dataset, FAST_TRAINING_SETTINGS.training).predict(
        x
    ) == pytest.approx(expected)


def test_subforest_concurrency_is_limited_by_core_count(
    spark, training_set, monkeypatch
):
    active_fits = set()
    active_counts = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        active_fits.add(estimator.uid)
        active_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator.uid)
        return model

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(
        training, "MIN_FOREST_ROWS_PER_TASK", training_set.sizes["train"] // 2
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    subforests = training.fit_random_forest(
        training_set, FAST_TRAINING_SETTINGS.training
    )
    assert (
        sum(subforest.getNumTrees for subforest in subforests)
        == FAST_TRAINING_SETTINGS.training.forest.trees
    )
    assert max(active_counts) == 2


def test_boosting_counts_towards_subforest_concurrency_limit(
    spark, training_set, monkeypatch
):
    active_fits = set()
    active_counts = []
    subforest_done = Event()
    original_fit = RandomForestRegressor.fit
    fit_boosting = training.fit_boosting

    def spy_fit(estimator, df):
        active_fits.add(estimator.uid)
        active_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator.uid)
        subforest_done.set()
        return model

    def blocking_fit_boosting(data, settings):
        active_fits.add("boosting")
        model = fit_boosting(data, settings)
        assert subforest_done.wait(120)
        active_fits.remove("boosting")
        return model

    monkeypatch.setattr(
        training, "MIN_FOREST_ROWS_PER_TASK", training_set.sizes["train"] // 2
    )
    standalone_forest = training.fit_forest(
        training_set, FAST_TRAINING_SETTINGS.training
    )
    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(training, "fit_boosting", blocking_fit_boosting)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    _, _, forest, _ = training.fit_candidates(
        training_set, FAST_TRAINING_SETTINGS.training
    )
    assert max(active_counts) == 2
    x = build_feature_matrix(make_labelled_rows())
    assert forest.predict(x) == pytest.approx(standalone_forest.predict(x))


def test_boosting_failure_does_not_block_forest_training(training_set, monkeypatch):
    def failing_fit_boosting(data, settings):
        raise RuntimeError("boosting failed")

    def blocking_fit_forest(data, settings, beside):
        assert [done_event.wait(30) for done_event in beside] == [True]

    monkeypatch.setattr(training, "fit_boosting", failing_fit_boosting)
    monkeypatch.setattr(training, "fit_forest", blocking_fit_forest)
    with pytest.raises(RuntimeError, match="boosting failed"):
        training.fit_candidates(training_set, FAST_TRAINING_SETTINGS.training)


def test_tree_models_are_independent_of_core_count(spark, data, monkeypatch):
    monkeypatch.setattr(training, "MIN_FOREST_ROWS_PER_TASK", 10_000)
    data_dir = add_labelled_rows(data, make_labelled_rows(32_000, split="train"))
    predictions = []
    for cores in (1, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        for job in (jobs.fit_gradient_boosting, jobs.fit_random_forest):
            predictions.append(
                collect_predictions(job(spark, data_dir, None, FAST_TRAINING_SETTINGS))
            )
    np.testing.assert_allclose(predictions[:2], predictions[2:])


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.fit_linear, "linear"),
        (jobs.fit_random_forest, "random_forest"),
        (jobs.fit_gradient_boosting, "gboost"),
    ],
)
def test_fit_ignores_held_out_labels_and_saved_model_matches_predictions(
    spark, data, out, job, name
):
    rows = make_labelled_rows()
    predicted = collect_predictions(
        job(spark, add_labelled_rows(data, rows), out.path, FAST_TRAINING_SETTINGS)
    )
    saved_model = load_model(out, name)
    assert saved_model.feature_names == DEFAULTS.features.names
    assert saved_model.predict(build_feature_matrix(rows)) == pytest.approx(predicted)

    corrupted_rows = [
        row if row["split"] == "train" else row | {"power_kw": -1e9} for row in rows
    ]
    corrupted_dir = add_labelled_rows(
        DataFolder(data.folder / "spoilt"), corrupted_rows[::-1]
    )
    assert collect_predictions(
        job(spark, corrupted_dir, None, FAST_TRAINING_SETTINGS)
    ) == pytest.approx(predicted)


@pytest.mark.parametrize("job", [jobs.fit_random_forest, jobs.fit_gradient_boosting])
def test_default_tree_models_generalise_to_unseen_layouts(spark, sample_dir, job):
    rows = collect_dicts(job(spark, sample_dir))
    assert r_squared([row for row in rows if row["split"] == "train"]) > 0.95
    assert r_squared([row for row in rows if row["split"] != "train"]) > 0.93


def test_train_rmse_is_non_increasing_across_boosting_rounds(spark, odd_dir):
    history = collect_dicts(
        jobs.boosting_error_by_round(spark, odd_dir, FAST_TRAINING_SETTINGS)
    )
    assert [row["round_no"] for row in history] == list(
        range(1, FAST_TRAINING_SETTINGS.training.boosting.trees + 1)
    )
    errors = [row["train_rmse"] for row in history]
    assert errors == sorted(errors, reverse=True)
    predictions_df = jobs.fit_gradient_boosting(
        spark, odd_dir, None, FAST_TRAINING_SETTINGS
    )
    for split, column in {"train": "train_rmse", "validation": "val_rmse"}.items():
        rows = collect_dicts(predictions_df.filter(f"split = '{split}'"))
        residuals = [row["actual_kw"] - row["predicted_kw"] for row in rows]
        assert history[-1][f"n_{split}"] == len(residuals)
        assert history[-1][column] == pytest.approx(
            np.sqrt(np.mean(np.square(residuals)))
        )


def test_feature_importance_ranks_predictive_feature_first(spark, data):
    rows = [
        row | {"power_kw": 100.0 * (row["num_turbines"] > 24)}
        for row in make_labelled_rows()
    ]
    top_features = jobs.top_feature_importance(
        spark, add_labelled_rows(data, rows), FAST_TRAINING_SETTINGS
    ).collect()
    assert [row.feature for row in top_features] == [
        "num_turbines",
        *INPUT_COLUMNS[:3],
        "wind_direction_sin",
    ]
    assert [row.importance for row in top_features] == pytest.approx([1, 0, 0, 0, 0])


def test_training_raises_without_valid_train_rows(spark, data):
    with pytest.raises(DataQualityError, match="no usable train rows"):
        jobs.fit_linear(
            spark, add_labelled_rows(data, make_labelled_rows(9, split="test"))
        )


def test_input_target_join_records_outcome_for_every_row(spark, data, out):
    rows = make_labelled_rows(5)
    data.add("model_inputs", [rows[0], rows[1], rows[3] | {"wind_speed": NAN}, rows[4]])
    data.add("model_targets", [rows[0], rows[2], rows[3], rows[4] | {"power_kw": None}])
    assert list(
        index_by_key(jobs.pair_inputs_targets(spark, data.path, out.path), "row_id")
    ) == [0]
    outcomes_df = out.table("training_rows", "row_id bigint, outcome string").read()
    assert [row.outcome for row in sorted(outcomes_df.collect())] == [
        "paired",
        "no_target",
        "no_input",
        "input_not_finite",
        "target_not_finite",
    ]
    with pytest.raises(DataQualityError, match="without a partner: 2"):
        jobs.train_models(
            spark, data.path, out.path, replace(FAST_TRAINING_SETTINGS, strict=True)
        )


def test_best_model_is_registered_once_without_replacing_champion(spark, data, out):
    add_labelled_rows(data, make_labelled_rows())
    data.add("model_registry", [make_registry_row(4)])
    for _ in range(2):
        metrics = index_by_key(
            jobs.train_models(spark, data.path, out.path, FAST_TRAINING_SETTINGS),
            "model_name",
            "split",
        )
    assert metrics["baseline", "train"]["r2"] == pytest.approx(0, abs=1e-9)
    best_name = max(
        CANDIDATE_MODELS, key=lambda name: metrics[name, "validation"]["r2"]
    )
    for (name, _), row in metrics.items():
        assert row["is_best"] == row["registered"] == (name == best_name)

    registry = ModelRegistry(data.path, out)
    (models,) = registry.model_groups()
    assert {model.version_no: model.name for model in models} == {
        4: "linear",
        5: best_name,
    }
    assert registry.champion().version_no == 4
    assert (
        load_model(out, "best").name,
        out.read_report("best_model")["version_no"],
    ) == (best_name, 5)
    backtest = index_by_key(
        evaluation.backtest_registry(spark, data.path, out.path), "version_no", "split"
    )
    assert backtest[5, "test"]["rmse"] == pytest.approx(
        metrics[best_name, "test"]["rmse"]
    )

    promotion_df = evaluation.champion_gate(spark, out.path, out.path)
    assert dict(promotion_df.select("run_id", "new_version_no").collect()) == {
        1: 5,
        2: 5,
    }
    registry.promote(5)


def test_batched_registry_backtest_matches_single_batch(spark, data, out, monkeypatch):
    add_labelled_rows(data, make_labelled_rows())
    data.add(
        "model_registry",
        [
            make_registry_row(version, weights=[100.0 * version])
            for version in range(1, 6)
        ],
    )
    single_batch_df = evaluation.backtest_registry(spark, data.path)
    monkeypatch.setattr(
        ModelRegistry,
        "model_groups",
        partialmethod(ModelRegistry.model_groups, 150_000),
    )
    assert [len(group) for group in ModelRegistry(data.path, out).model_groups()] == [
        2,
        2,
        1,
    ]
    assert_same_table(evaluation.backtest_registry(spark, data.path), single_batch_df)


def test_release_serves_trained_model_only_when_promoted(spark, data, out):
    add_labelled_rows(
        data,
        [
            *make_labelled_rows(),
            *make_labelled_rows(1, row_id=300, wind_direction=400.0),
        ],
    )
    data.add(
        "model_registry",
        [make_registry_row(4), make_registry_row(6, is_champion=False)],
    )
    registry = ModelRegistry(data.path, out)
    reject_all_settings = replace(FAST_TRAINING_SETTINGS, promotion=Promotion(min_r2=2))

    rows = index_by_key(
        jobs.release_model(spark, data.path, out.path, reject_all_settings), "row_id"
    )
    assert {(row["promoted"], row["version_no"]) for row in rows.values()} == {
        (False, 4)
    }
    assert rows[0]["served_kw"] == 100 * make_labelled_rows()[0]["wind_speed"]
    assert out.table("model_registry").read().count() == 2

    for _ in range(2):
        rows = index_by_key(
            jobs.release_model(spark, data.path, out.path, FAST_TRAINING_SETTINGS),
            "row_id",
        )
        assert {(row["promoted"], row["version_no"]) for row in rows.values()} == {
            (True, 7)
        }
    assert rows.pop(300)["served_kw"] is None
    assert all(
        abs(row["served_kw"] - max(row["trained_kw"], 0)) <= 0.01
        for row in rows.values()
    )
    versions_df = registry.read().select("version_no", "is_champion")
    assert dict(versions_df.collect()) == {4: False, 6: False, 7: True}


@pytest.mark.parametrize(
    "gate", [Promotion(min_r2=0.99999), Promotion(max_smape=0.001)]
)
def test_model_failing_either_threshold_is_not_registered(spark, data, out, gate):
    add_labelled_rows(data, make_labelled_rows())
    metrics = collect_dicts(
        jobs.train_models(
            spark, data.path, out.path, replace(FAST_TRAINING_SETTINGS, promotion=gate)
        )
    )
    assert sum(row["is_best"] for row in metrics) == 3
    assert not any(row["registered"] for row in metrics)
    assert not ModelRegistry(data.path, out).exists()


def test_training_on_single_row_selects_no_best_model(spark, data):
    metrics = collect_dicts(
        jobs.train_models(
            spark,
            add_labelled_rows(data, make_labelled_rows(1)),
            None,
            FAST_TRAINING_SETTINGS,
        )
    )
    assert [(row["r2"], row["is_best"]) for row in metrics] == [(None, False)] * 4
    assert [row["rmse"] for row in metrics] == pytest.approx([0] * 4, abs=1e-6)


def test_champion_gate_versions_are_stable_across_reruns(spark, data, out):
    def make_run_predictions(run_id: int, factor: float) -> list[dict]:
        key = {"run_id": run_id, "model_name": "linear", "split": "validation"}
        return [
            key | {"actual_kw": kw, "predicted_kw": kw * factor}
            for kw in (10.0, 20.0, 30.0)
        ]

    def assign_versions() -> dict:
        results_by_run = index_by_key(
            evaluation.champion_gate(spark, data.path, out.path), "run_id"
        )
        return {run_id: row["new_version_no"] for run_id, row in results_by_run.items()}

    data.add(
        "model_registry",
        [make_registry_row(3), make_registry_row(6, is_champion=False)],
    )
    data.add(
        "candidate_predictions",
        [
            *make_run_predictions(30, 1.0),
            *make_run_predictions(20, 2.0),
            *make_run_predictions(10, 1.01),
        ],
    )
    assert assign_versions() == assign_versions() == {10: 7, 20: None, 30: 8}
    data.add("candidate_predictions", make_run_predictions(5, 1.0))
    assert assign_versions() == {5: 9, 10: 7, 20: None, 30: 8}
    registry = ModelRegistry(data.path, out)
    assert (registry.runs.read().count(), registry.champion().version_no) == (3, 3)
    assert len(read_rows(data.path, "model_registry")) == 2
