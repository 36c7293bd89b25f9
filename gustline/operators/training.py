"""Train the four candidate regressors. Tree models are fitted by Spark ML on all training rows."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from threading import Event

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gustline.columns import LABEL_COLUMN, SPLITS
from gustline.errors import DataQualityError
from gustline.functions.features import feature_exprs
from gustline.functions.model import Model, Tree
from gustline.functions.sql import double_literal, extend, summarize
from gustline.operators.least_squares import fit_least_squares
from gustline.session import run_concurrently
from gustline.settings import Training
from gustline.sources.scratch import (
    materialize_with_metrics,
    new_scratch_path,
    pin,
    spool,
)

# Number of subforests to fit concurrently. A forest's trees are independent, and a single large
# fit leaves the cluster idle between levels while it collects the best splits of all nodes.
SUBFORESTS = 8

# Spark ML's histogram memory budget for one fit, divided among the subforests.
HISTOGRAM_MEGABYTES = 256

# Each task shuffles one histogram per active node regardless of its row count, so tasks should be
# large. A forest has thousands of active nodes at a time, while boosting has only a few.
MIN_FOREST_ROWS_PER_TASK = 500_000
MIN_BOOSTING_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 4_000_000

# Values for the row added by `_with_anchor_row`. Powers of two let a leaf predict its label exactly.
ANCHOR_LABEL = -(2.0**500)
ANCHOR_WEIGHT = 2.0**-100


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows with `row_id`, `split`, finite inputs and a finite label."""

    rows: DataFrame
    feature_names: tuple[str, ...]
    sizes: dict[str, int]

    @classmethod
    def of(cls, valid_df: DataFrame, feature_names: Sequence[str]) -> "TrainingSet":
        """Materialize the rows once, since training and prediction read them many times."""
        sizes = {split: f"count_if(split = '{split}')" for split in SPLITS}
        rows, sizes = materialize_with_metrics(spool, valid_df, **sizes)
        return cls(rows, tuple(feature_names), sizes)

    def __post_init__(self):
        if not self.sizes["train"]:
            raise DataQualityError("There are no usable train rows")

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def features(self) -> list[str]:
        return feature_exprs(self.feature_names, self.rows.columns)

    @property
    def named_features(self) -> list[str]:
        return [
            f"{expr} AS {name}" for expr, name in zip(self.features, self.feature_names)
        ]

    def split(self, name: str) -> DataFrame:
        return self.rows.filter(f"split = '{name}'")

    def vectors(self, rows: DataFrame) -> DataFrame:
        """Assemble the `features` and `label` columns that Spark ML expects."""
        assembler = VectorAssembler(
            inputCols=list(self.feature_names), outputCol="features"
        )
        input_df = rows.selectExpr(
            *self.named_features, f"double({LABEL_COLUMN}) AS label"
        )
        return assembler.transform(input_df).select("features", "label")

    def train_vectors(self, rule: Training, min_rows_per_task: int) -> DataFrame:
        """Return training vectors in a fixed order, so task retries draw the same bootstrap samples.

        Similar rows are sorted together. They reach the same nodes, which keeps those nodes'
        histograms in the CPU cache.
        """
        n_rows = self.sizes["train"]
        target_partitions = min(rule.tasks, math.ceil(n_rows / min_rows_per_task))
        n_partitions = max(target_partitions, math.ceil(n_rows / MAX_ROWS_PER_TASK))
        sort_columns = [
            name for name in ("num_turbines", "wind_speed") if name in self.rows.columns
        ]
        train_df = self.split("train").repartition(n_partitions, "row_id")
        return pin(self.vectors(train_df.sortWithinPartitions(*sort_columns, "row_id")))


def fit_baseline(data: TrainingSet) -> Model:
    """Fit a baseline that predicts the mean label, which any useful model must outperform."""
    mean = data.split("train").selectExpr(f"avg({LABEL_COLUMN})").first()[0]
    return Model("baseline", data.feature_names, intercept=mean)


def fit_line(data: TrainingSet) -> Model:
    intercept, weights = fit_least_squares(
        data.split("train"), data.features, LABEL_COLUMN
    )
    return Model("linear", data.feature_names, intercept, weights)


def fit_random_forest(
    data: TrainingSet, rule: Training, beside: Sequence[Event] = ()
) -> list[RandomForestRegressionModel]:
    """Fit the random forest as a list of subforests, considering every feature at every node.

    Each event in `beside` signals that another fit has finished, and holds a concurrency slot until set.
    """
    forest_config = rule.forest
    tree_groups = np.array_split(
        np.arange(forest_config.trees), min(SUBFORESTS, forest_config.trees)
    )
    # Spark ML adds the partition index to the seed, so consecutive seeds would share random draws.
    seeds = np.random.SeedSequence(rule.seed).generate_state(len(tree_groups)).tolist()
    estimators = [
        RandomForestRegressor(
            numTrees=len(tree_group),
            maxDepth=forest_config.depth,
            maxBins=forest_config.bins,
            # Spark ML's minimum applies to each child, so halve the minimum for the parent node.
            minInstancesPerNode=math.ceil(forest_config.min_split_rows / 2),
            featureSubsetStrategy="all",
            maxMemoryInMB=HISTOGRAM_MEGABYTES // len(tree_groups),
            seed=seed,
        )
        for tree_group, seed in zip(tree_groups, seeds)
    ]
    train_df = data.train_vectors(rule, MIN_FOREST_ROWS_PER_TASK)
    # Each running fit caches its own copy of the rows, so run only enough to saturate the cores.
    max_concurrency = (
        data.spark.sparkContext.defaultParallelism // train_df.rdd.getNumPartitions()
        + 1
    )
    fit_calls = (partial(estimator.fit, train_df) for estimator in estimators)
    wait_calls = [event.wait for event in beside]
    return run_concurrently(
        data.spark, *wait_calls, *fit_calls, at_once=max_concurrency
    )[len(wait_calls) :]


def fit_forest(
    data: TrainingSet, rule: Training, beside: Sequence[Event] = ()
) -> Model:
    export_calls = [
        partial(_export_trees, data.spark, model)
        for model in fit_random_forest(data, rule, beside)
    ]
    trees = [
        tree
        for subforest in run_concurrently(data.spark, *export_calls)
        for tree in subforest
    ]
    scaled_trees = tuple(tree.scaled(1 / len(trees)) for tree in trees)
    return Model("random_forest", data.feature_names, trees=scaled_trees)


def forest_importances(data: TrainingSet, rule: Training) -> dict[str, float]:
    """Return each feature's share of a tree's squared error reduction, averaged over the forest."""
    subforests = fit_random_forest(data, rule)
    total = sum(
        model.featureImportances.toArray() * model.getNumTrees for model in subforests
    )
    return dict(zip(data.feature_names, (total / (total.sum() or 1.0)).tolist()))


def fit_gradient_boosting(
    data: TrainingSet, rule: Training
) -> tuple[float, list[DecisionTreeRegressionModel]]:
    """Return the mean label and the trees, each fitted to the residuals of prior trees after shrinkage.

    The rows are read and binned once for all iterations. Spark ML's booster fits its trees to twice
    the residual, so the labels and the learning rate are halved.
    """
    boosting_config = rule.boosting
    train_df = _with_anchor_indicator(data).train_vectors(
        rule, MIN_BOOSTING_ROWS_PER_TASK
    )
    mean = train_df.selectExpr("avg(label)").first()[0]
    booster = GBTRegressor(
        maxIter=boosting_config.trees + 1,
        maxDepth=boosting_config.depth,
        maxBins=boosting_config.bins,
        stepSize=boosting_config.learning_rate / 2,
        weightCol="weight",
        seed=rule.seed,
    )
    scaled_df = extend(train_df, label=f"(label - {double_literal(mean)}) / 2")
    initial_tree, *trees = booster.fit(_with_anchor_row(scaled_df)).trees
    if initial_tree.depth != 1:
        raise RuntimeError("Spark ML's booster did not start from the mean label")
    return mean, trees


def fit_boosting(data: TrainingSet, rule: Training) -> Model:
    mean, spark_trees = fit_gradient_boosting(data, rule)
    trees = (_export_tree(tree, len(data.feature_names)) for tree in spark_trees)
    scaled_trees = tuple(tree.scaled(rule.boosting.learning_rate) for tree in trees)
    return Model("gboost", data.feature_names, intercept=mean, trees=scaled_trees)


def boosting_rmse_by_iteration(
    data: TrainingSet, rule: Training
) -> dict[str, list[float | None]]:
    """Return the train and validation RMSE after each boosting iteration."""
    model = fit_boosting(data, rule)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(model.trees))
        for batch in batches:
            columns = np.stack([column.to_numpy() for column in batch.columns])
            residuals = columns[-1] - model.intercept
            for tree_index, tree in enumerate(model.trees):
                residuals -= tree.predict(columns[:-1])
                totals[tree_index] += residuals @ residuals
        yield pa.record_batch({"tree_no": np.arange(len(totals)), "total": totals})

    def compute_rmse(split: str) -> list[float | None]:
        if not data.sizes[split]:
            return [None] * rule.boosting.trees
        split_df = data.split(split).selectExpr(
            *data.named_features, f"double({LABEL_COLUMN}) AS label"
        )
        partial_sums = split_df.mapInArrow(
            sum_squared_errors, "tree_no long, total double"
        )
        totals = sorted(
            summarize(partial_sums, ["tree_no"], total="sum(total)").collect()
        )
        return [math.sqrt(total / data.sizes[split]) for _, total in totals]

    return {split: compute_rmse(split) for split in ("train", "validation")}


def fit_candidates(data: TrainingSet, rule: Training) -> list[Model]:
    """Fit all four candidate models concurrently.

    The forest runs at lower concurrency until boosting finishes. If it saturated the cores, boosting's
    many short jobs would queue behind its long tasks, and most would only run after the forest ended.
    """
    boosting_done = Event()

    def fit_boosting_and_signal() -> Model:
        try:
            return fit_boosting(data, rule)
        finally:
            boosting_done.set()

    return run_concurrently(
        data.spark,
        partial(fit_baseline, data),
        partial(fit_line, data),
        partial(fit_forest, data, rule, [boosting_done]),
        fit_boosting_and_signal,
    )


def _with_anchor_indicator(data: TrainingSet) -> TrainingSet:
    """Append an anchor indicator feature, which is 0 in every real row.

    It is materialized with the other features. Vectors extended afterwards would be recomputed on
    every read by the booster, and that step would be serialized with every task of every tree.
    """
    rows = data.rows.withColumn("anchor_mark", lit(0.0))
    return replace(data, rows=rows, feature_names=(*data.feature_names, "anchor_mark"))


def _with_anchor_row(rows: DataFrame) -> DataFrame:
    """Add a synthetic anchor row (indicator 1) that forces the booster's initial prediction to 0.

    The booster accepts no initial value and applies no shrinkage to its first tree. Relative to the
    anchor's label all others round to 0, so that tree only isolates the anchor. After that the
    anchor has no residual, and its weight is too small to affect any sum. It copies the features
    of a real row, so only the indicator can separate it.
    """
    *features, _ = rows.first().features.toArray().tolist()
    anchor_df = rows.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(lit([*features, 1.0])).alias("features"),
        lit(ANCHOR_LABEL).alias("label"),
        lit(ANCHOR_WEIGHT).alias("weight"),
    )
    combined_df = rows.withColumn("weight", lit(1.0)).unionByName(pin(anchor_df))
    # Declare the indicator categorical, since a category gets its own bin however rare it is.
    ml_attributes = {
        "attrs": {"binary": [{"idx": len(features)}]},
        "num_attrs": len(features) + 1,
    }
    return combined_df.withMetadata("features", {"ml_attr": ml_attributes})


def _export_trees(
    spark: SparkSession, ensemble: RandomForestRegressionModel
) -> list[Tree]:
    """Export the trees of a Spark ML model by saving it and reading back its node table.

    A bootstrap sample of very few rows can be empty. Its tree would predict 0, so it is skipped.
    """
    path = new_scratch_path(spark, "ensemble")
    ensemble.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree_no",
        "nodeData.id AS node_no",
        "nodeData.prediction AS prediction",
        "nodeData.impurityStats[0] AS rows_drawn",
        # Make each leaf its own child, so it pads all descendant positions in the complete tree.
        "if(nodeData.leftChild < 0, nodeData.id, nodeData.leftChild) AS left",
        "if(nodeData.leftChild < 0, nodeData.id, nodeData.rightChild) AS right",
        "greatest(nodeData.split.featureIndex, 0) AS feature_no",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
    )
    table = nodes.toArrow().sort_by("node_no")
    columns = {name: table[name].to_numpy() for name in table.column_names}
    trees = (
        {
            name: column[columns["tree_no"] == tree_index]
            for name, column in columns.items()
        }
        for tree_index in np.unique(columns["tree_no"])
    )
    return [_build_complete_tree(tree) for tree in trees if tree["rows_drawn"][0]]


def _export_tree(tree: DecisionTreeRegressionModel, n_features: int) -> Tree:
    """Export a single small tree node by node, repeating leaves to pad it to full depth.

    A node whose best split is on the anchor indicator is treated as a leaf.
    """
    level, feature_indices, thresholds = [tree._java_obj.rootNode()], [], []
    for _ in range(tree.depth):
        next_level = []
        for node in level:
            split = node.split() if node.toString().startswith("InternalNode") else None
            split = split if split and split.featureIndex() < n_features else None
            feature_indices.append(split.featureIndex() if split else 0)
            thresholds.append(split.threshold() if split else 0.0)
            next_level += (
                [node.leftChild(), node.rightChild()] if split else [node, node]
            )
        level = next_level
    leaf_values = np.array([leaf.prediction() for leaf in level])
    return Tree(
        np.array(feature_indices, np.int32), np.array(thresholds, float), leaf_values
    )


def _build_complete_tree(nodes: dict[str, np.ndarray]) -> Tree:
    """Flatten linked nodes in breadth-first order, stopping at the first level with only leaves."""
    internal_ids = np.zeros(0, np.intp)
    level = np.zeros(1, np.intp)
    while (nodes["left"][level] != level).any():
        internal_ids = np.concatenate([internal_ids, level])
        level = np.column_stack([nodes["left"][level], nodes["right"][level]]).ravel()
    return Tree(
        nodes["feature_no"][internal_ids],
        nodes["threshold"][internal_ids],
        nodes["prediction"][level],
    )
