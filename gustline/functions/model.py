"""Common representation for storing and scoring all models: a linear term plus a tree ensemble.

Scoring is the only per-row work done in Python. As nested CASE expressions, a hundred trees
generate a method too large for the JVM to compile, and a deep forest does not fit in a query plan.
NumPy over Arrow batches handles both.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many splits, evaluating all of them column-wise is faster than per-row traversal.
SHALLOW_TREE_LIMIT = 63


@dataclass(frozen=True, eq=False)
class Tree:
    """A binary decision tree stored in heap order, with k thresholds and k+1 leaves.

    Node i < k branches to 2i+1 if its feature is at most its threshold, otherwise to 2i+2.
    Node i >= k is leaf i-k.
    """

    feature_nos: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scaled(self, weight: float) -> "Tree":
        return Tree(self.feature_nos, self.thresholds, weight * self.leaves)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row. `x[j]` holds feature j for all rows."""
        is_shallow = len(self.thresholds) <= SHALLOW_TREE_LIMIT
        return self.leaves.take(self._sweep(x, 0) if is_shallow else self._descend(x))

    def _sweep(self, x: np.ndarray, node: int) -> np.ndarray:
        k = len(self.thresholds)
        if node >= k:
            return np.int8(node - k)
        left = self._sweep(x, 2 * node + 1)
        right = self._sweep(x, 2 * node + 2)
        left_mask = x[self.feature_nos[node]] <= self.thresholds[node]
        return right + left_mask.view(np.int8) * (left - right)

    def _descend(self, x: np.ndarray) -> np.ndarray:
        k, n_rows = len(self.thresholds), x.shape[1]
        feature_offsets = self.feature_nos.astype(np.intp) * n_rows
        row_indices = np.arange(n_rows)

        def select_children(nodes: np.ndarray) -> np.ndarray:
            values = x.take(feature_offsets.take(nodes, mode="clip") + row_indices)
            return 2 * nodes + 2 - (values <= self.thresholds.take(nodes, mode="clip"))

        nodes = np.zeros(n_rows, np.intp)
        full_levels = (k + 1).bit_length() - 1
        for _ in range(full_levels):
            nodes = select_children(nodes)
        if k + 1 > 2**full_levels:
            nodes = np.where(nodes < k, select_children(nodes), nodes)
        return nodes - k


@dataclass(frozen=True, eq=False)
class Model:
    """Predicts power in kW as intercept + weights * features + the sum of tree predictions."""

    name: str
    feature_names: tuple[str, ...]
    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    trees: tuple[Tree, ...] = ()
    version_no: int | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Score a batch, summing terms in a fixed order so results do not depend on batching."""
        predictions = np.full(x.shape[1], self.intercept)
        with np.errstate(invalid="ignore", over="ignore"):
            for weight, feature in zip(self.weights, x):
                predictions += weight * feature
        for tree in self.trees:
            predictions += tree.predict(x)
        return predictions

    def output(self, features: list[str]) -> Column:
        """Return the unclipped prediction, given one SQL expression per name in `feature_names`."""
        if not self.trees:
            terms = [
                f"{float(weight)!r}D * ({x})"
                for weight, x in zip(self.weights, features)
            ]
            return expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))

        @arrow_udf("double")
        def model_output(*columns: pa.Array) -> pa.Array:
            x = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
            return pa.array(self.predict(x))

        return model_output(*map(expr, features))
