"""Ordinary least squares using tall-skinny QR (TSQR) factorisation (Demmel et al., 2012).

Wind speed, its square and its cube are nearly collinear, and speed is exactly collinear with
wake-adjusted speed when turbulence is constant. The normal equations square the condition number,
causing Spark ML to fall back to an iterative solver. QR gives the exact fit in one pass: each task
reduces its rows to a small triangular R factor, and the factors are combined in the same way.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Above this many input partitions, the R factors are reduced again before being collected.
MAX_COLLECTED_FACTORS = 256

# Singular values below this fraction of the largest are rounding noise from collinear features.
RANK_TOLERANCE = 1e-13


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], label: str
) -> tuple[float, tuple[float, ...]]:
    """Return the intercept and weights that minimise the squared error of the label."""

    def compute_r_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factors, names = [], []
        for batch in batches:
            names = batch.schema.names
            block = np.column_stack([column.to_numpy() for column in batch.columns])
            r_factors = [np.linalg.qr(np.vstack([*r_factors, block]), mode="r")]
        yield from (pa.record_batch(list(r_factor.T), names) for r_factor in r_factors)

    columns = ["1", *features, label]
    design_df = rows.selectExpr(
        *(f"double({expr}) AS c{i}" for i, expr in enumerate(columns))
    )
    factors_df = design_df.mapInArrow(compute_r_factor, design_df.schema)
    if design_df.rdd.getNumPartitions() > MAX_COLLECTED_FACTORS:
        factors_df = factors_df.repartition(MAX_COLLECTED_FACTORS).mapInArrow(
            compute_r_factor, design_df.schema
        )

    stacked_factors = np.array(factors_df.collect())
    x = stacked_factors[:, :-1]
    y = stacked_factors[:, -1]
    # Scale large columns down to the intercept's norm. Scaling small ones up could amplify noise.
    norms = np.linalg.norm(x, axis=0)
    scale = np.maximum(norms, norms[0])
    intercept, *weights = (
        np.linalg.lstsq(x / scale, y, RANK_TOLERANCE)[0] / scale
    ).tolist()
    return intercept, tuple(weights)
