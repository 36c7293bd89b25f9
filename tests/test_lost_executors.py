"""Check that jobs that number, sample or rank rows are deterministic under executor loss."""

import threading
from functools import partial

import pytest

from gustline.plans import features, monitoring, splits, training
from tests.support import FAST_TRAINING_SETTINGS, assert_same_table

NUM_EXECUTOR_LOSSES = 25
SECONDS_BETWEEN_LOSSES = 0.1


def lose_executor_data(spark, done: threading.Event) -> None:
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(NUM_EXECUTOR_LOSSES):
        if done.wait(SECONDS_BETWEEN_LOSSES):
            return
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
            spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.mark.parametrize(
    "job",
    [
        splits.split_dataset,
        splits.sample_splits,
        features.outlier_share,
        monitoring.weekly_drift_history,
        pytest.param(
            partial(training.fit_random_forest, settings=FAST_TRAINING_SETTINGS),
            id="fit_random_forest",
        ),
    ],
)
def test_executor_loss_does_not_change_result(spark, tiny_dir, job):
    expected = job(spark, tiny_dir).toArrow()
    done = threading.Event()
    fault_injector = threading.Thread(target=lose_executor_data, args=(spark, done))
    fault_injector.start()
    try:
        assert_same_table(job(spark, tiny_dir), expected)
    finally:
        done.set()
        fault_injector.join()
