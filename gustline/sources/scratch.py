"""Materialize intermediate results in the cluster's shared directory to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession

from gustline.errors import SettingsError
from gustline.functions.sql import aliased_columns
from gustline.session import bind_to_session, clone_session
from gustline.sources.filesystem import Location

STEP_OPTIONS = {
    # Shuffle files are no longer needed once a step's result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows may be large, so limit Arrow batches and Parquet row groups by byte size.
    "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20,
    "parquet.block.size": 16 << 20,
    # These tables are read only once or twice, so favor write speed over file size.
    "parquet.enable.dictionary": "false",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# Let AQE size the partitions of cached DataFrames, as it does for uncached ones.
CACHE_OPTIONS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise SettingsError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="gustline-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a summary DataFrame so that all downstream uses see the same rows."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet to allow column pruning and predicate pushdown."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "spool")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache `rows` within a `with` block, for reuse by every plan that includes them.

    The cache stays on executor disks until the block exits, and lost partitions are recomputed.
    """
    session = clone_session(rows.sparkSession, CACHE_OPTIONS)
    cached = bind_to_session(rows, session).persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        cached.unpersist()


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Store `rows` using `materialize` and compute the aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *aliased_columns(**aggregates))
    )
    return materialized, observation.get


class Workspace:
    """A dedicated scratch directory for the intermediate tables of a multi-step job.

    Tables are deleted when released, and the context manager deletes the rest on exit. The job
    therefore needs only enough disk space for its largest step, not for all steps combined.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._root = new_scratch_path(spark, prefix)
        self._writer = clone_session(spark, STEP_OPTIONS)
        self._folders: dict[DataFrame, str] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` and return a DataFrame backed by the written files."""
        return self._store(bind_to_session(rows, self._writer))

    def keep_measured(
        self, rows: DataFrame, /, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Materialize `rows` like `keep` and compute the aggregates in the same pass."""
        return materialize_with_metrics(
            self._store, bind_to_session(rows, self._writer), **aggregates
        )

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables if this workspace owns them. They cannot be read afterwards."""
        for table in tables:
            if table in self._folders:
                Location(self.spark, self._folders.pop(table)).remove()

    def release_all_but(self, *tables: DataFrame) -> None:
        self.release(*(self._folders.keys() - set(tables)))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        Location(self.spark, self._root).remove()

    def _store(self, rows: DataFrame) -> DataFrame:
        path = f"{self._root}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        materialized = self.spark.read.schema(rows.schema).parquet(path)
        self._folders[materialized] = path
        return materialized
