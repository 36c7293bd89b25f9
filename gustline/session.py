"""Helpers for creating Spark sessions, overriding their config, and running actions concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    # Every micro-batch runs the same plans, whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_conf_lock = threading.Lock()
_conf_ref_counts: Counter = Counter()
_original_conf: dict = {}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for the jobs. Leave `master` unset under spark-submit.

    The jobs also run in any other classic session, regardless of its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("gustline").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, conf: dict[str, object]) -> SparkSession:
    """Clone the session with config overrides that are isolated from the caller's other jobs."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session


def bind_to_session(
    df: DataFrame, spark: SparkSession, settle_functions: bool = False
) -> DataFrame:
    """Bind the logical plan of `df` to another session in the application, to run under its config.

    With `settle_functions`, built-in functions keep the semantics they have under the current config.
    """
    plan = df._jdf.logicalPlan()
    if settle_functions:
        rule = getattr(
            spark._jvm, "org.apache.spark.sql.catalyst.optimizer.ReplaceExpressions"
        )
        plan = rule.apply(plan)
    dataset_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, plan), spark)


@contextmanager
def scoped_conf(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily set a SQL config. If scopes overlap across threads, the last to exit restores it."""
    scope_key = (id(spark), key)
    with _conf_lock:
        if not _conf_ref_counts[scope_key]:
            _original_conf[scope_key] = spark.conf.get(key, None)
        _conf_ref_counts[scope_key] += 1
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[scope_key] -= 1
            if not _conf_ref_counts[scope_key]:
                del _conf_ref_counts[scope_key]
                original_value = _original_conf.pop(scope_key)
                if original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle.

    Returns results in submission order. Exceptions are raised only after all actions have finished.
    `at_once` limits how many actions run at a time.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
