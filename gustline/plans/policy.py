"""Error handling policy for data quality failures."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from gustline.errors import DataQualityError
from gustline.session import run_concurrently
from gustline.settings import Settings

log = logging.getLogger("gustline")


def fail_or_warn(count: int, message: str, settings: Settings) -> None:
    """If `count` is nonzero, raise `DataQualityError` in strict mode or log a warning otherwise."""
    if not count:
        return
    if settings.strict:
        raise DataQualityError(f"{message}: {count}")
    log.warning("%s: %d", message, count)


def run_with_check(
    spark: SparkSession,
    settings: Settings,
    check: Callable[[], object],
    *steps: Callable[[], object],
) -> list:
    """Run a check and the given steps, and return their results in order.

    They run concurrently, but in strict mode the steps start only after the check has passed.
    """
    if settings.strict:
        return [check(), *run_concurrently(spark, *steps)]
    return run_concurrently(spark, check, *steps)
