"""Job registry for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gustline.plans import (
    evaluation,
    exploration,
    features,
    monitoring,
    raw_source,
    scenario_store,
    serving,
    splits,
    training,
    workflow,
)
from gustline.streaming import predictions, scenarios

JOB_MODULES = (
    raw_source,
    scenario_store,
    exploration,
    splits,
    features,
    training,
    evaluation,
    workflow,
    serving,
    monitoring,
    scenarios,
    predictions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public `(spark, data_dir, ...) -> DataFrame` functions by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }
