"""Exceptions raised by gustline jobs."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# A failed Spark read or write surfaces in Python as one of these exception types.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class GustlineError(Exception):
    """Base class for expected errors, so callers can distinguish them from crashes."""


class SettingsError(GustlineError, ValueError):
    """The settings, field rules or feature specification are incomplete or contradictory."""


class SourceError(GustlineError):
    """An input is missing, unreadable or empty."""


class SchemaError(GustlineError, ValueError):
    """A table lacks the columns or types that the job requires."""


class DataQualityError(GustlineError):
    """Rows failed validation in strict mode, or no usable rows remain."""
