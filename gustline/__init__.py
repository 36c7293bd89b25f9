"""Prepare, validate, model, score and monitor wind-farm simulation data on Spark."""

__version__ = "0.1.0"
