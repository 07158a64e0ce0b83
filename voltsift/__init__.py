"""Fault analytics for electricity-meter time series on Apache Spark."""

__version__ = "0.1.0"
