"""Daily loading and analysis of vehicle fleet events on Apache Spark."""

__version__ = "0.1.0"
