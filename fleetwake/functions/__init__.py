"""Timestamp, geospatial and JSON column expressions, and small Python kernels that run on executors."""
