"""Regression models over flattened windows, fitted and applied as Spark jobs."""
