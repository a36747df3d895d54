"""Numerical model code, vectorised over the rows of a single Spark task."""
