"""Scalar functions implemented entirely with built-in Spark expressions."""
