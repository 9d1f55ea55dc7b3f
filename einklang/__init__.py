"""Consolidation of messy customer and contract feeds on Spark."""

__version__ = "0.1.0"
