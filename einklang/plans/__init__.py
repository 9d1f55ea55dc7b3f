"""Batch jobs.

Every job takes a SparkSession and the location of its input tables and returns its result. Jobs that
write tables also take a warehouse, which defaults to a temporary one that lasts for the lifetime
of the application. Each ``*_sql`` module is a DuckDB SQL reference implementation of the matching
job module, which the tests use to verify results independently.
"""
