"""Data profiling jobs for the raw text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from einklang.feeds import FEEDS
from einklang.jobs import job
from einklang.operators import profiling
from einklang.sources.inputs import read_raw


@job
def column_profile(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact counts, lengths, min/max and the most frequent value per raw text column."""
    return profiling.exact_profile(_load_raw_columns(spark, data))


@job
def column_types(spark: SparkSession, data: str) -> DataFrame:
    """Infer each raw text column's type from its values, such as date, amount, digits or category."""
    return profiling.detect_types(_load_raw_columns(spark, data))


@job
def value_patterns(spark: SparkSession, data: str) -> DataFrame:
    """Count value patterns per column to identify format variants and outliers."""
    return profiling.pattern_counts(_load_raw_columns(spark, data))


@job
def column_value_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Measure column value overlap across tables to identify equivalent fields and foreign keys."""
    return profiling.value_overlap(_load_raw_columns(spark, data))


@job
def approx_column_distincts(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling its values."""
    return profiling.distinct_estimates(_load_raw_columns(spark, data))


@job
def approx_frequent_values(spark: SparkSession, data: str) -> DataFrame:
    """Find values that make up at least 1% of a column, such as placeholders and shared accounts."""
    return profiling.frequent_values(_load_raw_columns(spark, data))


def _load_raw_columns(spark: SparkSession, data: str) -> profiling.TextColumns:
    raw = read_raw(spark, data, FEEDS)
    return profiling.TextColumns(
        {feed.table: df.select(*feed.columns) for feed, df in raw.items()}
    )
