"""Data profiling for the string columns of any set of tables.

All columns are unpivoted into (column number, value) rows, so a profile takes one scan per table
regardless of the number of columns. Exact metrics are computed from distinct values and their
counts, which each task partially aggregates before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from einklang.functions import conversions
from einklang.functions.missing import is_missing
from einklang.functions.sql import quote
from einklang.functions.text import value_pattern
from einklang.operators.frames import constant_table, union_by_name
from einklang.operators.skew import frequent_items, group_by_salted_key
from einklang.storage.scratch import materialize

# A column with at most this many distinct values is treated as categorical.
MAX_CATEGORY_VALUES = 20
# Minimum percentage of values that must match a format to infer that type for the column.
MIN_TYPE_PERCENT = 90
# Log2 of the number of hashes retained per column; the standard error is 0.8%.
DISTINCT_SKETCH_BITS = 14

_MASK_BITS = 63


class TextColumns:
    """The string columns of a set of named tables, indexed from 0."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.names: list[tuple[str, str]] = []
        value_dfs = []
        for table_name, df in tables.items():
            columns = [name for name, dtype in df.dtypes if dtype == "string"]
            unpivoted = df.selectExpr(
                f"posexplode(array({', '.join(map(quote, columns))}))"
            )
            value_dfs.append(
                unpivoted.selectExpr(
                    f"pos + {len(self.names)} AS column_no", "col AS value"
                )
            )
            self.names += [(table_name, name) for name in columns]
        self.values = union_by_name(value_dfs).filter(f"NOT {is_missing('value')}")

    def value_counts(self) -> DataFrame:
        """Return each distinct ``value`` per column with its frequency ``n``."""
        return self.values.groupBy("column_no", "value").agg(count("*").alias("n"))

    def directory(self) -> DataFrame:
        """Return a lookup table from ``column_no`` to ``table_name`` and ``column_name``."""
        rows = [(column_no, *name) for column_no, name in enumerate(self.names)]
        schema = "column_no INT, table_name STRING, column_name STRING"
        return constant_table(self.values.sparkSession, rows, schema)

    def named(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Replace ``column_no`` with table and column names. A left join keeps columns with no results."""
        return self.directory().join(results, "column_no", how).drop("column_no")


def exact_profile(columns: TextColumns) -> DataFrame:
    """Compute each column's value count, distinct count, length statistics, range and mode."""
    length = F.length("value")
    profile = (
        columns.value_counts()
        .groupBy("column_no")
        .agg(
            F.sum("n").alias("n_values"),
            count("*").alias("n_distinct"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            (F.sum(length * col("n")) / F.sum("n")).alias("avg_length"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min(struct(-col("n"), "value"))["value"].alias("top_value"),
            F.max("n").alias("top_count"),
        )
    )
    return columns.named(profile, "left").fillna(0, ["n_values", "n_distinct"])


def detect_types(columns: TextColumns) -> DataFrame:
    """Count the values matching each known format and infer each column's type."""
    format_checks = {
        "german_date": f"{conversions.german_date('value')} IS NOT NULL",
        "iso_date": f"{conversions.iso_date('value')} IS NOT NULL",
        "digits": conversions.full_match("value", "[0-9]+"),
        "german_amount": conversions.full_match("value", conversions.GERMAN_AMOUNT),
    }
    # A theta sketch is exact until it reaches capacity, so the values need not be shuffled.
    distinct_sketch = theta_sketch_agg(
        xxhash64("value"), (2 * MAX_CATEGORY_VALUES).bit_length()
    )
    flags = columns.values.selectExpr(
        "*", *(f"{check} AS is_{name}" for name, check in format_checks.items())
    )
    counts = flags.groupBy("column_no").agg(
        theta_sketch_estimate(distinct_sketch).alias("n_distinct"),
        count("*").alias("n_values"),
        *(count_if(f"is_{name}").alias(f"n_{name}") for name in format_checks),
    )
    format_cases = " ".join(
        f"WHEN 100 * n_{name} >= {MIN_TYPE_PERCENT} * n_values THEN '{name}'"
        for name in format_checks
    )
    type_sql = f"""CASE WHEN n_values = 0 THEN 'empty'
        WHEN n_distinct <= {MAX_CATEGORY_VALUES} THEN 'category' {format_cases} ELSE 'text' END"""
    named_counts = columns.named(counts, "left").fillna(0)
    return named_counts.withColumn("detected_type", expr(type_sql)).drop("n_distinct")


def pattern_counts(columns: TextColumns) -> DataFrame:
    """Return the count, share and an example of each value pattern per column."""
    patterns = (
        columns.value_counts()
        .groupBy("column_no", value_pattern("value").alias("shape"))
        .agg(F.sum("n").alias("n_values"), F.min("value").alias("example"))
    )
    patterns = materialize(patterns, "shapes")
    # Free text has as many patterns as values, so broadcast-join the totals (one row per column).
    totals = patterns.groupBy("column_no").agg(F.sum("n_values").alias("total"))
    shares = patterns.join(broadcast(totals), "column_no").selectExpr(
        "column_no", "shape", "n_values", "n_values / total AS value_share", "example"
    )
    return columns.named(shares)


def value_overlap(columns: TextColumns) -> DataFrame:
    """Count the distinct values shared by each pair of columns from different tables.

    Each value is reduced to a bitmask of the columns that contain it. Only the counts per distinct
    mask are exploded into column pairs, which avoids a self-join on the values.
    """
    bit = f"shiftleft(1L, column_no % {_MASK_BITS})"
    mask_words = [
        f"bit_or(if(column_no DIV {_MASK_BITS} = {word_index}, {bit}, 0))"
        for word_index in range(len(columns.names) // _MASK_BITS + 1)
    ]
    masks = columns.values.groupBy("value").agg(
        expr(f"array({', '.join(mask_words)}) AS mask")
    )
    columns_in_mask = f"""filter(sequence(0, {len(columns.names) - 1}),
        c -> bit_get(mask[int(c DIV {_MASK_BITS})], c % {_MASK_BITS}) = 1)"""
    overlap = (
        masks.groupBy("mask")
        .count()
        .selectExpr("*", f"explode({columns_in_mask}) AS left_no")
        .selectExpr("*", f"explode({columns_in_mask}) AS right_no")
        .groupBy("left_no", "right_no")
        .agg(F.sum("count").alias("n_shared"))
    )
    # A column's largest overlap is with itself, so the maximum is its distinct count.
    for side in ("left", "right"):
        names = columns.directory().toDF(
            f"{side}_no", f"{side}_table", f"{side}_column"
        )
        distinct_count = F.max("n_shared").over(Window.partitionBy(f"{side}_no"))
        overlap = overlap.withColumn(f"n_{side}", distinct_count).join(
            names, f"{side}_no"
        )
    return overlap.filter("left_table != right_table").selectExpr(
        "left_table",
        "left_column",
        "right_table",
        "right_column",
        "n_shared",
        "n_shared / n_left AS containment",
        "n_shared / (n_left + n_right - n_shared) AS jaccard",
    )


def distinct_estimates(columns: TextColumns) -> DataFrame:
    """Return each column's value count and a theta-sketch estimate of its distinct count."""
    sketch = theta_sketch_agg(xxhash64("value"), DISTINCT_SKETCH_BITS)
    partials = group_by_salted_key(columns.values, "column_no").agg(
        count("*").alias("n"), sketch.alias("sketch")
    )
    estimates = partials.groupBy("column_no").agg(
        F.sum("n").alias("n_values"),
        theta_sketch_estimate(theta_union_agg("sketch", DISTINCT_SKETCH_BITS)).alias(
            "approx_distinct"
        ),
    )
    return columns.named(estimates, "left").fillna(0)


def frequent_values(columns: TextColumns, min_share: float = 0.01) -> DataFrame:
    """Return every value making up at least ``min_share`` of its column, and none below half that."""
    top_items = frequent_items(
        columns.values, "value", math.ceil(2 / min_share), "column_no"
    )
    candidates = top_items.toDF(
        "column_no", "frequent_value", "approx_count", "n_values"
    )
    # The cutoff is halfway between the two bounds to allow for sketch error in either direction.
    return columns.named(
        candidates.filter(col("approx_count") >= 0.75 * min_share * col("n_values"))
    )
