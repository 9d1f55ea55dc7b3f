"""Global gapless row numbers and running totals, without moving all rows to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    from_json,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    spark_partition_id,
)

from einklang.storage.scratch import materialize

# Numbered rows per block, small enough for a single task to sort.
BLOCK_ROWS = 50_000
_RUN_DIGITS = 14


class NumberedRows(NamedTuple):
    """A DataFrame with an ``ordinal`` column, and its row count."""

    rows: DataFrame
    total: int


def number_rows(
    rows: DataFrame, order: Sequence[str], run: str | None = None
) -> NumberedRows:
    """Assign zero-based row numbers by the ``order`` columns, which must form a unique key.

    Rows are range-partitioned and numbered within each partition. They are then materialized to fix
    the partition boundaries, and each partition is offset by the row count of those before it.

    ``run`` names an extra column identifying each run of consecutive rows that a task reads at once.
    Run ids sort in row order, so ordered output can be written by run without another shuffle.
    """
    sorted_df = rows.orderBy(*order).withColumns(
        {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "numbered")
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total = 0
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = total - first_position
        total += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col("_range"))
    numbered = sorted_df.withColumn("ordinal", col("_position") + offset)
    if run:
        start_exprs = ("ordinal - _metadata.row_index", "_metadata.file_block_start")
        run_id_parts = [
            lpad(F.expr(expr).cast("string"), _RUN_DIGITS, "0") for expr in start_exprs
        ]
        numbered = numbered.withColumn(run, concat_ws("_", *run_id_parts))
    return NumberedRows(numbered.drop("_range", "_position"), total)


def with_running_total(
    rows: DataFrame, value_col: str, name: str, *, block: str, order: str
) -> DataFrame:
    """Add the inclusive running total of ``value_col``, ordered by ``block`` and then by ``order``.

    Each block is summed in a single task, and only the block totals go through a global window.
    """
    block_totals = rows.groupBy(block).agg(F.sum(value_col).alias("_own"))
    cumulative_total = F.sum("_own").over(Window.orderBy(block))
    offsets = block_totals.select(
        block, (cumulative_total - col("_own")).alias("_before")
    )
    block_running_total = F.sum(value_col).over(
        Window.partitionBy(block).orderBy(order)
    )
    return (
        rows.join(offsets, block)
        .withColumn(name, col("_before") + block_running_total)
        .drop("_before")
    )


def assign_batches(
    rows: DataFrame, order: Sequence[str], n_batches: int, run: str | None = None
) -> DataFrame:
    """Split ordered rows into equal-sized batches, with the remainder in the last batch.

    Adds one-based ``batch_no`` and ``row_no``, and an optional ``run`` column as in :func:`number_rows`.
    """
    if n_batches < 1:
        raise ValueError("there must be at least one batch")
    numbered, total = number_rows(rows, order, run)
    batch_size = max(1, total // n_batches)
    batch_index = f"least(ordinal DIV {batch_size}, {n_batches - 1})"
    return numbered.selectExpr(
        "* EXCEPT (ordinal)",
        f"int({batch_index} + 1) AS batch_no",
        f"ordinal - {batch_index} * {batch_size} + 1 AS row_no",
    )
