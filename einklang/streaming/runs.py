"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from einklang.feeds import Feed
from einklang.sources.inputs import (
    CATALOG_PREFIX,
    locate_table,
    parquet_path,
    read_stream,
    read_table,
)
from einklang.storage.folders import Folder
from einklang.storage.tables import Table


def arrivals(output: Table, data: str, feed: Feed) -> DataFrame:
    """Return a stream of a raw table's new rows for the job that maintains ``output``.

    A folder source is append-only and is streamed directly. A catalog table is fully overwritten on
    each refresh, so its new rows are first appended to a job-specific folder.
    """
    spark = output.spark
    if locate_table(spark, data, feed.table).startswith(CATALOG_PREFIX):
        source_df = read_table(spark, data, feed.table).select(*feed.schema.names)
        data = f"{output.releases.path}/arrivals"
        Folder(spark, parquet_path(data, feed.table)).create()
        new_rows_df = source_df.subtract(read_table(spark, data, feed.table))
        new_rows_df.write.mode("append").parquet(parquet_path(data, feed.table))
    return read_stream(spark, data, feed.table)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def maintain_table(
    output: Table, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
) -> DataFrame:
    """Update a table by calling ``process_batch`` for each micro-batch, and return its rows.

    Spark replays the unfinished batch after a restart, so ``process_batch`` must be idempotent.
    """
    run_available_now(
        stream_df.writeStream.foreachBatch(lambda df, _: process_batch(df)),
        _checkpoint_path(output),
    )
    if not output.exists():
        process_batch(output.spark.createDataFrame([], stream_df.schema))
    return output.read()


def maintain_summary(output: Table, summary_df: DataFrame) -> DataFrame:
    """Overwrite a table with a low-cardinality streaming aggregate after each batch, and return its rows."""
    writer = summary_df.writeStream.outputMode("complete").foreachBatch(
        lambda df, _: output.replace(df)
    )
    run_available_now(writer, _checkpoint_path(output))
    if not output.exists():
        output.replace(output.spark.createDataFrame([], summary_df.schema))
    return output.read()


def _checkpoint_path(output: Table) -> str:
    """Return the checkpoint path, kept inside the table's folder because each depends on the other."""
    return f"{output.releases.path}/_checkpoint"
