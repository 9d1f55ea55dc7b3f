"""Intermediate results stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from einklang.storage.folders import Folder

# The tables are mostly IDs and names, which zstd compresses much better than Snappy.
COMPRESSION = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="einklang-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is accessible to all executors and deleted on application exit."""
    return f"{_create_scratch_folder(spark)}/{label}"


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as Parquet to compute it once and truncate its lineage.

    Like a checkpoint, the written table survives executor loss. It also gives downstream steps
    column pruning and accurate size statistics for join planning.
    """
    return _parquet_round_trip(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so long-running streams do not accumulate files."""
    folder = _create_scratch_folder(rows.sparkSession)
    try:
        yield _parquet_round_trip(rows, f"{folder}/{label}")
    finally:
        Folder(rows.sparkSession, folder).remove_temporary()


def _create_scratch_folder(spark: SparkSession) -> str:
    folder = f"{get_checkpoint_dir(spark)}/einklang-{uuid4().hex}"
    Folder(spark, folder).create_temporary()
    return folder


def _parquet_round_trip(rows: DataFrame, path: str) -> DataFrame:
    # Dictionary encoding costs more time than it saves for a table that is read only a few times.
    rows.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=COMPRESSION
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
