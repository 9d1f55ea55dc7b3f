"""Read corpus tables and sample labelled training data for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, min_by, xxhash64

from einklang.operators.skew import ensure_parallelism
from einklang.sources.inputs import parquet_path

MAX_TRAINING_ROWS = 20_000


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with enough partitions to use all cores."""
    return ensure_parallelism(spark.read.parquet(parquet_path(folder, name)))


def min_row() -> Column:
    """Among ``row`` structs with the same text, select the one whose other fields sort first as a string.

    Unlike an arbitrary choice, this aggregate is deterministic across runs and task retries.
    """
    return min_by("row", col("row").dropFields("text").cast("string")).alias("row")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check fold membership by the CRC-32 of the ``doc_id`` string mod ``n_folds``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``doc_id``, ``label`` and ``text`` by a hash of the id.

    Excludes labels other than 0 and 1, ids with conflicting labels, and null ids or texts. If an id has
    multiple texts, the lexicographically greatest is used.
    """
    consistent_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = documents.select("doc_id", "text").filter("text IS NOT NULL")
    labelled_texts = texts.join(broadcast(sampled_labels), "doc_id")
    return labelled_texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
