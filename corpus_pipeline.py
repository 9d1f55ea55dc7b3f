"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which holds
the labelled training data for the two classifiers. Every stage except the last returns unmodified input
rows, including any extra columns. See the individual operators for how nulls, empty texts and duplicate
rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from einklang.llm.corpus import read_corpus
from einklang.llm.mixing import mix_sources
from einklang.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from einklang.llm.quality_classifier import quality_score
from einklang.llm.queries import (
    MIX_CONFIG,
    THRESHOLD,
    piece_table,
    quality_model,
    toxicity_model,
)
from einklang.llm.toxicity import toxicity
from einklang.storage.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score meets the threshold."""
    return docs.filter(quality_score("text", quality_model(spark, sf_dir)) >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their abusive clauses."""
    return docs.filter(
        toxicity("text", toxicity_model(spark, sf_dir)).score < THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (at least 80% five-word shingle overlap)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Repeated documents keep their id."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the position of each piece."""
    return piece_table(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
