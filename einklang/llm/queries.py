"""Queries that run the LLM data operators on a corpus directory and return auditable results.

The directory contains the tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic)
and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from einklang.llm.additive_model import AdditiveModel
from einklang.llm.corpus import in_fold, read_corpus
from einklang.llm.mixing import MixConfig, plan_mix
from einklang.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from einklang.llm.packing import PackingConfig, pack_documents, unpack_pieces
from einklang.llm.quality_classifier import fit_quality_model, quality_score
from einklang.llm.quality_rules import label_documents
from einklang.llm.toxicity import ToxicityModel, fit_toxicity_model, toxicity
from einklang.llm.warc import read_index, read_records, write_archive
from einklang.operators.skew import join_dimension
from einklang.storage.scratch import materialize, scratch_path

MIX_CONFIG = MixConfig(weights=(5, 2, 1), total=1.5, max_copies=2)
PACKING_CONFIG = PackingConfig(end_id=1, length=2048)
TOKENIZER = "word_bpe_49k.json"
# Scores at or above this threshold are classified as label 1.
THRESHOLD = 0.5
# The labels held out from each classifier's training set, as (fold, number of folds).
QUALITY_HOLDOUT = (1, 3)
TOXICITY_HOLDOUT = (0, 5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(read_corpus(spark, folder, "documents"), MIX_CONFIG)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """Train the quality classifier on two thirds of the corpus labels."""
    labels = _read_training_labels(spark, folder, "quality", QUALITY_HOLDOUT)
    return fit_quality_model(read_corpus(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    score = quality_score("text", quality_model(spark, folder))
    scored = read_corpus(spark, folder, "documents").select(
        "doc_id", score.alias("score")
    )
    return scored.select(*_prediction_columns(QUALITY_HOLDOUT))


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the toxicity model on four fifths of the corpus labels."""
    labels = _read_training_labels(spark, folder, "toxic", TOXICITY_HOLDOUT)
    return fit_toxicity_model(read_corpus(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its matched clauses and whether its label was held out."""
    assessment = toxicity("text", toxicity_model(spark, folder))
    scored = read_corpus(spark, folder, "documents").select(
        "doc_id", assessment.alias("found")
    )
    return scored.select("doc_id", "found.*").select(
        *_prediction_columns(TOXICITY_HOLDOUT), "clauses"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the training sequences; see :func:`piece_table`."""
    return piece_table(read_corpus(spark, folder, "documents"), tokenizer_dir)


def piece_table(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with a checksum of its packed token ids.

    ``tokenizer_dir`` contains the tokenizer file and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = unpack_pieces(
        pack_documents(documents, tokenizer_path, PACKING_CONFIG, by_word=True)
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on word bigrams."""
    return find_duplicate_groups(
        read_corpus(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document passes the weighted rules. Short or highly repetitive texts always fail."""
    labelled = label_documents(read_corpus(spark, folder, "documents")).rows
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return labelled.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (col("posterior") >= THRESHOLD)).alias("kept"),
        "posterior",
    )


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in scratch space by default) and read back the record metadata."""
    archive_dir = archive_dir or scratch_path(spark, "archive")
    write_archive(read_corpus(spark, folder, "pages"), archive_dir)
    records = read_records(read_index(spark, archive_dir), archive_dir).selectExpr(
        "page_id",
        "record_type",
        "payload_digest",
        "bigint(length(payload)) AS stored_bytes",
        "coalesce(refers_to_record, record_id) AS response",
    )
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'").selectExpr(
        "response", "page_id AS response_page", "stored_bytes AS payload_bytes"
    )
    return join_dimension(records, responses.distinct(), ["response"]).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    labels = read_corpus(spark, folder, "labels").filter(~in_fold(*holdout))
    return labels.select("doc_id", col(label_col).alias("label"))


def _prediction_columns(holdout: tuple[int, int]) -> list[Column | str]:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return [
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
