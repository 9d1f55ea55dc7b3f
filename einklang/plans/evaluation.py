"""Evaluate record matching and schema matching against ground truth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)

from einklang.jobs import job
from einklang.operators import matching
from einklang.operators.column_matching import select_best_match
from einklang.operators.evaluation import (
    cluster_scores,
    count_true_pairs,
    with_labels,
    with_scores,
)
from einklang.operators.frames import constant_table, union_by_name
from einklang.operators.matching import BLOCKING, with_entity_id, with_fingerprints
from einklang.plans.entities import resolve
from einklang.plans.pairs import load_customer_records
from einklang.plans.schema_matching import build_raw_column_pairs
from einklang.sources.inputs import read_table
from einklang.storage.scratch import materialize

# Ground truth: the core-system columns that match each CRM or partner column.
EXPECTED_COLUMN_MATCHES = {
    "customer_id": ["kundennr"],
    "cust_no": ["kundennr"],
    "full_name": ["nachname", "vorname"],
    "name": ["nachname", "vorname"],
    "date_of_birth": ["geburtsdatum"],
    "geb_dat": ["geburtsdatum"],
    "postal_code": ["plz", "ort", "strasse"],
    "city": ["plz", "ort", "strasse"],
    "adresse": ["plz", "ort", "strasse"],
    "contract_id": ["vertragsnr"],
    "vertr_nr": ["vertragsnr"],
    "start_date": ["beginn"],
    "beginn": ["beginn"],
    "category": ["typ"],
    "typ": ["typ"],
    "amount": ["betrag"],
    "betrag": ["betrag"],
    "status": ["status"],
}
# No match is proposed for a column whose best similarity is below this threshold.
MIN_MEASURE = 0.1


def load_labelled_records(spark: SparkSession, data: str) -> DataFrame:
    """Load and materialize all clean customer records, with ``master_id`` where a label exists."""
    labels = read_table(spark, data, "customer_labels")
    return materialize(
        with_labels(load_customer_records(spark, data), labels), "records"
    )


@job
def blocking_evaluation(spark: SparkSession, data: str) -> DataFrame:
    """Compute candidate pair precision and recall for each blocking key."""
    candidates, true_pair_count_df = _label_candidate_pairs(spark, data)
    counts = (
        union_by_name(
            [
                candidates,
                true_pair_count_df.withColumn("key_types", lit(BLOCKING.key_types)),
            ]
        )
        .withColumn("key_type", explode(array_append("key_types", "any")))
        .groupBy("key_type")
        .agg(
            count("is_true").alias("n_candidates"),
            count_if("is_true").alias("n_found"),
            F.sum("n_true").alias("n_true"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_found, n_candidates) AS pair_precision",
        "try_divide(n_found, n_true) AS pair_recall",
    )


@job
def threshold_sweep(spark: SparkSession, data: str) -> DataFrame:
    """Compute precision, recall and F1 at every possible rule score threshold."""
    candidates, true_pair_count_df = _label_candidate_pairs(
        spark, data, matching.SCORE_COLUMNS, [matching.rule_score()]
    )
    counts = (
        union_by_name(
            [
                candidates,
                true_pair_count_df.withColumn(
                    "score", lit(sum(matching.FIELD_WEIGHTS.values()))
                ),
            ]
        )
        .withColumn("threshold", explode(sequence(lit(0), "score")))
        .groupBy("threshold")
        .agg(
            count_if("is_true").alias("tp"),
            count_if(~col("is_true")).alias("fp"),
            (F.sum("n_true") - count_if("is_true")).alias("fn"),
        )
    )
    return with_scores(counts)


@job
def cluster_evaluation(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate the resolved entities against the labels, within and across sources."""
    labels = read_table(spark, data, "customer_labels")
    return cluster_scores(with_labels(with_entity_id(*resolve(spark, data)), labels))


@job
def schema_match_evaluation(spark: SparkSession, data: str) -> DataFrame:
    """Evaluate name-based, value-based and combined column matching against the expected mapping."""
    scores = build_raw_column_pairs(spark, data).by_name_and_trigrams()
    measures = scores.unpivot(
        ["table_name", "column_name", "known_column"],
        ["name_sim", "value_sim", "score"],
        "measure_name",
        "measure",
    )
    # Round so that floating-point noise cannot break a tie.
    best_matches = select_best_match(
        measures.withColumn("measure", F.round("measure", 6)), "measure", "measure_name"
    )
    expected_matches = constant_table(
        spark,
        EXPECTED_COLUMN_MATCHES.items(),
        "column_name STRING, right ARRAY<STRING>",
    )
    is_proposed = col("measure") >= MIN_MEASURE
    n_proposed = count_if(is_proposed)
    n_correct = count_if(is_proposed & array_contains("right", col("known_column")))
    return (
        best_matches.join(expected_matches, "column_name", "left")
        .groupBy("measure_name")
        .agg(
            n_proposed.alias("n_proposed"),
            n_correct.alias("n_correct"),
            try_divide(n_correct, n_proposed).alias("match_precision"),
            try_divide(n_correct, count("right")).alias("match_recall"),
        )
    )


def _label_candidate_pairs(
    spark: SparkSession,
    data: str,
    extra_columns: Sequence[str] = (),
    comparisons: Sequence[Column] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs of labelled records with ``is_true``, and a single-row DataFrame with ``n_true``.

    Reports union that row into each group, which also preserves groups that have no candidates.
    """
    records = load_labelled_records(spark, data)
    is_true_match = expr("left.master_id = right.master_id")
    comparisons = [is_true_match.alias("is_true"), *comparisons]
    pairs = BLOCKING.pairs(
        with_fingerprints(records),
        ["master_id", *extra_columns],
        comparisons,
        is_true_match.isNotNull(),
    )
    return pairs, count_true_pairs(records)
