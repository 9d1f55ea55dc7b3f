"""Tests for text quality signals, the additive model and accuracy on held-out documents."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from einklang.llm.additive_model import BoostingConfig, fit_additive_model
from einklang.llm.corpus import sample_labelled_texts
from einklang.llm.quality_classifier import (
    SIGNALS,
    fit_quality_model,
    quality_score,
    compute_text_signals,
)
from einklang.llm.queries import quality_scores, toxicity_scores
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    read_column_by_id,
    documents,
    labels,
    prose,
)
from tests.support import assert_same_rows, to_sorted_rows


def test_text_signals_are_independent_of_adjacent_rows():
    text = "a b cd a b cd\nWOW! #1 long.\na b cd a b cd"
    empty_signals, signals, _ = compute_text_signals(pa.array(["", text, "a b cd"]))
    assert not empty_signals.any()
    assert dict(zip(SIGNALS, signals, strict=True)) == pytest.approx(
        {
            "words": 15,
            "word_length": 27 / 15,
            "short_words": 12 / 15,
            "upper_case_words": 1 / 15,
            "words_with_letter": 14 / 15,
            "words_with_digit": 1 / 15,
            "words_with_symbol": 1 / 15,
            "exclamations": 1 / 15,
            "clause_ends": 1 / 15,
            "distinct_words": 6 / 15,
            "commonest_word": 3 / 15,
            "distinct_triples": 10 / 15,
            "words_per_line": 5,
            "distinct_lines": 2 / 3,
        }
    )


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(1).random((3_000, 5))
    true_labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(int)

    def compute_accuracy(config: BoostingConfig) -> float:
        model = fit_additive_model(features[:2_000], true_labels[:2_000], config)
        assert [term.features for term in model.terms[5:6]] == [(1, 3)][: config.pairs]
        return np.mean(
            (model.probability(features[2_000:]) >= 0.5) == true_labels[2_000:]
        )

    assert (
        compute_accuracy(BoostingConfig(pairs=0)) < 0.6
        and compute_accuracy(BoostingConfig(pairs=1)) > 0.95
    )


def test_model_learns_non_monotonic_shape_function():
    features = np.random.default_rng(2).random((2_000, 2))
    model = fit_additive_model(features, (abs(features[:, 0] - 0.5) < 0.2).astype(int))
    assert model.probability(
        np.array([[0.1, 0.5], [0.5, 0.5], [7, 0.5]])
    ).round().tolist() == [0, 1, 0]


def test_training_sample_excludes_ambiguous_labels_and_respects_limit(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, None), (4, "d"), (5, "e"), (None, "f")],
    )
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, 1), (4, None), (5, 0), (None, 1), (9, 1)],
    )
    assert to_sorted_rows(sample_labelled_texts(docs_df, labels_df, 10)) == [
        (1, 1, "b"),
        (5, 0, "e"),
    ]
    assert sample_labelled_texts(docs_df, labels_df, 1).count() <= 1


@pytest.mark.parametrize(
    "given", [[], [(3, 1)], [(3, 1), (6, 0), (7, 0), (8, 1), (50, 1), (0, 1)]]
)
def test_edge_case_rows_get_valid_probabilities_regardless_of_labels(spark, given):
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    score_col = quality_score("text", fit_quality_model(docs_df, labels(spark, given)))
    scores = dict(docs_df.select("text", score_col).collect())
    assert scores[None] == scores[""] and all(
        0 < value < 1 for value in scores.values()
    )
    assert given or set(scores.values()) == {0.5}
    assert documents(spark, []).select(score_col).collect() == []


def test_detects_low_quality_content_at_end_of_long_text(spark):
    texts = [
        prose(n, 100 + 20 * n) + n % 2 * (" | buy $$$" * 40 * n) for n in range(60)
    ]
    model = fit_quality_model(
        documents(spark, enumerate(texts)), labels(spark, enumerate([1, 0] * 30))
    )
    clean_prefix = prose(99, 9_000)
    good_score, bad_score = model.probability(
        compute_text_signals(pa.array([clean_prefix, clean_prefix + " |" * 30_000]))
    )
    assert good_score > 0.9 and bad_score < 0.1


def test_held_out_recall_meets_threshold_for_each_class(spark, medium):
    true_labels = read_column_by_id(medium, "labels", "quality")
    rows = quality_scores(spark, medium).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


@pytest.mark.parametrize(
    ("query", "fold", "folds"), [(quality_scores, 1, 3), (toxicity_scores, 0, 5)]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, small, tmp_path, query, fold, folds
):
    labels_table = pq.read_table(f"{small}/labels.parquet")
    flipped = [
        (
            row | {"quality": 1 - row["quality"], "toxic": 1 - row["toxic"]}
            if zlib.crc32(b"%d" % row["doc_id"]) % folds == fold
            else row
        )
        for row in labels_table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped, labels_table.schema), tmp_path / "labels.parquet"
    )
    docs_table = pq.read_table(f"{small}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, small))
