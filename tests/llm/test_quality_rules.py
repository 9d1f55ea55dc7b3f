"""Tests for text statistics against a pure-Python reference, and for the label model against known accuracies."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from einklang.llm.quality_rules import (
    ABSTAIN,
    AGAINST,
    FOR,
    RULES,
    LabelingRule,
    estimate_accuracies,
    label_documents,
    compute_text_stats,
)
from einklang.llm.queries import rule_verdicts
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    read_column_by_id,
    documents,
    prose,
    uses_python_udf,
    split_words,
)
from tests.support import assert_same_rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def measures(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeat_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_text_stats_match_reference_on_edge_case_and_random_texts(spark):
    rng, parts = random.Random(1), [
        "a ",
        "a ",
        "b ",
        "a",
        "1 ",
        "\n",
        "\x01 ",
        "#",
        "😀 ",
        "\r",
    ]
    random_docs = [(100 + n, "".join(rng.choices(parts, k=n % 60))) for n in range(300)]
    stats_df = compute_text_stats(
        documents(spark, EDGE_CASE_DOCUMENTS + random_docs).repartition(4)
    )
    assert not uses_python_udf(stats_df)
    assert_same_rows(
        stats_df.select(METRIC_COLUMNS),
        [measures(*row[:2]) for row in EDGE_CASE_DOCUMENTS + random_docs],
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    n_words = 300_000
    hashes_df = spark.range(n_words - 2).selectExpr(
        "hash(string(id), string(id + 1), string(id + 2))"
    )
    assert hashes_df.distinct().count() < n_words - 2
    text = " ".join(map(str, range(n_words))) + " 7 8 9 10"
    assert (
        compute_text_stats(documents(spark, [(1, text)]).repartition(2))
        .first()
        .n_repeat_words
        == 8
    )


def test_character_and_word_counts_support_unicode(spark):
    stats = compute_text_stats(
        documents(spark, [(1, "Über dem Дом,\tça va!! 42 #1\x0b😀")])
    ).first()
    assert (
        stats.n_letters,
        stats.n_capitals,
        stats.n_exclamations,
        stats.n_symbols,
    ) == (14, 2, 2, 1)
    assert (stats.n_letterless_words, stats.n_short_words) == (3, 4)


def test_recovers_rule_accuracies_without_labels():
    rng = random.Random(1)
    good_accuracies = [0.99, 0.9, 0.95, 0.6, 0.97]
    bad_accuracies = [0.5, 0.8, 0.7, 0.45, 0.9]

    def sample_votes(is_good: bool) -> tuple:
        correct_vote = FOR if is_good else AGAINST
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.2
                else correct_vote if rng.random() < accuracy else -correct_vote
            )
            for accuracy in (good_accuracies if is_good else bad_accuracies)
        )

    model = estimate_accuracies(
        list(Counter(sample_votes(rng.random() < 0.7) for _ in range(50_000)).items()),
        5,
    )
    estimates = [model.good_share, *model.on_good, *model.on_bad]
    assert estimates == pytest.approx(
        [0.7, *good_accuracies, *bad_accuracies], abs=0.02
    )


def test_unreliable_rule_is_outvoted(spark):
    low_quality_texts = [
        " | ".join(split_words(prose(n))).upper() for n in range(100, 130)
    ]
    docs_df = documents(
        spark, enumerate([*(prose(n, 100 + n) for n in range(100)), *low_quality_texts])
    )
    noisy_rule = LabelingRule("whim", "n_words % 2 = 0", "n_words % 2 = 1")
    labelled_rows = label_documents(docs_df, [*RULES, noisy_rule]).rows.collect()
    assert (
        sum(row.votes.whim == AGAINST for row in labelled_rows if row.doc_id < 100)
        == 50
    )
    assert all((row.posterior > 0.5) == (row.doc_id < 100) for row in labelled_rows)


def test_blank_texts_get_prior_and_empty_input_returns_no_rows(spark):
    labelled_df, model = label_documents(documents(spark, EDGE_CASE_DOCUMENTS))
    assert labelled_df.count() == len(EDGE_CASE_DOCUMENTS)
    blank_posteriors = [
        row.posterior for row in labelled_df.filter("n_words = 0").collect()
    ]
    assert blank_posteriors == pytest.approx([model.good_share] * 4)
    assert label_documents(documents(spark, [])).rows.collect() == []


def test_corpus_predictions_agree_with_unseen_labels(spark, medium):
    predictions_df = rule_verdicts(spark, medium)
    texts = read_column_by_id(medium, "documents", "text")
    assert_same_rows(
        predictions_df.select(METRIC_COLUMNS), [measures(*row) for row in texts.items()]
    )
    true_labels = read_column_by_id(medium, "labels", "quality")
    rows = predictions_df.collect()
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    for label in (0, 1):
        predictions = [
            row.kept
            for row in rows
            if not row.base_failed and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0
