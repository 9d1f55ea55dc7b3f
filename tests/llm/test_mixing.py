"""Tests for per-source targets, dependent rounding and source mixing."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from einklang.llm.mixing import MixConfig, mix_sources, pivot, plan_mix
from einklang.llm.queries import source_mix
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    read_column_by_id,
    documents,
    split_words,
)
from tests.support import to_sorted_rows


def group_by_source(rows) -> dict:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_redistributes_source_shortfall_by_weight(spark):
    sizes = {"B": 10, "a": 100, "ä": 290, None: 200}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(
        documents(spark, rows), MixConfig((5, 2, 1), total=1.5, max_copies=2)
    ).collect()
    # "B" is capped at 20 of the 900 words. Redistribution then caps the null source at 400, and in turn "a" at 200.
    assert {row.source: row.target for row in plan} == {
        "B": 20,
        "a": 200,
        "ä": 280,
        None: 400,
    }


def test_uses_max_copies_when_target_exceeds_capacity(spark):
    docs_df = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    assert [
        row.copies for row in plan_mix(docs_df, MixConfig((9, 1), 5.0, 3)).collect()
    ] == [3, 3]


def test_pivotal_sampling_preserves_word_total_and_inclusion_probabilities():
    sizes = [5, 40, 0, 17, 90, 3, 8]
    probabilities = [0.3, 0.5, 0.0, 0.9, 0.1, 0.0, 0.6]
    trials = 4_000
    sampled_words = Counter()
    for draw in range(trials):
        rows = [
            {
                "id": i,
                "size": size,
                "mass": size * probability,
                "copies": 0,
                "draw": draw,
            }
            for i, (size, probability) in enumerate(
                zip(sizes, probabilities, strict=True)
            )
        ]
        *rounded, residual = pivot(rows)
        assert all(row["mass"] is None for row in rounded)
        word_counts = {row["id"]: row["copies"] * row["size"] for row in rounded} | {
            residual["id"]: residual["mass"]
        }
        assert sum(word_counts.values()) == pytest.approx(
            sum(row["mass"] for row in rows)
        )
        sampled_words.update(word_counts)
    inclusion_rates = [
        sampled_words[i] / trials / max(size, 1) for i, size in enumerate(sizes)
    ]
    assert inclusion_rates == pytest.approx(probabilities, abs=0.03)


def test_multilevel_rounding_is_within_half_a_document_and_partition_independent(spark):
    docs_df = documents(
        spark,
        [(n, "w " * (1 + n % 13), "hot" if n % 3 else f"s{n % 5}") for n in range(300)],
    )
    config = MixConfig((3, 1), total=0.9, max_copies=2, fan_in=4)
    plan_df = plan_mix(docs_df, config)
    for source_rows in group_by_source(plan_df.collect()).values():
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 13 / 2
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )
    assert to_sorted_rows(plan_mix(docs_df.repartition(5), config)) == to_sorted_rows(
        plan_df
    )


def test_rounding_handles_heavily_duplicated_rows(spark, as_if_large):
    docs_df = documents(
        spark, [(7, "a b")] * 500 + [(n, "c d") for n in range(100, 200)]
    )
    assert mix_sources(docs_df, MixConfig((1,), total=0.25)).count() == 150


def test_planning_and_mixing_preserve_edge_case_rows(spark):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    config = MixConfig((1,), total=2, max_copies=2)
    expected = Counter(
        (doc_id, source, len(split_words(text)))
        for doc_id, text, source in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(to_sorted_rows(plan_mix(df, config).select("doc_id", "source", "size")))
        == expected
    )
    mixed_df = mix_sources(df, config)
    assert mixed_df.columns == df.columns
    assert Counter(to_sorted_rows(mixed_df)) == Counter(
        2 * [row for row in to_sorted_rows(df) if split_words(row[1])]
    )


def test_duplicate_representative_is_independent_of_row_order(spark):
    docs_df = spark.range(4, numPartitions=1).selectExpr(
        "id DIV 2 AS doc_id",
        "'a b' AS text",
        "'web' AS source",
        "map('crawl', sign(id % 3)) AS tags",
    )
    mixed_df = mix_sources(docs_df, MixConfig((1,))).selectExpr("doc_id", "tags.crawl")
    assert to_sorted_rows(mixed_df) == [(0, 0), (0, 0), (1, 0), (1, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_returns_empty_mix(spark, rows):
    assert mix_sources(documents(spark, rows), MixConfig((1,))).count() == 0


def test_corpus_mix_meets_targets(spark, medium):
    rows = source_mix(spark, medium).collect()
    texts = read_column_by_id(medium, "documents", "text")
    assert {row.doc_id: row.size for row in rows} == {
        key: len(split_words(text)) for key, text in texts.items()
    }
    sources = group_by_source(rows).values()
    assert sum(source_rows[0].target for source_rows in sources) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for source_rows in sources:
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        rounding_error = abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        )
        assert rounding_error <= max(row.size for row in source_rows) / 2
        assert all(row.taken <= 2 * row.size for row in source_rows)
