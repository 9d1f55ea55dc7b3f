"""Tests for min-max signatures, and for duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from einklang.llm.hashing import splitmix64
from einklang.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from einklang.llm.queries import near_duplicates
from einklang.llm.queries_sql import NEAR_DUPLICATES
from einklang.llm.shingles import MinMaxHashing, intersection_sizes, shingle_sets
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    split_words,
)
from tests.support import assert_same_rows, to_sorted_rows, run_sql


def shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    shingled = [(row[0], shingles(row[1], width)) for row in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingled}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingled if row[0] is not None and row[1]], 2
    ):
        if groups[id_a] is not groups[id_b] and 100 * len(a & b) >= 80 * len(a | b):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(ngrams), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, ngrams in shingled
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.mark.parametrize("width", [1, 2, 5])
def test_intersection_sizes_match_python_sets(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b",
        "A  b c",
        "Ä b",
        "ä b",
        prose(1, 20_000),
    ]
    expected = [
        [len(shingles(a, width) & shingles(b, width)) for a in texts[:-1]]
        for b in texts[:-1]
    ]
    sizes = intersection_sizes(shingle_sets(pa.array(texts), width))
    assert sizes[:-1, :-1].tolist() == expected
    assert sizes[-1, len(EDGE_CASE_TEXTS) - 1] == len(
        shingles(texts[-1], width) & shingles(EDGE_CASE_TEXTS[-1], width)
    )


def test_min_and_max_hashes_estimate_jaccard_and_bands_collide_at_expected_rate():
    hashing = MinMaxHashing()
    pools = splitmix64(np.arange(100_000)).reshape(-1, 100)
    left = list(pools[:, :90])
    right = list(pools[:, 10:])
    min_matches, max_matches = np.split(
        hashing.signatures(left) == hashing.signatures(right), 2, axis=1
    )
    assert [min_matches.mean(), max_matches.mean()] == pytest.approx(
        [0.8, 0.8], abs=0.005
    )
    collisions = hashing.buckets(left) == hashing.buckets(right)
    assert (
        collisions.mean() == pytest.approx(0.8**hashing.rows, abs=0.01)
        and collisions.any(axis=1).all()
    )


def test_similarity_threshold_is_inclusive_and_grouping_is_transitive(spark):
    spans = {7: (0, 90), 3: (10, 100), 9: (20, 110), 1: (31, 121)}
    rows = [
        (doc_id, " ".join(map(str, range(*span)))) for doc_id, span in spans.items()
    ]
    groups_df = find_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert to_sorted_rows(groups_df) == [
        (1, 90, 1, True),
        (3, 90, 3, True),
        (7, 90, 3, False),
        (9, 90, 3, False),
    ]


def test_finds_all_matches_when_candidates_span_many_blocks(spark, as_if_large):
    rng, base = random.Random(1), prose(1, 120)
    variants = [apply_random_edits(base, rng.randint(7, 12), rng) for _ in range(40)]
    texts = [
        *[base] * 40,
        *(apply_random_edits(base, rng.randint(1, 7), rng) for _ in range(100)),
        *variants,
        *(apply_random_edits(variant, 6, rng) for variant in variants),
        *(" ".join(variant.split()[: rng.randint(90, 110)]) for variant in variants),
        *map(prose, range(2, 40)),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    groups_df = find_duplicate_groups(
        documents(spark, rows), SimilarityConfig(shingle_words=2, block_rows=8)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, 2))


def test_finds_near_duplicates_that_share_only_oversized_buckets(spark):
    rng, base = random.Random(2), prose(1, 200)
    variants = [apply_random_edits(base, 12, rng) for _ in range(30)]
    rows = list(enumerate(variants + [variant + " end" for variant in variants]))
    config = SimilarityConfig(
        shingle_words=2, hashing=MinMaxHashing(bands=2, rows=1), block_rows=4
    )
    assert_same_rows(
        find_duplicate_groups(documents(spark, rows), config),
        brute_force_near_duplicates(rows, 2),
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (40, prose(4)),
        (60, prose(5)),
        (61, prose(2)),
        (62, ""),
        (70, "z"),
        (70, "z"),
    ]
    df = documents(spark, rows)
    expected = brute_force_near_duplicates(rows, 5)
    assert_same_rows(find_duplicate_groups(df), expected)
    kept_ids = {doc_id for doc_id, *_, is_canonical in expected if is_canonical}
    assert {4, 50, 60}.isdisjoint(kept_ids)
    assert Counter(to_sorted_rows(drop_near_duplicates(df))) == {
        row: 1 for row in to_sorted_rows(df) if row[0] in kept_ids
    }


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []


def test_corpus_groups_match_all_pairs_sql_reference(spark, medium):
    assert_same_rows(near_duplicates(spark, medium), run_sql(NEAR_DUPLICATES, medium))


def test_deduplication_is_independent_of_row_order(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b", "books"),
            (1, "a b", "web"),
            (2, "c d", "web"),
            (2, "c d", "books"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "source")
    assert sorted(deduplicated_df.collect()) == [(1, "books"), (2, "books")]
