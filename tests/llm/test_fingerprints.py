"""Tests for Order MinHash against a reference implementation, and for its sensitivity to text changes."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from einklang.llm.fingerprints import OrderMinHash
from einklang.llm.hashing import random_odd_integers, splitmix64
from einklang.operators.frames import constant_table
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, prose


def scramble_scalar(value: int) -> int:
    return int(splitmix64(np.array([value % 2**64], np.uint64))[0])


def reference_fingerprint(text: str, hashing: OrderMinHash) -> bytes:
    k = hashing.kmer_bytes
    data = text.encode().ljust(k + hashing.tuple_size - 1, b"\xff")
    kmer_counts, elements = Counter(), []
    for position in range(len(data) - k + 1):
        kmer = (
            scramble_scalar(
                int.from_bytes(data[position : position + k], "little") << 8 * (8 - k)
            )
            % 2**32
        )
        elements.append(
            (scramble_scalar(kmer << 32 | kmer_counts[kmer]) >> 32, position, kmer)
        )
        kmer_counts[kmer] += 1
    slots = b""
    for factor in random_odd_integers(hashing.slots, hashing.seed).tolist():
        smallest = sorted(elements, key=lambda element: element[0] * factor % 2**32)[
            : hashing.tuple_size
        ]
        slot = 0
        for _, _, kmer in sorted(smallest, key=lambda element: element[1]):
            slot = scramble_scalar(slot + kmer)
        slots += (slot % 2**32).to_bytes(4, "little")
    return slots


def compute_similarities(
    spark, hashing: OrderMinHash, text: str, candidates: list[str]
) -> list[float]:
    pairs_df = constant_table(
        spark,
        [(text, candidate) for candidate in candidates],
        "one STRING, other STRING",
    )
    fingerprints_df = pairs_df.select(
        hashing.fingerprint("one").alias("a"), hashing.fingerprint("other").alias("b")
    )
    return [
        row[0] for row in fingerprints_df.select(hashing.likeness("a", "b")).collect()
    ]


@pytest.mark.parametrize(
    "hashing", [OrderMinHash(slots=8), OrderMinHash(3, 4, 8, seed=5)]
)
def test_fingerprints_match_reference(hashing):
    texts = [
        "",
        "a",
        "äöü😀",
        "ab" * 40,
        prose(1),
        prose(2, 900),
        prose(3, 900)[: 2048 + 8],
    ]
    assert hashing.of_texts(pa.array(texts)).to_pylist() == [
        reference_fingerprint(text, hashing) for text in texts
    ]


def test_similarity_decreases_with_edit_rate(spark):
    text, rng = prose(1, 600), random.Random(1)
    edited = [
        "".join("#" if rng.random() < rate else c for c in text)
        for rate in (0, 0.003, 0.02, 0.08)
    ]
    similarities = compute_similarities(
        spark, OrderMinHash(slots=256), text, [*edited, prose(2, 600)]
    )
    assert (
        similarities[0] == 1
        and similarities[-1] < 0.05
        and similarities == sorted(set(similarities), reverse=True)
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first, second = prose(1, 300), prose(2, 300)
    swapped, doubled = compute_similarities(
        spark,
        OrderMinHash(slots=256),
        first + second,
        [second + first, 2 * (first + second)],
    )
    assert 0.3 < swapped < 0.65 and 0.1 < doubled < 0.4


def test_edge_case_fingerprints_match_only_for_equal_texts(spark):
    fingerprint_col = OrderMinHash().fingerprint("text")
    rows = (
        documents(spark, EDGE_CASE_DOCUMENTS).select("text", fingerprint_col).collect()
    )
    pairs = {(text or "", bytes(fingerprint)) for text, fingerprint in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert {len(fingerprint) for _, fingerprint in pairs} == {256}
    assert documents(spark, []).select(fingerprint_col).collect() == []
