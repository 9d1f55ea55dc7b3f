"""An exact similarity join for strings within edit distance 2 that avoids a cross join.

Each string is split into k segments. Two edits affect at most two segments, so the remaining prefix,
middle and suffix appear unchanged in the other string, each shifted by a known offset. The index
side emits a signature for each pair of omitted segments. The probe side emits the corresponding
signatures for each way the edits can change the segment lengths. Only strings that share a
signature are compared. This extends the partition filter of Pass-Join (Li et al., 2011).

More segments mean more signatures but fewer false positives, so k grows with the group size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    from_json,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    when,
)

from einklang.operators.skew import join_many_to_many, join_dimension
from einklang.storage.scratch import materialize

MAX_EDITS = 2
# Maps a minimum group size (distinct strings on the smaller side) to the number of segments.
SEGMENTS_FROM_SIZE = {0: 3, 1_000: 5, 30_000: 8, 1_000_000: 12}


def join_within_two_edits(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join rows with equal ``on`` keys whose ``text`` values are within Levenshtein distance 2.

    Both sides need ``id``, ``text`` and the join keys; a null text or key never matches. The left
    side emits about six times as many signatures per string, so it should be the smaller one.

    Returns ``left_id``, ``right_id`` and ``distance``.
    """
    combined = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False))
    )
    rows = materialize(combined, "texts").dropna(subset=["text", *on])
    texts = rows.select(*on, "text", "is_left").distinct()
    texts = join_dimension(
        texts, _segments_per_group(texts, on), on, "inner", keys_like=rows
    )

    probes = _signatures(texts.filter("is_left"), on, probing=True).withColumnRenamed(
        "text", "left_text"
    )
    index = _signatures(texts.filter("NOT is_left"), on, probing=False)
    matches = (
        probes.join(index.withColumnRenamed("text", "right_text"), ["signature", *on])
        .select(*on, "left_text", "right_text")
        .withColumn("distance", levenshtein("left_text", "right_text", MAX_EDITS))
        .filter("distance >= 0")
        .distinct()
    )
    for side, side_filter in (("left", "is_left"), ("right", "NOT is_left")):
        ids = rows.filter(side_filter).selectExpr(
            *on, f"text AS {side}_text", f"id AS {side}_id"
        )
        matches = join_many_to_many(
            ids, materialize(matches, "close-texts"), [*on, f"{side}_text"]
        )
    return matches.select("left_id", "right_id", "distance")


def _segments_per_group(texts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the number of segments ``k`` for each group that occurs on both sides."""
    smaller_count = least(count_if(col("is_left")), count_if(~col("is_left")))
    k_candidates = [
        when(col("size") >= min_size, k) for min_size, k in SEGMENTS_FROM_SIZE.items()
    ]
    groups = texts.groupBy(*on).agg(smaller_count.alias("size")).filter("size > 0")
    return groups.select(*on, greatest(lit(MAX_EDITS), *k_candidates).alias("k"))


def _segment_variants(k: int, probing: bool) -> Iterable[dict[str, int]]:
    """Yield each pair of segments to omit, with the length changes that the edits can cause."""
    for i, j in combinations(range(k), 2):
        if not probing:
            length_deltas = [(0, 0)]
        elif j == i + 1:
            # Adjacent segments form a single gap. This also covers two edits in one segment.
            length_deltas = [(total, 0) for total in range(-MAX_EDITS, MAX_EDITS + 1)]
        else:
            length_deltas = product((-1, 0, 1), repeat=2)
        for delta_i, delta_j in length_deltas:
            yield {"i": i, "j": j, "grow_i": delta_i, "grow_j": delta_j}


def _signatures(texts: DataFrame, on: Sequence[str], probing: bool) -> DataFrame:
    max_segments = max(SEGMENTS_FROM_SIZE.values())
    variants_by_k: Column = from_json(
        lit(
            json.dumps(
                [list(_segment_variants(k, probing)) for k in range(max_segments + 1)]
            )
        ),
        "ARRAY<ARRAY<STRUCT<i: INT, j: INT, grow_i: INT, grow_j: INT>>>",
    )
    variants = texts.select("*", inline(variants_by_k[col("k")]))
    # n is the length of the indexed string; its segment s starts at s * n / k.
    variants = variants.withColumn("n", expr("length(text) - grow_i - grow_j")).filter(
        "n >= 0"
    )

    def offset(segment: str) -> str:
        return f"int(({segment}) * n DIV k)"

    prefix = f"left(text, {offset('i')})"
    middle = f"substr(text, {offset('i + 1')} + grow_i + 1, {offset('j')} - {offset('i + 1')})"
    suffix = f"right(text, n - {offset('j + 1')})"
    return variants.selectExpr(
        *on, "text", f"xxhash64(n, i, j, {prefix}, {middle}, {suffix}) AS signature"
    )
