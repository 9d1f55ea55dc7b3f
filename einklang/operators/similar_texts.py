"""Near-duplicate text detection using the Jaccard similarity of trigram sets.

MinHash LSH (Broder, 1997; Indyk and Motwani, 1998) hashes likely pairs to the same bucket. A bitmap
filter removes most false positives without introducing false negatives (Sandes et al., 2017), and
the exact similarity is computed for the remaining candidates.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from einklang.functions.text import trigrams
from einklang.operators.skew import join_many_to_many, ensure_parallelism
from einklang.storage.scratch import materialize

# Probability of finding a pair exactly at the threshold. Recall is higher for more similar pairs.
RECALL_AT_THRESHOLD = 0.99
BAND_LENGTH = 8
# Larger buckets are split into tiles with this many members per side, processed by separate tasks.
TILE_SIDE = 1_000
# Target number of entries per lane: a hash partition of the buckets, checked for collisions as a unit.
LANE_ENTRIES = 1_000_000

_BITMAP_WORDS = ("bits_0", "bits_1", "bits_2", "bits_3")
_LANES_PER_TASK = 4
# Range of text numbers per packed row, small enough that offsets from its base fit in two bytes.
_PACK_SPAN = 2**15
_PACK = "lane INT, base BIGINT, offsets ARRAY<SMALLINT>, buckets ARRAY<INT>"

# Pickle the UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_similar_pairs(
    rows: DataFrame, threshold: float, band_length: int = BAND_LENGTH
) -> DataFrame:
    """Find pairs of rows whose text similarity is at least the threshold.

    Returns ``left_id`` (the smaller id), ``right_id`` and the exact ``jaccard``. Pairs with identical
    trigram sets are always found. Texts that are null or shorter than a trigram are ignored.

    Args:
        rows: Input with ``id`` and ``text`` columns.
        threshold: Minimum Jaccard similarity.
        band_length: Number of hashes per band. Longer bands reduce false positives in larger tables.
            The number of bands is derived from it, so recall does not depend on it.
    """
    rows = materialize(rows, "texts").filter("length(text) >= 3")
    # Deduplicate so that each distinct text is searched only once.
    texts = rows.groupBy("text").agg(count("*").alias("copies"))
    texts = materialize(
        texts.withColumn("text_no", monotonically_increasing_id()), "distinct-texts"
    )

    bands = required_bands(band_length, threshold)
    lanes = max(1, math.ceil(texts.count() * bands / LANE_ENTRIES))
    tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(lanes / _LANES_PER_TASK),
    )
    candidates = _candidate_pairs(
        _bucket_members(texts, bands, band_length, lanes, tasks), threshold, tasks
    )
    for side in ("one", "other"):
        text_lookup = texts.selectExpr(f"text_no AS {side}_no", f"text AS {side}_text")
        candidates = candidates.join(text_lookup, f"{side}_no")
    left_trigrams = trigrams("one_text")
    right_trigrams = trigrams("other_text")
    jaccard = size(array_intersect(left_trigrams, right_trigrams)) / size(
        array_union(left_trigrams, right_trigrams)
    )
    scored_pairs = candidates.select("one_text", "other_text", jaccard.alias("jaccard"))
    exact_duplicates = texts.filter("copies > 1").select("text", "text", lit(1.0))
    pairs = scored_pairs.filter(col("jaccard") >= threshold).union(exact_duplicates)

    for side in ("one", "other"):
        id_lookup = rows.selectExpr(f"text AS {side}_text", f"id AS {side}_id")
        pairs = join_many_to_many(
            id_lookup, materialize(pairs, "similar-texts"), [f"{side}_text"]
        )
    return pairs.filter("one_text != other_text OR one_id < other_id").selectExpr(
        "least(one_id, other_id) AS left_id",
        "greatest(one_id, other_id) AS right_id",
        "jaccard",
    )


def required_bands(length: int, threshold: float) -> int:
    """Return the number of bands of ``length`` hashes needed to reach ``RECALL_AT_THRESHOLD``."""
    miss_prob = 1 - threshold**length
    return (
        math.ceil(math.log(1 - RECALL_AT_THRESHOLD) / math.log(miss_prob))
        if miss_prob
        else 1
    )


def _bucket_members(
    texts: DataFrame, bands: int, length: int, lanes: int, tasks: int
) -> DataFrame:
    """Return one row per text and shared bucket, with the text's bitmap and the bucket's ``n_strips``.

    Most buckets are singletons, so they are dropped before the bitmaps are joined and shuffled. To find
    them, buckets are hash-partitioned into lanes and shuffled as packed arrays of six bytes per entry.
    """
    texts = ensure_parallelism(texts.select("text_no", "text"))
    packs = texts.mapInArrow(
        partial(_pack_band_buckets, bands=bands, length=length, lanes=lanes), _PACK
    )
    by_lane = packs.repartition(tasks, "lane").groupBy("lane")
    collisions = by_lane.applyInArrow(
        _shared_buckets, "bucket BIGINT, text_no BIGINT, size BIGINT"
    )
    members = collisions.selectExpr(
        "bucket", "text_no", f"ceil(size / {TILE_SIDE}) AS n_strips"
    )
    schema = ", ".join(
        f"{name} BIGINT" for name in ("text_no", "n_trigrams", *_BITMAP_WORDS)
    )
    bitmaps = texts.mapInArrow(_build_bitmaps, schema).repartition(tasks, "text_no")
    return members.repartition(tasks, "text_no").join(
        bitmaps.hint("shuffle_hash"), "text_no"
    )


def _candidate_pairs(members: DataFrame, threshold: float, tasks: int) -> DataFrame:
    """Return distinct (``one_no``, ``other_no``) pairs that share a bucket and pass the bitmap filter."""
    tiled_members = members.selectExpr(
        "*",
        "pmod(xxhash64(text_no), n_strips) AS strip",
        "explode(sequence(0L, n_strips - 1)) AS meets",
    ).selectExpr(
        "* EXCEPT (n_strips, strip, meets)",
        "least(strip, meets) * n_strips + greatest(strip, meets) AS tile",
        "tinyint(sign(strip - meets)) AS side",
    )
    member = struct("text_no", "side", "n_trigrams", *_BITMAP_WORDS)
    tiles = tiled_members.repartition(tasks, "bucket", "tile").groupBy("bucket", "tile")
    tile_sides = tiles.agg(collect_list(member).alias("members")).selectExpr(
        "filter(members, m -> m.side <= 0) AS ones",
        "filter(members, m -> m.side >= 0) AS others",
    )
    hamming_distance = " + ".join(
        f"bit_count(one.{word} ^ other.{word})" for word in _BITMAP_WORDS
    )
    max_distance = (
        f"(one.n_trigrams + other.n_trigrams) * {(1 - threshold) / (1 + threshold)}D"
    )
    return (
        tile_sides.selectExpr("explode(ones) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .filter(
            f"(one.side < 0 OR one.text_no < other.text_no) AND {hamming_distance} <= ceil({max_distance})"
        )
        .selectExpr(
            "least(one.text_no, other.text_no) AS one_no",
            "greatest(one.text_no, other.text_no) AS other_no",
        )
        .distinct()
    )


def _build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the trigram count and trigram bitmap of each text."""
    for batch in batches:
        hashes, starts, counts = _trigram_hashes(batch.column("text").to_pylist())
        columns = {"text_no": batch.column("text_no"), "n_trigrams": counts}
        bit_masks = np.uint64(1) << (hashes % 64)
        word_indices = hashes // 64 % len(_BITMAP_WORDS)
        for i, word in enumerate(_BITMAP_WORDS):
            columns[word] = np.bitwise_or.reduceat(
                bit_masks * (word_indices == i), starts
            ).view(np.int64)
        yield pa.record_batch(columns)


def _pack_band_buckets(
    batches: Iterator[pa.RecordBatch], bands: int, length: int, lanes: int
) -> Iterator[pa.RecordBatch]:
    """Compute each text's bucket per band, packed into one row per lane and range of text numbers."""
    multipliers = (
        _splitmix64_finalize(np.arange(1, bands * length + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    for batch in batches:
        hashes, starts, _ = _trigram_hashes(batch.column("text").to_pylist())
        hashes32 = (hashes >> 32).astype(np.uint32)
        buckets = np.repeat(
            np.arange(bands, dtype=np.uint64)[:, None] << 32, len(starts), axis=1
        )
        for i, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(hashes32 * multiplier, starts)
            buckets[i // length] = _splitmix64_finalize(
                buckets[i // length] + min_hashes
            )

        buckets = buckets.ravel()
        range_ids, offsets = np.divmod(
            np.tile(batch.column("text_no").to_numpy(), bands), _PACK_SPAN
        )
        pack_keys = range_ids * lanes + ((buckets >> 32) % lanes).astype(np.int64)
        order = np.argsort(pack_keys)
        unique_keys, pack_starts = np.unique(pack_keys[order], return_index=True)
        boundaries = np.append(pack_starts, len(order)).astype(np.int32)
        yield pa.record_batch(
            {
                "lane": (unique_keys % lanes).astype(np.int32),
                "base": unique_keys // lanes * _PACK_SPAN,
                "offsets": pa.ListArray.from_arrays(
                    boundaries, offsets[order].astype(np.int16)
                ),
                # Truncating to 32 bits may merge buckets within a lane, but never loses a pair.
                "buckets": pa.ListArray.from_arrays(
                    boundaries, buckets[order].astype(np.int32)
                ),
            }
        )


def _shared_buckets(packs: pa.Table) -> pa.Table:
    """Unpack one lane and return the entries of non-singleton buckets, with the bucket size."""
    offsets, buckets = (
        packs.column(name).combine_chunks() for name in ("offsets", "buckets")
    )
    bases = np.repeat(
        packs.column("base").to_numpy(), offsets.value_lengths().to_numpy()
    )
    buckets = buckets.flatten().to_numpy()
    _, bucket_indices, sizes = np.unique(
        buckets, return_inverse=True, return_counts=True
    )
    is_shared = sizes[bucket_indices] > 1
    return pa.table(
        {
            "bucket": buckets[is_shared].astype(np.int64)
            + (packs.column("lane")[0].as_py() << 32),
            "text_no": bases[is_shared] + offsets.flatten().to_numpy()[is_shared],
            "size": sizes[bucket_indices[is_shared]],
        }
    )


def _trigram_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of trigram hashes, plus each text's start offset and trigram count."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(
        np.uint64
    )
    counts = np.fromiter((len(text) - 2 for text in texts), np.int64, len(texts))
    trigram_starts = np.arange(counts.sum()) + 2 * np.repeat(
        np.arange(len(texts)), counts
    )
    packed = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    return (
        _splitmix64_finalize(packed[trigram_starts]),
        np.cumsum(counts) - counts,
        counts,
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes every input bit into the whole 64-bit word."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
