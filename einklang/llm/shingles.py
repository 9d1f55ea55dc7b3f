"""Sets of word shingles inside a task: their min-max signatures and their exact overlaps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from einklang.llm.hashing import random_odd_integers, permuted_ranks, splitmix64
from einklang.llm.words import prefix_sums, split_words

# Shingles per matrix product. Far below 2**24, so single precision counts exactly.
_COLUMNS = 8_192


@dataclass(frozen=True)
class MinMaxHashing:
    """Banded min-max signatures (Ji et al., 2013).

    The largest rank under a permutation is as good a sample of a set as the smallest, and the two
    together estimate similarity with a little less variance than two minima. So half as many
    permutations are evaluated as the signature has values. Minima fill the first half of the bands and
    maxima the second, which keeps the values within a band independent.

    Sets of similarity ``s`` share no band with probability ``(1 - s ** rows) ** bands``. By default
    that is 1.2e-5 at 0.8, 9e-9 at 0.85 and 0.99 at 0.3.
    """

    bands: int = 48
    rows: int = 7
    seed: int = 0

    def __post_init__(self):
        if self.bands < 2 or self.bands % 2 or self.rows < 1:
            raise ValueError(
                "it takes an even number of bands with at least one row each"
            )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Per set, the minima and then the maxima under all permutations."""
        factors = random_odd_integers(self.bands * self.rows // 2, self.seed)
        extremes = np.zeros((len(sets), 2, len(factors)), np.uint32)
        extremes[:, 0] = np.iinfo(np.uint32).max
        for shingles, (lowest, highest) in zip(sets, extremes, strict=True):
            for _, ranks in permuted_ranks(shingles, factors):
                np.minimum(lowest, ranks.min(axis=1), out=lowest)
                np.maximum(highest, ranks.max(axis=1), out=highest)
        return extremes.reshape(len(sets), self.bands * self.rows)

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Per set, one signed 64-bit bucket number for each band."""
        values = self.signatures(sets).reshape(len(sets), self.bands, self.rows)
        keys = splitmix64(np.arange(self.bands))
        for row in range(self.rows):
            keys = splitmix64(keys + values[:, :, row])
        return keys.view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of all distinct runs of ``width`` words, A to Z lowered.

    A text with fewer words is one shingle, and a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    spellings = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, spellings), np.uint64, len(spellings))

    # Zeros after each text keep a short text's shingle from reaching into the next text.
    spaced = np.insert(hashes[words.ids], np.repeat(words.offsets[1:], width - 1), 0)
    shingles = spaced
    for step in range(1, width):
        shingles = splitmix64(shingles[:-1]) + spaced[step:]
    starts = prefix_sums(words.counts + width - 1)[:-1]
    stops = starts + np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = splitmix64(shingles)
    return [
        _distinct(shingles[start:stop])
        for start, stop in zip(starts, stops, strict=True)
    ]


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """The matrix of the sizes of the sets' intersections."""
    sizes = [len(shingles) for shingles in sets]
    order = np.argsort(shingles := np.concatenate(sets))
    shingles, owners = shingles[order], np.repeat(np.arange(len(sets)), sizes)[order]
    repeats = np.zeros(len(shingles) + 1, bool)
    repeats[1:-1] = shingles[1:] == shingles[:-1]
    shared = repeats[:-1] | repeats[1:]
    owners = owners[shared]
    columns = np.cumsum(~repeats[:-1][shared]) - 1

    common = np.zeros((len(sets), len(sets)), np.int64)
    width = columns[-1] + 1 if len(columns) else 0
    for first in range(0, width, _COLUMNS):
        part = slice(*np.searchsorted(columns, [first, first + _COLUMNS]))
        holds = np.zeros((len(sets), min(_COLUMNS, width - first)), np.float32)
        holds[owners[part], columns[part] - first] = 1
        common += (holds @ holds.T).astype(np.int64)
    np.fill_diagonal(common, sizes)
    return common


def find_exclusive_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles, each with its owner if it occurs once and with -1 otherwise."""
    distinct, firsts, repeats = np.unique(
        shingles, return_index=True, return_counts=True
    )
    return distinct, np.where(repeats == 1, owners[firsts], -1)


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
