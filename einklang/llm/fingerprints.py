"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019).

Standard MinHash treats a text as a set, ignoring repetition and order. Order MinHash treats each
occurrence of a k-mer as a distinct element. Each permutation selects the few lowest-ranked
elements, and their k-mers are hashed in text order. Two texts match in a slot only if the same
k-mers are selected in the same order, so the match rate decreases as edit distance grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, substr

from einklang.llm.hashing import random_odd_integers, permuted_ranks, splitmix64
from einklang.llm.words import map_texts

_SLOT_BYTES = 4
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash family. Fingerprints are only comparable if built with the same parameters.

    Attributes:
        kmer_bytes: Length of a k-mer in UTF-8 bytes, from 1 to 8.
        tuple_size: Number of k-mers per slot. Larger values are more sensitive to edits and reordering.
        slots: Number of permutations. Each takes four bytes of the fingerprint.
        seed: Random seed for the permutations.
    """

    kmer_bytes: int = 8
    tuple_size: int = 2
    slots: int = 64
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.kmer_bytes <= 8 or self.tuple_size < 1 or self.slots < 1:
            raise ValueError(f"not a usable fingerprint: {self}")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute a fixed-length binary fingerprint of the entire text.

        Null is treated as an empty string. Texts with too few k-mers for a tuple are padded with a
        byte that never occurs in UTF-8, so short texts only match if they share content.
        """
        return map_texts(text, self.of_texts, "binary")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching slots between two fingerprints, or 0 if either is null."""
        starts = lit(list(range(1, self.slots * _SLOT_BYTES, _SLOT_BYTES)))
        width = lit(_SLOT_BYTES)
        matches = F.filter(
            starts, lambda pos: substr(left, pos, width) == substr(right, pos, width)
        )
        return size(matches) / self.slots

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for an Arrow array of non-null texts."""
        multipliers = random_odd_integers(self.slots, self.seed)
        tuples = np.empty((len(texts), self.slots, self.tuple_size), np.uint64)
        for row, text in enumerate(texts):
            tuples[row] = self._select(text.as_buffer().to_pybytes(), multipliers)
        slot_hashes = np.zeros(tuples.shape[:2], np.uint64)
        for i in range(self.tuple_size):
            slot_hashes = splitmix64(slot_hashes + tuples[:, :, i])
        return pa.array(
            [slots.tobytes() for slots in slot_hashes.astype("<u4")], pa.binary()
        )

    def _select(self, text: bytes, multipliers: np.ndarray) -> np.ndarray:
        """Return the hashes of the lowest-ranked k-mers for each permutation, in text order."""
        kmers, positions = self._sorted_kmers(text)
        indices = np.arange(len(kmers), dtype=np.uint64)
        run_starts = indices.copy()
        run_starts[1:] *= kmers[1:] != kmers[:-1]
        elements = splitmix64(kmers << 32 | indices - np.maximum.accumulate(run_starts))

        rows = np.arange(self.slots)
        ranks = []
        candidates = []
        for start, block in permuted_ranks(elements, multipliers):
            for _ in range(min(self.tuple_size, block.shape[1])):
                min_indices = block.argmin(axis=1)
                ranks.append(block[rows, min_indices])
                candidates.append(min_indices + start)
                block[rows, min_indices] = _LOW_32_BITS_MASK
        lowest_ranked = np.argsort(ranks, axis=0, kind="stable")[: self.tuple_size]
        selected = np.array(candidates)[lowest_ranked, rows].T
        return np.sort(positions[selected] << 32 | kmers[selected]) & _LOW_32_BITS_MASK

    def _sorted_kmers(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the 32-bit hashes and positions of all k-mers, sorted by hash and then position."""
        text = text.ljust(self.kmer_bytes + self.tuple_size - 1, b"\xff")
        n_kmers = len(text) - self.kmer_bytes + 1
        windows = np.ndarray(n_kmers, "<u8", text + bytes(8), strides=(1,))
        hashes = splitmix64(windows << 8 * (8 - self.kmer_bytes))
        sorted_keys = np.sort(hashes << 32 | np.arange(n_kmers, dtype=np.uint64))
        return sorted_keys >> 32, sorted_keys & _LOW_32_BITS_MASK
