"""Vectorized hash functions that are deterministic across machines and runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of rank matrix columns per block, sized to fit in the CPU cache.
_BLOCK_SIZE = 2048


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers bijectively using the SplitMix64 generator's step and constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def random_odd_integers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers, each of which permutes integers of any bit width."""
    return (
        splitmix64(splitmix64(np.array([seed])) + np.arange(count, dtype=np.uint64)) | 1
    )


def permuted_ranks(
    hashes: np.ndarray, multipliers: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute the 32-bit ranks of well-mixed hashes under one permutation per multiplier.

    Yields ``(start, block)`` pairs, where ``start`` is the index of the block's first hash and
    ``block`` has one row per permutation.
    """
    high_bits = (hashes >> 32).astype(np.uint32)
    multipliers = multipliers.astype(np.uint32)[:, None]
    for start in range(0, len(high_bits), _BLOCK_SIZE):
        yield start, multipliers * high_bits[start : start + _BLOCK_SIZE]
