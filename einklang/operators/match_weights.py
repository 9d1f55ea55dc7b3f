"""Unsupervised match weights from the Fellegi-Sunter model (1969), fitted by EM.

The model depends only on each pair's agreement pattern. Spark counts the patterns, and EM runs on
the driver over that small set of counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, posexplode

ITERATIONS = 20
INITIAL_MATCH_RATE = 0.5
INITIAL_AGREEMENT = 0.9
# Probabilities are clamped to [EPSILON, 1 - EPSILON].
EPSILON = 1e-6

AgreementPattern = tuple[bool | None, ...]


def estimate_u_probabilities(records: DataFrame, columns: Sequence[str]) -> list[float]:
    """Estimate each column's u-probability as the agreement rate over all pairs of non-null values.

    Uses value frequencies instead of generating the pairs. Defaults to 0.5 if there are no such pairs.
    """
    values = records.select(
        posexplode(array(*(col(c).cast("string") for c in columns)))
    )
    frequencies = values.groupBy("pos", "col").agg(
        count("col").cast("double").alias("n")
    )
    agreement_rate = expr("try_divide(sum(n * (n - 1)), sum(n) * (sum(n) - 1))")
    rates = dict(frequencies.groupBy("pos").agg(agreement_rate).dropna().collect())
    return [float(_clamp(rates.get(position, 0.5))) for position in range(len(columns))]


def fit_m_probabilities(
    patterns: Mapping[AgreementPattern, int], u: Sequence[float]
) -> tuple[list[float], float]:
    """Fit each field's m-probability (agreement rate among matches) and the overall match rate.

    Args:
        patterns: Pair counts by agreement pattern, with None where a field's agreement is unknown.
        u: Each field's u-probability (agreement rate among non-matches), which is held fixed.
    """
    shape = (len(patterns), len(u))
    agrees = np.array([[a is True for a in p] for p in patterns], bool).reshape(shape)
    disagrees = np.array([[a is False for a in p] for p in patterns], bool).reshape(
        shape
    )
    counts = np.array(list(patterns.values()), float)

    def likelihood(agreement_probs: np.ndarray) -> np.ndarray:
        return (agreement_probs**agrees * (1 - agreement_probs) ** disagrees).prod(
            axis=1
        )

    m = np.full(len(u), INITIAL_AGREEMENT)
    match_rate = INITIAL_MATCH_RATE
    for _ in range(ITERATIONS if patterns else 0):
        joint_prob = match_rate * likelihood(m)
        expected_matches = (
            counts
            * joint_prob
            / (joint_prob + (1 - match_rate) * likelihood(np.array(u)))
        )
        match_rate = _clamp(expected_matches.sum() / counts.sum())
        non_null_matches = expected_matches @ (agrees | disagrees)
        m = _clamp(
            np.divide(
                expected_matches @ agrees,
                non_null_matches,
                out=m.copy(),
                where=non_null_matches > 0,
            )
        )
    return m.tolist(), float(match_rate)


def _clamp(probability: float | np.ndarray) -> np.ndarray:
    return np.clip(probability, EPSILON, 1 - EPSILON)
