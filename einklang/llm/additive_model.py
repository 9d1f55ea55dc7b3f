"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of small lookup tables, one per feature and one per selected feature pair.
Training uses cyclic gradient boosting: each table in turn is updated with a shallow tree fitted on its
bins, at a learning rate low enough that the order does not matter. The trees are stored only as table
entries, so each term can be plotted and costs a single addition at inference time.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product
from typing import NamedTuple

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few samples towards zero.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters.

    Attributes:
        cycles: Number of boosting rounds for the main effects.
        pair_cycles: Number of boosting rounds for the interactions, which are fitted to the residuals.
        pairs: Maximum number of pairwise interaction terms.
        bins: Number of quantile bins per feature for main effects.
        pair_bins: Number of quantile bins per feature for interactions.
        learning_rate: Shrinkage factor applied to each tree's Newton step.
    """

    cycles: int = 60
    pair_cycles: int = 40
    pairs: int = 6
    bins: int = 128
    pair_bins: int = 24
    learning_rate: float = 0.05


class Term(NamedTuple):
    """A lookup table of log-odds, with one axis and one array of bin edges per feature."""

    features: tuple[int, ...]
    borders: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return the index into the flattened table for each row of feature values."""
        axes = zip(self.features, self.borders, strict=True)
        bins = [np.searchsorted(edges, rows[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)


class AdditiveModel(NamedTuple):
    """A fitted additive model."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return logistic(log_odds)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model on finite feature values and 0/1 labels. With no rows, it always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(rows.shape[1])

    main_edges = [
        _compute_bin_edges(rows[:, feature], config.bins) for feature in features
    ]
    main_effects = [_init_term((feature,), main_edges) for feature in features]
    _boost(main_effects, rows, labels, log_odds, config.cycles, config.learning_rate)

    pair_edges = [
        _compute_bin_edges(rows[:, feature], config.pair_bins) for feature in features
    ]
    pairs = [_init_term(pair, pair_edges) for pair in combinations(features, 2)]
    gains = [
        _find_best_split(*_histograms(pair, pair.cells(rows), labels, log_odds))[0]
        for pair in pairs
    ]
    pairs = [
        pairs[i]
        for i in np.argsort(gains, kind="stable")[::-1][: config.pairs]
        if gains[i] > 0
    ]
    _boost(pairs, rows, labels, log_odds, config.pair_cycles, config.learning_rate)
    return AdditiveModel(intercept, (*main_effects, *pairs))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(bins) / bins, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _init_term(features: tuple[int, ...], bin_edges: list[np.ndarray]) -> Term:
    term_edges = tuple(bin_edges[feature] for feature in features)
    return Term(
        features, term_edges, np.zeros([len(edges) + 1 for edges in term_edges])
    )


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    cycles: int,
    rate: float,
) -> None:
    """Boost the terms round-robin with trees of up to four leaves, updating ``log_odds`` in place."""
    cells_by_term = [term.cells(rows) for term in terms]
    for _ in range(cycles):
        for term, cells in zip(terms, cells_by_term, strict=True):
            step = rate * _fit_tree(
                *_histograms(term, cells, labels, log_odds), depth=2 // term.table.ndim
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negated Hessian of the log-likelihood for each cell of a term's table."""
    predicted = logistic(log_odds)
    return [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - predicted, predicted * (1 - predicted))
    ]


def _fit_tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree and return the Newton step of each cell's leaf. Each level splits every axis once."""
    steps = np.full(
        gradient.shape, gradient.sum() / (hessian.sum() + _L2_REGULARIZATION)
    )
    gain, split_indices = _find_best_split(gradient, hessian) if depth else (0.0, ())
    if gain > 0:
        for leaf in product(
            *((slice(index), slice(index, None)) for index in split_indices)
        ):
            steps[leaf] = _fit_tree(gradient[leaf], hessian[leaf], depth - 1)
    return steps


def _find_best_split(
    gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, tuple[int, ...]]:
    """Return the best gain from splitting every axis once, and the first bin index after each split."""
    if min(gradient.shape) < 2:
        return 0.0, ()
    region_sums = [np.stack([gradient, hessian])]
    for axis, length in enumerate(gradient.shape, start=1):
        prefix_sums = [
            np.split(sums.cumsum(axis), [length - 1], axis) for sums in region_sums
        ]
        region_sums = [
            side for left, total in prefix_sums for side in (left, total - left)
        ]
    scores = sum(
        grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
        for grad_sum, hess_sum in region_sums
    )
    best = np.unravel_index(scores.argmax(), scores.shape)
    parent_score = gradient.sum() ** 2 / (hessian.sum() + _L2_REGULARIZATION)
    return float(scores[best] - parent_score), tuple(index + 1 for index in best)
