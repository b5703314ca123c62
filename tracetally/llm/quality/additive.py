"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Follows Lou, Caruana, Gehrke and Hooker (KDD 2013). Shallow trees are fitted to one term at a time,
round-robin, and added to that term's lookup table over the binned features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to the Hessian of every leaf to shrink the updates of leaves with few rows.
_L2_PENALTY = 2.0
_TREE_DEPTH = 2


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters: bins per feature, interaction pairs, and cycles over all terms."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 120
    learning_rate: float = 0.06


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis for each of its one or two features."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(cuts, rows[:, f])
            for f, cuts in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the intercept plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(rows):
        return AdditiveModel(intercept, ())
    rows = np.asfortranarray(rows)
    features = range(rows.shape[1])
    log_odds = np.full(len(rows), intercept)

    fine_cuts = [_cuts(column, config.bins) for column in rows.T]
    main_effects = [_init_term((feature,), fine_cuts) for feature in features]
    _boost(main_effects, rows, labels, log_odds, config)

    coarse_cuts = [_cuts(column, config.pair_bins) for column in rows.T]
    bins = [np.searchsorted(cuts, column) for cuts, column in zip(coarse_cuts, rows.T)]
    grad_hess = _gradients_and_hessians(labels, log_odds)

    def compute_gain(term: Term) -> float:
        cells = np.ravel_multi_index(
            [bins[feature] for feature in term.features], term.table.shape
        )
        histogram = _build_histogram(term, cells, grad_hess)
        return float((_fit_tree(histogram) * histogram[0]).sum())

    candidates = [_init_term(pair, coarse_cuts) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=compute_gain, reverse=True)[: config.pairs]
    _boost(interactions, rows, labels, log_odds, config)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _cuts(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges: half at quantiles, and half evenly spaced to cover sparse ranges."""
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        np.concatenate(
            [np.quantile(values, fractions), low + (high - low) * fractions[1:]]
        )
    )


def _init_term(features: tuple[int, ...], cuts: list[np.ndarray]) -> Term:
    term_cuts = tuple(cuts[feature] for feature in features)
    return Term(features, term_cuts, np.zeros([len(axis) + 1 for axis in term_cuts]))


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    config: BoostingConfig,
) -> None:
    """Run cyclic boosting with shrinkage, updating the term tables and ``log_odds`` in place."""
    term_cells = [(term, term.cells(rows)) for term in terms]
    for _ in range(config.cycles):
        for term, cells in term_cells:
            step = config.learning_rate * _fit_tree(
                _build_histogram(term, cells, _gradients_and_hessians(labels, log_odds))
            )
            term.table[...] += step
            log_odds += step.take(cells)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probs = _sigmoid(log_odds)
    return labels - probs, probs * (1 - probs)


def _build_histogram(
    term: Term, cells: np.ndarray, grad_hess: tuple[np.ndarray, ...]
) -> np.ndarray:
    sums = [np.bincount(cells, weights, term.table.size) for weights in grad_hess]
    return np.reshape(sums, (2, *term.table.shape))


def _fit_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit a tree with at most four leaves and return the Newton step for each cell."""
    if histogram.ndim == 2:
        return _split_1d(histogram, _TREE_DEPTH)
    trees = _split_2d(histogram), _split_2d(histogram.swapaxes(1, 2)).T
    return max(trees, key=lambda steps: (steps * histogram[0]).sum())


def _split_1d(histogram: np.ndarray, depth: int) -> np.ndarray:
    num_bins = histogram.shape[1]
    if not depth or num_bins == 1:
        gradient, hessian = histogram.sum(axis=1)
        return np.full(num_bins, gradient / (hessian + _L2_PENALTY))
    split_index = _split_gains(histogram)[:-1].argmax() + 1
    return np.concatenate(
        [_split_1d(child, depth - 1) for child in np.split(histogram, [split_index], 1)]
    )


def _split_2d(histogram: np.ndarray) -> np.ndarray:
    """Split on the first feature, then each child on the second, choosing all three jointly."""
    left = histogram.cumsum(axis=1)
    gains = _split_gains(left).max(axis=1) + _split_gains(left[:, -1:] - left).max(
        axis=1
    )
    children = np.split(histogram, [gains.argmax() + 1], axis=1)
    steps = [
        np.tile(_split_1d(child.sum(axis=1), 1), (child.shape[1], 1))
        for child in children
    ]
    return np.concatenate(steps)


def _split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the gain from splitting after each bin along the last axis."""
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    return left[0] ** 2 / (left[1] + _L2_PENALTY) + right[0] ** 2 / (
        right[1] + _L2_PENALTY
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
