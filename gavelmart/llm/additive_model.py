"""A generalised additive model with pairwise interactions (GA2M) for binary classification.

The log-odds are a sum of table lookups: one table over the bins of each feature, and one over the
bins of each selected feature pair. The tables are fitted by cyclic gradient boosting of shallow
trees, one term at a time (Lou, Caruana, Gehrke and Hooker, 2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# The feature indices of one lookup table: a single feature or an interaction pair.
Term = tuple[int, ...]

_TREE_DEPTH = 2
# Added to each leaf's Hessian sum, which shrinks the values of leaves with few rows.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. Training runs `cycles` rounds on main effects, then as many on `pairs`."""

    bins: int = 64
    cycles: int = 60
    learning_rate: float = 0.05
    pairs: int = 6


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin `edges` per feature and a table of log-odds contributions per term."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> "AdditiveModel":
        """Fit on a feature matrix and labels in [0, 1]. With no rows, the model predicts 0.5."""
        odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
        model = cls(
            [_compute_bin_edges(column, config.bins) for column in features.T],
            np.log(odds),
            {},
        )
        bins = model._bins(features)
        feature_indices = range(features.shape[1])
        model._boost([(index,) for index in feature_indices], bins, labels, config)

        probs = _logistic(model._log_odds(bins))

        def interaction_gain(pair: Term) -> float:
            tree = model._next_tree(pair, bins, labels, probs)
            return tree[tuple(bins[list(pair)])] @ (labels - probs)

        top_pairs = sorted(
            combinations(feature_indices, 2), key=interaction_gain, reverse=True
        )[: config.pairs]
        model._boost(top_pairs, bins, labels, config)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of features."""
        return _logistic(self._log_odds(self._bins(features)))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.searchsorted(*args) for args in zip(self.edges, features.T)]
        )

    def _log_odds(self, bins: np.ndarray) -> np.ndarray:
        log_odds = np.full(bins.shape[1], self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[list(term)])]
        return log_odds

    def _boost(
        self,
        terms: list[Term],
        bins: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        log_odds = self._log_odds(bins)
        for term in terms * config.cycles:
            step = config.learning_rate * self._next_tree(
                term, bins, labels, _logistic(log_odds)
            )
            self.tables[term] = self.tables.get(term, 0.0) + step
            log_odds += step[tuple(bins[list(term)])]

    def _next_tree(
        self, term: Term, bins: np.ndarray, labels: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        """Compute a Newton step on the log loss for one term, as a table over its bins."""
        shape = tuple(len(self.edges[index]) + 1 for index in term)
        cell_indices = np.ravel_multi_index(tuple(bins[list(term)]), shape)
        residuals, hessians = (
            np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape)
            for weights in (labels - probs, probs * (1 - probs))
        )
        return _fit_tree(residuals, hessians, _TREE_DEPTH)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges at quantiles and the widest gaps, midway between adjacent observed values."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = np.quantile(
        values, np.linspace(0, 1, max_bins // 2, endpoint=False), method="lower"
    )
    quantile_indices = np.minimum(
        np.searchsorted(distinct, quantiles), len(distinct) - 2
    )
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 2 - 1]
    split_indices = np.union1d(quantile_indices, gap_indices)
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to a histogram with greedy axis-aligned splits; return each cell's leaf value."""
    splits = []
    for axis in range(residuals.ndim if depth else 0):
        other_axes = tuple(set(range(residuals.ndim)) - {axis})
        cum_resid = residuals.sum(other_axes).cumsum()
        cum_hess = hessians.sum(other_axes).cumsum()
        left = cum_resid**2
        right = (cum_resid[-1] - cum_resid) ** 2
        scores = left / (cum_hess + _L2_REGULARIZATION) + right / (
            cum_hess[-1] - cum_hess + _L2_REGULARIZATION
        )
        splits.append((scores.max() - scores[-1], axis, scores.argmax() + 1))
    gain, axis, split_index = max(splits, default=(0.0, 0, 0))
    if gain <= 0:
        return np.full(
            residuals.shape, residuals.sum() / (hessians.sum() + _L2_REGULARIZATION)
        )
    children = zip(
        np.split(residuals, [split_index], axis),
        np.split(hessians, [split_index], axis),
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
