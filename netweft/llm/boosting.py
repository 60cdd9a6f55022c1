"""Gradient-boosted trees with isotonic calibration, fitted on a bounded dense feature matrix."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from netweft.llm.labelled import logistic

_NUM_ROUNDS = 80
_TREE_DEPTH = 3
_LEARNING_RATE = 0.15
_L2_REGULARIZATION = 1.0
_FEATURE_FRACTION = 0.6
_MAX_SPLIT_CANDIDATES = 255
_NUM_FOLDS = 4


class Tree(NamedTuple):
    """A complete binary tree in which node n has the children 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        rows = np.arange(len(X))
        nodes = np.zeros(len(X), np.int64)
        for _ in range(_TREE_DEPTH):
            nodes = (
                2 * nodes + 1 + (X[rows, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]


class Ensemble(NamedTuple):
    base: float
    trees: list[Tree]

    def margins(self, X: np.ndarray) -> np.ndarray:
        return sum((tree.predict(X) for tree in self.trees), np.full(len(X), self.base))


class Classifier(NamedTuple):
    """An ensemble with monotonic piecewise-linear calibration from `knots` to `probabilities`."""

    ensemble: Ensemble
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, X: np.ndarray) -> np.ndarray:
        return np.interp(self.ensemble.margins(X), self.knots, self.probabilities)


def fit_classifier(X: np.ndarray, y: np.ndarray) -> Classifier:
    """Fit boosted trees to the boolean labels `y` on all rows; calibrate on out-of-fold margins.

    With a single class, the classifier always predicts that class. With no rows, it predicts 0.
    """
    if y.all() or not y.any():
        return Classifier(Ensemble(0.0, []), np.zeros(1), np.array([float(y.any())]))
    folds = np.empty(len(y), np.int64)
    folds[np.argsort(y, kind="stable")] = np.arange(len(y)) % _NUM_FOLDS
    margins = np.empty(len(y))
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        margins[held_out] = fit_boosted_trees(X[~held_out], y[~held_out]).margins(
            X[held_out]
        )
    return Classifier(fit_boosted_trees(X, y), *fit_isotonic(margins, y))


def fit_boosted_trees(X: np.ndarray, y: np.ndarray, seed: int = 0) -> Ensemble:
    """Fit trees by Newton boosting on the logistic loss, subsampling features for each tree."""
    rng = np.random.default_rng(seed)
    split_candidates = [_find_split_candidates(values) for values in X.T]
    bins = [
        np.searchsorted(edges, values) for edges, values in zip(split_candidates, X.T)
    ]
    ensemble = Ensemble(float(np.log((y.sum() + 1) / ((~y).sum() + 1))), [])
    margins = ensemble.margins(X)
    for _ in range(_NUM_ROUNDS):
        probs = logistic(margins)
        sampled_features = rng.permutation(len(split_candidates))[
            : int(np.ceil(_FEATURE_FRACTION * len(split_candidates)))
        ]
        tree = _grow_tree(
            bins, split_candidates, sampled_features, y - probs, probs * (1 - probs)
        )
        ensemble.trees.append(tree)
        margins += tree.predict(X)
    return ensemble


def fit_isotonic(margins: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression by pooling adjacent violators; return knots and probabilities."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    pools = []
    for high, n_positive, n_rows in zip(
        unique_margins, np.bincount(inverse, y), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * n_rows >= n_positive * pools[-1][3]:
            low, _, prev_n_positive, prev_n_rows = pools.pop()
            n_positive, n_rows = n_positive + prev_n_positive, n_rows + prev_n_rows
        pools.append((low, high, n_positive, n_rows))
    knot_probs = {
        knot: n_positive / n_rows
        for low, high, n_positive, n_rows in pools
        for knot in (low, high)
    }
    return np.array(list(knot_probs)), np.array(list(knot_probs.values()))


def _find_split_candidates(values: np.ndarray) -> np.ndarray:
    """Return thresholds between distinct values, followed by infinity as the no-split option."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    return np.append(midpoints[:: len(midpoints) // _MAX_SPLIT_CANDIDATES + 1], np.inf)


def _grow_tree(
    bins: list[np.ndarray],
    split_candidates: list[np.ndarray],
    sampled_features: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> Tree:
    features, thresholds = [], []
    nodes = np.zeros(len(gradient), np.int64)
    for depth in range(_TREE_DEPTH):
        gains = [
            _compute_split_gains(
                nodes,
                2**depth,
                bins[feature],
                len(split_candidates[feature]),
                gradient,
                hessian,
            )
            for feature in sampled_features
        ]
        goes_right = np.zeros(len(nodes), bool)
        for node in range(2**depth):
            best = np.argmax([gain[node].max() for gain in gains])
            # Tied thresholds span a gap in the data; the middle one generalises best.
            tied_splits = np.flatnonzero(gains[best][node] == gains[best][node].max())
            feature, split_index = (
                sampled_features[best],
                tied_splits[len(tied_splits) // 2],
            )
            features.append(feature)
            thresholds.append(split_candidates[feature][split_index])
            goes_right |= (nodes == node) & (bins[feature] > split_index)
        nodes = 2 * nodes + goes_right
    grad_sum, hess_sum = (
        np.bincount(nodes, values, 2**_TREE_DEPTH) for values in (gradient, hessian)
    )
    leaves = _LEARNING_RATE * grad_sum / (hess_sum + _L2_REGULARIZATION)
    return Tree(np.array(features), np.array(thresholds), leaves)


def _compute_split_gains(
    nodes: np.ndarray,
    n_nodes: int,
    bins: np.ndarray,
    n_splits: int,
    *derivatives: np.ndarray,
) -> np.ndarray:
    """Compute the loss reduction from the two child leaves for each node and candidate split."""
    histogram_indices = nodes * n_splits + bins
    left_grad, left_hess = (
        np.bincount(histogram_indices, values, n_nodes * n_splits)
        .reshape(n_nodes, n_splits)
        .cumsum(axis=1)
        for values in derivatives
    )
    right_grad = left_grad[:, -1:] - left_grad
    right_hess = left_hess[:, -1:] - left_hess
    return left_grad**2 / (left_hess + _L2_REGULARIZATION) + right_grad**2 / (
        right_hess + _L2_REGULARIZATION
    )
