"""A generalised additive model with pairwise interactions for binary classification.

The log odds are a sum of lookup tables: one over the bins of each feature, and one over the coarser
bins of each selected feature pair. Cyclic boosting updates each table with a shallow tree fitted
only on that table's features, so every table can be inspected, plotted and edited independently.
"""

import math
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. Each cell of an interaction table spans ``bins_per_pair_cell`` bins per feature."""

    bins: int = 64
    bins_per_pair_cell: int = 4
    pairs: int = 8
    cycles: int = 60
    pair_cycles: int = 20
    learning_rate: float = 0.05
    tree_depth: int = 2
    leaf_penalty: float = 2.0


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_shallow_tree(
    residuals: np.ndarray, hessians: np.ndarray, depth: int, penalty: float
) -> np.ndarray:
    """Fit a greedy tree to one feature's residual and Hessian histograms and return the Newton step per bin."""
    total = residuals.sum()
    total_hessian = hessians.sum()
    left = residuals.cumsum()[:-1]
    left_hessian = hessians.cumsum()[:-1]
    gains = left**2 / (left_hessian + penalty) + (total - left) ** 2 / (
        total_hessian - left_hessian + penalty
    )
    if not depth or gains.max(initial=0) <= total**2 / (total_hessian + penalty):
        return np.full(len(residuals), total / (total_hessian + penalty))
    children = zip(
        *(np.split(sums, [gains.argmax() + 1]) for sums in (residuals, hessians))
    )
    return np.concatenate(
        [fit_shallow_tree(*child, depth - 1, penalty) for child in children]
    )


def _quadrant_sums(grid: np.ndarray) -> np.ndarray:
    """Return an array where ``[i, j, row, column]`` sums quadrant ``(i, j)`` of a split after that row and column."""
    top_left = grid.cumsum(axis=0).cumsum(axis=1)
    top, left = top_left[:, -1:], top_left[-1:]
    return np.array(
        [
            [top_left, top - top_left],
            [left - top_left, top_left[-1, -1] - top - left + top_left],
        ]
    )


def fit_interaction_tree(
    residuals: np.ndarray, hessians: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Newton step of the best tree with one split on each of two features (Lou et al., 2013).

    The splits are chosen jointly, because in a pure interaction neither has any gain on its own.
    """
    sums = _quadrant_sums(residuals)
    steps = sums / (_quadrant_sums(hessians) + penalty)
    row, column = np.unravel_index(
        (steps * sums).sum(axis=(0, 1)).argmax(), residuals.shape
    )
    rows, columns = np.indices(residuals.shape)
    return steps[1 * (rows > row), 1 * (columns > column), row, column]


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute edges for at most ``max_bins`` quantile bins, each midway between two adjacent distinct values."""
    ordered = np.sort(values)
    distinct = np.unique(values)
    if len(distinct) < 2:
        return np.empty(0)
    upper_idx = np.searchsorted(
        distinct,
        ordered[(np.arange(1, max_bins) * len(ordered) - 1) // max_bins],
        side="right",
    )
    upper_idx = np.unique(np.minimum(upper_idx, len(distinct) - 1))
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


@dataclass(frozen=True)
class AdditiveModel:
    """A model with an ``intercept``, per-feature bin ``edges``, and log-odds ``tables`` keyed by feature indices."""

    intercept: float
    edges: list[np.ndarray]
    bins_per_pair_cell: int
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return one array of bin indices per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def cells(
        self, term: Term, bins: list[np.ndarray]
    ) -> tuple[np.ndarray, tuple[int, ...]]:
        """Return each row's flat index into a term's lookup table, and the table's shape."""
        bins_per_cell = self.bins_per_pair_cell if len(term) > 1 else 1
        shape = tuple(len(self.edges[feature]) // bins_per_cell + 1 for feature in term)
        return (
            np.ravel_multi_index(
                [bins[feature] // bins_per_cell for feature in term], shape
            ),
            shape,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(self.cells(term, bins)[0])
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Boost the main effects, rank all feature pairs by gain on the residuals, then boost the top pairs.

    With no training rows, the model predicts 0.5 for every input.
    """
    intercept = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    edges = [compute_bin_edges(values, config.bins) for values in features.T]
    model = AdditiveModel(intercept, edges, config.bins_per_pair_cell)
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def fit_next_tree(
        cells: np.ndarray, shape: tuple[int, ...]
    ) -> tuple[np.ndarray, float]:
        predicted = _sigmoid(log_odds)
        residuals, hessians = (
            np.bincount(cells, values, math.prod(shape)).reshape(shape).astype(float)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        if len(shape) == 1:
            tree = fit_shallow_tree(
                residuals, hessians, config.tree_depth, config.leaf_penalty
            )
        else:
            tree = fit_interaction_tree(residuals, hessians, config.leaf_penalty)
        return tree, (tree * residuals).sum()

    def boost(terms: list[Term], cycles: int) -> None:
        cells_by_term = {term: model.cells(term, bins) for term in terms}
        for term in terms * cycles:
            step = config.learning_rate * fit_next_tree(*cells_by_term[term])[0]
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds[:] += step.take(cells_by_term[term][0])

    boost([(feature,) for feature in range(len(edges))], config.cycles)
    pairs = sorted(
        combinations(range(len(edges)), 2),
        key=lambda pair: -fit_next_tree(*model.cells(pair, bins))[1],
    )
    boost(pairs[: config.pairs], config.pair_cycles)
    return model
