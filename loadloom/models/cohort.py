"""Cohorts of trees grown together level by level, and the aggregates that determine their splits and leaf values.

Rows are passed as ``bins``, a matrix of bin indices with shape ``(n_features, n_rows)``, and their ``residuals``.
"""

import sys
from dataclasses import dataclass, replace

import numpy as np
from pyspark import cloudpickle

from loadloom.models.tree import MAX_DEPTH, Tree

NUM_BINS = 64
MAX_LEAVES = 2**MAX_DEPTH

# No bin exceeds this threshold, so a node that uses it sends all rows to its left child.
_NO_SPLIT_BIN = NUM_BINS - 1


@dataclass(frozen=True)
class TreeParams:
    """Parameters for splitting nodes and computing their values.

    Residuals and values are quantised to multiples of ``unit``, a power of two chosen so that their sums have no
    rounding error. This makes the trees independent of row order and partitioning.
    """

    learning_rate: float
    min_leaf_rows: int
    unit: float

    def rounded(self, values: np.ndarray) -> np.ndarray:
        """Round each value to the nearest multiple of ``unit``."""
        return np.rint(values / self.unit) * self.unit

    def node_values(self, sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each node's mean residual scaled by the learning rate."""
        return self.rounded(self.learning_rate * sums / np.maximum(counts, 1))


@dataclass(frozen=True, eq=False)
class Cohort:
    """A group of ``size`` trees of equal depth. ``levels`` holds each node's split feature and highest left-child bin.

    Nodes in a level are indexed across all trees, so the children of node ``n`` are ``2n`` and ``2n + 1``.
    ``values`` holds the predictions of the deepest nodes, which are provisional until the cohort is :meth:`finished`.
    """

    size: int
    values: np.ndarray
    levels: tuple[tuple[np.ndarray, np.ndarray], ...] = ()

    @classmethod
    def planted(cls, size: int) -> "Cohort":
        """Create a cohort of root-only trees that predict zero."""
        return cls(size, np.zeros(size))

    @property
    def is_full_grown(self) -> bool:
        """Whether the trees have reached maximum depth, leaving only the final leaf values to compute."""
        return len(self.levels) == MAX_DEPTH

    def nodes_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the within-tree index of each row's deepest node, with shape ``(size, n_rows)``.

        Root-only trees share a single ``(1, n_rows)`` result. A vectorised byte comparison over all rows for
        every node is much faster than looking up each row's split feature.
        """
        nodes = np.zeros((self.size if self.levels else 1, bins.shape[1]), np.uint8)
        for depth, (feature, split_bin) in enumerate(self.levels):
            width = 2**depth
            goes_right = np.zeros(nodes.shape, bool)
            for node in range(width):
                goes_right |= (nodes == node) & (
                    bins[feature[node::width]] > split_bin[node::width, None]
                )
            nodes += nodes + goes_right.view(np.uint8)
        return nodes

    def predictions(self, nodes: np.ndarray) -> np.ndarray:
        """Sum the trees' predictions for rows assigned to the given nodes."""
        return sum(map(np.take, self.values.reshape(self.size, -1), nodes))

    def histograms(
        self, nodes: np.ndarray, bins: np.ndarray, residuals: np.ndarray
    ) -> list[np.ndarray]:
        """Compute row counts and residual sums by node, feature and bin.

        Complex weights accumulate the count and the residual in a single addition. When there are enough rows to
        fill it, two trees share a joint histogram over node pairs, whose marginals are the per-tree histograms.
        """
        width = 2 ** len(self.levels)
        weights = residuals + 1j
        trees_per_histogram = 2 if len(residuals) >= 2 * width**2 * NUM_BINS else 1
        totals = np.empty((len(nodes), width, len(bins), NUM_BINS), complex)
        for start in range(0, len(nodes), trees_per_histogram):
            trees = slice(start, start + trees_per_histogram)
            shape = (width,) * len(nodes[trees])
            node_offsets = (
                np.ravel_multi_index(nodes[trees], shape).astype(np.uint32) * NUM_BINS
            )
            for feature, feature_bins in enumerate(bins):
                hist = np.zeros((*shape, NUM_BINS), complex)
                np.add.at(hist.reshape(-1), node_offsets + feature_bins, weights)
                totals[trees, :, feature] = (
                    hist if len(shape) == 1 else (hist.sum(axis=1), hist.sum(axis=0))
                )
        return [
            part.reshape(-1, len(bins), NUM_BINS).copy()
            for part in (totals.imag, totals.real)
        ]

    def deepened(
        self, counts: np.ndarray, sums: np.ndarray, params: TreeParams
    ) -> "Cohort":
        """Add a level, using :meth:`histograms` to choose the split that most reduces each node's squared error.

        The roots share one histogram, so each in turn takes the best split among the features least used so far.
        """
        left_count = counts.cumsum(axis=2)
        left_sum = sums.cumsum(axis=2)
        total_count = left_count[:, :1, -1:]
        total_sum = left_sum[:, :1, -1:]
        right_count = total_count - left_count
        gain = np.square(left_sum * total_count - total_sum * left_count) / np.maximum(
            left_count * right_count, 1
        )
        gain *= (
            (counts > 0)
            & (left_count >= params.min_leaf_rows)
            & (right_count >= params.min_leaf_rows)
        )
        if self.levels:
            node, split = np.arange(len(gain)), gain.reshape(len(gain), -1).argmax(
                axis=1
            )
        else:
            rank_in_feature = np.argsort(np.argsort(-gain, kind="stable"))
            ranking = np.lexsort(
                (-gain.ravel(), rank_in_feature.ravel(), gain.ravel() == 0)
            )
            node, split = np.zeros(self.size, np.intp), np.resize(
                ranking[: np.count_nonzero(gain) or 1], self.size
            )
        feature, split_bin = np.divmod(split, NUM_BINS)
        split_bin = np.where(
            gain[node, feature, split_bin] > 0, split_bin, _NO_SPLIT_BIN
        ).astype(np.uint8)
        child_sums, child_counts = (
            np.column_stack(
                [
                    left[node, feature, split_bin],
                    left[node, 0, -1] - left[node, feature, split_bin],
                ]
            ).ravel()
            for left in (left_sum, left_count)
        )
        return Cohort(
            self.size,
            params.node_values(child_sums, child_counts),
            (*self.levels, (feature, split_bin)),
        )

    def leaf_totals(self, nodes: np.ndarray, residuals: np.ndarray) -> list[np.ndarray]:
        """Compute leaf co-occurrence counts and per-leaf residual sums for a cohort at maximum depth."""
        n_leaves = self.size * MAX_LEAVES
        leaves = nodes + np.arange(0, n_leaves, MAX_LEAVES)[:, None]
        cooccurrence = [
            np.bincount(
                (tree_nodes.astype(np.intp) * n_leaves + leaves[i:]).ravel(),
                minlength=MAX_LEAVES * n_leaves,
            )
            for i, tree_nodes in enumerate(nodes)
        ]
        sums = np.bincount(leaves.ravel(), np.tile(residuals, self.size), n_leaves)
        return [np.reshape(cooccurrence, (n_leaves, n_leaves)), sums]

    def finished(
        self, cooccurrence: np.ndarray, sums: np.ndarray, params: TreeParams
    ) -> "Cohort":
        """Compute each tree's final leaf values in order, using the residuals after all earlier trees.

        A tree affects the residual sum of a later tree's leaf only through the rows they share, so the
        :meth:`leaf_totals` can be updated exactly without rescanning the data.
        """
        values = np.zeros(len(sums))
        for start in range(0, len(sums), MAX_LEAVES):
            tree_leaves = slice(start, start + MAX_LEAVES)
            values[tree_leaves] = params.node_values(
                sums[tree_leaves], cooccurrence.diagonal()[tree_leaves]
            )
            sums = sums - values[tree_leaves] @ cooccurrence[tree_leaves]
        return replace(self, values=values)

    def tree(self, tree_idx: int, edges: np.ndarray) -> Tree:
        """Export one tree in its saved format. ``edges`` holds each feature's upper bin edges."""
        nodes = []

        def add_subtree(depth: int, node: int) -> int:
            if depth == len(self.levels):
                nodes.append({"leaf_value": self.values[node]})
                return len(nodes) - 1
            feature, split_bin = (values[node] for values in self.levels[depth])
            if split_bin == _NO_SPLIT_BIN:
                return add_subtree(depth + 1, 2 * node)
            idx = len(nodes)
            nodes.append({"feature": feature, "threshold": edges[feature, split_bin]})
            nodes[idx].update(
                left_node=add_subtree(depth + 1, 2 * node),
                right_node=add_subtree(depth + 1, 2 * node + 1),
            )
            return idx

        add_subtree(0, tree_idx)
        return Tree.from_nodes(nodes)


# Pickle this module by value in task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
