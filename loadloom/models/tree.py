"""Flat-array representation of a regression tree, used to save trees and send them to executors."""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

LEAF = -1

# Settings shared by all tree-based model families.
MAX_DEPTH = 5
RANDOM_SEED = 42


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree rooted at node 0. Rows go ``left`` when their ``feature`` value is at most ``threshold``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: Sequence[Mapping]) -> "Tree":
        """Build a tree from serialized nodes. Leaves point to themselves, so further traversal steps are no-ops."""
        rows = [
            (
                (LEAF, 0.0, index, index, node["leaf_value"])
                if node.get("feature") is None
                else (
                    node["feature"],
                    node["threshold"],
                    node["left_node"],
                    node["right_node"],
                    0.0,
                )
            )
            for index, node in enumerate(nodes)
        ]
        dtypes = (np.intp, np.float64, np.intp, np.intp, np.float64)
        return cls(
            *(np.array(column, dtype) for column, dtype in zip(zip(*rows), dtypes))
        )

    def to_nodes(self) -> list[dict]:
        """Serialize the tree to a list of node dictionaries."""
        columns = (
            array.tolist()
            for array in (
                self.feature,
                self.threshold,
                self.left,
                self.right,
                self.value,
            )
        )
        return [
            (
                {"leaf_value": value}
                if feature == LEAF
                else {
                    "feature": feature,
                    "threshold": threshold,
                    "left_node": left,
                    "right_node": right,
                }
            )
            for feature, threshold, left, right, value in zip(*columns)
        ]

    @property
    def leaves(self) -> np.ndarray:
        """The leaf node indices, in ascending order."""
        return np.flatnonzero(self.feature == LEAF)

    def leaf_of(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf node index for each row of a feature matrix."""
        flat_values = matrix.ravel()
        row_offsets = np.arange(0, matrix.size, matrix.shape[1])
        children = np.column_stack([self.right, self.left]).ravel()
        node = np.zeros(len(matrix), np.intp)
        while (feature := self.feature[node]).max(initial=LEAF) != LEAF:
            node = children[
                2 * node + (flat_values[row_offsets + feature] <= self.threshold[node])
            ]
        return node


def predict_ensemble(trees: Sequence[Tree], matrix: np.ndarray) -> np.ndarray:
    """Sum the leaf values across all trees for each row of a feature matrix."""
    return sum(
        (tree.value[tree.leaf_of(matrix)] for tree in trees), np.zeros(len(matrix))
    )


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a float64 matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float, copy=False)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
