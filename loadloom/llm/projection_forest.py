"""A forest of random-projection spill trees.

Each node splits its vectors by a random hyperplane through the origin. Vectors close to the
hyperplane spill into both children, so similar vectors are rarely separated. The hyperplanes are derived
from a seed, so nothing is fitted or stored, any task can route any vector, and the probability that a pair
shares a leaf depends only on its cosine similarity, never on the other vectors.

Several trees share their upper levels (a *trunk*) and differ only in their lower levels (*crowns*). A trunk's
terminal nodes (*forks*) each fit in one task, so a vector is shuffled once per fork, not once per leaf of every tree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

LEAF_SIZE = 256
SPILL = 0.1
RECALL = 0.99
MIN_DEPTH = 2
DIRECTIONS = 512
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# (row, node) assignments as two parallel arrays, sorted by row and then node.
Visits = tuple[np.ndarray, np.ndarray]


def _spill_margin(spill: float) -> float:
    """Return the margin around 0 within which a unit vector's projection on a standard normal direction spills."""
    return NormalDist().inv_cdf((1 + spill) / 2)


def separation_probability_bound(cosine: float, spill: float) -> float:
    """Return an upper bound on the probability that a single split separates two vectors.

    The projections of their midpoint and of their difference are independent normal variables,
    and the vectors are separated only if they fall on opposite sides of the entire spill region.
    """
    normal = NormalDist()
    distance = math.sqrt(max(2 - 2 * cosine, 1e-12))
    midpoint_norm = math.sqrt((1 + cosine) / 2)
    z = 2 * _spill_margin(spill) / distance
    return (
        2
        * distance
        * (normal.pdf(z) - z * normal.cdf(-z))
        * normal.pdf(0)
        / midpoint_norm
    )


@dataclass(frozen=True)
class Forest:
    """A forest of ``trunks * crowns`` trees whose splits send a fraction ``spill`` of their vectors to both children.

    Trunk ``t`` is rooted at node ``trunks + t``, and node ``n`` has children ``2n`` and ``2n + 1``.
    Crown ``c`` of fork ``f`` is rooted at node ``f * crowns + c``.
    """

    trunks: int
    trunk_depth: int
    crowns: int
    crown_depth: int
    spill: float = SPILL
    seed: int = 0

    @classmethod
    def sized_for(
        cls,
        n_vectors: int,
        fork_size: int,
        threshold: float,
        spill: float = SPILL,
        recall: float = RECALL,
    ) -> "Forest":
        """Size a forest for about ``fork_size`` vectors per fork and the given ``recall`` at the cosine threshold."""
        child_fraction = (1 + spill) / 2
        p_same_child = 1 - separation_probability_bound(threshold, spill)

        def required_depth(size: float, target_size: int) -> int:
            return max(
                MIN_DEPTH,
                math.ceil(math.log(target_size / max(size, 1), child_fraction)),
            )

        def required_trials(p_success: float) -> int:
            return math.ceil(math.log(1 - recall, max(1 - p_success, 1e-12)))

        trunk_depth = required_depth(n_vectors, fork_size)
        crown_depth = required_depth(n_vectors * child_fraction**trunk_depth, LEAF_SIZE)
        trunks = required_trials(recall * p_same_child**trunk_depth)
        crowns = required_trials(p_same_child**crown_depth)
        return cls(trunks, trunk_depth, crowns, crown_depth, spill)

    def for_vectors(self, unit_vectors: np.ndarray) -> "Routing":
        """Create a :class:`Routing` of the given unit vectors through this forest."""
        return Routing(
            self,
            unit_vectors,
            np.random.default_rng(self.seed).standard_normal(
                (DIRECTIONS, unit_vectors.shape[1])
            ),
        )


@dataclass(frozen=True)
class Routing:
    """Routes unit vectors through a forest. Each node selects one of the random ``directions`` by hashing its id."""

    forest: Forest
    units: np.ndarray
    directions: np.ndarray

    def _descend(self, rows: np.ndarray, nodes: np.ndarray, levels: int) -> Visits:
        margin = _spill_margin(self.forest.spill)
        for _ in range(levels):
            hashes = nodes.astype(np.uint64) * _HASH_MULTIPLIER
            direction_indices = (
                (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER >> 32
            ) % len(self.directions)
            projections = np.einsum(
                "ij,ij->i", self.units[rows], self.directions[direction_indices]
            )
            indices, side = np.nonzero(
                np.column_stack([projections <= margin, projections > -margin])
            )
            rows = rows[indices]
            nodes = 2 * nodes[indices] + side
        return rows, nodes

    def forks(self, trunk: int, rows: np.ndarray | None = None) -> Visits:
        """Route ``rows`` (all rows by default) through a trunk and return their fork assignments."""
        rows = np.arange(len(self.units)) if rows is None else rows
        return self._descend(
            rows,
            np.full(len(rows), self.forest.trunks + trunk),
            self.forest.trunk_depth,
        )

    def leaves(self, crown: int, rows: np.ndarray, forks: np.ndarray) -> Visits:
        """Route ``rows`` from their forks through one crown and return their leaf assignments."""
        return self._descend(
            rows, forks * self.forest.crowns + crown, self.forest.crown_depth
        )

    def leaves_of_fork(self, fork: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf_id, rows)`` across all crowns of a fork, assuming every vector belongs to that fork."""
        for crown in range(self.forest.crowns):
            rows, leaves = self.leaves(
                crown, np.arange(len(self.units)), np.full(len(self.units), fork)
            )
            order = np.argsort(leaves, kind="stable")
            leaf_ids, starts = np.unique(leaves[order], return_index=True)
            yield from zip(leaf_ids.tolist(), np.split(rows[order], starts[1:]))

    def first_meetings(
        self, left: np.ndarray, right: np.ndarray, leaf_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop row pairs that also share a leaf with a lower id, so that each link is counted once."""
        forest = self.forest
        last_root = (
            leaf_ids.max() >> forest.crown_depth
        ) // forest.crowns >> forest.trunk_depth
        for trunk in range(last_root - forest.trunks + 1):
            if not len(left):
                break
            forks = self.forks(
                trunk, np.flatnonzero(np.bincount(np.concatenate([left, right])))
            )
            for crown in range(forest.crowns):
                keep_mask = ~_shares_lower_leaf(
                    left, right, leaf_ids, *self.leaves(crown, *forks)
                )
                left = left[keep_mask]
                right = right[keep_mask]
                leaf_ids = leaf_ids[keep_mask]
        return left, right


def _shares_lower_leaf(
    left: np.ndarray,
    right: np.ndarray,
    limit: np.ndarray,
    rows: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose rows share a leaf with an id below the pair's ``limit``."""
    counts = np.bincount(rows)
    stride = leaves.max() + 1
    row_starts = np.cumsum(counts) - counts
    keys = rows * stride + leaves
    is_shared = np.zeros(len(left), bool)
    for offset in range(counts.max()):
        pairs = np.flatnonzero(~is_shared & (counts[left] > offset))
        candidates = leaves[row_starts[left[pairs]] + offset]
        probe_keys = right[pairs] * stride + candidates
        is_shared[pairs] = (candidates < limit[pairs]) & (
            keys[np.searchsorted(keys[:-1], probe_keys)] == probe_keys
        )
    return is_shared
