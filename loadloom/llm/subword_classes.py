"""Frequency-based subword classes, with within-class probabilities estimated from corpus counts."""

from dataclasses import dataclass, replace

import numpy as np

COUNT_SMOOTHING = 0.1
# Weight of the within-class unigram prior, in pseudo-counts per preceding subword.
PAIR_SMOOTHING = 8.0
# Number of leading cells (the most frequent contexts) stored in a dense array. Affects performance only.
DENSE_CELLS = 1 << 22


@dataclass(frozen=True)
class SparseTable:
    """Lookup table with a dense ``head`` and a sparse tail of sorted ``cells`` and ``values``. Defaults to zero."""

    head: np.ndarray
    cells: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, values: np.ndarray) -> "SparseTable":
        """Build a table from ``cells`` and their ``values``. Cell indices must be unique but need not be sorted."""
        head = np.zeros(DENSE_CELLS, np.float32)
        is_dense = cells < DENSE_CELLS
        head[cells[is_dense]] = values[is_dense]
        sparse_idx = np.flatnonzero(~is_dense)
        sparse_idx = sparse_idx[np.argsort(cells[sparse_idx])]
        return cls(head, cells[sparse_idx], values[sparse_idx].astype(np.float32))

    def take(self, cells: np.ndarray) -> np.ndarray:
        """Look up the value at each cell index."""
        values = self.head.take(cells, mode="clip")
        is_sparse = cells >= len(self.head)
        values[is_sparse] = 0
        if len(self.cells):
            sparse_cells = cells[is_sparse]
            idx = np.minimum(
                np.searchsorted(self.cells, sparse_cells), len(self.cells) - 1
            )
            values[is_sparse] = np.where(
                self.cells[idx] == sparse_cells, self.values[idx], 0
            )
        return values


@dataclass(frozen=True)
class SubwordClasses:
    """Each subword's smoothed ``frequency``, class, within-class log probability, and bigram table row and column.

    Frequent subwords have their own row and column. The rest share the last row and one column per class.
    Given the preceding subword's row, ``log_discount`` scales down all probabilities in a class, and ``log_lift``
    boosts the columns observed in that context.
    """

    frequency: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray
    row_of: np.ndarray
    column_of: np.ndarray
    shape: tuple[int, int]
    log_discount: np.ndarray | None = None
    log_lift: SparseTable | None = None

    @classmethod
    def by_frequency(
        cls, counts: np.ndarray, n_classes: int, n_frequent: int
    ) -> "SubwordClasses":
        """Bin subwords by frequency rank into classes of about equal mass. The most frequent get singleton classes."""
        frequency = (counts + COUNT_SMOOTHING) / (counts + COUNT_SMOOTHING).sum()
        ranking = np.argsort(-frequency, kind="stable")
        class_ids = np.full(len(counts), n_classes - 1)
        start = 0
        for class_id in range(n_classes - 1):
            remaining = frequency[ranking[start:]]
            stop = start + max(
                1,
                np.searchsorted(
                    np.cumsum(remaining), remaining.sum() / (n_classes - class_id)
                ),
            )
            class_ids[ranking[start:stop]], start = class_id, stop
        log_probs = np.log(frequency / np.bincount(class_ids, frequency)[class_ids])
        rows = np.minimum(np.argsort(ranking), n_frequent)
        columns = np.where(rows < n_frequent, rows, n_frequent + class_ids)
        return cls(
            frequency,
            class_ids,
            log_probs,
            rows,
            columns,
            (n_frequent + 1, n_frequent + n_classes),
        )

    def cells(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return the flat bigram table index of each pair of adjacent subwords."""
        return self.row_of.take(prev_ids) * self.shape[1] + self.column_of.take(
            next_ids
        )

    def with_pair_counts(
        self, cells: np.ndarray, counts: np.ndarray
    ) -> "SubwordClasses":
        """Return a copy that uses bigram counts to condition within-class probabilities on the preceding subword."""
        rows, columns = np.divmod(cells, self.shape[1])
        prior = np.bincount(self.column_of, np.exp(self.log_share))
        column_classes = np.zeros(self.shape[1], np.intp)
        column_classes[self.column_of] = self.class_of
        class_counts = np.zeros((self.shape[0], self.class_of.max() + 1))
        np.add.at(class_counts, (rows, column_classes[columns]), counts)
        log_discount = -np.log1p(class_counts / PAIR_SMOOTHING).astype(np.float32)
        log_lift = SparseTable.of(
            cells, np.log1p(counts / (prior[columns] * PAIR_SMOOTHING))
        )
        return replace(self, log_discount=log_discount, log_lift=log_lift)

    def log_shares(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return the log probability of each subword in ``next_ids``, given its class and the preceding subword."""
        log_prior = self.log_share.take(next_ids)
        if self.log_lift is None:
            return log_prior
        discount_idx = self.row_of.take(prev_ids) * self.log_discount.shape[
            1
        ] + self.class_of.take(next_ids)
        return (
            log_prior
            + self.log_discount.take(discount_idx)
            + self.log_lift.take(self.cells(prev_ids, next_ids))
        )
