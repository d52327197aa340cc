"""Gradient-boosted trees with squared-error loss, trained on histograms aggregated over all rows.

Each round grows one tree and considers all features at every split. One pass over the data adds one level
to a tree, so growing trees sequentially takes six passes per tree. With look-ahead, training is pipelined:
each pass starts a cohort of new trees and adds a level to all unfinished ones. Their splits are then chosen
from the residuals of the finished trees minus the provisional predictions of older unfinished trees.

In both modes, a leaf's value is exactly the learning rate times its mean residual after all earlier
trees, so the training error never increases.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from loadloom.models.blocks import Arrays, Blocks
from loadloom.models.cohort import NUM_BINS, Cohort, TreeParams
from loadloom.models.model import DemandModel
from loadloom.models.training_set import TrainingSet
from loadloom.models.tree import as_matrix
from loadloom.operators.splits import SIDE, TEST, TRAIN
from loadloom.schema import FEATURES, LABEL

# Default cap on the combined learning rate of the trees started in one pass.
RATE_PER_PASS = 0.8
MAX_DEFAULT_LOOK_AHEAD = 32

# Checkpoint the residuals after this many cohorts. In between, each pass subtracts their predictions again.
COHORTS_PER_CHECKPOINT = 8


def fit(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    trees: int,
    learning_rate: float,
    min_leaf_rows: int = 1,
    look_ahead: int | None = None,
) -> DemandModel:
    """Fit ``trees`` boosted trees, starting from the mean label, without early stopping.

    ``look_ahead`` is the number of trees started per pass while earlier ones are still growing, so training takes
    about ``trees / look_ahead`` passes. Use 0 for standard boosting, where each tree finishes before the next starts.
    """
    if look_ahead is None:
        look_ahead = min(
            math.floor(RATE_PER_PASS / learning_rate), MAX_DEFAULT_LOOK_AHEAD
        )
    if look_ahead < 0:
        raise ValueError(f"The look-ahead cannot be negative; got {look_ahead}")
    data = TrainingSet.prepare(train, features)
    n_rows, mean, label_range = data.rows.agg(
        count("*"), avg(LABEL), F.max(LABEL) - F.min(LABEL)
    ).first()
    params = TreeParams(
        learning_rate, min_leaf_rows, unit=math.ulp(4 * n_rows * (label_range or 1.0))
    )
    data = data.in_few_tasks(n_rows)
    edges = compute_bin_edges(data, len(features), n_rows)

    def to_bins(matrix: np.ndarray) -> Arrays:
        return np.array(
            list(map(np.searchsorted, edges, matrix.T)), np.uint8
        ), params.rounded(matrix[:, -1] - mean)

    cohorts = _grow_cohorts(
        Blocks.of(data.rows, data.tasks, to_bins).stored(), trees, look_ahead, params
    )
    fitted_trees = [
        cohort.tree(tree_idx, edges)
        for cohort in cohorts
        for tree_idx in range(cohort.size)
    ]
    return DemandModel(mean, trees=fitted_trees, features=tuple(features))


def _grow_cohorts(
    blocks: Blocks, trees: int, look_ahead: int, rules: TreeParams
) -> Iterator[Cohort]:
    """Train on blocks of binned features and residuals, yielding the finished cohorts in order."""
    remaining_trees = trees
    growing = []
    uncheckpointed = []
    try:
        while remaining_trees or growing:
            if remaining_trees and (look_ahead or not growing):
                growing.append(Cohort.planted(min(look_ahead or 1, remaining_trees)))
                remaining_trees -= growing[-1].size
            if len(uncheckpointed) == COHORTS_PER_CHECKPOINT:
                blocks, uncheckpointed = (
                    blocks.map(partial(_update_residuals, uncheckpointed)),
                    [],
                )
            oldest_at_max_depth = growing[0].is_full_grown
            updated_fields = blocks.sum(
                partial(_compute_block_statistics, uncheckpointed, growing),
                partial(_advance_cohorts, growing, rules),
            )
            growing = [Cohort(**fields) for fields in updated_fields]
            if oldest_at_max_depth:
                uncheckpointed.append(growing.pop(0))
                yield uncheckpointed[-1]
    finally:
        blocks.release()


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Convert float32 bit patterns to order-preserving integers. The conversion is its own inverse."""
    return bits ^ ((bits >> 31) & 0x7FFFFFFF)


def _sorted_keys(matrix: np.ndarray) -> Arrays:
    float32_max = np.finfo(np.float32).max
    feature_values = (
        matrix.T[:-1]
        .clip(-float32_max, float32_max)
        .round(9)
        .astype(np.float32, order="C")
    )
    return [np.sort(_to_sortable_bits(feature_values.view(np.int32)))]


def _count_rows_below(settled: np.ndarray, shift: int, keys: np.ndarray) -> Arrays:
    return [
        np.array(list(map(np.searchsorted, keys, settled + (np.arange(256) << shift))))
    ]


def compute_bin_edges(data: TrainingSet, n_features: int, n_rows: int) -> np.ndarray:
    """Compute each feature's upper bin edges from its quantiles over all rows, exact to float32 precision.

    Uses radix selection: each of four passes resolves one byte of every quantile by counting the rows below
    each candidate value.
    """
    ranks = (n_rows - 1) * np.arange(1, NUM_BINS)[:, None] // NUM_BINS

    def select_next_byte(totals: Arrays) -> Arrays:
        return [
            (counts_below <= ranks).sum(axis=2, keepdims=True) - 1
            for counts_below in totals
        ]

    keys = np.full((n_features, NUM_BINS - 1, 1), -(2**31))
    blocks = Blocks.of(data.rows, data.tasks, _sorted_keys).stored()
    try:
        for shift in (24, 16, 8, 0):
            (byte,) = blocks.sum(
                partial(_count_rows_below, keys, shift), select_next_byte
            )
            keys = keys + (byte << shift)
    finally:
        blocks.release()
    quantiles = (
        _to_sortable_bits(keys[..., 0].astype(np.int32)).view(np.float32).astype(float)
    )
    # Place each edge just above its quantile, so values that differ only by rounding stay in the same bin.
    return quantiles + 1e-6 * np.abs(quantiles) + 1e-9


def _update_residuals(
    finished: Sequence[Cohort], bins: np.ndarray, residuals: np.ndarray
) -> Arrays:
    """Return the block with the finished cohorts' predictions subtracted from its residuals."""
    return bins, residuals - sum(
        cohort.predictions(cohort.nodes_of(bins)) for cohort in finished
    )


def _compute_block_statistics(
    finished: Sequence[Cohort], growing: Sequence[Cohort], *block: np.ndarray
) -> Arrays:
    """Compute a block's row counts and residual sums for one pass: two arrays per growing cohort, oldest first."""
    (bins, residuals), totals = _update_residuals(finished, *block), []
    for cohort in growing:
        nodes = cohort.nodes_of(bins)
        if cohort.is_full_grown:
            totals += cohort.leaf_totals(nodes, residuals)
        else:
            totals += cohort.histograms(nodes, bins, residuals)
        residuals = residuals - cohort.predictions(nodes)
    return totals


def _advance_cohorts(
    growing: Sequence[Cohort], rules: TreeParams, totals: Arrays
) -> list[dict]:
    """Advance each cohort by one pass and return its fields, which are much smaller than the aggregated totals."""
    return [
        vars(
            (cohort.finished if cohort.is_full_grown else cohort.deepened)(
                counts, sums, rules
            )
        )
        for cohort, counts, sums in zip(growing, totals[::2], totals[1::2], strict=True)
    ]


def loss_curve(model: DemandModel, split_df: DataFrame) -> DataFrame:
    """Compute ``train_mse`` and ``test_mse`` after each boosting round (``round_no``) in a single scan."""
    intercept, trees = model.intercept, model.trees

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(trees), 2))
        row_counts = np.zeros(2)
        for batch in batches:
            matrix = as_matrix(batch.columns)
            residual = matrix[:, -3] - intercept
            split_indicators = matrix[:, -2:].copy()
            row_counts += split_indicators.sum(axis=0)
            for tree_idx, tree in enumerate(trees):
                residual -= tree.value[tree.leaf_of(matrix)]
                totals[tree_idx] += residual**2 @ split_indicators
        columns = [
            np.arange(1, len(trees) + 1),
            *totals.T,
            *np.broadcast_to(row_counts, totals.shape).T,
        ]
        yield pa.record_batch(
            columns, names=["round_no", "train", "test", "n_train", "n_test"]
        )

    indicator_cols = [(col(SIDE) == side).alias(f"in_{side}") for side in (TRAIN, TEST)]
    partial_sums = split_df.select(*model.features, LABEL, *indicator_cols).mapInArrow(
        sum_squared_errors,
        "round_no bigint, train double, test double, n_train double, n_test double",
    )
    return partial_sums.groupBy("round_no").agg(
        *(
            try_divide(F.sum(side), F.sum(f"n_{side}")).alias(f"{side}_mse")
            for side in (TRAIN, TEST)
        )
    )


# Pickle this module by value in task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
