"""A single regression tree, fitted by MLlib."""

import re
from collections.abc import Iterator, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame

from loadloom.models.model import DemandModel
from loadloom.models.training_set import TrainingSet, without_noise_sql
from loadloom.models.tree import MAX_DEPTH, RANDOM_SEED, Tree
from loadloom.schema import FEATURES, LABEL, quoted

_NODE_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def fit_tree(train: DataFrame, features: Sequence[str] = FEATURES) -> DemandModel:
    """Fit one regression tree with squared-error loss. A high ``maxBins`` is affordable for a single fit."""
    rounded = TrainingSet.prepare(train, features).rows.selectExpr(
        *(f"{without_noise_sql(name)} AS {quoted(name)}" for name in features),
        f"rint({LABEL} * 1e9) / 1e9 AS label",
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(rounded)
    model = DecisionTreeRegressor(
        maxDepth=MAX_DEPTH, maxBins=512, seed=RANDOM_SEED
    ).fit(assembled)
    return DemandModel(trees=[parse_tree(model)], features=tuple(features))


def parse_tree(model: DecisionTreeRegressionModel) -> Tree:
    """Parse a fitted MLlib tree from ``toDebugString``, the only Python API that exposes its structure."""
    matches = _NODE_LINE_PATTERN.finditer(model.toDebugString)
    nodes = []
    _parse_subtree(next(matches), matches, nodes)
    return Tree.from_nodes(nodes)


def _parse_subtree(
    node_match: re.Match, remaining_matches: Iterator[re.Match], nodes: list[dict]
) -> int:
    feature, threshold, value = node_match.groups()
    node_index = len(nodes)
    nodes.append(
        {"leaf_value": float(value)}
        if value
        else {"feature": int(feature), "threshold": float(threshold)}
    )
    if not value:
        for child in ("left_node", "right_node"):
            nodes[node_index][child] = _parse_subtree(
                next(remaining_matches), remaining_matches, nodes
            )
    return node_index
