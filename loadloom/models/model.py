"""Common representation of fitted models across all model families."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, call_function, expr, lit, struct

from loadloom.functions.binding import with_split_codegen
from loadloom.functions.numbers import all_finite_sql
from loadloom.models.tree import LEAF, Tree, as_matrix, predict_ensemble
from loadloom.schema import FEATURES, quoted

# Up to these node counts, a model runs in the JVM as a SQL expression. Above them, preparing the
# expression costs more than scoring Arrow batches with numpy. Expressions inside higher-order
# array functions skip code generation, so their limit is higher.
MAX_COMPILED_NODES = 1000
MAX_SQL_NODES = 8000


@dataclass(frozen=True, eq=False)
class DemandModel:
    """An additive model that sums ``intercept``, the weighted features and one leaf value per tree.

    ``weights`` is empty or has one entry per feature. Weights and trees refer to ``features`` by
    index, while input columns are resolved by name. A row with a null, NaN or infinite feature
    gets a null prediction.
    """

    intercept: float = 0.0
    weights: Sequence[float] = ()
    trees: Sequence[Tree] = ()
    features: Sequence[str] = FEATURES

    def __post_init__(self) -> None:
        if len(self.weights) not in (0, len(self.features)):
            raise ValueError(
                f"{len(self.weights)} weights do not fit {len(self.features)} features"
            )

    @property
    def n_nodes(self) -> int:
        """The total number of nodes across all trees."""
        return sum(len(tree.value) for tree in self.trees)

    @property
    def runs_as_sql(self) -> bool:
        """Whether :meth:`predictions` returns a native SQL expression, usable inside higher-order functions."""
        return self.n_nodes <= MAX_SQL_NODES

    def prediction(self) -> Column:
        """Build the prediction column for a DataFrame that contains the feature columns."""
        columns = [quoted(name) for name in self.features]
        if self.n_nodes > MAX_COMPILED_NODES:
            return arrow_udf(self.batch_scorer(), "double")(struct(*columns))
        prediction = expr(self._sql(columns))
        return prediction + with_split_codegen(lit(0.0)) if self.trees else prediction

    def predictions(self, instances: Column) -> Column:
        """Score each feature struct in an array column, preserving order."""
        if not self.runs_as_sql:
            return self._arrow_predictions(instances)
        fields = [f"instance.{quoted(name)}" for name in self.features]
        return call_function(
            "transform", instances, expr(f"instance -> {self._sql(fields)}")
        )

    def batch_scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a picklable function that scores an Arrow array of feature structs on executors."""
        intercept = self.intercept
        weights = np.array(self.weights)
        trees = self.trees
        features = self.features

        def predict(instances: pa.Array) -> pa.Array:
            matrix = as_matrix([instances.field(name) for name in features])
            values = (
                intercept
                + matrix[:, : len(weights)] @ weights
                + predict_ensemble(trees, matrix)
            )
            return pa.array(values, mask=~np.isfinite(matrix).all(axis=1))

        return predict

    def _sql(self, columns: Sequence[str]) -> str:
        terms = [
            _double_sql(self.intercept),
            *(
                f"{_double_sql(weight)} * {column}"
                for weight, column in zip(self.weights, columns)
            ),
            *(_tree_sql(tree, columns) for tree in self.trees),
        ]
        return f"IF({all_finite_sql(columns)}, {_balanced_sum_sql(terms)}, NULL)"

    def _arrow_predictions(self, instances: Column) -> Column:
        predict = self.batch_scorer()

        @arrow_udf("array<double>")
        def predict_lists(lists: pa.Array) -> pa.Array:
            offsets = np.r_[
                0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            ].astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, predict(lists.flatten()), mask=lists.is_null()
            )

        return predict_lists(instances)


@dataclass(frozen=True)
class NamedModel:
    """A model with its name and storage path."""

    name: str
    path: str
    model: DemandModel

    @property
    def family(self) -> str:
        """The model family, taken from the name prefix before ``_model_``."""
        return self.name.partition("_model_")[0]


def _double_sql(value: float) -> str:
    return f"{float(value)!r}D" if np.isfinite(value) else f"double('{value}')"


def _tree_sql(tree: Tree, columns: Sequence[str], node: int = 0) -> str:
    if tree.feature[node] == LEAF:
        return _double_sql(tree.value[node])
    left, right = (
        _tree_sql(tree, columns, child[node]) for child in (tree.left, tree.right)
    )
    return f"IF({columns[tree.feature[node]]} <= {_double_sql(tree.threshold[node])}, {left}, {right})"


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Sum terms as a balanced binary tree; chaining hundreds of additions would overflow the planner's stack."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
