"""Ordinary least squares, fitted globally or per group in a single scan.

Each task reduces its rows to the triangular R factor of their QR decomposition: a few hundred
values that determine the fit. Factors are merged by stacking them and decomposing again, so only
the factors are shuffled. This is TSQR (Demmel, Grigori, Hoemmen and Langou, 2012).

MLlib's ``LinearRegression`` fits one model per job and has no defined solution for collinear
features. Those are common here: with any three months, ``month`` is a linear combination of its
sine and cosine. This module returns the minimum-norm solution in terms of standardised weights.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    expr,
    inline,
    lit,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from loadloom.errors import NotEnoughHistoryError
from loadloom.models.model import DemandModel
from loadloom.models.tree import as_matrix
from loadloom.operators.scaling import ZERO_STDDEV_TOLERANCE
from loadloom.schema import FEATURES, LABEL, quoted

# Singular values below this fraction of the largest are rounding noise from collinear features.
RANK_TOLERANCE = 1e-10

# Number of buckets used to pre-aggregate factors before the final merge of a global fit.
MERGE_BUCKETS = 512

_FACTOR_SCHEMA = "factor array<double>"
_FIT_SCHEMA = (
    "n_train bigint, train_rmse double, intercept double, weights array<double>, "
    "label_mean double, scaled_weights array<double>, means array<double>, deviations array<double>"
)


def fit(train: DataFrame, features: Sequence[str] = FEATURES) -> DemandModel:
    """Fit one model to all rows."""
    row = fit_groups(train, [], features).first()
    if row is None:
        raise NotEnoughHistoryError("There are no rows to train on")
    return DemandModel(row.intercept, row.weights, features=tuple(features))


def fit_groups(
    train: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit one model per ``keys`` group. See :func:`solve` for the output columns."""
    if keys:
        return solve(factorize(train, keys, features), keys, features)
    bucketed = train.withColumn("_lane", spark_partition_id() % MERGE_BUCKETS)
    merged = merge_factors(
        factorize(bucketed, ["_lane"], features), ["_lane"], features
    )
    return solve(merged.withColumn("_all", lit(True)), ["_all"], features).drop("_all")


def factorize(
    df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the R ``factor`` of the matrix ``[1, features, label]`` per partition and ``keys`` group."""
    keys, columns = list(keys), [*features, LABEL]

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factors = {}
        for batch in batches:
            matrix = np.column_stack(
                [np.ones(len(batch)), as_matrix([batch[name] for name in columns])]
            )
            if not np.isfinite(matrix).all():
                raise ValueError("A training row has a missing or non-finite value")
            key_columns = pa.table(batch.select(keys))
            indexed = key_columns.append_column("_row", pa.array(np.arange(len(batch))))
            groups = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "list")]
            )
            for key, row_indices in zip(
                groups.select(keys).to_pylist(), groups["_row_list"]
            ):
                key = tuple(key.values())
                stacked = np.vstack(
                    [
                        factors.get(key, matrix[:0]),
                        matrix[row_indices.values.to_numpy()],
                    ]
                )
                factors[key] = np.linalg.qr(stacked, mode="r")
        if factors:
            key_arrays = [
                pa.array(values, field.type)
                for values, field in zip(zip(*factors), key_columns.schema)
            ]
            flat_factors = pa.array([factor.ravel() for factor in factors.values()])
            yield pa.record_batch([*key_arrays, flat_factors], names=[*keys, "factor"])

    projected = df.select(
        *keys, *(col(quoted(name)).cast("double").alias(name) for name in columns)
    )
    return projected.mapInArrow(
        factorize_partition, _keyed_schema(df, keys, _FACTOR_SCHEMA)
    )


def merge_factors(
    factors: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Merge partial factors into one factor per ``keys`` group."""
    keys, n_columns = list(keys), len(features) + 2

    def merge_group(group: pa.Table) -> pa.Table:
        return (
            group.select(keys)
            .slice(0, 1)
            .append_column(
                "factor", pa.array([_merge_group_factors(group, n_columns).ravel()])
            )
        )

    return factors.groupBy(*keys).applyInArrow(
        merge_group, _keyed_schema(factors, keys, _FACTOR_SCHEMA)
    )


def solve(
    factors: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Merge the factors of each ``keys`` group and solve for its coefficients.

    ``intercept`` and ``weights`` apply to unscaled features. ``label_mean`` and ``scaled_weights``
    apply to features standardised with the training ``means`` and population standard ``deviations``.
    """
    keys, n_columns = list(keys), len(features) + 2

    def solve_group(group: pa.Table) -> pa.Table:
        model = group.select(keys).slice(0, 1)
        for name, value in _solve_factor(
            _merge_group_factors(group, n_columns)
        ).items():
            model = model.append_column(name, pa.array([value]))
        return model

    return factors.groupBy(*keys).applyInArrow(
        solve_group, _keyed_schema(factors, keys, _FIT_SCHEMA)
    )


def joined_prediction(features: Sequence[str] = FEATURES) -> Column:
    """Build the prediction expression for rows joined to their model's ``intercept`` and ``weights``."""
    terms = (
        f"weights[{index}] * {quoted(name)}" for index, name in enumerate(features)
    )
    return expr(" + ".join(["intercept", *terms]))


def standardized_coefficients(
    fitted: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return one row per model ``term``. Weights are in kWh per standard deviation, so they are comparable."""
    terms = arrays_zip(
        lit([*features, "intercept"]).alias("term"),
        array_append("scaled_weights", col("label_mean")).alias("weight"),
        col("means").alias("train_mean"),
        col("deviations").alias("train_std"),
    )
    return fitted.select(inline(terms))


def _keyed_schema(df: DataFrame, keys: Sequence[str], fields_ddl: str) -> StructType:
    return StructType(
        [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(fields_ddl)]
    )


def _merge_group_factors(group: pa.Table, n_columns: int) -> np.ndarray:
    return np.linalg.qr(
        group["factor"].combine_chunks().flatten().to_numpy().reshape(-1, n_columns),
        mode="r",
    )


def _solve_factor(factor: np.ndarray) -> dict:
    # The intercept column comes first, so the first row encodes the means and the rest describes centred data.
    n_rows = round(factor[0, 0] ** 2)
    means = factor[0, 1:-1] / factor[0, 0]
    label_mean = factor[0, -1] / factor[0, 0]
    centred, labels = factor[1:, 1:-1], factor[1:, -1]
    stddevs = np.linalg.norm(centred, axis=0) / np.sqrt(n_rows)
    has_variance = stddevs > ZERO_STDDEV_TOLERANCE * np.maximum(np.abs(means), 1)
    scaled_weights, weights = np.zeros((2, len(means)))
    scaled_weights[has_variance] = np.linalg.lstsq(
        centred[:, has_variance] / stddevs[has_variance], labels, RANK_TOLERANCE
    )[0]
    weights[has_variance] = scaled_weights[has_variance] / stddevs[has_variance]
    return {
        "n_train": n_rows,
        "train_rmse": np.linalg.norm(labels - centred @ weights) / np.sqrt(n_rows),
        "intercept": label_mean - weights @ means,
        "weights": weights,
        "label_mean": label_mean,
        "scaled_weights": scaled_weights,
        "means": means,
        "deviations": stddevs * has_variance,
    }


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
