"""Forecast error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_pop,
    when,
)

from loadloom.errors import IncompleteDataError
from loadloom.functions.numbers import all_finite_sql
from loadloom.schema import FEATURES, LABEL, PREDICTION, quoted, require_columns

# Features that also serve as naive baseline forecasts, which a trained model has to outperform.
BASELINES = ("lag_1", "lag_24", "lag_168", "hour_dow_mean")


def require_complete(df: DataFrame, features: Sequence[str] = FEATURES) -> int:
    """Raise unless every row has a finite label and finite features. Returns the row count."""
    required_cols = (LABEL, *features)
    require_columns(df, required_cols)
    n_rows, n_complete = df.agg(
        count("*"), count_if(expr(all_finite_sql(map(quoted, required_cols))))
    ).first()
    if n_complete < n_rows:
        raise IncompleteDataError(
            f"{n_rows - n_complete} of {n_rows} rows lack a finite label or feature"
        )
    return n_rows


def with_completeness_check(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows unchanged, with the :func:`require_complete` check applied lazily when they are scanned."""
    required_cols = (LABEL, *features)
    require_columns(df, required_cols)
    assertion = assert_true(
        expr(all_finite_sql(map(quoted, required_cols))),
        "A row lacks a finite label or feature",
    )
    return df.filter(assertion.isNull())


def error_metric_aggregates(actual: Column, predicted: Column) -> dict[str, Column]:
    """Build the ``n_rows``, ``mae``, ``mse``, ``rmse`` and ``r2`` aggregates over rows with a non-null ``actual``.

    Constant labels have zero variance, in which case ``r2`` is 1 for a perfect forecast and 0 otherwise.
    """
    error = actual - predicted
    mae = avg(F.abs(error))
    mse = avg(error * error)
    raw_r2 = 1 - try_divide(mse, var_pop(actual))
    r2 = when(F.min(actual) == F.max(actual), (mae == 0).cast("double")).otherwise(
        raw_r2
    )
    return {
        "n_rows": count(actual),
        "mae": mae,
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": r2,
    }


def compute_regression_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`error_metric_aggregates` from the label and prediction columns, overall or per group."""
    metrics = error_metric_aggregates(col(LABEL), col(PREDICTION))
    return scored.groupBy(*by).agg(
        *(value.alias(name) for name, value in metrics.items())
    )


def compute_metrics_by_forecast(
    df: DataFrame, forecast_cols: Sequence[str], name_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute error metrics in a single aggregation, with one row per forecast column, identified by ``name_col``."""
    metric_structs = [
        struct(
            lit(forecast_col).alias(name_col),
            *(
                value.alias(metric)
                for metric, value in error_metric_aggregates(
                    col(LABEL), col(forecast_col)
                ).items()
            ),
        )
        for forecast_col in forecast_cols
    ]
    return (
        df.groupBy(*by)
        .agg(array(*metric_structs).alias("rows"))
        .select(*by, inline("rows"))
    )


def with_residual(scored: DataFrame) -> DataFrame:
    """Add ``residual``, which is positive when the model underpredicts."""
    return scored.withColumn("residual", col(LABEL) - col(PREDICTION))


def compute_monthly_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute actual and predicted energy and error metrics per series, calendar month and model."""
    metrics = error_metric_aggregates(col(LABEL), col(PREDICTION))
    month_start = trunc(col("hour").cast("date"), "month").alias("month_start")
    return scored.groupBy(*keys, month_start, "model_name").agg(
        metrics["n_rows"].alias("n_rows"),
        F.sum(LABEL).alias("actual_kwh"),
        F.sum(PREDICTION).alias("predicted_kwh"),
        metrics["mae"].alias("mae"),
        metrics["rmse"].alias("rmse"),
    )
