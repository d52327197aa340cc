"""Aggregated data for model evaluation plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    stack,
    try_divide,
)

from loadloom.errors import IncompleteDataError
from loadloom.operators.distributions import bin_columns, compute_equal_width_bins
from loadloom.operators.scoring import forecast_column
from loadloom.schema import LABEL, PREDICTION

DENSITY_BINS = 50


def build_forecast_timeline(
    forecasts: DataFrame, families: Sequence[str], time_column: str
) -> DataFrame:
    """Sum actual energy and each ``<family>_kwh`` across all series, grouped and ordered by ``time_column``."""
    totals = (
        F.sum(name).alias(name) for name in (LABEL, *map(forecast_column, families))
    )
    return (
        forecasts.groupBy(time_column)
        .agg(count("*").alias("n_rows"), *totals)
        .orderBy(time_column)
    )


def compute_residual_density(
    forecasts: DataFrame, families: Sequence[str], bin_count: int = DENSITY_BINS
) -> DataFrame:
    """Compute a 2D histogram of residuals against predictions per family, with each non-empty bin's lower edges.

    All families share the same bin edges, so their plots are comparable.
    """
    stack_args = (
        value
        for family in families
        for value in (lit(family), col(forecast_column(family)))
    )
    points = (
        forecasts.select(
            LABEL, stack(lit(len(families)), *stack_args).alias("family", "predicted")
        )
        .dropna()
        .withColumn("residual", col(LABEL) - col("predicted"))
    )
    axes = ("predicted", "residual")
    bins = compute_equal_width_bins(points, dict.fromkeys(axes, bin_count))
    if not bins:
        raise IncompleteDataError("There are no forecasts to plot")
    histogram = (
        bin_columns(points, axes, bins)
        .groupBy("family", *axes)
        .agg(count("*").alias("n_rows"))
    )
    return histogram.select(
        "family",
        *(col(axis).alias(f"{axis}_bin") for axis in axes),
        *(bins[axis].edge(col(axis)).alias(f"{axis}_low") for axis in axes),
        "n_rows",
    )


def build_model_plot_data(forecasts: DataFrame) -> dict[str, DataFrame]:
    """Build per-model plot data, keyed by plot name, from the ``model_no``, label and prediction columns.

    Returns two binned scatter plots, plus a timeline of actuals and predictions if there is an ``hour`` column.
    """
    actual = col(LABEL)
    predicted = col(PREDICTION)
    plots = {
        "predictions_against_actuals": _bin_scatter_points(
            forecasts, actual=actual, predicted=predicted
        ),
        "residuals_against_predictions": _bin_scatter_points(
            forecasts, predicted=predicted, residual=actual - predicted
        ),
    }
    if "hour" in forecasts.columns:
        totals = (F.sum(name).alias(name) for name in (LABEL, PREDICTION))
        plots["timeline"] = forecasts.groupBy("model_no", "hour").agg(
            count("*").alias("n_rows"), *totals
        )
    return plots


def _bin_scatter_points(forecasts: DataFrame, **axes: Column) -> DataFrame:
    """Bin points over each model's own value range and return the lower edges and row count of non-empty bins."""
    points = forecasts.select(
        "model_no", *(value.alias(name) for name, value in axes.items())
    )
    bounds = points.groupBy("model_no").agg(
        *(array(F.min(name), F.max(name)).alias(f"{name}_span") for name in axes)
    )

    def compute_lower_edge(name: str) -> Column:
        low = col(f"{name}_span")[0]
        high = col(f"{name}_span")[1]
        bin_index = least(
            floor(try_divide(DENSITY_BINS * (col(name) - low), high - low)),
            lit(DENSITY_BINS - 1),
        )
        return (low + bin_index * (high - low) / DENSITY_BINS).alias(f"{name}_low")

    # The bounds have one row per model, so they are small enough to broadcast.
    points_with_bounds = points.join(broadcast(bounds), "model_no")
    return points_with_bounds.groupBy("model_no", *map(compute_lower_edge, axes)).agg(
        count("*").alias("n_rows")
    )
