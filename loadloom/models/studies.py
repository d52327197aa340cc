"""Experiments that compare models without saving or promoting them.

Each experiment scans its feature table several times, so the table should be stored or materialized.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
)

from loadloom.models import families, least_squares
from loadloom.models.families import FAMILIES
from loadloom.models.model import DemandModel
from loadloom.operators import splits
from loadloom.operators.features import WEEK_ROWS
from loadloom.operators.joins import lookup_join
from loadloom.operators.metrics import (
    error_metric_aggregates,
    compute_metrics_by_forecast,
)
from loadloom.operators.ranking import with_row_number
from loadloom.operators.scoring import forecast_column, with_family_forecasts
from loadloom.schema import FEATURES, LABEL


def holdout_forecasts(
    df: DataFrame,
    model_families: Sequence[str] = FAMILIES,
    ends: Sequence[splits.HoldoutEnd] = splits.HOLDOUT_ENDS,
    features: Sequence[str] = FEATURES,
    holdout_size: int = splits.HOLDOUT_ROWS,
) -> dict[str, DataFrame]:
    """Fit every family on every split and return each split's test rows with a ``<family>_kwh`` column per family."""
    families.validate_families(model_families)
    split_dfs = {end: splits.split_series(df, holdout_size, end) for end in ends}
    models = families.fit_concurrently(
        {
            (end, family): (family, splits.get_train_rows(split_dfs[end]))
            for end in ends
            for family in model_families
        },
        features,
    )
    return {
        end: with_family_forecasts(
            splits.get_holdout_rows(split_dfs[end]),
            {family: models[end, family] for family in model_families},
        ).select(
            lit(end).alias("split"),
            "hour",
            LABEL,
            *map(forecast_column, model_families),
        )
        for end in ends
    }


def compare_families(
    df: DataFrame,
    model_families: Sequence[str] = FAMILIES,
    ends: Sequence[splits.HoldoutEnd] = splits.HOLDOUT_ENDS,
    features: Sequence[str] = FEATURES,
    holdout_size: int = splits.HOLDOUT_ROWS,
) -> DataFrame:
    """Compute holdout error metrics for each family and split."""
    forecasts = _union(
        holdout_forecasts(df, model_families, ends, features, holdout_size)
    )
    by_family = forecasts.withColumnsRenamed(
        {forecast_column(family): family for family in model_families}
    )
    return compute_metrics_by_forecast(
        by_family, model_families, "family", by=["split"]
    ).select(
        "split",
        "family",
        (df.count() - col("n_rows")).alias("n_train"),
        col("n_rows").alias("n_test"),
        "mae",
        "mse",
        "rmse",
    )


def select_boundary_weeks(
    forecasts: Mapping[str, DataFrame], n_rows: int = WEEK_ROWS
) -> DataFrame:
    """Return the last week of the tail holdout and the first week of the head holdout."""
    return _union(
        {
            end: splits.take_head_or_tail(holdout, n_rows, end)
            for end, holdout in forecasts.items()
        }
    )


def rolling_backtest(
    df: DataFrame,
    block_rows: int = splits.HOLDOUT_ROWS,
    min_train_rows: int = WEEK_ROWS,
    min_months: int = 4,
) -> DataFrame:
    """Backtest least squares on successive blocks of one series, training each fold on all earlier rows.

    Fold 1 is the latest block. A fold needs training rows from ``min_months`` distinct months,
    because the month features are collinear with fewer than four. Each block is factorized
    once and its factor is reused by all folds that train on it.
    """
    ranked = with_row_number(df, "age", [desc("hour")])
    blocks = ranked.withColumn("block", ceil(col("age") / block_rows))
    history = blocks.filter(col("block") > 1)
    training_folds = explode(sequence(lit(1), col("block") - 1)).alias("fold")

    factors = least_squares.factorize(history, ["block"]).select(
        training_folds, "factor"
    )
    months = history.select("block", "month").distinct().select(training_folds, "month")
    month_counts = months.groupBy("fold").agg(count_distinct("month").alias("n_months"))
    models = (
        least_squares.solve(factors, ["fold"])
        .filter(col("n_train") >= min_train_rows)
        .join(month_counts.filter(col("n_months") >= min_months), "fold", "left_semi")
        .select("fold", "n_train", "intercept", "weights")
    )
    test_rows = lookup_join(blocks.withColumnRenamed("block", "fold"), models, ["fold"])
    metrics = error_metric_aggregates(col(LABEL), least_squares.joined_prediction())
    return test_rows.groupBy("fold").agg(
        F.min("hour").alias("test_from"),
        F.max("hour").alias("test_to"),
        F.max("n_train").alias("n_train"),
        *(metrics[name].alias(name) for name in ("mae", "rmse", "r2")),
    )


def fit_expanding_window_models(
    df: DataFrame,
    period_column: str,
    min_train_rows: int = WEEK_ROWS,
    min_months: int = 4,
) -> dict[object, DemandModel]:
    """Fit least squares on all rows up to the end of each calendar period, skipping periods with too little history.

    Models are returned in period order. Each period is factorized once and its factor is reused by all later fits.
    """
    # Collects only one row per calendar period.
    period_stats = sorted(
        df.groupBy(period_column).agg(count("*"), collect_set("month")).collect()
    )
    total_rows = 0
    seen_months = set()
    window_ends = []
    for end, period_rows, period_months in period_stats:
        total_rows = total_rows + period_rows
        seen_months = seen_months | set(period_months)
        if total_rows >= min_train_rows and len(seen_months) >= min_months:
            window_ends.append(end)
    if not window_ends:
        return {}
    factors = least_squares.merge_factors(
        least_squares.factorize(df, [period_column]), [period_column]
    )
    window_end = explode(
        F.filter(lit(window_ends), lambda end: end >= col(period_column))
    ).alias("end")
    models = least_squares.solve(factors.select(window_end, "factor"), ["end"]).select(
        "end", "intercept", "weights"
    )
    return {
        end: DemandModel(intercept, weights)
        for end, intercept, weights in sorted(models.collect())
    }


def _union(dfs: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs.values())
