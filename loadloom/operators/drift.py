"""Feature drift relative to a baseline distribution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    spark_partition_id,
    stack,
    struct,
    try_divide,
    when,
)

from loadloom.functions.numbers import finite_or_null
from loadloom.operators.joins import lookup_join
from loadloom.schema import FEATURES, quoted
from loadloom.sources.scratch import materialize


def compute_feature_drift(
    observed: DataFrame,
    period: Column,
    baseline: DataFrame,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compare each feature against the full baseline for each observed ``period``, including a null period.

    Returns ``period``, ``feature``, ``n_values``, ``n_skipped`` (null, NaN and infinite values), ``mean``,
    ``baseline_mean`` and the exact Kolmogorov-Smirnov ``ks_distance``, which is null if either side has no values.
    """
    value = col("value")
    count = col("count")
    is_baseline = col("sample.is_baseline")
    combined = _unpivot_features(observed, False, period, features).union(
        _unpivot_features(baseline, True, lit(None), features)
    )
    counts = materialize(combined.groupBy("feature", "sample", "value").count())
    n_values = F.sum(when(value.isNotNull(), count).otherwise(0))
    totals = materialize(
        counts.groupBy("feature", "sample").agg(
            n_values.alias("n_values"),
            (F.sum(count) - n_values).alias("n_skipped"),
            try_divide(F.sum(value * count), n_values).alias("mean"),
        )
    )
    baseline_stats = totals.filter(is_baseline).selectExpr(
        "feature", "n_values AS n_baseline", "mean AS baseline_mean"
    )
    sample_stats = totals.join(baseline_stats, "feature", "left")
    distances = _compute_ks_distances(counts.filter(value.isNotNull()), sample_stats)
    return (
        sample_stats.filter(~is_baseline)
        .join(distances, ["feature", "sample"], "left")
        .select(
            "sample.period",
            "feature",
            "n_values",
            "n_skipped",
            "mean",
            "baseline_mean",
            "ks_distance",
        )
    )


def _unpivot_features(
    df: DataFrame, is_baseline: bool, period: Column, features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per feature value, with non-finite values as null. Adding zero normalizes -0 to 0."""
    sample = struct(
        lit(is_baseline).alias("is_baseline"), period.alias("period")
    ).alias("sample")
    stack_args = (
        arg
        for name in features
        for arg in (lit(name), finite_or_null(col(quoted(name)) + 0.0))
    )
    return df.select(
        sample, stack(lit(len(features)), *stack_args).alias("feature", "value")
    )


def _compute_ks_distances(counts: DataFrame, sample_stats: DataFrame) -> DataFrame:
    """Compute the maximum difference between sample and baseline CDFs, which occurs at or just below a sample value.

    Distinct values are range-partitioned and accumulated per partition, so no feature bottlenecks on a single task.
    """
    count = col("count")
    is_baseline = col("sample.is_baseline")
    partitioned = materialize(
        counts.repartitionByRange("feature", "value").withColumn(
            "range", spark_partition_id()
        )
    )

    def cumulative_counts(
        order_col: str, *partition_cols: str
    ) -> tuple[Column, Column, Column]:
        """Return the cumulative sample and baseline counts, and the baseline count at the current ``order_col`` value."""
        baseline_count = when(is_baseline, count).otherwise(0)
        partition_keys = [*partition_cols, "feature"]
        return (
            F.sum(count).over(
                Window.partitionBy(*partition_keys, "sample").orderBy(order_col)
            ),
            F.sum(baseline_count).over(
                Window.partitionBy(*partition_keys).orderBy(order_col)
            ),
            F.sum(baseline_count).over(
                Window.partitionBy(*partition_keys)
                .orderBy(order_col)
                .rangeBetween(0, 0)
            ),
        )

    sample_cumsum, baseline_cumsum, baseline_current = cumulative_counts("range")
    offsets = (
        partitioned.groupBy("feature", "sample", "range")
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "own_before": sample_cumsum - count,
                "baseline_before": baseline_cumsum - baseline_current,
            }
        )
        .drop("count")
        .join(sample_stats, ["feature", "sample"])
    )
    sample_cumsum, baseline_cumsum, baseline_current = cumulative_counts(
        "value", "range"
    )
    sample_cumsum = sample_cumsum + col("own_before")
    baseline_cumsum = baseline_cumsum + col("baseline_before")

    def cdf_diff(sample_count: Column, baseline_count: Column) -> Column:
        return F.abs(
            try_divide(baseline_count, col("n_baseline"))
            - sample_count / col("n_values")
        )

    cdf_diffs = lookup_join(
        partitioned, offsets, ["feature", "sample", "range"]
    ).select(
        "feature",
        "sample",
        greatest(
            cdf_diff(sample_cumsum, baseline_cumsum),
            cdf_diff(sample_cumsum - count, baseline_cumsum - baseline_current),
        ).alias("gap"),
    )
    return cdf_diffs.groupBy("feature", "sample").agg(F.max("gap").alias("ks_distance"))
