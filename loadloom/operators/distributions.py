"""Aggregates for exploratory plots: summary statistics, histograms, box plots and densities.

Plotting individual sessions does not scale, so the data for each plot is pre-aggregated.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    log1p,
    skewness,
    sqrt,
    stack,
    stddev_samp,
    struct,
    when,
)

from loadloom.functions.numbers import Bins, finite_or_null, nan_to_null
from loadloom.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
    compute_iqr_fences,
)
from loadloom.sources.scratch import materialize, temporary_table
from loadloom.sources.tables import from_records

# Values within this tolerance of an IQR fence count as inliers, so rounding cannot create an outlier.
FENCE_TOLERANCE = 1e-9


def _aggregate_by_measure(
    table: DataFrame, statistics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single scan and return one row per measure."""
    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            *(value.alias(name) for name, value in aggregates.items())
        )
        for measure, aggregates in statistics.items()
    ]
    return table.agg(array(*measure_structs).alias("rows")).select(inline("rows"))


def _select_as_double(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    return table.select(
        *(nan_to_null(col(name).cast("double")).alias(name) for name in columns)
    )


def _quartile_columns(quartiles: Sequence[float | None]) -> dict[str, Column]:
    return {
        name: lit(value).cast("double")
        for name, value in zip(("q1", "median", "q3"), quartiles)
    }


def describe(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    values = materialize(_select_as_double(table, columns))
    quartiles = exact_quantiles(values, columns, QUARTILES)
    statistics = {
        name: {
            "n_values": F.count(name),
            "mean_value": avg(name),
            "std_value": stddev_samp(name),
            "min_value": F.min(name),
            **_quartile_columns(quartiles[name]),
            "max_value": F.max(name),
        }
        for name in columns
    }
    return _aggregate_by_measure(values, statistics)


def box_stats(
    table: DataFrame, columns: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each column.

    Whiskers and outliers are exact relative to the returned quartiles, even if those are approximate.
    """
    with temporary_table(_select_as_double(table, columns), "box-values") as values:
        quartiles = (approximate_quantiles if approximate else exact_quantiles)(
            values, columns, QUARTILES
        )
        return materialize(
            _aggregate_by_measure(
                values,
                {
                    name: _box_plot_aggregates(col(name), quartiles[name])
                    for name in columns
                },
            )
        )


def _box_plot_aggregates(
    value: Column, quartiles: Sequence[float | None]
) -> dict[str, Column]:
    lower, upper = (
        lit(fence).cast("double")
        for fence in compute_iqr_fences(quartiles[0], quartiles[-1])
    )
    is_inlier = value.between(lower - FENCE_TOLERANCE, upper + FENCE_TOLERANCE)
    return {
        "n_values": F.count(value),
        **_quartile_columns(quartiles),
        "whisker_low": F.min(when(is_inlier, value)),
        "whisker_high": F.max(when(is_inlier, value)),
        "n_outliers": count_if(~is_inlier),
    }


def compute_equal_width_bins(
    table: DataFrame, bin_counts: Mapping[str, int]
) -> dict[str, Bins]:
    """Compute equal-width bins over each column's finite values, omitting columns that have none."""
    finite_cols = {
        name: finite_or_null(col(name).cast("double")) for name in bin_counts
    }
    ranges = table.agg(
        *(
            array(F.min(value), F.max(value)).alias(name)
            for name, value in finite_cols.items()
        )
    ).first()
    return {
        name: Bins.spanning(*ranges[name], count)
        for name, count in bin_counts.items()
        if ranges[name][0] is not None
    }


def bin_columns(
    table: DataFrame, columns: Sequence[str], bins: Mapping[str, Bins]
) -> DataFrame:
    """Replace the values of ``columns`` with their bin indices, or null for columns missing from ``bins``."""
    null_bin = lit(None).cast("bigint")
    return table.withColumns(
        {
            name: bins[name].number_of(col(name)) if name in bins else null_bin
            for name in columns
        }
    )


def histograms(
    table: DataFrame, columns: Sequence[str], bins: Mapping[str, Bins]
) -> DataFrame:
    """Return the bin edges and row count per column (``measure``) and bin, including empty bins."""
    binned = bin_columns(table, columns, bins).unpivot(
        [], list(columns), "measure", "bin"
    )
    counts = binned.groupBy("measure", "bin").agg(F.count("*").alias("n_sessions"))
    all_bins = from_records(
        table.sparkSession,
        (
            {
                "measure": name,
                "bin": index,
                "bin_low": bin_spec.edge(index),
                "bin_high": bin_spec.edge(index + 1),
            }
            for name, bin_spec in bins.items()
            if name in columns
            for index in range(bin_spec.count)
        ),
        {
            "measure": "string",
            "bin": "bigint",
            "bin_low": "double",
            "bin_high": "double",
        },
    )
    return all_bins.join(counts, ["measure", "bin"], "left").fillna(0, "n_sessions")


def category_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null ``category`` of each column (``dimension``)."""
    unpivoted = table.unpivot([], list(columns), "dimension", "category").dropna()
    return unpivoted.groupBy("dimension", "category").agg(
        F.count("*").alias("n_sessions")
    )


def compute_joint_counts(
    table: DataFrame, pairs: Sequence[tuple[str, str]], x_type: str
) -> DataFrame:
    """Count rows per combination of ``x`` and ``y`` for each pair of discrete columns.

    A row with a null is excluded only from the pairs that involve the null column.
    """
    combinations = table.groupBy(
        *dict.fromkeys(name for pair in pairs for name in pair)
    ).count()
    stack_args = [
        value
        for x, y in pairs
        for value in (lit(x), lit(y), col(x).cast(x_type), col(y))
    ]
    group_cols = ("x_name", "y_name", "x", "y")
    stacked = combinations.select(
        "count", stack(lit(len(pairs)), *stack_args).alias(*group_cols)
    ).dropna()
    return stacked.groupBy(*group_cols).agg(F.sum("count").alias("n_sessions"))


def pairwise_density(
    table: DataFrame, columns: Sequence[str], bins: Mapping[str, Bins]
) -> DataFrame:
    """Compute 2D bin counts for a pair plot. A column paired with itself yields its histogram."""
    pairs = list(combinations_with_replacement(columns, 2))
    counts = compute_joint_counts(bin_columns(table, columns, bins), pairs, "bigint")
    return counts.withColumnsRenamed({"x": "x_bin", "y": "y_bin"})


def log_skewness(table: DataFrame, column: str) -> DataFrame:
    """Compute the adjusted sample skewness of ``ln(1 + x)``, treating a missing ``x`` as 0."""
    log_values = table.select(
        log1p(coalesce(nan_to_null(col(column)), lit(0.0))).alias("value")
    )
    count = F.count("value")
    n = count.cast("double")
    adjusted_skew = sqrt(n * (n - 1)) / (n - 2) * skewness("value")
    skew = (
        when(count < 3, None)
        .when(F.min("value") == F.max("value"), 0.0)
        .otherwise(adjusted_skew)
    )
    return log_values.agg(count.alias("n_values"), skew.alias("skew"))
