"""Distribution queries over cleaned sessions with exact duplicates removed.

Duplicates do not affect a column's range, so bins are computed before the deduplication shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from loadloom.operators import cleaning, distributions
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.operators.repeats import deduplicate_rows
from loadloom.queries.inputs import read_raw_sessions

SIZE_BINS = {"el_kwh": 50, "duration_hours": 50}
HISTOGRAM_BINS = {**SIZE_BINS, "start_plugin_hour": 24}
LONG_DURATION_BINS = {"long_duration_hours": 10}
PAIR_PLOT_BINS = dict.fromkeys(
    ("session_id", "start_plugin_hour", "end_plugout_hour", "el_kwh", "duration_hours"),
    20,
)

SCATTER_PAIRS = (
    ("start_plugin_hour", "el_kwh"),
    ("start_plugin_hour", "end_plugout_hour"),
    ("weekdays_plugin", "el_kwh"),
    ("weekdays_plugin", "duration_hours"),
    ("month_plugin", "el_kwh"),
    ("month_plugin", "duration_hours"),
)


def describe_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the hourly demand series."""
    summary_df = distributions.describe(
        aggregate_hourly_demand(_load_deduplicated_sessions(spark, data_dir)),
        ["total_kwh", "n_sessions", "avg_kwh"],
    )
    return summary_df.withColumnRenamed("n_values", "n_hours")


def session_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of energy, duration, start hour and long-session duration; only the last keeps duplicates."""
    duration = col("duration_hours")
    cleaned_df = _load_cleaned_sessions(spark, data_dir)
    long_duration_df = cleaned_df.withColumn(
        "long_duration_hours", when(duration > cleaning.LONG_SESSION_HOURS, duration)
    )
    bins = distributions.compute_equal_width_bins(
        long_duration_df, HISTOGRAM_BINS | LONG_DURATION_BINS
    )
    histograms_df = distributions.histograms(
        deduplicate_rows(cleaned_df), list(HISTOGRAM_BINS), bins
    )
    return histograms_df.unionByName(
        distributions.histograms(long_duration_df, list(LONG_DURATION_BINS), bins)
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per plug-in category and per duration category."""
    return distributions.category_counts(
        _load_deduplicated_sessions(spark, data_dir),
        ["plugin_category", "duration_category"],
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics for energy and duration."""
    return distributions.box_stats(
        _load_deduplicated_sessions(spark, data_dir), list(SIZE_BINS)
    )


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for energy and duration using approximate quartiles."""
    return distributions.box_stats(
        _load_deduplicated_sessions(spark, data_dir), list(SIZE_BINS), approximate=True
    )


def bivariate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joint counts for the scatter plots in :data:`SCATTER_PAIRS`."""
    cleaned_df = _load_cleaned_sessions(spark, data_dir)
    bins = distributions.compute_equal_width_bins(cleaned_df, SIZE_BINS)
    binned_df = distributions.bin_columns(
        deduplicate_rows(cleaned_df), list(SIZE_BINS), bins
    )
    counts_df = distributions.compute_joint_counts(binned_df, SCATTER_PAIRS, "string")
    return counts_df.withColumnsRenamed({"x": "x_value", "y": "y_bin"})


def pairwise_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned counts for a pair plot of the numeric session columns."""
    cleaned_df = _load_cleaned_sessions(spark, data_dir)
    bins = distributions.compute_equal_width_bins(cleaned_df, PAIR_PLOT_BINS)
    return distributions.pairwise_density(
        deduplicate_rows(cleaned_df), list(PAIR_PLOT_BINS), bins
    )


def log_energy_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of log-transformed session energy."""
    return distributions.log_skewness(
        _load_deduplicated_sessions(spark, data_dir), "el_kwh"
    )


def _load_cleaned_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.hash_long_text_columns(
        cleaning.clean_sessions(read_raw_sessions(spark, data_dir))
    )


def _load_deduplicated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_rows(_load_cleaned_sessions(spark, data_dir))
