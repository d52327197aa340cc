"""Queries that build, split and scale feature tables."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import features, metrics, splits
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.operators.scaling import standardize
from loadloom.plans import prepare
from loadloom.queries.inputs import read_raw_sessions, session_location, stored_features
from loadloom.schema import FEATURES, LABEL, STATION
from loadloom.sources.layout import Layout
from loadloom.sources.scratch import materialize, new_scratch_path


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly training table across all stations: total demand and 22 calendar and history features."""
    return prepare.sessions_to_features(
        spark, session_location(data_dir), Layout.fresh(spark)
    )


def export_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest 720 feature rows as the test set and read them back."""
    with stored_features(spark, data_dir) as features_path:
        return prepare.export_holdout(
            spark, features_path, Layout.fresh(spark).published
        )


def slot_history(
    spark: SparkSession, data_dir: str, hour_of_day: int = 10, day_of_week: int = 4
) -> DataFrame:
    """Return the demand and feature history for one hour-of-week slot (Fridays at 10:00 by default)."""
    return features.get_slot_history(
        aggregate_hourly_demand(read_raw_sessions(spark, data_dir)),
        hour_of_day,
        day_of_week,
    )


def time_splits(
    spark: SparkSession, data_dir: str, holdout_size: int = splits.HOLDOUT_ROWS
) -> DataFrame:
    """Label feature rows as train or test for the forecast (``tail_side``) and backcast (``head_side``) splits."""
    split_df = materialize(
        features.build_features(read_raw_sessions(spark, data_dir)).select(
            "hour", LABEL
        )
    )
    for end in splits.HOLDOUT_ENDS:
        split_df = splits.split_series(split_df, holdout_size, end, name=f"{end}_side")
    return split_df


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature using its training set mean and standard deviation."""
    split_df = splits.split_series(
        materialize(features.build_features(read_raw_sessions(spark, data_dir)))
    )
    return standardize(split_df).select("hour", splits.SIDE, LABEL, *FEATURES)


def station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and features for each station's hourly series."""
    return prepare.feature_table(
        spark, session_location(data_dir), Layout.fresh(spark).features, keys=[STATION]
    )


def station_holdouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each station's train and test splits and return their row counts and energy totals."""
    split_paths = new_scratch_path(spark, "train"), new_scratch_path(spark, "test")
    with stored_features(spark, data_dir, [STATION]) as features_path:
        return materialize(
            prepare.export_series_holdouts(spark, features_path, *split_paths)
        )


def station_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lag and slot-mean baselines on each station's latest rows, as a benchmark for trained models."""
    latest_df = splits.get_latest_rows_per_series(
        features.build_features(read_raw_sessions(spark, data_dir), [STATION]),
        [STATION],
    )
    return metrics.compute_metrics_by_forecast(
        latest_df, metrics.BASELINES, "baseline", by=[STATION]
    ).drop("mse")
