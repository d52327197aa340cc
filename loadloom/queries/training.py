"""Queries that fit models on the features of ``charge_sessions``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadloom.models import boosting, families, least_squares, studies
from loadloom.operators import features, splits
from loadloom.operators.cleaning import clean_sessions, hash_long_text_columns
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.operators.repeats import deduplicate_rows
from loadloom.plans import score, train
from loadloom.queries.inputs import read_raw_sessions, session_location, stored_features
from loadloom.schema import LABEL, PREDICTION, STATION
from loadloom.sources.layout import Layout
from loadloom.sources.run_log import read_runs
from loadloom.sources.scratch import materialize
from loadloom.sources.tables import table_location


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a least-squares model and return actual and predicted hourly demand for the training and holdout sets."""
    return _train(spark, data_dir, "lr")


def train_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression tree of depth 5 and return actual and predicted hourly demand."""
    return _train(spark, data_dir, "dt")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 boosted trees and return actual and predicted hourly demand."""
    return _train(spark, data_dir, "xgb")


def train_boosted_slow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 2,000 boosted trees at a low learning rate and return actual and predicted hourly demand."""
    return _train(spark, data_dir, "lgb")


def train_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full training job and return the holdout errors and promotion status of all four model families."""
    return train.train_and_promote(
        spark, session_location(data_dir), Layout.fresh(spark)
    )


def training_runs(
    spark: SparkSession, data_dir: str, model_families: Sequence[str] = ("lr", "dt")
) -> DataFrame:
    """Run a training job and return its run log, with one training run and one evaluation run per family."""
    layout = Layout.fresh(spark)
    train.train_and_promote(spark, session_location(data_dir), layout, model_families)
    return read_runs(spark, layout.run_log)


def retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new linear model, load it through the registry and score the uploads."""
    layout = Layout.fresh(spark)
    train.train_and_promote(spark, session_location(data_dir), layout, families=["lr"])
    uploads_path = table_location(data_dir, "feature_uploads")
    scored = score.score_uploads(
        spark, uploads_path, layout.registry, layout.models, layout.published
    )
    return scored.rows.select("object_key", "row_no", "model_name", PREDICTION)


def train_scaled_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return least-squares coefficients scaled by each feature's standard deviation, so they are comparable."""
    train_df = splits.get_train_rows(
        splits.split_series(_materialize_features(spark, data_dir))
    )
    return least_squares.standardized_coefficients(
        least_squares.fit_groups(train_df, keys=[])
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of all four model families on the forecast and backcast splits."""
    return studies.compare_families(_materialize_features(spark, data_dir))


def holdout_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual demand and all four families' forecasts for the outermost week of each holdout set."""
    return studies.select_boundary_weeks(
        studies.holdout_forecasts(_materialize_features(spark, data_dir))
    )


def leaky_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the misleadingly low errors caused by target leakage from same-hour session count and mean energy."""
    sessions_df = deduplicate_rows(
        hash_long_text_columns(clean_sessions(read_raw_sessions(spark, data_dir)))
    )
    features_df = materialize(
        features.build_same_hour_features(aggregate_hourly_demand(sessions_df))
    )
    metrics_df = studies.compare_families(
        features_df, ["lr", "dt", "xgb"], ["tail"], features.SAME_HOUR_FEATURES
    )
    return metrics_df.drop("split", "mse")


def validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and holdout loss after each of 2,000 boosting rounds, to show where overfitting starts."""
    split_df = splits.split_series(_materialize_features(spark, data_dir))
    return boosting.loss_curve(
        families.fit("lgb", splits.get_train_rows(split_df)), split_df
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model and return its errors for each 720-hour window, moving back through history."""
    return studies.rolling_backtest(_materialize_features(spark, data_dir))


def train_station_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one least-squares model per station and return the holdout errors."""
    with stored_features(spark, data_dir, [STATION]) as feature_table:
        return materialize(
            train.train_station_models(spark, feature_table, Layout.fresh(spark).models)
        )


def train_pooled_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled least-squares model and return actual and predicted demand for all stations' last 30 days."""
    return _train_pooled(spark, data_dir, "lr")


def train_pooled_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a pooled 100-tree boosted model and return actual and predicted demand for all stations' last 30 days."""
    return _train_pooled(spark, data_dir, "xgb")


def _materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(features.build_features(read_raw_sessions(spark, data_dir)))


def _train(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    layout = Layout.fresh(spark)
    with stored_features(spark, data_dir) as feature_table:
        scored_df = train.train_model(
            spark, feature_table, family, layout.models, layout.run_log
        )
        return materialize(scored_df.select("hour", splits.SIDE, LABEL, PREDICTION))


def _train_pooled(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    layout = Layout.fresh(spark)
    with stored_features(spark, data_dir, [STATION]) as feature_table:
        scored_df = train.train_pooled_model(
            spark, feature_table, family, layout.models, layout.run_log
        )
        return materialize(scored_df.select(STATION, "hour", LABEL, PREDICTION))
