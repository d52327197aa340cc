"""Model lifecycle queries: promotion, retraining, served forecast accuracy and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadloom.functions.clock import week_start
from loadloom.operators import drift
from loadloom.plans import lifecycle, upload_events
from loadloom.queries.inputs import model_locations, session_location, stored_features
from loadloom.sources.layout import Layout
from loadloom.sources.tables import load_table, table_location


def replay_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay model arrivals, promoting each new best model, and return the registry versions with serving totals."""
    layout = Layout.fresh(spark, models=table_location(data_dir, "saved_models"))
    input_paths = (
        table_location(data_dir, name)
        for name in ("test_vectors", "upload_events", "feature_uploads")
    )
    return lifecycle.replay_promotions(spark, *input_paths, layout)


def retrain_on_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving linear model's weekly error and whether it triggered retraining."""
    layout = Layout.fresh(spark)
    with stored_features(spark, data_dir) as features_path:
        return lifecycle.retrain_on_degradation(
            spark, features_path, layout.models, layout.registry
        )


def served_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecasts served for uploads with actual demand and return error metrics per model and day."""
    events_path = table_location(data_dir, "upload_events")
    uploads_path = table_location(data_dir, "feature_uploads")
    output_path = Layout.fresh(spark).published
    upload_events.score_upload_events(
        spark,
        events_path,
        uploads_path,
        output=output_path,
        **model_locations(data_dir)
    )
    return lifecycle.served_forecast_errors(
        spark, output_path, session_location(data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each uploaded feature's weekly drift from the test set used to evaluate the models."""
    uploads_df = load_table(spark, data_dir, "feature_uploads")
    test_df = load_table(spark, data_dir, "test_vectors")
    drift_df = drift.compute_feature_drift(
        uploads_df, week_start(col("target_hour")), test_df
    )
    return drift_df.withColumnsRenamed({"period": "week_start", "mean": "upload_mean"})
