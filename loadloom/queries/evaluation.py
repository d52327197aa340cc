"""Queries that evaluate the models in ``saved_models``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadloom.models.families import FAMILIES
from loadloom.operators import diagnostics, intervals, metrics
from loadloom.operators.features import build_features
from loadloom.operators.scoring import forecast_column, score
from loadloom.plans import evaluate
from loadloom.queries.inputs import get_production_model, read_raw_sessions
from loadloom.schema import LABEL, PREDICTION, STATION
from loadloom.sources.layout import Layout
from loadloom.sources.registry import read_versions
from loadloom.sources.tables import load_table, table_location

_TEST_ROW_KEYS = ("row_id", STATION, "target_hour")


def evaluate_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each family's latest model on ``test_vectors``, write reports and return the metrics."""
    layout = Layout.fresh(spark)
    models_path = table_location(data_dir, "saved_models")
    test_path = table_location(data_dir, "test_vectors")
    metrics_df = evaluate.evaluate_latest_models(
        spark, models_path, test_path, layout.reports, layout.run_log
    )
    return metrics_df.select(
        "family", "model_name", "n_rows", "mae", "mse", "rmse", "r2"
    )


def evaluate_chosen_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all current and past production models on ``test_vectors``, write reports and return the metrics."""
    tables = ("registry_versions", "saved_models", "test_vectors")
    layout, (registry_path, models_path, test_path) = Layout.fresh(spark), (
        table_location(data_dir, name) for name in tables
    )
    # One row per promoted model, collected in order of most recent promotion so the production model is last.
    promotions_df = (
        read_versions(spark, registry_path)
        .groupBy("file_name")
        .agg(F.max("written_at").alias("last"))
    )
    file_names = [row.file_name for row in promotions_df.orderBy("last").collect()]
    model_files = [name for name in file_names if name is not None]
    metrics_df = evaluate.evaluate_models(
        spark, model_files, models_path, test_path, layout.reports, layout.run_log
    )
    in_production = (
        col("file_name")
        .eqNullSafe(file_names[-1] if file_names else None)
        .alias("in_production")
    )
    return metrics_df.select(
        "file_name",
        "model_name",
        in_production,
        "status",
        "n_rows",
        "mae",
        "rmse",
        "r2",
    )


def model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual demand, production model prediction and residual for each test row."""
    test_df = metrics.with_completeness_check(
        load_table(spark, data_dir, "test_vectors")
    )
    scored_df = score(test_df, get_production_model(spark, data_dir))
    return metrics.with_residual(scored_df).select(
        *_TEST_ROW_KEYS, "model_name", LABEL, PREDICTION, "residual"
    )


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate prediction intervals on the production model's earlier residuals and measure coverage on later ones."""
    return intervals.compute_interval_coverage(
        model_residuals(spark, data_dir), "target_hour"
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's actual demand with a prediction column for each family's latest model."""
    return _score_with_latest_models(spark, data_dir).select(
        *_TEST_ROW_KEYS, LABEL, *map(forecast_column, FAMILIES)
    )


def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actual demand and each family's forecast across all stations for each test hour."""
    return diagnostics.build_forecast_timeline(
        _score_with_latest_models(spark, data_dir), FAMILIES, "target_hour"
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned counts for each family's residual-vs-prediction plot."""
    return diagnostics.compute_residual_density(
        _score_with_latest_models(spark, data_dir), FAMILIES
    )


def station_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the production model and return error metrics per station and month."""
    scored_df = score(
        build_features(read_raw_sessions(spark, data_dir), [STATION]),
        get_production_model(spark, data_dir),
    )
    return metrics.compute_monthly_metrics(scored_df, [STATION])


def _score_with_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    models_path = table_location(data_dir, "saved_models")
    test_path = table_location(data_dir, "test_vectors")
    return evaluate.score_with_latest_models(spark, models_path, test_path)
