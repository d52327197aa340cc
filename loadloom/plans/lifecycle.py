"""Model lifecycle jobs: promotion, retraining and monitoring of served forecasts."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, time, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loadloom.errors import ModelNotFoundError
from loadloom.functions.clock import week_start
from loadloom.models import studies
from loadloom.models.families import FAMILIES
from loadloom.operators import metrics, uploads
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.operators.scoring import stack_predictions
from loadloom.plans import evaluate, upload_events
from loadloom.schema import LABEL, STATION
from loadloom.sources import model_folder as saved_models
from loadloom.sources.folders import read_parquet_files
from loadloom.sources.layout import Layout
from loadloom.sources.registry import (
    ENTRY_COLUMNS,
    history_location,
    read_numbered_versions,
    write_registry,
)
from loadloom.sources.report_folder import metrics_path
from loadloom.sources.tables import from_records

DEGRADATION_FACTOR = 1.25

_WEEK_TYPES = {
    "week_start": "date",
    "version_no": "bigint",
    "n_train": "bigint",
    "train_mae": "double",
    "n_rows": "bigint",
    "mae": "double",
    "retrained": "boolean",
}


def promote_arrivals(
    spark: SparkSession,
    test_set: str,
    layout: Layout,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Evaluate all saved models, promote each new best model in save order, and return the registry versions.

    Each version is timestamped with its model's save time. Rerunning the job adds no versions.
    """
    save_times = saved_models.get_model_save_times(spark, layout.models, families)
    if not save_times:
        raise ModelNotFoundError(
            f"{layout.models} holds no model of the families {', '.join(families)}"
        )
    evaluations = evaluate.evaluate_model_files(
        spark, layout.models, list(save_times), test_set, layout.reports
    )
    candidates = []
    for saved_at, file_names in groupby(save_times, save_times.get):
        candidates += [evaluations[name] for name in file_names]
        best = min(
            candidates, key=lambda evaluation: (evaluation.mae, evaluation.model_name)
        )
        if save_times[best.model_name + saved_models.SUFFIX] == saved_at:
            report = asdict(best) | {
                "metrics_path": metrics_path(layout.reports, best.model_name)
            }
            write_registry(spark, layout.registry, report, saved_at)
        candidates = [best]
    return read_numbered_versions(spark, layout.registry)


def replay_promotions(
    spark: SparkSession,
    test_set: str,
    event_table: str,
    upload_folder: str,
    layout: Layout,
) -> DataFrame:
    """Replay model promotions in save order, score a backlog of events, and return serving totals per version."""
    versions = promote_arrivals(spark, test_set, layout)
    history_path = history_location(layout.registry)
    event_index = upload_events.score_upload_events(
        spark, event_table, upload_folder, history_path, layout.models, layout.published
    )
    # The best MAE never increases, so no model is promoted twice and model_name uniquely identifies a version.
    totals = event_index.groupBy("model_name").agg(
        count("*").alias("n_files"),
        *(F.sum(name).alias(name) for name in ("predictions_written", "predicted_kwh")),
    )
    columns = [
        "version_no",
        "written_at",
        "replaced_at",
        "model_name",
        "mae",
        *totals.columns[1:],
    ]
    return (
        versions.join(totals, "model_name", "left")
        .fillna(0, totals.columns[1:])
        .select(columns)
    )


def retrain_on_degradation(
    spark: SparkSession,
    feature_table: str,
    model_folder: str,
    registry: str,
    factor: float = DEGRADATION_FACTOR,
) -> DataFrame:
    """Replay history week by week, retraining the least squares model whenever the serving model degrades.

    A model has degraded when its weekly MAE exceeds ``factor`` times its training MAE. The next version is trained
    on all rows through the end of that week. Every version is saved and registered. The weeks that trigger retraining
    are not known in advance, so candidates for all weeks are fitted in one scan and evaluated in another.
    """
    feature_df = spark.read.parquet(feature_table).withColumn(
        "week", week_start(col("hour"))
    )
    candidates = studies.fit_expanding_window_models(feature_df, "week")
    cutoff_weeks = list(candidates)
    forecasts = stack_predictions(feature_df, list(candidates.values()), "week", LABEL)
    # Collects only one row per (cutoff week, evaluation week) pair.
    metric_rows = (
        metrics.compute_regression_metrics(forecasts, by=["model_no", "week"]).collect()
        if candidates
        else []
    )
    weekly_metrics = {
        (cutoff_weeks[row.model_no], row.week): row for row in metric_rows
    }
    weeks = sorted({week for _, week in weekly_metrics})

    def promote_candidate(cutoff_week: date, version_no: int) -> dict:
        train_metrics = [
            weekly_metrics[cutoff_week, week] for week in weeks if week <= cutoff_week
        ]
        n_train = sum(row.n_rows for row in train_metrics)
        train_mae = sum(row.mae * row.n_rows for row in train_metrics) / n_train
        week_end = datetime.combine(cutoff_week + timedelta(weeks=1), time())
        saved = saved_models.save_model(
            spark,
            candidates[cutoff_week],
            "weekly_lr",
            model_folder,
            week_end,
            replace=True,
        )
        entry = dict.fromkeys(ENTRY_COLUMNS) | {
            "model_name": saved.name,
            "model_path": saved.path,
        }
        write_registry(spark, registry, entry, week_end)
        return {
            "last_week": cutoff_week,
            "version_no": version_no,
            "n_train": n_train,
            "train_mae": train_mae,
        }

    records, active_version = [], None
    for week in cutoff_weeks:
        if active_version:
            test_metrics = weekly_metrics[active_version["last_week"], week]
            is_degraded = test_metrics.mae > factor * active_version["train_mae"]
            records.append(
                active_version
                | {
                    "week_start": week,
                    "n_rows": test_metrics.n_rows,
                    "mae": test_metrics.mae,
                    "retrained": is_degraded,
                }
            )
        if not active_version or is_degraded:
            active_version = promote_candidate(
                week, active_version["version_no"] + 1 if active_version else 1
            )
    return from_records(spark, records, _WEEK_TYPES)


def served_forecast_errors(
    spark: SparkSession, event_output: str, session_table: str
) -> DataFrame:
    """Join the forecasts served by the event job to actual demand, and return error metrics per model and day."""
    forecasts = uploads.get_latest_served_forecasts(
        *upload_events.read_served_predictions(spark, event_output)
    )
    return uploads.compute_served_metrics(
        forecasts,
        aggregate_hourly_demand(read_parquet_files(spark, session_table), [STATION]),
    )
