"""Evaluate saved models and promote the best one."""

import logging
import math
import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from itertools import batched
from pathlib import PurePosixPath
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from loadloom.errors import IncompleteDataError, ModelNotFoundError
from loadloom.functions.clock import floor_to_hour
from loadloom.models.families import FAMILIES
from loadloom.models.model import NamedModel
from loadloom.operators import diagnostics, metrics, reports
from loadloom.operators.scoring import (
    forecast_column,
    stack_predictions,
    with_family_forecasts,
)
from loadloom.schema import LABEL, PREDICTION, quoted, require_columns
from loadloom.sources import files
from loadloom.sources import report_folder as report_files
from loadloom.sources.layout import Layout
from loadloom.sources.model_folder import (
    load_latest_models,
    load_named_models,
    find_existing_models,
)
from loadloom.sources.registry import ENTRY_COLUMNS, read_current_entry, write_registry
from loadloom.sources.report_folder import EVALUATION_TYPES, Evaluation
from loadloom.sources.run_log import log_runs
from loadloom.sources.scratch import cached, materialize
from loadloom.sources.tables import from_records, write_table

logger = logging.getLogger(__name__)

DEFAULT_EXPERIMENT = "hourly-demand"

# Models scored per scan of the test set. Limits the payload sent to each task.
MODELS_PER_SCAN = 64
MAX_WARNINGS = 100
REPORT_WRITERS = 8


class PromotionResult(NamedTuple):
    """The registry entry as read back, the valid reports with a ``promoted`` flag, and the invalid reports."""

    entry: DataFrame
    reports: DataFrame
    unusable: DataFrame


class PlotTables(NamedTuple):
    """Data for the forecast vs. actual demand plot and the residual plot."""

    timeline: DataFrame
    residuals: DataFrame


def _score_test_rows(models: Sequence[NamedModel], test_df: DataFrame) -> DataFrame:
    """Score every test row with every model, deriving ``hour`` from the first ``timestamp_ntz`` column, if any."""
    require_columns(test_df, [LABEL])
    time_columns = [
        name for name, sql_type in test_df.dtypes if sql_type == "timestamp_ntz"
    ]
    hour_column = (
        {"hour": floor_to_hour(col(quoted(time_columns[0])))} if time_columns else {}
    )
    # Replace nulls with NaN: aggregates skip nulls, but NaN propagates and exposes incomplete rows.
    forecasts = stack_predictions(
        test_df.withColumns(hour_column),
        [named_model.model for named_model in models],
        LABEL,
        *hour_column,
    )
    return forecasts.withColumns(
        {name: coalesce(name, lit(math.nan)) for name in (LABEL, PREDICTION)}
    )


def _build_evaluations(
    models: Sequence[NamedModel], forecasts: DataFrame, test_data: str
) -> list[Evaluation]:
    metric_rows = sorted(
        metrics.compute_regression_metrics(forecasts, by=["model_no"]).collect()
    )
    if not metric_rows or not all(math.isfinite(row.mae) for row in metric_rows):
        raise IncompleteDataError(
            f"{test_data} is empty, or has a row that lacks a finite label or feature"
        )
    return [
        Evaluation(
            named_model.family,
            named_model.name,
            named_model.path,
            test_data,
            list(named_model.model.features),
            *row[1:],
        )
        for named_model, row in zip(models, metric_rows, strict=True)
    ]


def measure(
    models: Sequence[NamedModel], test_df: DataFrame, test_data: str
) -> list[Evaluation]:
    """Compute every model's error metrics in a single scan of ``test_df``, whose source path is ``test_data``."""
    return _build_evaluations(models, _score_test_rows(models, test_df), test_data)


def evaluate_and_report(
    spark: SparkSession, models: Sequence[NamedModel], test_set: str, report_folder: str
) -> list[Evaluation]:
    """Score the test set with all models in one pass, then write each model's report and plot data."""
    if not models:
        return []
    with cached(_score_test_rows(models, spark.read.parquet(test_set))) as forecasts:
        evaluations = _build_evaluations(models, forecasts, test_set)
        # Safe to collect: per model, a plot has at most one row per grid cell or calendar hour.
        plots = {
            name: points.toArrow()
            for name, points in diagnostics.build_model_plot_data(forecasts).items()
        }

    def write_outputs(model_no: int, evaluation: Evaluation) -> None:
        for name, points in plots.items():
            model_points = points.filter(pc.field("model_no") == model_no).drop_columns(
                "model_no"
            )
            model_points = model_points.sort_by(
                [(column, "ascending") for column in model_points.column_names]
            )
            report_files.write_plot_data(
                spark, report_folder, evaluation.model_name, name, model_points
            )
        report_files.write_report(spark, report_folder, evaluation)

    with ThreadPoolExecutor(REPORT_WRITERS) as pool:
        list(pool.map(write_outputs, range(len(evaluations)), evaluations))
    return evaluations


def evaluate_model_files(
    spark: SparkSession,
    model_folder: str,
    file_names: Sequence[str],
    test_set: str,
    report_folder: str,
) -> dict[str, Evaluation]:
    """Run :func:`evaluate_and_report` on saved models in batches and return the evaluations by file name."""
    evaluations = {}
    for batch in batched(file_names, MODELS_PER_SCAN):
        models = load_named_models(spark, model_folder, batch)
        evaluations.update(
            zip(batch, evaluate_and_report(spark, models, test_set, report_folder))
        )
    return evaluations


def evaluate_models(
    spark: SparkSession,
    model_paths: Sequence[str],
    model_folder: str,
    test_set: str,
    report_folder: str,
    run_log: str,
    experiment: str = "evaluations",
    run_name: str = "evaluation",
) -> DataFrame:
    """Evaluate the given saved models of any family or age, write their reports and plot data, and log the run.

    Models are looked up in ``model_folder`` by file name, so paths may come from any machine. A missing model
    gets ``status`` ``missing_model`` and does not fail the job. Other reports and the registry are left unchanged.
    """
    file_names = sorted({re.split(r"[/\\]", path)[-1] for path in model_paths})
    existing_files = find_existing_models(spark, model_folder, file_names)
    evaluations = evaluate_model_files(
        spark, model_folder, existing_files, test_set, report_folder
    )
    log_runs(spark, run_log, experiment, run_name, evaluations.values())
    records = (
        (
            {"file_name": name, "status": "evaluated", **asdict(evaluations[name])}
            if name in evaluations
            else {
                "file_name": name,
                "status": "missing_model",
                "model_name": PurePosixPath(name).stem,
            }
        )
        for name in file_names
    )
    return from_records(
        spark, records, {"file_name": "string", "status": "string", **EVALUATION_TYPES}
    )


def evaluate_latest_models(
    spark: SparkSession,
    model_folder: str,
    test_set: str,
    report_folder: str,
    run_log: str,
    families: Sequence[str] = FAMILIES,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Evaluate the latest saved model of each family, write its reports and plot data, and log the run.

    ``origin`` is ``added`` for a new report and ``replaced`` if an existing report was overwritten.
    """
    models = list(load_latest_models(spark, model_folder, families).values())
    origins = [
        (
            "replaced"
            if report_files.has_report(spark, report_folder, model.name)
            else "added"
        )
        for model in models
    ]
    evaluations = evaluate_and_report(spark, models, test_set, report_folder)
    log_runs(spark, run_log, experiment, "evaluation-{family}", evaluations)
    records = (
        {
            **asdict(evaluation),
            "metrics_path": report_files.metrics_path(
                report_folder, evaluation.model_name
            ),
            "origin": origin,
        }
        for evaluation, origin in zip(evaluations, origins)
    )
    return from_records(
        spark,
        records,
        {**EVALUATION_TYPES, "metrics_path": "string", "origin": "string"},
    )


def score_with_latest_models(
    spark: SparkSession,
    model_folder: str,
    test_set: str,
    families: Sequence[str] = FAMILIES,
) -> DataFrame:
    """Score the test set with each family's latest model. The forecast is null if the family has no model."""
    latest_models = load_latest_models(spark, model_folder, families)
    models = {
        family: latest_models[family].model if family in latest_models else None
        for family in families
    }
    return with_family_forecasts(
        metrics.with_completeness_check(spark.read.parquet(test_set)), models
    )


def write_plot_tables(
    spark: SparkSession,
    model_folder: str,
    test_set: str,
    output: str,
    time_column: str = "hour",
    families: Sequence[str] = FAMILIES,
) -> PlotTables:
    """Write the forecast timeline and residual density tables for the latest models on the test set."""
    forecasts = score_with_latest_models(spark, model_folder, test_set, families)
    scored_df = materialize(
        forecasts.select(time_column, LABEL, *map(forecast_column, families))
    )
    return PlotTables(
        write_table(
            diagnostics.build_forecast_timeline(scored_df, families, time_column),
            files.join(output, "timeline"),
        ),
        write_table(
            diagnostics.compute_residual_density(scored_df, families),
            files.join(output, "residuals"),
        ),
    )


def promote_best_model(
    spark: SparkSession, report_folder: str, registry: str, test_data: str | None = None
) -> PromotionResult:
    """Register the model with the lowest mean absolute error across all reports.

    Metrics from different test sets are not strictly comparable; pass ``test_data`` to consider only one set.
    If there is no valid report, the job fails and the registry is left unchanged.
    """
    reports_df = materialize(report_files.read_reports(spark, report_folder))
    invalid_df = reports.get_invalid_reports(reports_df)
    for report in invalid_df.orderBy("metrics_path").take(MAX_WARNINGS):
        logger.warning("Ignoring %s: %s", report.metrics_path, report.problem)
    best_report = reports.get_best_report(reports_df, test_data).first()
    if best_report is None:
        raise ModelNotFoundError(f"{report_folder} holds no usable report")
    write_registry(spark, registry, best_report.asDict())
    return PromotionResult(
        read_current_entry(spark, registry).select(*ENTRY_COLUMNS),
        reports.filter_valid_reports(reports_df).withColumn(
            "promoted", col("metrics_path") == best_report.metrics_path
        ),
        invalid_df,
    )


def rank_models(spark: SparkSession, report_folder: str) -> DataFrame:
    """Rank all valid reports by mean absolute error, overall and within each test set."""
    return reports.build_leaderboard(
        materialize(report_files.read_reports(spark, report_folder))
    )


def evaluate_and_promote(
    spark: SparkSession,
    test_set: str,
    layout: Layout,
    families: Sequence[str] = FAMILIES,
    experiment: str = DEFAULT_EXPERIMENT,
) -> DataFrame:
    """Evaluate the latest models, write all their reports, then promote the best model across all reports.

    Returns every valid report. Reports from this run include their ``family``; the rest have ``origin`` ``kept``.
    """
    evaluations_df = evaluate_latest_models(
        spark,
        layout.models,
        test_set,
        layout.reports,
        layout.run_log,
        families,
        experiment,
    )
    promotion = promote_best_model(spark, layout.reports, layout.registry)
    current_run_df = evaluations_df.select("metrics_path", "origin", "family", "n_rows")
    return promotion.reports.join(current_run_df, "metrics_path", "left").fillna(
        "kept", "origin"
    )
