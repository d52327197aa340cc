"""Parse, validate and rank model evaluation reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from loadloom.functions import json_text
from loadloom.functions.binding import bind_once
from loadloom.functions.naming import model_name_from_path
from loadloom.functions.numbers import finite_or_null
from loadloom.operators.projection import with_column_once
from loadloom.operators.ranking import with_row_number

REPORT_METRICS = ("mae", "rmse", "r2")

RANKING_COLUMNS = ("mae", "model_name", "metrics_path")


def parse_reports(report_files: DataFrame) -> DataFrame:
    """Parse each ``(metrics_path, body)`` row. ``problem`` is null if and only if the report is valid."""
    document = json_text.parse_document(json_text.normalize_non_finite(col("body")))
    fields = bind_once(
        document,
        lambda value: json_text.as_object(
            value, ["model_path", "test_data", *REPORT_METRICS]
        ),
    )
    report = col("report")
    model_path = json_text.as_string(report["model_path"])
    metrics = {name: json_text.as_number(report[name]) for name in REPORT_METRICS}
    validation_error = (
        when(report.isNull(), "not a complete JSON object")
        .when(model_path.isNull(), "no model_path")
        .when(finite_or_null(metrics["mae"]).isNull(), "no finite mae")
    )
    return with_column_once(report_files, "report", fields).select(
        "metrics_path",
        model_name_from_path(model_path).alias("model_name"),
        model_path.alias("model_path"),
        coalesce(json_text.as_string(report["test_data"]), report["test_data"]).alias(
            "test_data"
        ),
        *(value.alias(name) for name, value in metrics.items()),
        validation_error.alias("problem"),
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that have a model path and a finite mean absolute error (MAE)."""
    return reports.filter(col("problem").isNull()).drop("problem")


def get_invalid_reports(reports: DataFrame) -> DataFrame:
    """Return the path and validation error of each invalid report."""
    return reports.filter(col("problem").isNotNull()).select("metrics_path", "problem")


def get_best_report(reports: DataFrame, test_data: str | None = None) -> DataFrame:
    """Return the valid report with the lowest MAE, optionally restricted to reports on ``test_data``."""
    candidates_df = filter_valid_reports(reports)
    if test_data is not None:
        candidates_df = candidates_df.filter(col("test_data") == test_data)
    return candidates_df.orderBy(*RANKING_COLUMNS).limit(1)


def build_leaderboard(reports: DataFrame) -> DataFrame:
    """Rank valid reports overall (``place``) and within each test set (``place_in_test``)."""
    ranked_df = with_row_number(filter_valid_reports(reports), "place", RANKING_COLUMNS)
    return with_row_number(
        ranked_df, "place_in_test", RANKING_COLUMNS, within=["test_data"]
    )
