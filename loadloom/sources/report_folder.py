"""The report folder: ``<model name>/metrics.json`` for programs, and a text report and plot data for people."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadloom.operators.reports import REPORT_METRICS, parse_reports
from loadloom.schema import to_ddl
from loadloom.sources import files
from loadloom.sources.tables import from_records
from loadloom.sources.task_files import (
    resolve_folder,
    flat_map_keys,
    create_keys_df,
    list_entries,
)

METRICS_FILE = "metrics.json"
TEXT_FILE = "evaluation_report.txt"

_FILE_TYPES = {"metrics_path": "string", "body": "string"}


@dataclass(frozen=True)
class Evaluation:
    """A saved model's metadata, input features and test set metrics."""

    family: str
    model_name: str
    model_path: str
    test_data: str
    features: list[str]
    n_rows: int
    mae: float
    mse: float
    rmse: float
    r2: float


EVALUATION_TYPES = {
    **dict.fromkeys(("family", "model_name", "model_path", "test_data"), "string"),
    "features": "array<string>",
    "n_rows": "bigint",
    **dict.fromkeys(("mae", "mse", "rmse", "r2"), "double"),
}


def metrics_path(folder: str, model_name: str) -> str:
    """Return the path that identifies a model's report, relative to the report folder's parent."""
    return files.join(_folder_basename(folder), model_name, METRICS_FILE)


def has_report(spark: SparkSession, folder: str, model_name: str) -> bool:
    """Return whether the model's metrics file exists, without validating its contents."""
    return files.exists(spark, files.join(folder, model_name, METRICS_FILE))


def write_report(spark: SparkSession, folder: str, evaluation: Evaluation) -> None:
    """Create or overwrite a model's text report and metrics file, leaving other files unchanged."""
    metrics = {
        name: getattr(evaluation, name)
        for name in ("model_path", "test_data", *REPORT_METRICS)
    }
    lines = [
        f"Evaluation of {evaluation.model_name}",
        f"saved at  {evaluation.model_path}",
        f"tested on {evaluation.test_data} ({evaluation.n_rows} rows)",
        "",
        *(f"{name.upper():<5}{metrics[name]:.4f}" for name in REPORT_METRICS),
    ]
    files.write_text(
        spark,
        files.join(folder, evaluation.model_name, TEXT_FILE),
        "\n".join(lines) + "\n",
    )
    files.write_text(
        spark,
        files.join(folder, evaluation.model_name, METRICS_FILE),
        json.dumps(metrics, indent=2),
    )


def write_plot_data(
    spark: SparkSession,
    folder: str,
    model_name: str,
    plot_name: str,
    plot_data: pa.Table,
) -> None:
    """Create or overwrite a CSV file of plot data next to the model's report."""
    csv_text = plot_data.to_pandas().to_csv(index=False, float_format="%.10g")
    files.write_text(
        spark, files.join(folder, model_name, f"{plot_name}.csv"), csv_text
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``<one folder>/metrics.json``, each read whole as one JSON document, as parsed reports."""
    if not files.exists(spark, folder):
        return parse_reports(from_records(spark, [], _FILE_TYPES))
    report_folder = resolve_folder(spark, folder)

    def read_metrics_file(model_folder: str) -> Iterator[dict]:
        if report_folder.has_file(path := f"{model_folder}/{METRICS_FILE}"):
            with report_folder.open(path) as file:
                yield {
                    "metrics_path": path,
                    "body": file.read().decode(errors="replace"),
                }

    model_folders_df = list_entries(
        report_folder, create_keys_df(spark, [report_folder.name])
    ).where("is_folder")
    return parse_reports(
        flat_map_keys(model_folders_df, read_metrics_file, to_ddl(_FILE_TYPES))
    )


def _folder_basename(folder: str) -> str:
    return folder.rstrip("/").rpartition("/")[2]
