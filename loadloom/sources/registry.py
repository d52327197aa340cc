"""Model registry that records the current production model.

The registry is a single JSON file. A sibling Parquet table, ``<name>_history``, stores one
``(written_at, body)`` row per production model change. Readers accept either location.
"""

import json
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from loadloom.errors import ModelNotFoundError
from loadloom.functions import json_text
from loadloom.functions.binding import bind_once
from loadloom.functions.naming import base_name
from loadloom.models.model import NamedModel
from loadloom.operators.projection import with_column_once
from loadloom.operators.ranking import with_row_number
from loadloom.operators.reports import REPORT_METRICS
from loadloom.schema import to_ddl
from loadloom.sources import files
from loadloom.sources.model_folder import load_models
from loadloom.sources.run_log import current_time
from loadloom.sources.tables import COMPRESSION, from_records

ENTRY_COLUMNS = (
    "model_name",
    "model_path",
    *REPORT_METRICS,
    "test_data",
    "metrics_path",
)

_VERSION_TYPES = {"written_at": "timestamp_ntz", "body": "string"}
_TEXT_COLUMNS = [name for name in ENTRY_COLUMNS if name not in REPORT_METRICS]


def history_location(registry: str) -> str:
    """Return the path of a registry file's version history table."""
    return registry.removesuffix(".json") + "_history"


def write_registry(
    spark: SparkSession,
    registry: str,
    report: Mapping,
    written_at: datetime | None = None,
) -> None:
    """Promote the report's model to production, effective at ``written_at`` (default: now).

    A version is appended only if the production model changes, and the file is then replaced atomically, so promotion
    is idempotent, even after an interrupted run. A promotion dated before the latest version is ignored as stale.
    """
    if not registry.endswith(".json"):
        raise ValueError(f"A registry to write must be a .json file; got {registry}")
    entry = {name: report[name] for name in _TEXT_COLUMNS}
    entry["metrics"] = {name: report[name] for name in REPORT_METRICS}
    body = json.dumps({"production": entry}, indent=2) + "\n"
    history_path = history_location(registry)

    has_history = files.exists(spark, history_path)
    has_file = files.exists(spark, registry)
    new_versions = (
        [_read_file_version(spark, registry)] if has_file and not has_history else []
    )
    latest = (
        _get_latest_version(read_versions(spark, registry)).first()
        if has_history or has_file
        else None
    )
    if latest and written_at and written_at < latest.written_at:
        return
    if latest is None or (latest.model_name, latest.model_path) != (
        entry["model_name"],
        entry["model_path"],
    ):
        min_written_at = (
            latest.written_at + timedelta(microseconds=1) if latest else datetime.min
        )
        new_versions.append(
            {
                "written_at": max(written_at or current_time(), min_written_at),
                "body": body,
            }
        )
    if new_versions:
        new_versions_df = from_records(spark, new_versions, _VERSION_TYPES).coalesce(1)
        new_versions_df.write.parquet(
            history_path, mode="append", compression=COMPRESSION
        )
    files.write_text(spark, registry, body)


def read_versions(spark: SparkSession, registry: str) -> DataFrame:
    """Return one row per version with ``written_at``, the :data:`ENTRY_COLUMNS` and the model's ``file_name``.

    A registry file without a history is treated as a single version, dated by its modification time.
    A version references no model unless its body is valid JSON with a ``model_path`` string.
    """
    has_history = registry.endswith(".json") and files.exists(
        spark, history_location(registry)
    )
    return _parse_versions(
        spark, history_location(registry) if has_history else registry
    )


def read_numbered_versions(spark: SparkSession, registry: str) -> DataFrame:
    """Return the versions with a 1-based ``version_no`` and a ``replaced_at`` timestamp (null for the latest)."""
    versions_df = with_row_number(
        read_versions(spark, registry), "version_no", ["written_at"]
    )
    next_versions_df = versions_df.selectExpr(
        "version_no - 1 AS version_no", "written_at AS replaced_at"
    )
    return versions_df.join(next_versions_df, "version_no", "left")


def read_current_entry(spark: SparkSession, registry: str) -> DataFrame:
    """Return a registry file's current entry, or a history table's latest, in the :func:`read_versions` schema."""
    return _get_latest_version(_parse_versions(spark, registry))


def load_production_model(
    spark: SparkSession, registry: str, model_folder: str
) -> NamedModel:
    """Load the current production model.

    The model is looked up in ``model_folder`` by file name, because the registered path is specific to the
    machine that trained it.
    """
    return _load_registered_model(
        read_current_entry(spark, registry),
        model_folder,
        f"{registry} names no production model",
    )


def load_model_version(
    spark: SparkSession, registry: str, model_folder: str, version_no: int
) -> NamedModel:
    """Load the model for a ``version_no`` assigned by :func:`read_numbered_versions`."""
    version_df = read_numbered_versions(spark, registry).filter(
        col("version_no") == version_no
    )
    return _load_registered_model(
        version_df, model_folder, f"{registry} names no model in version {version_no}"
    )


def _load_registered_model(
    version_df: DataFrame, model_folder: str, error_message: str
) -> NamedModel:
    entry = version_df.first()
    if entry is None or entry.file_name is None:
        raise ModelNotFoundError(error_message)
    model = load_models(version_df.sparkSession, model_folder, [entry.file_name])[
        entry.file_name
    ]
    return NamedModel(
        entry.model_name, files.join(model_folder, entry.file_name), model
    )


def _get_latest_version(versions_df: DataFrame) -> DataFrame:
    return versions_df.orderBy(desc("written_at")).limit(1)


def _read_file_version(spark: SparkSession, registry: str) -> dict:
    return {
        "written_at": files.modified_at(spark, registry),
        "body": files.read_text(spark, registry),
    }


def _parse_versions(spark: SparkSession, location: str) -> DataFrame:
    if not files.exists(spark, location):
        raise ModelNotFoundError(f"There is no registry at {location}")
    if location.endswith(".json"):
        versions_df = from_records(
            spark, [_read_file_version(spark, location)], _VERSION_TYPES
        )
    else:
        versions_df = spark.read.schema(to_ddl(_VERSION_TYPES)).parquet(location)
    document = json_text.parse_document(json_text.normalize_non_finite(col("body")))
    production = bind_once(
        document, lambda value: json_text.as_object(value, ["production"])["production"]
    )
    entry = bind_once(
        production,
        lambda value: json_text.as_object(value, [*_TEXT_COLUMNS, "metrics"]),
    )
    metrics = json_text.as_object(col("entry.metrics"), REPORT_METRICS)
    fields = {name: json_text.as_string(col("entry")[name]) for name in _TEXT_COLUMNS}
    fields |= {name: json_text.as_number(metrics[name]) for name in REPORT_METRICS}
    flattened_df = with_column_once(versions_df, "entry", entry).withColumns(fields)
    return flattened_df.select(
        "written_at", *ENTRY_COLUMNS, base_name(col("model_path")).alias("file_name")
    )
