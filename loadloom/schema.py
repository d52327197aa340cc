"""Column names and types shared by every stage."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from loadloom.errors import SchemaError

STATION = "garage_id"
LABEL = "total_kwh"
PREDICTION = "predicted_total_kwh"

# Model input features. Order matters because saved models index them by position.
FEATURES = (
    "n_sessions_lag1",
    "avg_kwh_lag1",
    "hour_of_day",
    "day_of_week",
    "month",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "month_sin",
    "month_cos",
    "lag_1",
    "lag_24",
    "lag_168",
    "diff_lag1",
    "roll_mean_3h",
    "roll_mean_6h",
    "roll_mean_24h",
    "roll_std_24h",
    "roll_mean_168h",
    "hour_dow_mean",
)
INTEGER_FEATURES = ("hour_of_day", "day_of_week", "month", "is_weekend")
FEATURE_TYPES = {
    name: "bigint" if name in INTEGER_FEATURES else "double" for name in FEATURES
}

# The columns every session table must have.
REQUIRED_SESSION_TYPES = {
    "session_id": "bigint",
    "garage_id": "string",
    "user_type": "string",
    "shared_id": "string",
    "start_plugin": "timestamp_ntz",
    "start_plugin_hour": "bigint",
    "end_plugout": "timestamp_ntz",
    "end_plugout_hour": "bigint",
    "el_kwh": "double",
    "duration_hours": "double",
    "month_plugin": "string",
    "weekdays_plugin": "string",
    "plugin_category": "string",
    "duration_category": "string",
}
SESSION_TYPES = {**REQUIRED_SESSION_TYPES, "remark": "string"}

HOURLY_TYPES = {
    "hour": "timestamp_ntz",
    LABEL: "double",
    "n_sessions": "bigint",
    "avg_kwh": "double",
}

UPLOAD_TYPES = {
    "object_key": "string",
    "row_no": "bigint",
    "garage_id": "string",
    "target_hour": "timestamp_ntz",
    **FEATURE_TYPES,
}

REQUEST_TYPES = {
    "request_id": "bigint",
    "received_at": "timestamp_ntz",
    "body": "string",
}

CALL_TYPES = {
    "call_id": "bigint",
    "called_at": "timestamp_ntz",
    "route": "string",
    "http_method": "string",
    "status_code": "int",
    "model_name": "string",
    "latency_seconds": "double",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


def quoted(name: str) -> str:
    """Quote a column name so that Spark reads it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Raise :class:`SchemaError` if any required column is missing."""
    existing_columns = set(df.columns)
    missing = [name for name in required_columns if name not in existing_columns]
    if missing:
        raise SchemaError(f"Missing columns: {', '.join(missing)}")
