"""Helpers for building small test DataFrames and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from loadloom.models.model import DemandModel
from loadloom.models.tree import Tree
from loadloom.schema import FEATURES, SESSION_TYPES
from loadloom.sources.model_folder import save_model
from loadloom.sources.registry import ENTRY_COLUMNS, write_registry
from loadloom.sources.tables import from_records

MONDAY = datetime(2024, 1, 1)


def at_hour(hours):
    """Return the timestamp ``hours`` hours after :data:`MONDAY`."""
    return MONDAY + timedelta(hours=hours)


def collect_dicts(df, *order_by):
    """Collect DataFrame rows as dicts, optionally sorted by the given columns."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row.values()) for row in collect_dicts(df.select(*columns), *columns)]


def run_sql(data_dir, sql):
    """Run a DuckDB query with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    names = [field.name for field in sort_fields]

    def sort_rows(table):
        return sorted(
            table.to_pylist(), key=lambda row: [_sort_key(row[name]) for name in names]
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: expected_row[name]
            for name in names
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"Expected {mismatches} in {actual_row}"


def _sort_key(value):
    if value is None or value != value or isinstance(value, list):
        return (0, 0)
    return (1, round(value, 6) if isinstance(value, float) else value)


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


@contextmanager
def setting(spark, key, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def lose_executors_before_each_action(spark, monkeypatch):
    """Simulate executor loss by patching DataFrame actions to first drop all shuffle output and cached data."""
    spark_env = spark._jsc.sc().env()
    df_class = type(spark.range(0))

    def with_executor_loss(action):
        def wrapper(*args):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return action(*args)

        return wrapper

    for name in ("collect", "count", "toArrow", "checkpoint"):
        monkeypatch.setattr(df_class, name, with_executor_loss(getattr(df_class, name)))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_sessions_df(spark, sessions):
    """Build a sessions DataFrame from dicts, filling omitted columns with null."""
    return from_records(spark, sessions, SESSION_TYPES)


def random_sessions(hours, seed=0, station="North", first_hour=0):
    """Generate sessions with daily seasonality, some empty hours and some missing energy readings."""
    rng = np.random.default_rng(seed)
    sessions = []
    for hour in range(first_hour, first_hour + hours):
        for _ in range(rng.poisson(2.5)):
            energy = round(8 + 5 * math.sin(hour * math.tau / 24) + rng.normal(), 2)
            sessions.append(
                {
                    "session_id": len(sessions),
                    "garage_id": station,
                    "start_plugin": at_hour(hour)
                    + timedelta(minutes=int(rng.integers(60))),
                    "el_kwh": None if rng.random() < 0.03 else energy,
                }
            )
    return sessions


def make_feature_vector(**overrides):
    """Build a valid feature vector in which unspecified features default to 1."""
    return dict.fromkeys(FEATURES, 1) | overrides


def make_stump(feature, threshold, left_value, right_value):
    """Build a decision tree with a single split."""
    root = {
        "feature": FEATURES.index(feature),
        "threshold": threshold,
        "left_node": 1,
        "right_node": 2,
    }
    return Tree.from_nodes(
        [root, {"leaf_value": left_value}, {"leaf_value": right_value}]
    )


def make_linear_model(intercept=0.0, trees=(), **weights):
    """Build a model with the given feature weights; unspecified weights default to 0."""
    return DemandModel(intercept, [weights.get(name, 0.0) for name in FEATURES], trees)


def register_production_model(spark, layout, model, saved_at=MONDAY):
    """Save a model under ``layout``, register it as the production model and return its name."""
    saved_model = save_model(spark, model, "lr", layout.models, saved_at)
    entry = dict.fromkeys(ENTRY_COLUMNS) | {
        "model_name": saved_model.name,
        "model_path": saved_model.path,
    }
    write_registry(spark, layout.registry, entry)
    return saved_model.name


def write_parquet_file(spark, path, rows, types):
    """Write dicts as a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(from_records(spark, rows, types).toArrow(), path)
    return str(path)


def write_export(path, *lines):
    """Write a CSV export and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    return str(path)
