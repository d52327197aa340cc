"""Shared helpers for loading query inputs from a data directory."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadloom.models.model import NamedModel
from loadloom.plans import prepare
from loadloom.sources import registry
from loadloom.sources.scratch import temporary_folder
from loadloom.sources.tables import table_location


def session_location(data_dir: str) -> str:
    """Return the path to the raw sessions table."""
    return table_location(data_dir, "charge_sessions")


def read_raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned sessions."""
    return spark.read.parquet(session_location(data_dir))


@contextmanager
def stored_features(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> Iterator[str]:
    """Write a temporary feature table from the raw sessions and yield its path. Features do not depend on cleaning."""
    with temporary_folder(spark, "features") as features_path:
        prepare.feature_table(spark, session_location(data_dir), features_path, keys)
        yield features_path


def model_locations(data_dir: str) -> dict[str, str]:
    """Return the ``registry`` and ``model_folder`` keyword arguments for the scoring jobs."""
    return {
        "registry": table_location(data_dir, "registry_versions"),
        "model_folder": table_location(data_dir, "saved_models"),
    }


def get_production_model(spark: SparkSession, data_dir: str) -> NamedModel:
    """Load the saved model referenced by the latest registry version."""
    return registry.load_production_model(spark, **model_locations(data_dir))
