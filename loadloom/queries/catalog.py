"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loadloom.queries import (
    cleaning,
    demand,
    evaluation,
    exploration,
    features,
    ingestion,
    lifecycle,
    monitoring,
    serving,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


QUERIES = discover_queries(
    ingestion,
    cleaning,
    demand,
    exploration,
    features,
    training,
    evaluation,
    serving,
    lifecycle,
    monitoring,
)
