"""Helpers for naming temporary columns and avoiding repeated expression evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_column_once(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column for an expensive expression, such as a parser, without re-evaluating it in later filters.

    Predicate pushdown inlines a projected expression into the filter once per reference. Spark cannot
    push the filter through a generator, so the value is wrapped in a single-element ``explode``.
    """
    return table.withColumn(name, explode_outer(array(value)))
