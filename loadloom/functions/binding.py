"""Let bindings for column expressions, implemented with a single-element array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]


def with_split_codegen(value: Column) -> Column:
    """Return ``value`` unchanged, forcing the enclosing projection to compile into many small methods.

    Whole-stage codegen puts a projection in one method, and the JVM interprets methods over
    8,000 bytes instead of JIT-compiling them, which is up to ten times slower. An array function opts
    its projection out of whole-stage codegen. ``value`` itself is interpreted, so keep it simple.
    """
    return bind_once(value, lambda element: element)
