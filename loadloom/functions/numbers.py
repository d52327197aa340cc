"""Missing-value handling and equal-width binning for floating-point columns."""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit, nanvl, try_divide, when


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark propagates NaN through sums and sorts it as the largest value."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite: false for NaN and infinity, null for null."""
    return F.abs(value.cast("double")) < math.inf


def all_finite_sql(expressions: Iterable[str]) -> str:
    """Build a SQL predicate that is true only if every expression is finite."""
    # Zero times a finite number is zero; times infinity or NaN it is NaN.
    return " + ".join(f"0D * {expr}" for expr in expressions) + " = 0D"


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return when(is_finite(value), value)


def sum_or_zero(value: Column) -> Column:
    """Sum the values that are neither null nor NaN, returning 0 if there are none."""
    return coalesce(F.sum(nan_to_null(value)), lit(0.0))


@dataclass(frozen=True)
class Bins:
    """``count`` equal-width bins from ``low`` to ``high``, indexed from 0."""

    low: float
    high: float
    count: int

    @classmethod
    def spanning(cls, low: float, high: float, count: int) -> "Bins":
        """Create bins over a column's range. A constant column gets a range of width 1 centred on its value."""
        return (
            cls(low, high, count) if low < high else cls(low - 0.5, high + 0.5, count)
        )

    def edge(self, index: int | Column) -> float | Column:
        """Return the lower edge of a bin, which is also the upper edge of the previous bin."""
        return self.low + index * (self.high - self.low) / self.count

    def number_of(self, value: Column) -> Column:
        """Return the bin index of ``value``, or null if it is out of range. The last bin includes ``high``."""
        position = try_divide(
            self.count * (value.cast("double") - self.low), lit(self.high - self.low)
        )
        return when(
            value.between(self.low, self.high),
            least(floor(position), lit(self.count - 1)),
        )
