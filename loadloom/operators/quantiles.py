"""Distributed exact quantiles without a global sort.

Spark's ``percentile`` holds every distinct value in a single aggregation buffer. This module instead
uses a coarse histogram to find the bucket containing each target rank, then refines only those
buckets until the value at each rank is known. Every pass is a hash aggregation with a bounded
number of groups, so the shuffle stays small even when values are heavily duplicated.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    isnan,
    lit,
    log2,
    signum,
    when,
)

from loadloom.sources.scratch import cached

# The first pass needs no min/max bounds: 64 buckets per power of two cover all doubles in under 270,000 buckets.
BUCKETS_PER_DOUBLING = 64
CELLS_PER_REFINEMENT = 16_384

# Maximum rank error of an approximate quantile, as a fraction of the value count.
RANK_ERROR = 0.0002

QUARTILES = (0.25, 0.5, 0.75)

# Maps each column to its quantiles in the requested order. Entries are None if the column has no values.
Quantiles = dict[str, list[float | None]]


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` values, contiguous in sort order from ``low`` to ``high``."""

    low: float
    high: float
    size: int


class _RankSearch(NamedTuple):
    """Search state for one rank of ``measure``: the target value is at ``offset`` within the bucket ``cell``."""

    measure: str
    cell: _Bucket
    offset: int

    @property
    def answer(self) -> float | None:
        if self.offset == 0 or self.cell.low == self.cell.high:
            return self.cell.low
        return self.cell.high if self.offset == self.cell.size - 1 else None


def compute_iqr_fences(
    q1: float | None, q3: float | None
) -> tuple[float | None, float | None]:
    """Return the lower and upper outlier fences, 1.5 interquartile ranges beyond the quartiles."""
    if q1 is None or q3 is None:
        return None, None
    margin = 1.5 * (q3 - q1)
    return q1 - margin, q3 + margin


def unpivot_measures(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(measure, value)`` rows, dropping nulls and NaNs."""
    unpivoted_df = table.select(
        F.stack(lit(len(columns)), *_name_value_pairs(columns)).alias(
            "measure", "value"
        )
    )
    return unpivoted_df.filter(col("value").isNotNull() & ~isnan("value"))


def _name_value_pairs(columns: Sequence[str]) -> Iterable[Column]:
    for name in columns:
        yield lit(name)
        yield col(name).cast("double")


def approximate_quantiles(
    table: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> Quantiles:
    """Estimate each column's quantiles to within :data:`RANK_ERROR` in a single scan, using mergeable sketches."""
    estimates = table.approxQuantile(list(columns), list(probabilities), RANK_ERROR)
    return {
        name: values or [None] * len(probabilities)
        for name, values in zip(columns, estimates)
    }


def exact_quantiles(
    table: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> Quantiles:
    """Compute each column's quantiles by linear interpolation at position ``p * (n - 1)`` of its sorted values.

    The table is scanned at most twice.
    """
    values = unpivot_measures(table, columns)
    log_bucket = floor(log2(F.abs("value")) * BUCKETS_PER_DOUBLING)
    coarse_histograms = _build_histograms(
        values, "measure", signum("value"), log_bucket
    )
    counts = {
        name: sum(bucket.size for bucket in coarse_histograms[name]) for name in columns
    }
    searches = {
        (name, rank): _locate_rank(name, coarse_histograms[name], rank)
        for name, count in counts.items()
        if count
        for p in probabilities
        for rank in (math.floor(p * (count - 1)), math.ceil(p * (count - 1)))
    }
    resolved = _resolve_rank_searches(values, searches)

    def interpolate_quantile(name: str, p: float) -> float | None:
        if not counts[name]:
            return None
        position = p * (counts[name] - 1)
        lower = resolved[name, math.floor(position)]
        upper = resolved[name, math.ceil(position)]
        fraction = position % 1
        return lower if lower == upper else lower * (1 - fraction) + upper * fraction

    return {
        name: [interpolate_quantile(name, p) for p in probabilities] for name in columns
    }


def _resolve_rank_searches(
    values: DataFrame, searches: dict[tuple, _RankSearch]
) -> dict[tuple, float]:
    """Refine all searches together until resolved. Candidate values are cached unless one pass is enough."""
    with ExitStack() as stack:
        while ranges := sorted(
            {search[:2] for search in searches.values() if search.answer is None}
        ):
            range_no = coalesce(
                *(
                    when(_is_in_bucket(*bounds), index)
                    for index, bounds in enumerate(ranges)
                )
            )
            bucket_key = col("value")
            if any(bucket.size > CELLS_PER_REFINEMENT for _, bucket in ranges):
                low = get(lit([bucket.low for _, bucket in ranges]), "range_no")
                high = get(lit([bucket.high for _, bucket in ranges]), "range_no")
                bucket_key = floor(
                    (bucket_key - low) / (high - low) * CELLS_PER_REFINEMENT
                )
                if not values.is_cached:
                    values = stack.enter_context(
                        cached(values.filter(range_no.isNotNull()))
                    )
            refined = _build_histograms(
                values.withColumn("range_no", range_no).dropna(subset="range_no"),
                "range_no",
                bucket_key,
            )
            searches = searches | {
                key: _locate_rank(
                    search.measure, refined[ranges.index(search[:2])], search.offset
                )
                for key, search in searches.items()
                if search.answer is None
            }
    return {key: search.answer for key, search in searches.items()}


def _is_in_bucket(measure: str, cell: _Bucket) -> Column:
    return (col("measure") == measure) & col("value").between(cell.low, cell.high)


def _build_histograms(
    values: DataFrame, group_column: str, *bucket_keys: Column
) -> dict[object, list[_Bucket]]:
    """Collect the non-empty buckets per ``group_column`` value. Bucket keys must define contiguous value ranges."""
    buckets_df = values.groupBy(group_column, *bucket_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    histograms = defaultdict(list)
    for key, *bucket_fields in buckets_df.select(
        group_column, *_Bucket._fields
    ).collect():
        histograms[key].append(_Bucket(*bucket_fields))
    return histograms


def _locate_rank(measure: str, buckets: Iterable[_Bucket], rank: int) -> _RankSearch:
    for bucket in sorted(buckets):
        if rank < bucket.size:
            return _RankSearch(measure, bucket, rank)
        rank -= bucket.size
    raise RuntimeError(
        f"The values of {measure} changed while their quantiles were being computed"
    )
