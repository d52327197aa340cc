"""Service metrics computed from the scoring service's call log.

Each metric accepts the log as a batch or streaming DataFrame and deduplicates calls.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    get,
    lit,
    posexplode,
    size,
)

from loadloom.functions.clock import floor_to_hour
from loadloom.functions.numbers import nan_to_null, sum_or_zero

# Upper bounds of the latency buckets, in seconds. An additional overflow bucket is unbounded.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

# Coarser latency thresholds for the per-route metrics, in seconds.
ROUTE_BOUNDS = {"n_within_100ms": 0.1, "n_within_500ms": 0.5, "n_within_1s": 1.0}

CALL_LABELS = ("route", "http_method", "status_class")
LATENCY_PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
RATE_WINDOW_SECONDS = 60


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate by ``call_id``, regardless of how often or how late a call is delivered.

    Streams keep every ID in state, since a watermark would drop late calls. Streaming deduplication
    has no map-side combine, so each task deduplicates its own Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["call_id"], return_index=True)
            yield batch.take(first_indices)

    return (
        calls.mapInArrow(deduplicate_batches, calls.schema)
        if calls.isStreaming
        else calls
    ).dropDuplicates(["call_id"])


def filter_successful_predictions(calls: DataFrame) -> DataFrame:
    """Return the ``/predict`` calls with HTTP status 200."""
    return calls.filter((col("route") == "/predict") & (col("status_code") == 200))


def _get_prediction_latencies(calls: DataFrame) -> DataFrame:
    calls_with_latency = filter_successful_predictions(calls).dropna(
        subset="latency_seconds"
    )
    return deduplicate_calls(
        calls_with_latency.select("call_id", "called_at", "latency_seconds")
    )


def count_predictions_by_model(calls: DataFrame) -> DataFrame:
    """Count successful prediction calls per model. Each call counts once, however many instances it scores."""
    calls_with_model = (
        filter_successful_predictions(calls)
        .dropna(subset="model_name")
        .select("call_id", "model_name")
    )
    return (
        deduplicate_calls(calls_with_model)
        .groupBy("model_name")
        .agg(F.count("*").alias("n_calls"))
    )


def _cumulative_counts() -> Column:
    latency = col("latency_seconds")
    return array(
        *(count_if(latency <= bound) for bound in LATENCY_BOUNDS), F.count("*")
    )


def build_latency_histogram(calls: DataFrame) -> DataFrame:
    """Build a cumulative histogram of prediction latency: one row per bucket, each with the overall count and sum."""
    totals = _get_prediction_latencies(calls).agg(
        _cumulative_counts().alias("counts"),
        F.count("*").alias("total_calls"),
        sum_or_zero(col("latency_seconds")).alias("total_seconds"),
    )
    return totals.select("*", posexplode("counts").alias("position", "n_calls")).select(
        (col("position") + 1).cast("bigint").alias("bucket_no"),
        get(lit(list(LATENCY_BOUNDS)), "position").alias("upper_bound"),
        "n_calls",
        "total_calls",
        "total_seconds",
    )


def compute_hourly_latency_quantiles(
    calls: DataFrame, percentiles: Mapping[str, int] = LATENCY_PERCENTILES
) -> DataFrame:
    """Estimate hourly latency percentiles by linear interpolation within histogram buckets."""
    hourly = (
        _get_prediction_latencies(calls)
        .groupBy(floor_to_hour(col("called_at")).alias("hour"))
        .agg(F.count("*").alias("n_calls"), _cumulative_counts().alias("counts"))
    )
    estimates = (
        _interpolate_percentile(percentile).alias(name)
        for name, percentile in percentiles.items()
    )
    return hourly.select("hour", "n_calls", *estimates)


def _interpolate_percentile(percentile: int) -> Column:
    # The first bucket starts at 0, and the overflow bucket is clamped to the highest finite bound.
    edges = lit([0.0, *LATENCY_BOUNDS, LATENCY_BOUNDS[-1]])
    counts = array_prepend("counts", lit(0).cast("bigint"))
    rank = ceil(col("n_calls") * percentile / 100)
    bucket = size(F.filter("counts", lambda count: count < rank))
    fraction_above = (counts[bucket + 1] - rank) / (counts[bucket + 1] - counts[bucket])
    return edges[bucket + 1] - fraction_above * (edges[bucket + 1] - edges[bucket])


def _get_labelled_calls(calls: DataFrame, value_column: str) -> DataFrame:
    """Return deduplicated calls with their :data:`CALL_LABELS` and ``value_column``."""
    labelled = calls.select(
        "call_id",
        coalesce("route", lit("none")).alias("route"),
        "http_method",
        concat(expr("status_code div 100").cast("string"), lit("xx")).alias(
            "status_class"
        ),
        value_column,
    )
    return deduplicate_calls(labelled)


def count_calls_per_slice(calls: DataFrame, step_seconds: int = 5) -> DataFrame:
    """Count calls by route, method and status class in the largest tumbling windows that align with the rate windows."""
    window = F.window(
        "called_at", f"{math.gcd(step_seconds, RATE_WINDOW_SECONDS)} seconds"
    )
    counts = (
        _get_labelled_calls(calls, "called_at")
        .groupBy(window, *CALL_LABELS)
        .agg(F.count("*").alias("n_calls"))
    )
    return counts.select(
        col("window.start").alias("slice_start"), *CALL_LABELS, "n_calls"
    )


def compute_rates_from_slices(slices: DataFrame, step_seconds: int = 5) -> DataFrame:
    """Compute request rates from :func:`count_calls_per_slice`, replicating slices rather than calls across windows."""
    window = F.window(
        "slice_start", f"{RATE_WINDOW_SECONDS} seconds", f"{step_seconds} seconds"
    )
    counts = slices.groupBy(window, *CALL_LABELS).agg(F.sum("n_calls").alias("n_calls"))
    return counts.select(
        col("window.end").alias("window_end"),
        *CALL_LABELS,
        "n_calls",
        (col("n_calls") / RATE_WINDOW_SECONDS).alias("per_second"),
    )


def compute_request_rates(calls: DataFrame, step_seconds: int = 5) -> DataFrame:
    """Compute a batch log's calls per second by :data:`CALL_LABELS`, over one-minute windows sliding by ``step_seconds``."""
    return compute_rates_from_slices(
        count_calls_per_slice(calls, step_seconds), step_seconds
    )


def aggregate_route_traffic(calls: DataFrame) -> DataFrame:
    """Aggregate call counts, total latency and counts within each latency threshold by route, method and status class."""
    latency = nan_to_null(col("latency_seconds"))
    return (
        _get_labelled_calls(calls, "latency_seconds")
        .groupBy(*CALL_LABELS)
        .agg(
            F.count("*").alias("n_calls"),
            F.count(latency).alias("n_timed"),
            *(
                count_if(latency <= bound).alias(name)
                for name, bound in ROUTE_BOUNDS.items()
            ),
            sum_or_zero(latency).alias("total_seconds"),
        )
    )
