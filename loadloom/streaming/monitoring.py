"""Live service metrics. Each stream upserts its current values into a table that dashboards read."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from loadloom.functions.clock import format_day
from loadloom.operators import monitoring
from loadloom.schema import CALL_TYPES
from loadloom.sources import files
from loadloom.sources.period_table import PeriodTable
from loadloom.sources.scratch import materialize
from loadloom.streaming.runner import (
    UNTIL_CAUGHT_UP,
    Pace,
    start_aggregation,
    start_upserts,
    watch_parquet,
)

_HISTOGRAM_TYPES = {
    "bucket_no": "bigint",
    "upper_bound": "double",
    "n_calls": "bigint",
    "total_calls": "bigint",
    "total_seconds": "double",
}
_LABEL_TYPES = dict.fromkeys(monitoring.CALL_LABELS, "string")
_SLICE_TYPES = {"slice_start": "timestamp_ntz", **_LABEL_TYPES, "n_calls": "bigint"}


def count_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the output table for :func:`track_prediction_counts`."""
    return PeriodTable(
        spark, location, {"model_name": "string", "n_calls": "bigint"}, lit("all")
    )


def histogram_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the output table for :func:`track_latency`."""
    return PeriodTable(spark, location, _HISTOGRAM_TYPES, lit("all"))


def rate_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the output table for :func:`track_request_rates`, partitioned by day."""
    column_types = {
        "window_end": "timestamp_ntz",
        **_LABEL_TYPES,
        "n_calls": "bigint",
        "per_second": "double",
    }
    return PeriodTable(spark, location, column_types, format_day(col("window_end")))


def traffic_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the output table for :func:`track_route_traffic`."""
    count_types = dict.fromkeys(
        ("n_calls", "n_timed", *monitoring.ROUTE_BOUNDS), "bigint"
    )
    return PeriodTable(
        spark,
        location,
        {**_LABEL_TYPES, **count_types, "total_seconds": "double"},
        lit("all"),
    )


def track_prediction_counts(
    spark: SparkSession,
    call_log: str,
    table: str,
    checkpoint: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain a running count of successful prediction calls per model."""
    counts_df = monitoring.count_predictions_by_model(
        watch_parquet(spark, call_log, CALL_TYPES, pace)
    )
    return start_upserts(
        counts_df, count_table(spark, table), ["model_name"], checkpoint, pace
    )


def track_latency(
    spark: SparkSession,
    call_log: str,
    table: str,
    checkpoint: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain a running cumulative histogram of prediction latency."""
    histogram_df = monitoring.build_latency_histogram(
        watch_parquet(spark, call_log, CALL_TYPES, pace)
    )
    return start_upserts(
        histogram_df,
        histogram_table(spark, table),
        ["bucket_no"],
        checkpoint,
        pace,
        mode="complete",
    )


def track_request_rates(
    spark: SparkSession,
    call_log: str,
    table: str,
    checkpoint: str,
    step_seconds: int = 5,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain request rates over sliding one-minute windows. Late-arriving calls update the windows they fall in.

    The stream counts calls per short time slice. Each micro-batch sums those to recompute the affected days' windows.
    """
    rates = rate_table(spark, table)
    slices = PeriodTable(
        spark, files.join(table, "slices"), _SLICE_TYPES, format_day(col("slice_start"))
    )

    def update_rates(updates_df: DataFrame) -> None:
        updates_df = materialize(updates_df)
        slices.upsert(updates_df, ["slice_start", *monitoring.CALL_LABELS])
        days = rates.periods_of(
            monitoring.compute_rates_from_slices(updates_df, step_seconds)
        )
        slices_df = slices.read(days | {str(np.datetime64(day) - 1) for day in days})
        rates.replace(
            monitoring.compute_rates_from_slices(slices_df, step_seconds).filter(
                rates.period.isin(days)
            ),
            days,
        )

    counts_df = monitoring.count_calls_per_slice(
        watch_parquet(spark, call_log, CALL_TYPES, pace), step_seconds
    )
    return start_aggregation(counts_df, update_rates, checkpoint, pace)


def track_route_traffic(
    spark: SparkSession,
    call_log: str,
    table: str,
    checkpoint: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain running call counts and latency totals by route, method and status class."""
    traffic_df = monitoring.aggregate_route_traffic(
        watch_parquet(spark, call_log, CALL_TYPES, pace)
    )
    return start_upserts(
        traffic_df,
        traffic_table(spark, table),
        monitoring.CALL_LABELS,
        checkpoint,
        pace,
    )
