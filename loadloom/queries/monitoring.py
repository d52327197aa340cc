"""Queries over ``call_log``, the scoring service's request log."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import monitoring as call_metrics
from loadloom.sources.layout import Layout
from loadloom.sources.tables import load_table, table_location
from loadloom.streaming import monitoring


def stream_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available log records and return the number of successful prediction calls per model."""
    layout = Layout.fresh(spark)
    call_log_path = table_location(data_dir, "call_log")
    monitoring.track_prediction_counts(
        spark, call_log_path, layout.published, layout.checkpoints
    ).awaitTermination()
    return monitoring.count_table(spark, layout.published).read()


def stream_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available log records and return the cumulative histogram of prediction latency."""
    layout = Layout.fresh(spark)
    call_log_path = table_location(data_dir, "call_log")
    monitoring.track_latency(
        spark, call_log_path, layout.published, layout.checkpoints
    ).awaitTermination()
    return monitoring.histogram_table(spark, layout.published).read()


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available log records and return requests per second in 1-minute windows sliding every 5 seconds."""
    layout = Layout.fresh(spark)
    call_log_path = table_location(data_dir, "call_log")
    monitoring.track_request_rates(
        spark, call_log_path, layout.published, layout.checkpoints
    ).awaitTermination()
    return monitoring.rate_table(spark, layout.published).read()


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail prediction latency, with precision limited by the histogram buckets."""
    return call_metrics.compute_hourly_latency_quantiles(
        load_table(spark, data_dir, "call_log")
    )


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call counts and latency by route, HTTP method and status class."""
    return call_metrics.aggregate_route_traffic(load_table(spark, data_dir, "call_log"))
