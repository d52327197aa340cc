"""Streaming ingestion and aggregation of charging sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadloom.operators import exports
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.plans.incremental import hourly_table
from loadloom.schema import SESSION_TYPES
from loadloom.sources.exports import classify_export_lines, read_export_text_stream
from loadloom.streaming.runner import (
    UNTIL_CAUGHT_UP,
    Pace,
    append_batch,
    start,
    start_upserts,
    watch_parquet,
)

INGESTED_TYPES = {"file_name": "string", **SESSION_TYPES}


def ingest_arriving_exports(
    spark: SparkSession,
    export_folder: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Append each new CSV export in a folder to the session table exactly once, quarantining rejected lines."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        lines_df = classify_export_lines(batch_df, export_folder)
        append_batch(exports.get_rejected_lines(lines_df), quarantine, batch_id)
        append_batch(
            exports.parse_loaded_sessions(lines_df).select(*INGESTED_TYPES),
            table,
            batch_id,
        )

    return start(
        read_export_text_stream(spark, export_folder, **pace.source_options),
        ingest_batch,
        checkpoint,
        pace,
    )


def track_hourly_demand(
    spark: SparkSession,
    session_folder: str,
    table: str,
    checkpoint: str,
    pace: Pace = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Update the hourly demand table as completed sessions arrive.

    No watermark is set: late-arriving sessions are always counted, and the state is only one row
    per hour. Each micro-batch upserts the new totals for the affected hours.
    """
    hourly_df = aggregate_hourly_demand(
        watch_parquet(spark, session_folder, SESSION_TYPES, pace)
    )
    return start_upserts(
        hourly_df, hourly_table(spark, table), ["hour"], checkpoint, pace
    )
