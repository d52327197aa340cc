"""Data preparation stages that turn CSV exports into the ingest, clean and feature tables.

Each stage reads only the previous stage's table and overwrites its own, so stages can run independently
and are idempotent when rerun after a failure.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import cleaning, demand, exports, features, splits
from loadloom.schema import STATION
from loadloom.sources import files
from loadloom.sources.exports import classify_export_lines, read_export_text
from loadloom.sources.folders import read_parquet_files
from loadloom.sources.layout import Layout
from loadloom.sources.tables import file_manifest, write_by_month, write_table

# Paths of the tables that downstream teams read, relative to the publish location.
PUBLISHED_INGEST = "parquets/ingest.parquet"
PUBLISHED_FEATURES = "parquets/features.parquet"
PUBLISHED_HOLDOUT = "parquets/test_features.parquet"
PUBLISHED_SESSIONS = "processed/sessions.parquet"


class PublishedDataset(NamedTuple):
    """A published dataset read back from storage, with a manifest of its file paths and sizes."""

    rows: DataFrame
    files: DataFrame


def ingest_exports(
    spark: SparkSession,
    export_folder: str,
    output: str,
    quarantine: str,
    publish_to: str | None = None,
) -> DataFrame:
    """Ingest a folder of CSV exports into one typed table, quarantining rejected lines."""
    lines = classify_export_lines(read_export_text(spark, export_folder), export_folder)
    write_table(exports.get_rejected_lines(lines), quarantine)
    ingested = write_table(exports.parse_loaded_sessions(lines).drop("line_no"), output)
    return _publish(ingested, publish_to, PUBLISHED_INGEST)


def clean_table(
    spark: SparkSession, raw_table: str, output: str, approximate: bool = False
) -> DataFrame:
    """Clean raw sessions and overwrite the clean table."""
    return write_table(
        cleaning.clean_sessions(read_parquet_files(spark, raw_table), approximate),
        output,
    )


def feature_table(
    spark: SparkSession,
    session_table: str,
    output: str,
    keys: Sequence[str] = (),
    publish_to: str | None = None,
    with_context: bool = False,
) -> DataFrame:
    """Build and overwrite the feature table, as one overall series or one series per group of ``keys``.

    ``with_context`` adds two features: the counts of active stations and of resident sessions in the previous hour.
    """
    context_aggs = demand.session_context_aggregates() if with_context else {}
    feature_df = write_table(
        features.build_features(
            read_parquet_files(spark, session_table), keys, **context_aggs
        ),
        output,
    )
    return _publish(feature_df, publish_to, PUBLISHED_FEATURES)


def sessions_to_features(
    spark: SparkSession, raw_table: str, layout: Layout
) -> DataFrame:
    """Clean raw sessions, then build and publish their feature table."""
    clean_table(spark, raw_table, layout.clean)
    return feature_table(
        spark, layout.clean, layout.features, publish_to=layout.published
    )


def exports_to_features(
    spark: SparkSession, export_folder: str, layout: Layout
) -> DataFrame:
    """Run all data stages, from CSV exports to the published feature table."""
    ingest_exports(spark, export_folder, layout.ingest, layout.quarantine)
    return sessions_to_features(spark, layout.ingest, layout)


def publish_processed(
    spark: SparkSession, raw_folder: str, publish_to: str
) -> PublishedDataset:
    """Publish cleaned sessions, with exact duplicates removed, for exploratory analysis."""
    location = files.join(publish_to, PUBLISHED_SESSIONS)
    sessions = write_table(
        cleaning.clean_and_deduplicate_sessions(read_parquet_files(spark, raw_folder)),
        location,
    )
    return PublishedDataset(sessions, file_manifest(spark, location))


def publish_by_month(
    spark: SparkSession, raw_table: str, output: str
) -> PublishedDataset:
    """Publish sessions unchanged, partitioned by year and month so that a single month can be read on its own."""
    sessions = write_by_month(
        read_parquet_files(spark, raw_table), output, "start_plugin"
    )
    return PublishedDataset(sessions, file_manifest(spark, output))


def export_holdout(
    spark: SparkSession,
    feature_table: str,
    publish_to: str,
    holdout_size: int = splits.HOLDOUT_ROWS,
) -> DataFrame:
    """Publish the latest feature rows as the test set. Fails before writing if no training rows would remain."""
    split = splits.split_series(spark.read.parquet(feature_table), holdout_size)
    return write_table(
        splits.get_holdout_rows(split), files.join(publish_to, PUBLISHED_HOLDOUT)
    )


def export_series_holdouts(
    spark: SparkSession,
    feature_table: str,
    train_output: str,
    test_output: str,
    keys: Sequence[str] = (STATION,),
    holdout_size: int = splits.HOLDOUT_ROWS,
) -> DataFrame:
    """Split each series of a keyed feature table, write the train and test sets, and return a summary per series."""
    split = splits.split_each_series(
        spark.read.parquet(feature_table), keys, holdout_size
    )
    write_table(splits.get_train_rows(split), train_output)
    write_table(splits.get_holdout_rows(split), test_output)
    return splits.summarize_split(split, keys)


def _publish(table: DataFrame, publish_to: str | None, name: str) -> DataFrame:
    return write_table(table, files.join(publish_to, name)) if publish_to else table
