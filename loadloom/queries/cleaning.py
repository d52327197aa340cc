"""Queries that clean, publish and audit ``charge_sessions``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from loadloom.functions.numbers import sum_or_zero
from loadloom.operators import audit, cleaning
from loadloom.plans import prepare
from loadloom.queries.inputs import read_raw_sessions, session_location
from loadloom.sources.layout import Layout


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions with missing end times imputed, durations reconciled and start hours corrected."""
    return prepare.clean_table(
        spark, session_location(data_dir), Layout.fresh(spark).clean
    )


def publish_processed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned sessions with exact duplicates removed, and read them back."""
    return prepare.publish_processed(
        spark, session_location(data_dir), Layout.fresh(spark).published
    ).rows


def partition_sessions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sessions by month and return each partition's row count, total energy and first and last start time."""
    published = prepare.publish_by_month(
        spark, session_location(data_dir), Layout.fresh(spark).published
    )
    return published.rows.groupBy("year", "month").agg(
        count("*").alias("n_rows"),
        sum_or_zero(col("el_kwh")).alias("total_kwh"),
        F.min("start_plugin").alias("first_start"),
        F.max("start_plugin").alias("last_start"),
    )


def dataset_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish sessions by month and return each file's path and size, to verify the upload."""
    return prepare.publish_by_month(
        spark, session_location(data_dir), Layout.fresh(spark).published
    ).files


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that were never closed and need an imputed end time."""
    return audit.find_open_sessions(_load_conformed_sessions(spark, data_dir)).select(
        "session_id",
        "garage_id",
        "start_plugin",
        "el_kwh",
        "duration_category",
        "unlabelled",
    )


def median_charging_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median charging rate in kWh per hour, which is used to impute open sessions."""
    return audit.rate_summary(_load_conformed_sessions(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, before and after cleaning."""
    return audit.null_profile_by_stage(read_raw_sessions(spark, data_dir))


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that each cleaning rule flags or changes."""
    return audit.repair_audit(_load_conformed_sessions(spark, data_dir))


def long_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned sessions that last more than 24 hours."""
    return cleaning.filter_long_sessions(
        cleaning.clean_sessions(read_raw_sessions(spark, data_dir))
    ).select(
        "session_id",
        "garage_id",
        "user_type",
        "start_plugin",
        "end_plugout",
        "el_kwh",
        "duration_hours",
        "duration_category",
    )


def sample_sessions(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return a random sample of exactly ``size`` cleaned sessions, for inspection."""
    sessions = _load_conformed_sessions(spark, data_dir)
    return cleaning.repair_sessions(
        cleaning.sample_rows(sessions, size), cleaning.median_rate(sessions)
    )


def approx_impute_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open sessions with duration and end time imputed from the approximate median charging rate."""
    sessions = _load_conformed_sessions(spark, data_dir)
    rate = cleaning.median_rate(sessions, approximate=True)
    return cleaning.estimate_open_sessions(
        audit.find_open_sessions(sessions), rate
    ).select(
        "session_id",
        "garage_id",
        "start_plugin",
        "el_kwh",
        lit(rate).cast("double").alias("rate_used"),
        "duration_hours",
        "end_plugout",
    )


def _load_conformed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conform_sessions(read_raw_sessions(spark, data_dir))
