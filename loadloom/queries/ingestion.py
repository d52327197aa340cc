"""Queries over ``session_lines``, the archive of CSV session exports."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import exports
from loadloom.sources.tables import load_table


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, empty and rejected lines and unparseable values for each export file."""
    lines_df = exports.with_header_layouts(load_table(spark, data_dir, "session_lines"))
    return exports.audit_files(exports.classify_lines(lines_df))
