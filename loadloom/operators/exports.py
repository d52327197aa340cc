"""Parse the lines of CSV exports into typed sessions.

Spark's CSV reader applies one column order to all files and cannot distinguish too few fields from
too many. Headers vary between exports, so each header is mapped to the positions of the known
columns, and every line is parsed using its own file's layout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    col,
    count_if,
    desc,
    get,
    isnull,
    lit,
    regexp_replace,
    row_number,
    size,
    struct,
    transform,
    when,
)

from loadloom.functions import csv_text
from loadloom.functions.binding import bind_once
from loadloom.operators.joins import lookup_join
from loadloom.operators.projection import with_column_once
from loadloom.schema import SESSION_TYPES

HEADER = "header"
EMPTY = "empty"
LOADED = "loaded"
REJECTION_REASONS = ("bad_header", "unclosed_quote", "too_many_fields", "no_session_id")
BAD_HEADER, UNCLOSED_QUOTE, TOO_MANY_FIELDS, NO_ID = REJECTION_REASONS

REQUIRED_HEADER_COLUMNS = ("start_plugin", "end_plugout")

# A session's source file and line. The version with the highest (file_name, line_no) is the latest.
LINEAGE_TYPES = {"file_name": "string", "line_no": "bigint"}

_PARSERS = {
    "bigint": csv_text.parse_whole,
    "double": csv_text.parse_decimal,
    "timestamp_ntz": csv_text.parse_day_first_time,
}


def is_header_candidate(line: Column) -> Column:
    """Check whether a line contains "plugout", ignoring case and quotes. Every valid header passes this cheap filter."""
    return line.rlike("(?i)" + '"*'.join("plugout"))


def parse_header_layout(header: Column) -> Column:
    """Return a header's ``size`` and the ``positions`` of the session columns, or null if it is invalid.

    Positions are zero-based, with -1 for a missing column.
    """

    def build_layout(names: Column) -> Column:
        has_unique_names = size(array_distinct(names)) == size(names)
        has_required = (
            size(array_except(lit(list(REQUIRED_HEADER_COLUMNS)), names)) == 0
        )
        positions = transform(
            lit(list(SESSION_TYPES)),
            lambda name: array_position(names, name).cast("int") - 1,
        )
        return when(
            has_unique_names & has_required,
            struct(size(names).alias("size"), positions.alias("positions")),
        )

    raw_names = csv_text.split_fields(regexp_replace(header, "^\ufeff", ""))
    return bind_once(transform(raw_names, csv_text.column_name), build_layout)


def with_header_layouts(lines: DataFrame) -> DataFrame:
    """Add the source file's header ``layout`` to each ``(file_name, line_no, line_text)`` row."""
    headers = lines.filter(col("line_no") == 1).select(
        "file_name", parse_header_layout(col("line_text")).alias("layout")
    )
    return lookup_join(lines, headers, ["file_name"], spread_by="line_no", how="left")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Count each line's fields and assign a ``status``: header, empty, loaded or a rejection reason.

    ``lines`` must have ``file_name``, ``line_no`` (1 for the header), ``line_text`` and ``layout``.
    """
    status = (
        when(col("line_no") == 1, HEADER)
        .when(col("line_text") == "", EMPTY)
        .when(isnull("layout"), BAD_HEADER)
        .when(isnull("n_fields"), UNCLOSED_QUOTE)
        .when(col("n_fields") > col("layout.size"), TOO_MANY_FIELDS)
        .otherwise(LOADED)
    )
    return with_column_once(
        lines, "n_fields", csv_text.count_fields(col("line_text"))
    ).withColumn("status", status)


def _with_raw_fields(classified: DataFrame) -> DataFrame:
    """Split each line into the session columns as strings. Absent fields and missing-value markers become null."""

    def align_to_schema(fields: Column) -> Column:
        return transform(
            "layout.positions",
            lambda position: csv_text.null_if_missing(get(fields, position)),
        )

    tokenized = with_column_once(
        classified,
        "texts",
        bind_once(csv_text.split_fields(col("line_text")), align_to_schema),
    )
    return tokenized.withColumns(
        {name: get("texts", index) for index, name in enumerate(SESSION_TYPES)}
    )


def _parse_field(name: str) -> Column:
    return _PARSERS[SESSION_TYPES[name]](col(name))


def _parse_sessions(classified: DataFrame, *passthrough_cols: str) -> DataFrame:
    raw_sessions = _with_raw_fields(classified).select(
        *LINEAGE_TYPES, *SESSION_TYPES, *passthrough_cols
    )
    return raw_sessions.withColumns(
        {
            name: _parse_field(name)
            for name, sql_type in SESSION_TYPES.items()
            if sql_type in _PARSERS
        }
    )


def parse_loaded_sessions(classified: DataFrame) -> DataFrame:
    """Parse each loaded line into a typed session with lineage. Unparseable numbers and timestamps become null."""
    return _parse_sessions(classified.filter(col("status") == LOADED))


def parse_lines_with_id_check(classified: DataFrame) -> DataFrame:
    """Parse every line into a typed session with its ``status``, also rejecting lines without a valid session ID.

    ``line_text`` is retained only for lines that are not loaded.
    """
    status = col("status")
    validated = _parse_sessions(classified, "status", "line_text").withColumn(
        "status",
        when((status == LOADED) & isnull("session_id"), NO_ID).otherwise(status),
    )
    return validated.withColumn("line_text", when(status != LOADED, col("line_text")))


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection ``reason``."""
    status = col("status")
    return classified.filter(status.isin(*REJECTION_REASONS)).select(
        *LINEAGE_TYPES, "line_text", status.alias("reason")
    )


def audit_files(classified: DataFrame) -> DataFrame:
    """Count each file's non-header lines by status, along with its unparseable values."""
    status = col("status")
    is_loaded = status == LOADED

    def count_parse_failures(*sql_types: str) -> Column:
        names = (
            name for name, sql_type in SESSION_TYPES.items() if sql_type in sql_types
        )
        return sum(
            count_if(is_loaded & col(name).isNotNull() & _parse_field(name).isNull())
            for name in names
        )

    return (
        _with_raw_fields(classified)
        .groupBy("file_name")
        .agg(
            count_if(status != HEADER).alias("n_lines"),
            count_if(status == EMPTY).alias("n_empty"),
            count_if(status.isin(*REJECTION_REASONS)).alias("n_rejected"),
            count_if(is_loaded).alias("n_loaded"),
            count_if(is_loaded & (col("n_fields") < col("layout.size"))).alias(
                "n_short"
            ),
            count_parse_failures("bigint", "double").alias("n_bad_numbers"),
            count_parse_failures("timestamp_ntz").alias("n_bad_times"),
        )
    )


def get_latest_versions(sessions: DataFrame) -> DataFrame:
    """Return the latest row for each ``session_id``, by file name and then line number.

    Spark also applies the one-row-per-ID limit before the shuffle, so a heavily duplicated ID
    does not cause skew.
    """
    latest_first = Window.partitionBy("session_id").orderBy(*map(desc, LINEAGE_TYPES))
    ranked = sessions.withColumn("_rank", row_number().over(latest_first))
    return ranked.filter(col("_rank") == 1).drop("_rank")
