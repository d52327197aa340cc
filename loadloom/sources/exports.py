"""Read CSV exports as numbered lines.

An export is one CSV file, identified by its path relative to the export folder. A very large export may instead
consist of part files, each starting with the header, at
``export=<URL-encoded name>/lines_before=<data lines in earlier parts>/<any name>``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    first,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    url_decode,
    when,
)

from loadloom.errors import JobError
from loadloom.functions.naming import decode_uri, relative_path_from_uri
from loadloom.operators.exports import (
    classify_lines,
    is_header_candidate,
    parse_header_layout,
)
from loadloom.operators.joins import lookup_join
from loadloom.sources import files

# Spark writes __HIVE_DEFAULT_PARTITION__ for an empty partition value.
_PART_PATH_PATTERN = (
    r"^(.*/)?export=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)/lines_before=(\d+)/[^/]+\z"
)
_SPLIT_KEY = ["file_path", "file_block_start"]


def read_export_text(
    spark: SparkSession, export_folder: str, input_paths: Sequence[str] | None = None
) -> DataFrame:
    """Read the lines of all exports in a folder, or only of the files and subfolders in ``input_paths``.

    Large files are split across tasks.
    """
    root = files.qualify_path(spark, export_folder)
    paths = [export_folder] if input_paths is None else list(input_paths)
    for path in paths:
        if not f"{files.qualify_path(spark, path)}/".startswith(files.join(root, "")):
            raise JobError(f"{path} is not inside the export folder {export_folder}")
        files.warn_hidden_files(spark, path)
    return _with_file_metadata(
        spark.read.text(list(map(files.literal_path, paths)), recursiveFileLookup=True)
    )


def read_export_text_stream(
    spark: SparkSession, export_folder: str, **options: object
) -> DataFrame:
    """Stream the lines of exports as they arrive in a folder. A file is never split across micro-batches."""
    files.warn_hidden_files(spark, export_folder)
    return _with_file_metadata(
        spark.readStream.options(**options).text(
            export_folder, recursiveFileLookup=True
        )
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )


def classify_export_lines(text_df: DataFrame, export_folder: str) -> DataFrame:
    """Number the lines of each export and classify them, without copying, sorting or shuffling the text.

    A task only knows the line order within its own input split, so a first pass counts the lines in each split.
    """
    spark = text_df.sparkSession
    depth = files.path_depth(spark, export_folder) - files.is_file(spark, export_folder)
    indexed_df = _with_fixed_splits(text_df).withColumn(
        "position", monotonically_increasing_id()
    )
    joined_df = lookup_join(indexed_df, describe_splits(indexed_df, depth), _SPLIT_KEY)
    line_in_part = col("position") + col("shift")
    line_no = when(line_in_part == 1, line_in_part).otherwise(
        line_in_part + col("lines_before")
    )
    return classify_lines(
        joined_df.select("file_name", line_no.alias("line_no"), "line_text", "layout")
    )


def _with_fixed_splits(text_df: DataFrame) -> DataFrame:
    """Pin the input splits by planning the scan once. Replanning after a cluster resize would change them."""
    spark = text_df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            text_df._jdf.javaRDD(), text_df._jdf.schema()
        ),
        spark,
    )


def describe_splits(indexed_df: DataFrame, folder_depth: int) -> DataFrame:
    """Return each split's export name, ``layout`` and ``shift`` (the offset from position to file line number).

    Grouping by the few header candidates keeps the aggregates numeric, which avoids a sort-based aggregation.
    """
    line = col("line_text")
    header_candidate = when(
        (col("file_block_start") == 0) & is_header_candidate(line), line
    ).alias("candidate")
    counts_df = indexed_df.groupBy(*_SPLIT_KEY, header_candidate).agg(
        count("*").alias("lines"), F.min("position").alias("first")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "first")
    split_starts_df = counts_df.withColumns(
        {
            "header": first("candidate").over(file_window),
            "shift": F.sum("lines").over(file_window) - expr("lines + first - 1"),
            "starts_split": ~lag("file_block_start")
            .over(file_window)
            .eqNullSafe(col("file_block_start")),
        }
    ).filter("starts_split")
    path = relative_path_from_uri(col("file_path"), folder_depth)
    # Decode twice because the writer escapes the already URL-encoded partition value.
    export_name = concat(
        regexp_extract(path, _PART_PATH_PATTERN, 1),
        url_decode(decode_uri(regexp_extract(path, _PART_PATH_PATTERN, 2))),
    )
    return split_starts_df.select(
        *_SPLIT_KEY,
        when(path.rlike(_PART_PATH_PATTERN), export_name)
        .otherwise(path)
        .alias("file_name"),
        coalesce(
            regexp_extract(path, _PART_PATH_PATTERN, 3).try_cast("bigint"), lit(0)
        ).alias("lines_before"),
        "shift",
        parse_header_layout(col("header")).alias("layout"),
    )
