"""Read and write tables with a large number of small partition folders."""

import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.schema import quoted
from loadloom.sources.files import arrow_uri
from loadloom.sources.tables import COMPRESSION

_WRITER_SETTINGS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def write_and_read_folders(
    table: DataFrame, location: str, partition_col: str
) -> DataFrame:
    """Write a table with :func:`overwrite_folders` and read it back without the partition column."""
    overwrite_folders(table, location, partition_col)
    return read_folders(table.sparkSession, location, table.drop(partition_col).schema)


def read_folders(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Recursively read the Parquet files at a location. Spark lists every folder eagerly, even if no action runs."""
    return spark.read.schema(schema).parquet(location, recursiveFileLookup=True)


def overwrite_folders(table: DataFrame, location: str, partition_col: str) -> None:
    """Overwrite a location with one folder per value of ``partition_col``.

    Partition values must be usable as folder names without escaping. Per-file overhead dominates when Spark writes
    small files, so tasks write them with Arrow whenever Arrow can access the location.

    Each task commits its own files to avoid a bottleneck at job commit. An interrupted job can therefore
    leave partial output, so the caller must mark the location as complete with a subsequent write.
    """

    def overwrite_with_spark(df: DataFrame) -> None:
        writer = df.write.options(**_WRITER_SETTINGS)
        writer.parquet(
            location,
            mode="overwrite",
            partitionBy=partition_col,
            compression=COMPRESSION,
        )

    overwrite_with_spark(table.limit(0))
    if arrow_location := _resolve_arrow_path(table.sparkSession, location):
        _write_in_tasks(table, partition_col, *arrow_location)
    else:
        overwrite_with_spark(table)


def _resolve_arrow_path(
    spark: SparkSession, location: str
) -> tuple[FileSystem, str] | None:
    """Return the Arrow file system and path for a folder created by Spark, or None if Arrow cannot access it."""
    try:
        file_system, path = FileSystem.from_uri(arrow_uri(spark, location))
        return (
            (file_system, path)
            if file_system.get_file_info(path).type == FileType.Directory
            else None
        )
    except (pa.ArrowException, OSError):
        return None


def _write_in_tasks(
    table: DataFrame, partition_col: str, file_system: FileSystem, path: str
) -> None:
    """Write one file per task and partition value. Files are renamed once complete, so task retries are idempotent."""
    column_names = table.columns
    schema = to_arrow_schema(table.drop(partition_col).schema)

    def split_by_partition_value(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in (raw_batch.rename_columns(column_names) for raw_batch in batches):
            encoded = pc.run_end_encode(batch[partition_col])
            data = batch.drop_columns(partition_col).cast(schema)
            for value, (start, end) in zip(
                encoded.values.to_pylist(), pairwise([0, *encoded.run_ends.to_pylist()])
            ):
                yield value, data[start:end]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_name = f"part-{TaskContext.get().partitionId():05d}.{COMPRESSION}.parquet"
        for value, batch_slices in groupby(
            split_by_partition_value(batches), itemgetter(0)
        ):
            folder = f"{path}/{partition_col}={value}"
            temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
            file_system.create_dir(folder)
            with (
                file_system.open_output_stream(temp_path) as stream,
                pq.ParquetWriter(
                    stream, schema, compression=COMPRESSION, store_schema=False
                ) as writer,
            ):
                for _, batch_slice in batch_slices:
                    writer.write_batch(batch_slice)
            file_system.move(temp_path, f"{folder}/{file_name}")
        yield from ()

    # Use positional column names because mapInArrow treats a dot in a name as nested field access.
    sorted_df = table.sortWithinPartitions(quoted(partition_col)).toDF(
        *map(str, range(len(column_names)))
    )
    sorted_df.mapInArrow(write_partition, "nothing int").collect()
