"""Read and write Parquet tables."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.schema import to_ddl
from loadloom.sources import files

COMPRESSION = "snappy"


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_location(data_dir, name))


def read_or_empty(
    spark: SparkSession, location: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read the given columns of an incrementally written table, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, location):
        return from_records(spark, [], column_types)
    return (
        spark.read.schema(to_ddl(column_types)).parquet(location).select(*column_types)
    )


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite a location with compressed Parquet and read the table back."""
    df.write.parquet(location, mode="overwrite", compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_by_month(df: DataFrame, location: str, time_col: str) -> DataFrame:
    """Overwrite a dataset partitioned by ``year`` and ``month`` and read it back.

    Rebalancing coalesces a small month into one file and splits a large month across multiple tasks.
    """
    dated_df = df.withColumns({"year": year(time_col), "month": month(time_col)})
    writer = dated_df.hint("rebalance", "year", "month").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(
        location,
        mode="overwrite",
        partitionBy=["year", "month"],
        compression=COMPRESSION,
    )
    return df.sparkSession.read.schema(dated_df.schema).parquet(location)


def replace_partitions(df: DataFrame, location: str, *partition_cols: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others unchanged."""
    writer = df.hint("rebalance", *partition_cols).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(
        location,
        mode="overwrite",
        partitionBy=list(partition_cols),
        compression=COMPRESSION,
    )


def file_manifest(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path`` and ``size_bytes`` of a dataset's data files without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return files_df.select("path", col("length").alias("size_bytes"))


def from_records(
    spark: SparkSession, records: Iterable[Mapping], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from records, using Arrow so that later actions do not need a Python worker."""
    schema = StructType.fromDDL(to_ddl(column_types))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
