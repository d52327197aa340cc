"""Read a folder of Parquet files as one DataFrame, including hidden files and all partition columns."""

import logging
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType

from loadloom.errors import SchemaError
from loadloom.schema import SESSION_TYPES
from loadloom.sources import files
from loadloom.sources.parquet_files import ParquetFiles
from loadloom.sources.task_files import resolve_folder, create_keys_df

logger = logging.getLogger(__name__)

PARQUET_MAGIC = b"PAR1"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Splits a file path into a prefix (group 1) and its last sequence of name=value partition folders (group 2).
_PARTITION_PATH_PATTERN = re.compile(
    r"((?:[^/]*/)*?)((?:[^/=]+=[^/]+/)+)(?:[^/=]*/)*[^/]*"
)


def read_parquet_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read all Parquet files at a location into one DataFrame with a merged schema.

    Files without a ``.parquet`` extension are detected by their magic bytes; non-Parquet files are skipped with a
    warning. ``name=value`` folders become partition columns, typed from the session schema or else as int or string.
    """
    root = files.qualify_path(spark, location)
    parquet_paths = [
        path for path in files.walk(spark, root) if _is_parquet(spark, path)
    ]
    if not parquet_paths:
        raise SchemaError(f"{location} holds no Parquet file")
    root = root.rpartition("/")[0] if parquet_paths == [root] else root
    rel_paths = [path.removeprefix(root).lstrip("/") for path in parquet_paths]
    partition_types = _infer_partition_types(rel_paths)
    file_groups = defaultdict(list)
    for rel_path in rel_paths:
        if files.is_hidden(rel_path):
            file_groups[rel_path[: rel_path.rfind("/") + 1], None].append(rel_path)
        else:
            prefix, partition_path = (
                match.groups()
                if (match := _PARTITION_PATH_PATTERN.fullmatch(rel_path))
                else ("", "")
            )
            file_groups[prefix, tuple(_parse_partition_values(partition_path))].append(
                rel_path
            )

    group_dfs = []
    for (prefix, partition_columns), group_paths in file_groups.items():
        base_path = files.join(root, prefix)
        paths = [files.join(root, rel_path) for rel_path in group_paths]
        if partition_columns is None:
            group_df = _read_hidden(spark, base_path, paths)
        else:
            group_df = _read_partitioned(
                spark,
                base_path,
                paths,
                {column: partition_types[column] for column in partition_columns},
            )
        partition_literals = {
            column: lit(value).cast(partition_types[column])
            for column, value in _parse_partition_values(prefix).items()
        }
        group_dfs.append(group_df.withColumns(partition_literals))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), group_dfs
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if (
        path.endswith(".parquet")
        or files.read_first_bytes(spark, path, len(PARQUET_MAGIC)) == PARQUET_MAGIC
    ):
        return True
    logger.warning("Ignoring %s: it is not a Parquet file", path)
    return False


def _parse_partition_values(path: str) -> dict[str, str | None]:
    pairs = re.findall(r"(?:^|(?<=/))([^/=]+)=([^/]+)/", path)
    return {
        unquote(column): None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for column, value in pairs
    }


def _infer_partition_types(paths: list[str]) -> dict[str, str]:
    """Infer the type of each partition column. Spark's own inference would read station ``007`` as the integer 7."""
    is_integer = defaultdict(lambda: True)
    for column, value in {
        pair for path in paths for pair in _parse_partition_values(path).items()
    }:
        is_integer[column] &= value is None or bool(
            re.fullmatch(r"-?[0-9]{1,9}", value)
        )
    return {
        column: SESSION_TYPES.get(column, "int" if all_integers else "string")
        for column, all_integers in is_integer.items()
    }


def _read_partitioned(
    spark: SparkSession,
    base_path: str,
    paths: list[str],
    partition_types: dict[str, str],
) -> DataFrame:
    """Read files that share the same partition columns under ``base_path``, preserving partition pruning."""
    escaped_paths = list(map(files.literal_path, paths))
    df = spark.read.parquet(*escaped_paths, mergeSchema=True, recursiveFileLookup=True)
    if not partition_types:
        return df
    schema = StructType(
        [field for field in df.schema if field.name not in partition_types]
    )
    for column, sql_type in partition_types.items():
        schema.add(column, DataType.fromDDL(sql_type))
    return (
        spark.read.schema(schema).option("basePath", base_path).parquet(*escaped_paths)
    )


def _read_hidden(spark: SparkSession, base_path: str, paths: list[str]) -> DataFrame:
    """Read hidden files from a single folder, which Spark's reader would skip."""
    folder = resolve_folder(spark, base_path)
    keys_df = create_keys_df(
        spark, (f"{folder.name}/{path.rpartition('/')[2]}" for path in paths)
    )
    parquet_files = ParquetFiles.inspect(folder, keys_df, {})
    if invalid_file := parquet_files.footers.dropna(subset="problem").first():
        raise SchemaError(f"{invalid_file.object_key} is not a readable Parquet file")
    return parquet_files.rows("_file", "_row").drop("_file", "_row")
