"""List and open files inside Spark tasks using Arrow file systems.

Files are accessible regardless of their names, and listings are never collected on a single machine.
A file is identified by its ``object_key``: its path relative to the root folder's parent, such as ``raw/north/week``.
"""

import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.sources.files import METADATA_FILE_PATTERN, arrow_uri
from loadloom.sources.scratch import materialize
from loadloom.sources.tables import from_records

FILES_PER_TASK = 2_000


@dataclass(frozen=True)
class Folder:
    """A folder or single file located at ``parent/name`` on ``file_system``."""

    file_system: FileSystem
    parent: str
    name: str

    def has_file(self, key: str) -> bool:
        """Return whether a potentially untrusted key refers to a file inside this folder."""
        is_safe_path = not re.search(rb"/\.{0,2}(/|\Z)|\x00|[^/]{256}", key.encode())
        is_under_root = is_safe_path and key.split("/")[0] == self.name
        return (
            is_under_root
            and self.file_system.get_file_info(f"{self.parent}/{key}").is_file
        )

    def open(self, key: str) -> pa.NativeFile:
        """Open the file at ``key`` for reading."""
        return self.file_system.open_input_file(f"{self.parent}/{key}")

    def entries(self, key: str) -> Iterator[dict]:
        """Yield a folder's direct children, skipping metadata files. If ``key`` is a file, yield only that file."""
        if self.has_file(key):
            yield {"object_key": key, "is_folder": False}
            return
        for entry in self.file_system.get_file_info(
            FileSelector(f"{self.parent}/{key}")
        ):
            if not METADATA_FILE_PATTERN.fullmatch(entry.base_name):
                yield {
                    "object_key": f"{key}/{entry.base_name}",
                    "is_folder": entry.type == FileType.Directory,
                }


def resolve_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve a location to a :class:`Folder` using Spark's path resolution."""
    file_system, path = FileSystem.from_uri(arrow_uri(spark, location))
    parent, _, name = path.rstrip("/").rpartition("/")
    return Folder(file_system, parent, name)


def create_keys_df(spark: SparkSession, keys: Iterable[str]) -> DataFrame:
    """Create an ``object_key`` DataFrame from a small collection of keys."""
    return from_records(
        spark, ({"object_key": key} for key in keys), {"object_key": "string"}
    )


def flat_map_keys(
    keys_df: DataFrame, func: Callable[[str], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Distribute the keys across the cluster, flat-map ``func`` over ``object_key`` and checkpoint the results."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for key in batch["object_key"].to_pylist()
            for result in func(key)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(results, FILES_PER_TASK)
        )

    n_keys = keys_df.count()
    parallelism = keys_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_keys, parallelism), math.ceil(n_keys / FILES_PER_TASK), 1)
    return materialize(
        keys_df.select("object_key")
        .repartition(n_partitions)
        .mapInArrow(map_batches, schema)
    )


def list_entries(folder: Folder, subfolders_df: DataFrame) -> DataFrame:
    """Return ``object_key`` and ``is_folder`` for the direct children of each folder in ``subfolders_df``."""
    return flat_map_keys(
        subfolders_df, folder.entries, "object_key string, is_folder boolean"
    )


def list_keys(spark: SparkSession, folder: Folder) -> DataFrame:
    """Recursively list the ``object_key`` of every file in a folder."""
    pending_df = create_keys_df(spark, [folder.name])
    keys_df = create_keys_df(spark, [])
    while not pending_df.isEmpty():
        entries_df = list_entries(folder, pending_df)
        keys_df = keys_df.union(entries_df.where("NOT is_folder").drop("is_folder"))
        pending_df = entries_df.where("is_folder")
    return keys_df


# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
