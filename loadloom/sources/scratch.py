"""Checkpointing, caching and scratch storage for intermediate results, all tolerant of executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadloom.session import is_local
from loadloom.sources import files
from loadloom.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder, which is removed at exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if configured_dir:
                sc.setCheckpointDir(configured_dir)
            elif is_local(spark):
                temp_dir = tempfile.mkdtemp(prefix="loadloom-")
                atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
                sc.setCheckpointDir(temp_dir)
            else:
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return files.join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_scratch_path` and delete it when the context exits."""
    folder = new_scratch_path(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = files.hadoop_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def temporary_table(table: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage a large table as Parquet in a :func:`temporary_folder` and yield a DataFrame that reads it."""
    with temporary_folder(table.sparkSession, purpose) as folder:
        yield write_table(table, folder)


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so that later actions do not recompute it."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()
