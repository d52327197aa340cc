"""Exact deduplication for tables whose rows are mostly unique.

Spark runs a partial aggregation before the shuffle, so each map task would build a hash table of all its input rows,
many times their size on disk, for almost no reduction. This module first hash-partitions the rows into partitions of
bounded size. Only heavily duplicated rows, which would cause skew, are still pre-aggregated before the shuffle.
"""

import math
from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from loadloom.schema import quoted

ROWS_PER_TASK = 250_000

# A task may grow to this multiple of ROWS_PER_TASK if that keeps map tasks from buffering their whole input.
_MAX_TASK_SIZE_FACTOR = 16

# Rows sampled per task for skew detection.
_SAMPLES_PER_TASK = 40


def deduplicate_rows(table: DataFrame) -> DataFrame:
    """Return the same rows as ``table.distinct()``, with bounded memory per task regardless of table size."""
    return aggregate_by_columns(table, table.columns)


def aggregate_by_columns(
    table: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by ``columns`` and return one row per group with the given aggregates."""
    hashable_columns = [
        quoted(name)
        for name, sql_type in table.dtypes
        if name in columns and "map<" not in sql_type
    ]
    hashed_df = table.withColumn("_row_hash", xxhash64(*hashable_columns))
    row_count = table.count()
    num_partitions = _choose_partition_count(table.sparkSession.sparkContext, row_count)

    def aggregate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("_row_hash", *map(quoted, columns))
        return grouped.agg(count("*").alias("_row_copies"), *aggregates).drop(
            "_row_hash", "_row_copies"
        )

    skewed_hashes = _find_skewed_hashes(hashed_df) if row_count > ROWS_PER_TASK else []
    is_skewed = col("_row_hash").isin(skewed_hashes) if skewed_hashes else lit(False)
    return aggregate(
        hashed_df.filter(~is_skewed).repartition(num_partitions, "_row_hash")
    ).union(aggregate(hashed_df.filter(is_skewed)))


def _choose_partition_count(context: SparkContext, row_count: int) -> int:
    """Return the number of shuffle partitions to use for ``row_count`` rows.

    Up to the bypass merge threshold, Spark streams each row straight to a shuffle file. Above it, every map task
    buffers its whole input split in memory to sort it, which only pays off for the very largest tables.
    """
    target = math.ceil(row_count / ROWS_PER_TASK)
    threshold = int(
        context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(
        context.defaultParallelism,
        (
            threshold
            if threshold < target <= threshold * _MAX_TASK_SIZE_FACTOR
            else target
        ),
    )


def _find_skewed_hashes(hashed_df: DataFrame) -> list[int]:
    """Find hashes that would fill half a task, so at most two per task. They affect partitioning, not results."""
    sample_counts_df = (
        hashed_df.sample(_SAMPLES_PER_TASK / ROWS_PER_TASK, seed=0)
        .groupBy("_row_hash")
        .count()
    )
    return [
        row_hash
        for row_hash, _ in sample_counts_df.filter(
            col("count") >= _SAMPLES_PER_TASK / 2
        ).collect()
    ]
