"""Training data partitioned and checkpointed for the repeated scans of tree fitting."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadloom.errors import NotEnoughHistoryError
from loadloom.operators.metrics import require_complete
from loadloom.schema import LABEL, quoted
from loadloom.sources.scratch import materialize

# Each task returns fixed-size partial sums. To balance that overhead against per-task work, both the
# task count and the rows per task grow with the square root of the row count, within these limits.
MIN_TASK_ROWS, MAX_TASK_ROWS = 1_000, 1_000_000


def without_noise_sql(name: str) -> str:
    """Build SQL that rounds a feature to remove floating-point noise caused by summation order.

    Without rounding, that noise could produce different tree splits between runs.
    """
    return f"float(rint({quoted(name)} * 1e9) / 1e9)"


@dataclass(frozen=True)
class TrainingSet:
    """Feature columns followed by the label, cast to double and spread evenly over ``tasks`` partitions."""

    rows: DataFrame
    tasks: int

    @classmethod
    def prepare(cls, train: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Validate the rows, partition and sort them by content hash, and checkpoint them for reproducible fits."""
        n_rows = require_complete(train, features)
        if not n_rows:
            raise NotEnoughHistoryError("There are no rows to train on")
        n_partitions = math.ceil(
            max(math.sqrt(n_rows / MIN_TASK_ROWS), n_rows / MAX_TASK_ROWS)
        )
        keys = (
            quoted(name)
            for name, sql_type in train.dtypes
            if sql_type in ("string", "timestamp_ntz")
        )
        row_hash = expr(
            f"xxhash64({', '.join([*keys, *map(without_noise_sql, (*features, LABEL))])})"
        )
        cast_exprs = [
            f"double({quoted(name)}) AS {quoted(name)}" for name in (*features, LABEL)
        ]
        partitioned = (
            train.withColumn("_lot", row_hash)
            .selectExpr("_lot", *cast_exprs)
            .repartition(n_partitions, "_lot")
        )
        return cls(
            materialize(partitioned.sortWithinPartitions("_lot").drop("_lot")),
            n_partitions,
        )

    def in_few_tasks(self, n_rows: int) -> "TrainingSet":
        """Coalesce the ``n_rows`` rows into the fewest partitions that use all cores, for low per-row-cost passes."""
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            self.tasks, parallelism * math.ceil(n_rows / (parallelism * MAX_TASK_ROWS))
        )
        return TrainingSet(self.rows.coalesce(n_partitions), n_partitions)
