"""A DataFrame stored as blocks of NumPy arrays, for iterative training algorithms."""

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from loadloom.models.tree import as_matrix
from loadloom.sources.scratch import materialize

Arrays = Sequence[np.ndarray]

# Approximate maximum number of partial sums merged per task during tree aggregation.
FAN_IN = 16

# Target rows per block, large enough to amortise the fixed per-block overhead.
BLOCK_ROWS = 60_000

_BLOCK_SCHEMA = "arrays binary"


@dataclass(frozen=True)
class Blocks:
    """Distributed blocks of arrays. ``table`` holds one serialised block per row and has ``tasks`` partitions."""

    table: DataFrame
    tasks: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        tasks: int,
        convert: Callable[[np.ndarray], Arrays] = lambda matrix: [matrix],
    ) -> "Blocks":
        """Split a numeric DataFrame into matrices of about :data:`BLOCK_ROWS` rows and ``convert`` each to a block."""

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _serialize_blocks(
                convert(as_matrix(table.columns))
                for table in _coalesce_batches(batches)
            )

        return cls(df.mapInArrow(to_blocks, _BLOCK_SCHEMA), tasks)

    def stored(self) -> "Blocks":
        """Return the blocks checkpointed for fault tolerance and cached in executor memory."""
        return Blocks(materialize(self.table).persist(), self.tasks)

    def map(self, transform: Callable[..., Arrays]) -> "Blocks":
        """Apply ``transform(*arrays)`` to each block, checkpoint and cache the result, and unpersist the old blocks."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_blocks(
                transform(*arrays) for arrays in _deserialize_blocks(batches)
            )

        transformed = Blocks(
            self.table.mapInArrow(transform_partition, _BLOCK_SCHEMA), self.tasks
        ).stored()
        self.release()
        return transformed

    def release(self) -> None:
        """Unpersist the blocks to free executor memory."""
        self.table.unpersist()

    def sum(
        self,
        measure: Callable[..., Arrays],
        finalize: Callable[[Arrays], Sequence] = list,
    ) -> Sequence:
        """Sum ``measure(*arrays)`` over all blocks by tree aggregation. Its output shapes must match across blocks.

        The sums stay on the executors. Only ``finalize(total)`` is collected, and it must hold plain values and arrays.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_blocks(
                _sum_blocks(measure(*arrays) for arrays in _deserialize_blocks(batches))
            )

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _serialize_blocks(_sum_blocks(_deserialize_blocks(batches)))

        def merge_and_finalize(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _serialize_blocks(
                map(finalize, _sum_blocks(_deserialize_blocks(batches)))
            )

        partial_sums = self.table.mapInArrow(aggregate_partition, _BLOCK_SCHEMA)
        n_partitions = self.tasks
        while n_partitions > FAN_IN:
            n_partitions = math.ceil(n_partitions / FAN_IN)
            partial_sums = partial_sums.repartition(n_partitions).mapInArrow(
                merge, _BLOCK_SCHEMA
            )
        (result,) = _deserialize_blocks(
            partial_sums.repartition(1)
            .mapInArrow(merge_and_finalize, _BLOCK_SCHEMA)
            .toArrow()
            .to_batches()
        )
        return result


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _sum_blocks(blocks: Iterable[Arrays]) -> Iterator[Arrays]:
    """Yield the element-wise sum of the blocks, or nothing if the input is empty."""
    total = None
    for arrays in blocks:
        total = arrays if total is None else list(map(np.add, total, arrays))
    if total is not None:
        yield total


def _serialize_blocks(blocks: Iterable[Arrays]) -> Iterator[pa.RecordBatch]:
    for arrays in blocks:
        sink = pa.BufferOutputStream()
        with pa.output_stream(sink, compression="lz4") as stream:
            pickle.dump(arrays, stream, pickle.HIGHEST_PROTOCOL)
        yield pa.record_batch({"arrays": [sink.getvalue().to_pybytes()]})


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
    for batch in batches:
        for payload in batch["arrays"]:
            yield pickle.loads(
                pa.input_stream(payload.as_buffer(), compression="lz4").read()
            )


# Pickle this module by value in task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
