"""Apply NumPy and Arrow functions to column batches in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20
STREAM_BATCH_ROWS = 256

RowFunction = Callable[[Iterator[dict]], Iterable[dict]]


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, each at most ``chunk_bytes`` plus one value in size."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    starts = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1)]
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


def map_chunks(
    column: Column, func: Callable, result_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Column:
    """Apply ``func`` to a string or binary column, one chunk at a time (see :func:`iter_chunks`).

    ``func`` must return one result per input value, in any form convertible to an Arrow array.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays(
                [
                    pa.array(func(chunk), arrow_type)
                    for chunk in iter_chunks(batch, chunk_bytes)
                ]
            )
        # Python workers are reused across tasks, so release memory the executor may need in between.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, spark_type)(column)


def map_partition_rows(
    df: DataFrame, func: RowFunction, result_schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``func`` without a shuffle."""
    schema = DataType.fromDDL(result_schema)
    arrow_schema = pa.schema(to_arrow_type(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(
            func(row for batch in batches for row in batch.to_pylist()),
            STREAM_BATCH_ROWS,
        ):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: RowFunction,
    result_schema: str,
) -> DataFrame:
    """Stream the sorted rows of each group through ``func`` without materialising the group in memory."""

    def process_groups(rows: Iterator[dict]) -> Iterator[dict]:
        groups = groupby(rows, lambda row: {key: row[key] for key in keys})
        return (key | result for key, group in groups for result in func(group))

    return map_partition_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        result_schema,
    )


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of ``data`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``offsets``. An empty segment sums to 0."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


class _PickledByValue:
    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_with_code(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
