"""Read externally produced Parquet files, each with its own schema.

Spark's reader skips hidden files, requires one schema for all files and fails the whole job on a single
corrupt file. Here tasks read the footers and decode the row groups with Arrow instead.
"""

import json
import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, posexplode
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from loadloom.errors import SchemaError
from loadloom.sources.task_files import FILES_PER_TASK, Folder, flat_map_keys

UNREADABLE = "unreadable"
MISSING_FEATURE = "missing_feature"
CORRUPT_ROWS_MESSAGE = "has a sound footer but damaged rows"
ROWS_PER_TASK = 2_000_000
MAX_COLUMNS = 10_000

_FOOTER_SCHEMA = "object_key string, problem string, missing array<string>, fields array<string>, group_rows array<bigint>"
_NUMERIC_TYPES = (LongType(), DoubleType(), None)


def _widen_type(arrow_type: pa.DataType, is_feature: bool) -> DataType | None:
    """Map an Arrow type to the widened Spark type it is read as, or None for the Arrow null type."""
    if pa.types.is_dictionary(arrow_type):
        return _widen_type(arrow_type.value_type, is_feature)
    if pa.types.is_null(arrow_type):
        return None
    if (
        pa.types.is_floating(arrow_type)
        or pa.types.is_uint64(arrow_type)
        or (is_feature and pa.types.is_decimal(arrow_type))
    ):
        return DoubleType()
    if pa.types.is_integer(arrow_type) or (
        is_feature and pa.types.is_boolean(arrow_type)
    ):
        return LongType()
    try:
        return (
            StringType()
            if pa.types.is_time(arrow_type)
            else from_arrow_type(arrow_type, prefer_timestamp_ntz=True)
        )
    except TypeError:
        return StringType()


def _inspect_footer(
    folder: Folder, key: str, features: Sequence[str], decode: bool
) -> Iterator[dict]:
    if not folder.has_file(key):
        return
    try:
        with folder.open(key) as source, pq.ParquetFile(source) as file:
            column_types = {
                field.name: _widen_type(field.type, field.name in features)
                for field in file.schema_arrow
            }
            group_rows = [
                file.metadata.row_group(group).num_rows
                for group in range(file.num_row_groups)
            ]
            is_valid = len(column_types) == len(file.schema_arrow)
            is_valid &= not decode or sum(
                map(len, file.iter_batches(use_threads=False))
            ) == sum(group_rows)
    except (pa.ArrowException, OSError, UnicodeError):
        is_valid = False
    if not is_valid:
        yield {"object_key": key, "problem": UNREADABLE}
    elif missing := [
        name
        for name in features
        if column_types.get(name, StringType()) not in _NUMERIC_TYPES
    ]:
        yield {"object_key": key, "problem": MISSING_FEATURE, "missing": missing}
    else:
        fields = [
            StructField(name, sql_type).json()
            for name, sql_type in column_types.items()
            if sql_type is not None
        ]
        yield {"object_key": key, "fields": fields, "group_rows": group_rows}


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    try:
        return values.cast(target_type, safe=False)
    except pa.ArrowNotImplementedError:
        return pa.array(
            [value if value is None else str(value) for value in values.to_pylist()],
            target_type,
        )


@dataclass(frozen=True)
class ParquetFiles:
    """Parquet files in a folder. ``footers`` records each file's ``problem``, if any, and its ``missing`` features."""

    folder: Folder
    features: Mapping[str, str]
    footers: DataFrame

    @classmethod
    def inspect(
        cls, folder: Folder, keys_df: DataFrame, features: Mapping[str, str]
    ) -> "ParquetFiles":
        """Inspect the files in ``keys_df``, reading only their footers. Keys that are not files are skipped.

        Each file must have all ``features`` as numeric columns of any width. They are read as the given types or wider.
        """
        return cls(folder, features, keys_df)._with_footers(decode=False)

    def verified(self) -> "ParquetFiles":
        """Re-inspect the files, decoding all rows to detect corruption that the footers do not reveal."""
        return self._with_footers(decode=True)

    def _with_footers(self, decode: bool) -> "ParquetFiles":
        folder = self.folder
        features = list(self.features)
        footers_df = flat_map_keys(
            self.footers,
            lambda key: _inspect_footer(folder, key, features, decode),
            _FOOTER_SCHEMA,
        )
        return replace(self, footers=footers_df)

    def _schema(self) -> StructType:
        """Merge the schemas of all valid files. Long/double conflicts resolve to double, all others to string."""
        field_positions_df = (
            self.footers.select(posexplode("fields"))
            .groupBy("col")
            .agg(F.min("pos").alias("pos"))
        )
        fields = (
            field_positions_df.orderBy("pos", "col").limit(MAX_COLUMNS + 1).collect()
        )
        if len(fields) > MAX_COLUMNS:
            raise SchemaError(
                f"The files have more than {MAX_COLUMNS} different columns"
            )
        types_by_column = defaultdict(set)
        schema = StructType()
        for field in (StructField.fromJson(json.loads(row.col)) for row in fields):
            types_by_column[field.name].add(field.dataType)
        for name, sql_type in self.features.items():
            types_by_column[name].add(DataType.fromDDL(sql_type))
        for name, data_types in types_by_column.items():
            common_type = (
                DoubleType()
                if data_types == {LongType(), DoubleType()}
                else StringType()
            )
            schema.add(name, data_types.pop() if len(data_types) == 1 else common_type)
        return schema

    def rows(
        self, key_column: str, row_number_column: str, reserved: Sequence[str] = ()
    ) -> DataFrame:
        """Read all valid files, adding each row's file key and 1-based row number within that file.

        Columns missing from a file are null. Conflicting or ``reserved`` column names are prefixed with ``stated_``.
        """
        folder = self.folder
        merged_schema = self._schema()
        output_schema = (
            StructType()
            .add(key_column, StringType())
            .add(row_number_column, LongType())
        )
        for field in merged_schema:
            name = field.name
            while name.lower() in map(str.lower, [*output_schema.names, *reserved]):
                name = f"stated_{name}"
            output_schema.add(name, field.dataType)
        arrow_schema = to_arrow_schema(merged_schema)
        output_names = output_schema.names

        def read_row_group(
            object_key: str, group: int, group_rows: list[int]
        ) -> Iterator[pa.RecordBatch]:
            start_row = 1 + sum(group_rows[:group])
            try:
                with folder.open(object_key) as source, pq.ParquetFile(source) as file:
                    for batch in file.iter_batches(
                        row_groups=[group], use_threads=False
                    ):
                        columns = defaultdict(
                            lambda: pa.nulls(len(batch)),
                            zip(batch.column_names, batch.columns),
                        )
                        metadata_arrays = [
                            pa.repeat(object_key, len(batch)),
                            np.arange(start_row, start_row := start_row + len(batch)),
                        ]
                        data_arrays = [
                            _cast_array(columns[field.name], field.type)
                            for field in arrow_schema
                        ]
                        yield pa.record_batch(
                            [*metadata_arrays, *data_arrays], names=output_names
                        )
            except (pa.ArrowException, OSError) as error:
                raise OSError(f"{object_key} {CORRUPT_ROWS_MESSAGE}") from error

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                output_batch
                for batch in batches
                for group in batch.to_pylist()
                for output_batch in read_row_group(**group)
            )

        row_groups_df = self.footers.select(
            "object_key",
            "group_rows",
            posexplode("group_rows").alias("group", "n_rows"),
        )
        estimated_tasks = (
            row_groups_df.agg(
                F.sum("n_rows") / ROWS_PER_TASK + count("*") / FILES_PER_TASK
            ).first()[0]
            or 0
        )
        num_partitions = max(
            math.ceil(estimated_tasks),
            row_groups_df.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            row_groups_df.drop("n_rows")
            .repartition(num_partitions)
            .mapInArrow(read_partition, output_schema)
        )


# Serialize this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
