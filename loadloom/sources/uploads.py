"""Read and validate feature files that users upload for scoring.

Each file in an upload folder is one upload, regardless of its name, column order or numeric type widths. It is
identified by its ``object_key``: its path relative to the folder's parent, such as ``raw/north/week.parquet``.
Alternatively, uploads may be archived in a single ``*.parquet`` table with ``object_key`` and ``row_no`` columns.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadloom.errors import SchemaError
from loadloom.operators.uploads import mark_files_valid
from loadloom.schema import FEATURE_TYPES, require_columns
from loadloom.sources.parquet_files import CORRUPT_ROWS_MESSAGE, ParquetFiles
from loadloom.sources.task_files import resolve_folder, list_keys

ROWS_PER_CHUNK = 250_000

# The partition column for an upload's predictions, and all the columns that scoring adds.
FOLDER_COLUMN = "upload"
_ADDED_COLUMNS = (
    FOLDER_COLUMN,
    "model_name",
    "model_file",
    "source_file",
    "run_no",
    "batch_id",
    "event_id",
)


class Uploads(NamedTuple):
    """Scorable ``rows`` and the status of all ``files``: ``object_key``, ``problem`` and ``missing`` features."""

    rows: DataFrame
    files: DataFrame
    is_archive: bool

    @classmethod
    def of_archive(
        cls,
        archive_df: DataFrame,
        features: Sequence[str],
        keys: DataFrame | None = None,
    ) -> "Uploads":
        """Build uploads from an archive table, which must contain all the feature columns."""
        require_columns(archive_df, features)
        archive_keys_df = archive_df.select("object_key").distinct()
        archive_keys_df = (
            archive_keys_df
            if keys is None
            else archive_keys_df.join(keys, "object_key", "left_semi")
        )
        return cls(archive_df, mark_files_valid(archive_keys_df), True)

    @classmethod
    def of_files(cls, parquet_files: ParquetFiles) -> "Uploads":
        """Build uploads from individual Parquet files."""
        rows_df = parquet_files.rows("object_key", "row_no", _ADDED_COLUMNS)
        return cls(
            rows_df,
            parquet_files.footers.select("object_key", "problem", "missing"),
            False,
        )

    def require_all_sound(self) -> None:
        """Raise :class:`SchemaError` for the first file that cannot be scored, if any."""
        invalid_file = (
            None
            if self.is_archive
            else self.files.dropna(subset="problem").orderBy("object_key").first()
        )
        if invalid_file and invalid_file.missing:
            raise SchemaError(
                f"{invalid_file.object_key} lacks a feature column: {', '.join(invalid_file.missing)}"
            )
        if invalid_file:
            raise SchemaError(
                f"{invalid_file.object_key} is not a readable Parquet file"
            )


def is_upload_archive(spark: SparkSession, location: str) -> bool:
    """Return whether a location is an archive table rather than a single upload or an upload folder."""
    has_parquet_suffix = location.rstrip("/").endswith(".parquet")
    return has_parquet_suffix and {"object_key", "row_no"} <= set(
        spark.read.parquet(location).columns
    )


def process_uploads[T](
    spark: SparkSession,
    location: str,
    features: Sequence[str],
    job: Callable[[Uploads], T],
    keys: DataFrame | None = None,
) -> T:
    """Run a job on the uploads at a location. If distinct ``keys`` are given, only those files are opened.

    Files are validated from their Parquet footers. If a file still turns out to contain corrupt rows, every file
    is decoded once to verify it and the job is retried, so ``job`` must be idempotent.
    """
    if is_upload_archive(spark, location):
        return job(Uploads.of_archive(spark.read.parquet(location), features, keys))
    folder = resolve_folder(spark, location)
    column_types = {name: FEATURE_TYPES.get(name, "bigint") for name in features}
    parquet_files = ParquetFiles.inspect(
        folder, list_keys(spark, folder) if keys is None else keys, column_types
    )
    try:
        return job(Uploads.of_files(parquet_files))
    except (PySparkException, Py4JJavaError) as error:
        if CORRUPT_ROWS_MESSAGE not in str(error):
            raise
    return job(Uploads.of_files(parquet_files.verified()))


def repartition_by_upload(df: DataFrame) -> DataFrame:
    """Repartition by upload, splitting large uploads into chunks of :data:`ROWS_PER_CHUNK` rows.

    Per-file overhead dominates when writing many small uploads, so use at least one partition per core.
    """
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )
    return df.repartition(
        n_partitions, "object_key", expr(f"row_no div {ROWS_PER_CHUNK}")
    )
