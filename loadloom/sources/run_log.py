"""The run log: an append-only Parquet table with one row per model training or evaluation run."""

from collections.abc import Iterable
from dataclasses import asdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from loadloom.schema import to_ddl
from loadloom.sources.report_folder import EVALUATION_TYPES, Evaluation
from loadloom.sources.tables import COMPRESSION, from_records

RUN_TYPES = {
    "experiment": "string",
    "run_name": "string",
    "logged_at": "timestamp_ntz",
    **EVALUATION_TYPES,
}


def current_time() -> datetime:
    """Return the current time as a naive UTC datetime, so that runs from different machines sort correctly."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def log_runs(
    spark: SparkSession,
    run_log: str,
    experiment: str,
    run_name: str,
    results: Iterable[Evaluation],
) -> None:
    """Append one run per result, replacing the ``{family}`` placeholder in ``run_name`` with the model family."""
    metadata = {"experiment": experiment, "logged_at": current_time()}
    runs = (
        {
            **metadata,
            "run_name": run_name.replace("{family}", run.family),
            **asdict(run),
        }
        for run in results
    )
    from_records(spark, runs, RUN_TYPES).write.parquet(
        run_log, mode="append", compression=COMPRESSION
    )


def read_runs(spark: SparkSession, run_log: str) -> DataFrame:
    """Read all logged runs."""
    return spark.read.schema(to_ddl(RUN_TYPES)).parquet(run_log)
