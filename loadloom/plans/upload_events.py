"""Score the uploads referenced by storage events, using the model that was in production at each event's time.

Under the output location, ``predictions/event_rows`` holds the scored rows partitioned by run,
and ``predictions/event_index`` records the outcome for each event and file. The index is written
last and acts as the commit: indexed entries are complete, and a run missing from it is overwritten.
"""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadloom.errors import JobError
from loadloom.functions.clock import format_month
from loadloom.operators import uploads as announcements
from loadloom.operators.joins import lookup_join
from loadloom.operators.scoring import score_with_selected_model
from loadloom.plans.score import PREDICTIONS
from loadloom.schema import FEATURES, PREDICTION, STATION
from loadloom.sources import files
from loadloom.sources.model_folder import load_models, read_catalog
from loadloom.sources.period_table import PeriodTable
from loadloom.sources.registry import read_versions
from loadloom.sources.scratch import materialize
from loadloom.sources.tables import from_records, read_or_empty, write_table
from loadloom.sources.uploads import Uploads, process_uploads

# Maximum number of models per scan of the uploads, which bounds the data sent to each task.
MODELS_PER_SCAN = 16

_KEY = ("event_id", "object_key")
_INDEX_TYPES = {
    "event_id": "bigint",
    "event_time": "timestamp_ntz",
    **dict.fromkeys(
        ("object_key", "status", "model_name", "model_file", "result_key"), "string"
    ),
    "predictions_written": "bigint",
    "predicted_kwh": "double",
    "run_no": "int",
}
_SERVED_TYPES = {
    **dict.fromkeys(("object_key", "model_file", STATION), "string"),
    "row_no": "bigint",
    "target_hour": "timestamp_ntz",
    PREDICTION: "double",
    "run_no": "int",
}


def score_upload_events(
    spark: SparkSession,
    event_table: str,
    uploads: str,
    registry: str,
    model_folder: str,
    output: str,
) -> DataFrame:
    """Score the files referenced by unprocessed events, and return the event index.

    Only the referenced files are opened. Unreadable files and missing features are reported in ``status``.
    """
    event_index = _event_index(spark, output)
    processed = event_index.read()
    run_no = (processed.agg(F.max("run_no")).first()[0] or 0) + 1
    pending = announcements.extract_event_files(spark.read.parquet(event_table)).join(
        processed, list(_KEY), "left_anti"
    )
    versions = read_versions(spark, registry)
    catalog = read_catalog(spark, model_folder)
    events = materialize(announcements.with_active_model(pending, versions, catalog))
    # Safe to collect: at most one row per promotion.
    active_models = catalog.join(
        events.select(col("model_file").alias("file_name")).distinct(),
        "file_name",
        "left_semi",
    )
    features_by_model = dict(
        sorted(active_models.select("file_name", "features").distinct().collect())
    )
    features = list(
        dict.fromkeys(
            name
            for model_features in features_by_model.values()
            for name in model_features or FEATURES
        )
    )

    def score_and_index(batch: Uploads) -> None:
        location = files.join(_rows_location(output), f"run_no={run_no}")
        scored = _score_and_write(
            batch.rows, events, model_folder, list(features_by_model), location
        )
        event_index.upsert(
            announcements.build_event_outcomes(events, batch.files, scored).withColumn(
                "run_no", lit(run_no)
            ),
            _KEY,
        )

    process_uploads(
        spark,
        uploads,
        features,
        score_and_index,
        keys=events.select("object_key").distinct(),
    )
    return event_index.read()


def _score_and_write(
    upload_df: DataFrame,
    events: DataFrame,
    model_folder: str,
    model_files: list[str],
    location: str,
) -> DataFrame:
    """Score and write each file once per model, even if several events reference the same file and model."""
    spark = upload_df.sparkSession
    file_model_pairs = events.select("object_key", "model_file").dropna().distinct()
    if not model_files:
        return from_records(
            spark,
            [],
            {"object_key": "string", "model_file": "string", PREDICTION: "double"},
        )
    scored_batches = []
    for model_batch in batched(model_files, MODELS_PER_SCAN):
        batch_df = lookup_join(
            upload_df,
            file_model_pairs.filter(col("model_file").isin(*model_batch)),
            ["object_key"],
            spread_by="row_no",
        )
        scored_batches.append(
            score_with_selected_model(
                batch_df, load_models(spark, model_folder, model_batch), "model_file"
            )
        )
    return write_table(reduce(DataFrame.union, scored_batches), location)


def read_result(spark: SparkSession, output: str, result_key: str) -> DataFrame:
    """Read the scored rows for a result key. Results that share the key differ in ``event_id`` or ``object_key``."""
    index_entries = (
        _event_index(spark, output).read().filter(col("result_key") == result_key)
    )
    # A result key covers one minute, so it spans few runs. Read each run separately, as column types can differ.
    run_dfs = [
        spark.read.parquet(
            files.join(_rows_location(output), f"run_no={run_no}")
        ).withColumn("run_no", lit(run_no))
        for (run_no,) in index_entries.select("run_no").distinct().collect()
    ]
    if not run_dfs:
        raise JobError(f"{output} holds no result {result_key}")
    scored = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), run_dfs
    )
    event_metadata = index_entries.select(
        *announcements.RESULT_KEY_COLUMNS, "event_id", "model_name"
    )
    return scored.join(event_metadata, announcements.RESULT_KEY_COLUMNS).drop(
        "run_no", "model_file"
    )


def read_served_predictions(
    spark: SparkSession, output: str
) -> tuple[DataFrame, DataFrame]:
    """Read the event index and all scored rows, with their key columns, station, hour and prediction."""
    return _event_index(spark, output).read(), read_or_empty(
        spark, _rows_location(output), _SERVED_TYPES
    )


def _event_index(spark: SparkSession, output: str) -> PeriodTable:
    location = files.join(output, PREDICTIONS, "event_index")
    return PeriodTable(spark, location, _INDEX_TYPES, format_month(col("event_time")))


def _rows_location(output: str) -> str:
    return files.join(output, PREDICTIONS, "event_rows")
