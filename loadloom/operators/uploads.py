"""Match file-created events to the model active at event time, and report scoring outcomes and forecast accuracy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from loadloom.functions.clock import floor_to_hour
from loadloom.functions.naming import result_key
from loadloom.operators.joins import lookup_join
from loadloom.operators.metrics import error_metric_aggregates
from loadloom.operators.projection import with_column_once
from loadloom.schema import LABEL, PREDICTION, STATION

UPLOAD_PREFIX = "raw/"
SCORED = "scored"

# Composite key that identifies the stored rows of one result.
RESULT_KEY_COLUMNS = ["run_no", "object_key", "model_file"]


def extract_event_files(events: DataFrame, prefix: str = UPLOAD_PREFIX) -> DataFrame:
    """Return one deduplicated row per event and uploaded file."""
    event_files = events.select(
        "event_id", "event_time", explode("records.s3.object.key").alias("object_key")
    )
    return event_files.filter(col("object_key").startswith(prefix)).distinct()


def with_active_model(
    event_files: DataFrame, versions: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add ``model_name`` from the latest registry version as of ``event_time``, and its ``model_file`` if saved.

    This is an as-of join bucketed by day. Each version is replicated from its own day through the next
    promotion day, so an event is compared only with the versions for its own day or the preceding promotion day.
    """
    written_date = _day("written_at")
    # Safe to collect: at most one row per calendar day.
    promotion_days = lit(
        [day for (day,) in versions.select(written_date).distinct().collect()]
    ).cast("array<date>")
    end_date = coalesce(
        array_min(F.filter(promotion_days, lambda day: day > written_date)),
        written_date,
    )
    model_files_df = catalog.select(col("file_name").alias("model_file")).distinct()
    daily_versions_df = (
        versions.join(model_files_df, col("file_name") == col("model_file"), "left")
        .withColumn("day", explode(sequence(written_date, end_date)))
        .groupBy("day")
        .agg(
            collect_list(struct("written_at", "model_name", "model_file")).alias(
                "versions"
            )
        )
    )
    keyed_events_df = event_files.withColumn(
        "day", least(_day("event_time"), array_max(promotion_days))
    )
    active_version = array_max(
        F.filter("versions", lambda version: version["written_at"] <= col("event_time"))
    )
    return lookup_join(
        keyed_events_df, daily_versions_df, ["day"], spread_by="event_id", how="left"
    ).select(
        *event_files.columns,
        *(active_version[name].alias(name) for name in ("model_name", "model_file")),
    )


def _prediction_aggregates() -> list[Column]:
    return [
        count("*").alias("predictions_written"),
        F.sum(PREDICTION).alias("predicted_kwh"),
    ]


def mark_files_valid(files: DataFrame) -> DataFrame:
    """Mark files as valid by setting ``problem`` and the ``missing`` feature list to null."""
    return files.withColumns(
        {
            "problem": lit(None).cast("string"),
            "missing": lit(None).cast("array<string>"),
        }
    )


def summarize_file_outcomes(
    scored_df: DataFrame, files: DataFrame | None, model_name: str
) -> DataFrame:
    """Return each file's ``status`` and prediction totals. If ``files`` is None, all files count as scored."""
    totals_df = scored_df.groupBy("object_key").agg(*_prediction_aggregates())
    outcomes_df = (
        mark_files_valid(totals_df)
        if files is None
        else files.join(totals_df, "object_key", "left")
    )
    was_scored = isnull("problem")
    return outcomes_df.select(
        "object_key",
        coalesce("problem", lit(SCORED)).alias("status"),
        get("missing", 0).alias("first_missing"),
        when(was_scored, lit(model_name).cast("string")).alias("model_name"),
        when(was_scored, coalesce("predictions_written", lit(0))).alias(
            "predictions_written"
        ),
        "predicted_kwh",
    )


def build_event_outcomes(
    event_files: DataFrame, files: DataFrame, scored_df: DataFrame
) -> DataFrame:
    """Return the ``status`` of each row from :func:`with_active_model`, plus its result key and totals if scored.

    ``files`` lists the referenced files that exist, with any validation error in ``problem``.
    """
    totals_df = scored_df.groupBy("object_key", "model_file").agg(
        struct(*_prediction_aggregates()).alias("totals")
    )
    totals_by_model = map_from_entries(
        collect_list(struct("model_file", "totals"))
    ).alias("totals_by_model")
    file_status_df = files.select(
        "object_key", coalesce("problem", lit(SCORED)).alias("file_status")
    )
    file_status_df = file_status_df.join(
        totals_df.groupBy("object_key").agg(totals_by_model), "object_key", "left"
    )
    status = when(isnull("file_status"), "missing_file").when(
        isnull("model_file"), "no_model"
    )
    status = status.otherwise(col("file_status"))
    model_totals = try_element_at("totals_by_model", "model_file")
    details = struct(
        "model_name",
        "model_file",
        result_key(col("object_key"), col("event_time")).alias("result_key"),
        coalesce(model_totals["predictions_written"], lit(0)).alias(
            "predictions_written"
        ),
        model_totals["predicted_kwh"].alias("predicted_kwh"),
    )
    return (
        lookup_join(
            event_files,
            file_status_df,
            ["object_key"],
            spread_by="event_id",
            how="left",
        )
        .withColumns({"status": status, "details": when(status == SCORED, details)})
        .select("event_id", "event_time", "object_key", "status", "details.*")
    )


def get_latest_served_forecasts(
    result_index: DataFrame, scored_df: DataFrame
) -> DataFrame:
    """Return the latest forecast served before each ``hour`` for each station, with its ``model_name``.

    Each file's events are collected into one array with at most one entry per clock hour, so repeated events
    for a file cause no join fan-out. Ties are broken by highest event ID, then object key, then row number.
    """
    event = struct("event_time", "event_id", "model_name")
    events_by_file_df = (
        result_index.filter(col("status") == SCORED)
        .groupBy(*RESULT_KEY_COLUMNS, floor_to_hour(col("event_time")))
        .agg(F.max(event).alias("event"))
        .groupBy(*RESULT_KEY_COLUMNS)
        .agg(collect_list("event").alias("events"))
    )
    valid_df = scored_df.dropna(subset=[STATION, "target_hour", PREDICTION])
    latest_prior_event = array_max(
        F.filter("events", lambda e: e["event_time"] < col("hour"))
    )
    forecasts = (
        lookup_join(valid_df, events_by_file_df, RESULT_KEY_COLUMNS, spread_by="row_no")
        .withColumn("hour", floor_to_hour(col("target_hour")))
        .transform(with_column_once, "event", latest_prior_event)
        .filter(isnotnull("event"))
        .select(STATION, "hour", "event.*", "object_key", "row_no", PREDICTION)
    )
    sort_order = map(desc, ("event_time", "event_id", "object_key", "row_no"))
    ranked_df = forecasts.withColumn(
        "age",
        row_number().over(Window.partitionBy(STATION, "hour").orderBy(*sort_order)),
    )
    return ranked_df.filter("age = 1").select(STATION, "hour", "model_name", PREDICTION)


def compute_served_metrics(forecasts: DataFrame, station_hours: DataFrame) -> DataFrame:
    """Compute error metrics per model and day for :func:`get_latest_served_forecasts`.

    An hour with no demand record counts as unmatched, not as zero demand.
    """
    actual = col(LABEL)
    predicted = col(PREDICTION)
    metrics = error_metric_aggregates(actual, predicted)
    joined_df = forecasts.join(
        station_hours.select(STATION, "hour", LABEL), [STATION, "hour"], "left"
    )
    return joined_df.groupBy("model_name", _day("hour").alias("target_day")).agg(
        count("*").alias("n_forecasts"),
        metrics["n_rows"].alias("n_matched"),
        avg(actual - predicted).alias("bias"),
        *(metrics[name].alias(name) for name in ("mae", "rmse")),
    )


def _day(column: str) -> Column:
    return col(column).cast("date")
