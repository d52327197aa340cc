"""Fit, save and log demand models. A failed fit aborts the job before anything is saved."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from loadloom.errors import ModelNotFoundError
from loadloom.models import families as learners
from loadloom.models import least_squares
from loadloom.models.families import FAMILIES
from loadloom.models.model import DemandModel, NamedModel
from loadloom.operators import metrics, splits
from loadloom.operators.features import WEEK_ROWS, feature_columns
from loadloom.operators.joins import lookup_join
from loadloom.operators.scoring import score
from loadloom.plans import prepare
from loadloom.plans.evaluate import DEFAULT_EXPERIMENT, evaluate_and_promote, measure
from loadloom.schema import FEATURES, PREDICTION, STATION
from loadloom.sources import files
from loadloom.sources.layout import Layout
from loadloom.sources.model_folder import SUFFIX, load_named_models, save_model
from loadloom.sources.run_log import current_time, log_runs
from loadloom.sources.tables import write_table


def train_model(
    spark: SparkSession,
    feature_table: str,
    family: str,
    model_folder: str,
    run_log: str,
    experiment: str = DEFAULT_EXPERIMENT,
    holdout_size: int = splits.HOLDOUT_ROWS,
    features: Sequence[str] = (),
    look_ahead: int | None = None,
) -> DataFrame:
    """Fit one model family on a series with its latest rows held out, save the model and log its holdout metrics.

    ``features`` defaults to every column except the hour, station and label. ``look_ahead`` is the number of boosted
    trees that each pass over the data starts while earlier trees are still being built. It defaults to 2 for ``xgb``
    and 16 for ``lgb``; with 0 the trees are built sequentially, at six passes each.

    Returns every feature row with its split (``side``) and the saved model's prediction.
    """
    split = splits.split_series(spark.read.parquet(feature_table), holdout_size)
    train_df = splits.get_train_rows(split)
    model = learners.fit(
        family, train_df, features or feature_columns(train_df), look_ahead
    )
    return score(
        split,
        *_save_and_log(
            {family: model}, split, feature_table, model_folder, run_log, experiment
        ),
    )


def train_pooled_model(
    spark: SparkSession,
    feature_table: str,
    family: str,
    model_folder: str,
    run_log: str,
    experiment: str = DEFAULT_EXPERIMENT,
    holdout_hours: int = splits.HOLDOUT_ROWS,
    features: Sequence[str] = (),
    look_ahead: int | None = None,
) -> DataFrame:
    """Fit one model across all stations, save and log it, and score the holdout hours.

    The model is saved as ``pooled_<family>`` to distinguish it from models of the overall series.
    See :func:`train_model` for ``features`` and ``look_ahead``.
    """
    split = splits.split_at_shared_cutoff(
        spark.read.parquet(feature_table), holdout_hours
    )
    train_df = splits.get_train_rows(split)
    model = learners.fit(
        family, train_df, features or feature_columns(train_df), look_ahead
    )
    (saved_model,) = _save_and_log(
        {f"pooled_{family}": model},
        split,
        feature_table,
        model_folder,
        run_log,
        experiment,
    )
    return score(splits.get_holdout_rows(split), saved_model)


def train_and_promote(
    spark: SparkSession,
    raw_table: str,
    layout: Layout,
    families: Sequence[str] = FAMILIES,
    experiment: str = DEFAULT_EXPERIMENT,
    holdout_size: int = splits.HOLDOUT_ROWS,
    look_ahead: int | None = None,
) -> DataFrame:
    """Build features from raw sessions, train and evaluate one model per family, and promote the best.

    The test set comes from this run's features, so it cannot be stale. The registry is written
    last, so a failure in any stage leaves the production model unchanged.
    """
    learners.validate_families(families)
    feature_df = prepare.sessions_to_features(spark, raw_table, layout)
    prepare.export_holdout(spark, layout.features, layout.published, holdout_size)
    test_path = files.join(layout.published, prepare.PUBLISHED_HOLDOUT)
    split = splits.split_series(feature_df, holdout_size)
    fit_requests = {
        family: (family, splits.get_train_rows(split)) for family in families
    }
    models = learners.fit_concurrently(fit_requests, look_ahead=look_ahead)
    _save_and_log(models, split, test_path, layout.models, layout.run_log, experiment)
    history = evaluate_and_promote(spark, test_path, layout, families, experiment)
    return history.filter(col("family").isNotNull()).select(
        "family",
        "model_name",
        (feature_df.count() - col("n_rows")).alias("n_train"),
        col("n_rows").alias("n_test"),
        "mae",
        "rmse",
        "r2",
        "promoted",
    )


def train_station_models(
    spark: SparkSession,
    feature_table: str,
    model_table: str,
    holdout_size: int = splits.HOLDOUT_ROWS,
    min_train_rows: int = WEEK_ROWS,
) -> DataFrame:
    """Fit a least squares model per station, save the models as one table and return their metrics.

    A station with too little history gets no model and null metrics.
    """
    feature_df = spark.read.parquet(feature_table)
    split = splits.split_each_series(
        feature_df, [STATION], holdout_size, min_train_rows
    )
    fitted = least_squares.fit_groups(
        splits.get_train_rows(split), [STATION]
    ).withColumn("features", lit(list(FEATURES)))
    models = write_table(fitted.sortWithinPartitions(STATION), model_table)

    weights = models.select(STATION, "train_rmse", "intercept", "weights")
    holdout_df = lookup_join(splits.get_holdout_rows(split), weights, [STATION])
    station_metrics = metrics.compute_regression_metrics(
        holdout_df.withColumn(PREDICTION, least_squares.joined_prediction()),
        by=[STATION, "train_rmse"],
    )
    row_counts = feature_df.groupBy(STATION).agg(count("*").alias("n_rows"))
    return row_counts.join(station_metrics.drop("n_rows"), STATION, "left").select(
        STATION,
        "n_rows",
        col("train_rmse").isNotNull().alias("fitted"),
        "train_rmse",
        "mae",
        "rmse",
        "r2",
    )


def load_station_model(
    spark: SparkSession, model_table: str, station: str
) -> DemandModel:
    """Load one station's model from the table written by :func:`train_station_models`."""
    row = spark.read.parquet(model_table).filter(col(STATION) == station).first()
    if row is None:
        raise ModelNotFoundError(f"{model_table} holds no model for station {station}")
    return DemandModel(row.intercept, row.weights, features=row.features)


def _save_and_log(
    models: Mapping[str, DemandModel],
    split: DataFrame,
    test_path: str,
    model_folder: str,
    run_log: str,
    experiment: str,
) -> list[NamedModel]:
    """Save and reload each family's model, then log the holdout metrics of the reloaded models."""
    spark, now = split.sparkSession, current_time()
    file_names = [
        save_model(spark, model, family, model_folder, now).name + SUFFIX
        for family, model in models.items()
    ]
    saved_models = load_named_models(spark, model_folder, file_names)
    log_runs(
        spark,
        run_log,
        experiment,
        "training-{family}",
        measure(saved_models, splits.get_holdout_rows(split), test_path),
    )
    return saved_models
