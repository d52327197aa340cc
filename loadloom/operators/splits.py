"""Time-based train/test splits. Each split adds a column that labels rows as ``train`` or ``test``."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, row_number, when

from loadloom.errors import NotEnoughHistoryError
from loadloom.functions.clock import timestamp_literal
from loadloom.operators.joins import lookup_join
from loadloom.schema import LABEL

SIDE, TRAIN, TEST = "side", "train", "test"

# Thirty days of hourly rows.
HOLDOUT_ROWS = 720

# A tail holdout evaluates forecasting; a head holdout evaluates backcasting.
HoldoutEnd = Literal["tail", "head"]
HOLDOUT_ENDS: tuple[HoldoutEnd, ...] = ("tail", "head")


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a split DataFrame."""
    return split_df.filter(col(SIDE) == TRAIN).drop(SIDE)


def get_holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the test rows of a split DataFrame."""
    return split_df.filter(col(SIDE) == TEST).drop(SIDE)


def take_head_or_tail(series: DataFrame, count: int, end: HoldoutEnd) -> DataFrame:
    """Return the ``count`` latest (``tail``) or earliest (``head``) rows of a single series."""
    sort_order = {"tail": desc, "head": asc}[end]
    return series.orderBy(sort_order("hour")).limit(count)


def split_series(
    series: DataFrame,
    size: int = HOLDOUT_ROWS,
    end: HoldoutEnd = "tail",
    name: str = SIDE,
) -> DataFrame:
    """Hold out ``size`` rows at one end of a single series. Raises if the train or test set would be empty.

    Finding the cutoff triggers a scan, so the series should be stored or materialized.
    """
    _require_positive(size)
    boundary_df = take_head_or_tail(series.select("hour"), size + 1, end)
    count, min_hour, max_hour = boundary_df.agg(
        F.count("*"), F.min("hour"), F.max("hour")
    ).first()
    if count <= size:
        raise NotEnoughHistoryError(
            f"A holdout of {size} rows leaves none of the {count} rows to train on"
        )
    hour = col("hour")
    return series.withColumn(
        name,
        _split_label(
            hour > timestamp_literal(min_hour)
            if end == "tail"
            else hour < timestamp_literal(max_hour)
        ),
    )


def split_each_series(
    df: DataFrame,
    keys: Sequence[str],
    size: int = HOLDOUT_ROWS,
    min_train_rows: int = 1,
) -> DataFrame:
    """Hold out the latest ``size`` rows of each series.

    A series left with fewer than ``min_train_rows`` training rows gets a null split label on every row.
    Cutoffs are computed in a first pass that shuffles only keys and hours, so the input should be stored.
    """
    _require_positive(size)
    ranked_df = df.select(
        *keys, "hour", row_number().over(_latest_first_window(keys)).alias("age")
    )
    first_test_hour = F.min(when(col("age") <= size, col("hour")))
    cutoffs_df = ranked_df.groupBy(*keys).agg(
        when(F.count("*") >= size + min_train_rows, first_test_hour).alias("_cutoff")
    )
    cutoff = col("_cutoff")
    split_label = when(cutoff.isNotNull(), _split_label(col("hour") >= cutoff))
    return (
        lookup_join(df, cutoffs_df, keys, how="left")
        .withColumn(SIDE, split_label)
        .drop("_cutoff")
    )


def get_latest_rows_per_series(
    df: DataFrame, keys: Sequence[str], size: int = HOLDOUT_ROWS
) -> DataFrame:
    """Return the latest ``size`` rows of each series, or all rows if the series is shorter."""
    return (
        df.withColumn("_age", row_number().over(_latest_first_window(keys)))
        .filter(col("_age") <= size)
        .drop("_age")
    )


def split_at_shared_cutoff(df: DataFrame, hours: int = HOLDOUT_ROWS) -> DataFrame:
    """Hold out the last ``hours`` clock hours, using one cutoff for all series to prevent temporal leakage."""
    _require_positive(hours)
    min_hour, max_hour = df.agg(F.min("hour"), F.max("hour")).first()
    if min_hour is None or max_hour - min_hour < timedelta(hours=hours):
        raise NotEnoughHistoryError(
            f"A holdout of {hours} hours leaves no rows to train on"
        )
    return df.withColumn(
        SIDE,
        _split_label(
            col("hour") > timestamp_literal(max_hour - timedelta(hours=hours))
        ),
    )


def summarize_split(split_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each series: whether it was split, train/test row counts and energy, and the first test hour."""
    is_train = col(SIDE) == TRAIN
    is_test = col(SIDE) == TEST
    return split_df.groupBy(*keys).agg(
        (F.count(SIDE) > 0).alias("usable"),
        F.count("*").alias("n_rows"),
        count_if(is_train).alias("n_train"),
        count_if(is_test).alias("n_test"),
        F.min(when(is_test, col("hour"))).alias("test_from"),
        F.sum(when(is_train, col(LABEL))).alias("train_kwh"),
        F.sum(when(is_test, col(LABEL))).alias("test_kwh"),
    )


def _latest_first_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(desc("hour"))


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def _require_positive(size: int) -> None:
    if size < 1:
        raise NotEnoughHistoryError(f"A holdout of {size} leaves no rows to test on")
