"""Calendar and lookback features for an hourly demand series.

Lags and windows count rows, not clock hours, because an hour without a session has no row. Every
lookback feature ends at the previous row to prevent label leakage.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, row_number, stddev_samp, when, year

from loadloom.functions.clock import calendar_features
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.schema import FEATURES, HOURLY_TYPES, LABEL, STATION
from loadloom.sources.scratch import materialize
from loadloom.sources.tables import from_records

DAY_ROWS = 24
WEEK_ROWS = 168
LAGS = (1, DAY_ROWS, WEEK_ROWS)
MEAN_WINDOWS = (3, 6, DAY_ROWS, WEEK_ROWS)

# n_sessions and avg_kwh are known only after the hour ends; barring missing values, their product is the label.
SAME_HOUR_FEATURES = ("n_sessions", "avg_kwh", "hour_of_day", "day_of_week", "month")


def build_features(
    sessions: DataFrame, keys: Sequence[str] = (), **extra_measures: Column
) -> DataFrame:
    """Build the training table from sessions, as one global series or one series per value of ``keys``.

    Each of ``extra_measures`` aggregates an hour's sessions and adds a ``<name>_lag1`` feature.
    """
    return build_complete_features(
        aggregate_hourly_demand(sessions, keys, **extra_measures), keys
    )


def feature_columns(df: DataFrame) -> tuple[str, ...]:
    """Return all column names except label, hour and station: standard features first, then the rest by name."""
    names = set(df.columns) - {LABEL, "hour", STATION}
    return (
        *(name for name in FEATURES if name in names),
        *sorted(names - set(FEATURES)),
    )


def build_complete_features(hourly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Run :func:`build_series_features` and drop rows missing a standard feature, including each series' first week."""
    return build_series_features(hourly, keys).dropna(subset=list(FEATURES))


def build_series_features(hourly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the label and all features for every hourly row. A feature is null until it has enough history.

    Keyed series are partitioned by key; each has at most 8,784 rows a year regardless of session
    volume. A global series is partitioned by calendar quarter. Each extra column of ``hourly`` adds
    a ``<name>_lag1`` feature holding its value in the previous row.
    """
    extra_cols = [name for name in hourly.columns if name not in (*keys, *HOURLY_TYPES)]
    if keys:
        with_lookback = _add_lookback_features(hourly, keys, extra_cols)
    else:
        with_lookback = _add_lookback_features(
            _assign_overlapping_blocks(hourly), ["block"], extra_cols
        ).filter("block = quarter")
    slot_history_window = (
        Window.partitionBy(*keys, "day_of_week", "hour_of_day")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_lookback.withColumns(calendar_features(col("hour")))
        .withColumn("hour_dow_mean", avg(LABEL).over(slot_history_window))
        .select(
            *keys, "hour", LABEL, *FEATURES, *(f"{name}_lag1" for name in extra_cols)
        )
    )


def get_slot_history(
    hourly: DataFrame, hour_of_day: int, day_of_week: int
) -> DataFrame:
    """Return the history of one hour-of-week slot (Monday is day 0), including rows with incomplete features."""
    in_slot = (col("hour_of_day") == hour_of_day) & (col("day_of_week") == day_of_week)
    return build_series_features(hourly).filter(in_slot)


def build_same_hour_features(hourly: DataFrame) -> DataFrame:
    """Return the label and :data:`SAME_HOUR_FEATURES`, to measure how much leakage inflates model performance."""
    with_calendar = hourly.withColumns(calendar_features(col("hour")))
    return with_calendar.select("hour", LABEL, *SAME_HOUR_FEATURES).dropna(
        subset="avg_kwh"
    )


def _add_lookback_features(
    hourly: DataFrame, keys: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Add lag and rolling features that look back at most :data:`WEEK_ROWS` rows, using a single sort."""
    series_window = Window.partitionBy(*keys).orderBy("hour")
    trailing_windows = {
        size: series_window.rowsBetween(-size, -1)
        for size in MEAN_WINDOWS
        if size <= DAY_ROWS
    }
    windowed = hourly.withColumns(
        {
            "rows_before": row_number().over(series_window) - 1,
            "n_sessions_lag1": F.lag("n_sessions").over(series_window).cast("double"),
            **{
                f"{name}_lag1": F.lag(name).over(series_window)
                for name in ("avg_kwh", *extra_cols)
            },
            "day_std": stddev_samp(LABEL).over(trailing_windows[DAY_ROWS]),
            **{
                f"lag_{lag}": F.lag(LABEL, lag).over(series_window)
                for lag in (*LAGS, 2)
            },
            **{
                f"sum_{size}": F.sum(LABEL).over(frame)
                for size, frame in trailing_windows.items()
            },
        }
    )
    # Spark recomputes a sliding frame for every row, so adding seven daily sums is cheaper than a weekly frame.
    daily_sums = (
        F.lag(f"sum_{DAY_ROWS}", offset).over(series_window)
        for offset in range(0, WEEK_ROWS, DAY_ROWS)
    )
    rolling_sums = {size: col(f"sum_{size}") for size in trailing_windows} | {
        WEEK_ROWS: reduce(add, daily_sums)
    }
    rows_before = col("rows_before")
    return windowed.withColumns(
        {
            "diff_lag1": col("lag_1") - col("lag_2"),
            "roll_std_24h": when(rows_before >= DAY_ROWS, col("day_std")),
            **{
                f"roll_mean_{size}h": when(rows_before >= size, total / size)
                for size, total in rolling_sums.items()
            },
        }
    )


def _assign_overlapping_blocks(hourly: DataFrame) -> DataFrame:
    """Assign each row to the ``block`` of its ``quarter`` and replicate it to later blocks that need it for lookback."""
    hour = col("hour")
    with_quarter = materialize(
        hourly.withColumn("quarter", year(hour) * 4 + F.quarter(hour))
    )
    # Safe to collect: four rows per calendar year, regardless of session volume.
    quarter_counts = sorted(with_quarter.groupBy("quarter").count().collect())
    blocks = from_records(
        hourly.sparkSession,
        _iter_block_quarters(quarter_counts),
        {"block": "int", "quarter": "int"},
    )
    return with_quarter.join(blocks, "quarter")


def _iter_block_quarters(
    quarter_counts: Sequence[tuple[int, int]],
) -> Iterator[dict[str, int]]:
    """Yield each block's own quarter and enough preceding quarters to cover a week of lookback rows."""
    for index, (block, _) in enumerate(quarter_counts):
        yield {"block": block, "quarter": block}
        rows_needed = WEEK_ROWS
        while index > 0 and rows_needed > 0:
            index -= 1
            quarter, row_count = quarter_counts[index]
            rows_needed -= row_count
            yield {"block": block, "quarter": quarter}
