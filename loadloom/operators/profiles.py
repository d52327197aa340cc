"""Daily load profiles: energy aggregated by session start hour."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, hour, when

from loadloom.functions.numbers import nan_to_null, sum_or_zero
from loadloom.schema import LABEL
from loadloom.sources.scratch import materialize

# Start day and month labels as they appear in session records.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND = ("Saturday", "Sunday")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def _hour_of_day() -> Column:
    return hour("start_plugin").cast("bigint").alias("hour_of_day")


def build_hour_of_day_profile(sessions: DataFrame) -> DataFrame:
    """Return total and mean session energy for all 24 start hours. Both are null for hours with no sessions."""
    energy = col("el_kwh")
    hourly_df = (
        sessions.filter(col("start_plugin").isNotNull())
        .groupBy(_hour_of_day())
        .agg(
            sum_or_zero(energy).alias(LABEL), avg(nan_to_null(energy)).alias("avg_kwh")
        )
    )
    all_hours_df = sessions.sparkSession.range(24, numPartitions=1).toDF("hour_of_day")
    return all_hours_df.join(hourly_df, "hour_of_day", "left")


def build_weekday_hour_pivot(sessions: DataFrame) -> DataFrame:
    """Sum energy by start hour, pivoted on the stored weekday label."""
    return build_label_hour_pivot(sessions, "weekdays_plugin", WEEKDAYS)


def build_month_hour_pivot(sessions: DataFrame) -> DataFrame:
    """Sum energy by start hour across all years, pivoted on the stored month label."""
    return build_label_hour_pivot(sessions, "month_plugin", MONTHS)


def build_label_hour_pivot(
    sessions: DataFrame, label_column: str, labels: Sequence[str]
) -> DataFrame:
    """Sum energy by start hour, pivoted into a ``<label>_kwh`` column for each of ``labels``.

    Empty cells are filled with 0 if their label occurs anywhere in the input. A label that never
    occurs has no observations, so its column stays null.
    """
    label = col(label_column)
    totals_df = materialize(
        _sum_energy_by_hour_and_label(sessions, when(label.isin(*labels), label))
    )
    # Safe to collect: at most 25 rows per label.
    observed_labels = {row.label for row in totals_df.select("label").collect()}
    pivot_df = _pivot(totals_df, labels)
    return pivot_df.fillna(
        0.0, [_energy_column_name(name) for name in labels if name in observed_labels]
    )


def build_weekend_hour_pivot(sessions: DataFrame) -> DataFrame:
    """Sum energy by start hour for weekends and for all other days. Cells with no sessions are null."""
    day_type = when(col("weekdays_plugin").isin(*WEEKEND), "weekend").otherwise(
        "weekday"
    )
    return _pivot(
        _sum_energy_by_hour_and_label(sessions, day_type), ("weekday", "weekend")
    )


def _sum_energy_by_hour_and_label(sessions: DataFrame, label: Column) -> DataFrame:
    return sessions.groupBy(_hour_of_day(), label.alias("label")).agg(
        sum_or_zero(col("el_kwh")).alias("kwh")
    )


def _pivot(totals_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    valid_df = totals_df.filter(col("hour_of_day").isNotNull())
    pivot_df = valid_df.groupBy("hour_of_day").pivot("label", list(labels)).sum("kwh")
    return pivot_df.toDF("hour_of_day", *map(_energy_column_name, labels))


def _energy_column_name(label: str) -> str:
    return f"{label.lower()}_kwh"
