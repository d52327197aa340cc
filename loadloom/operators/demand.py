"""Energy demand by hour and by station.

These aggregations use map-side partial aggregation before the shuffle, so a station with a
large share of all sessions does not cause skew.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from loadloom.functions.clock import floor_to_hour
from loadloom.functions.numbers import nan_to_null, sum_or_zero
from loadloom.operators.quantiles import exact_quantiles, compute_iqr_fences
from loadloom.schema import LABEL, STATION
from loadloom.sources.scratch import materialize


def _demand_aggregates() -> list[Column]:
    energy = col("el_kwh")
    return [
        sum_or_zero(energy).alias(LABEL),
        count("session_id").alias("n_sessions"),
        avg(nan_to_null(energy)).alias("avg_kwh"),
    ]


def filter_valid_series_keys(
    sessions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Keep sessions whose start time and series ``keys`` are all non-null."""
    return sessions.filter(
        reduce(and_, (col(name).isNotNull() for name in (*keys, "start_plugin")))
    )


def session_context_aggregates() -> dict[str, Column]:
    """Return extra hourly aggregates: the distinct station count and the resident session count."""
    return {
        "n_stations": count_distinct(STATION),
        "n_resident": count_if(col("user_type") == "resident"),
    }


def aggregate_hourly_demand(
    sessions: DataFrame, keys: Sequence[str] = (), **extra_aggregates: Column
) -> DataFrame:
    """Compute total energy, session count and mean energy, grouped by ``keys`` and start hour.

    All of a session's energy is attributed to its start hour, and hours with no session starts have
    no row. Cleaning does not affect these values. ``sessions`` may be a streaming DataFrame.
    """
    hour = floor_to_hour(col("start_plugin")).alias("hour")
    extra_columns = (
        aggregate.alias(name) for name, aggregate in extra_aggregates.items()
    )
    return (
        filter_valid_series_keys(sessions, keys)
        .groupBy(*keys, hour)
        .agg(*_demand_aggregates(), *extra_columns)
    )


def aggregate_station_totals(sessions: DataFrame) -> DataFrame:
    """Compute total energy, session count and mean energy per station."""
    return (
        sessions.filter(col(STATION).isNotNull())
        .groupBy(STATION)
        .agg(*_demand_aggregates())
    )


def get_top_stations(totals: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the ``top_n`` rows of :func:`aggregate_station_totals` by energy, with their rank in ``place``."""
    top_stations = totals.orderBy(desc(LABEL), STATION).limit(top_n)
    entries = top_stations.select(
        struct(-col(LABEL), STATION, struct("*").alias("row")).alias("entry")
    )
    ranked = entries.agg(
        posexplode(sort_array(collect_list("entry"))).alias("position", "entry")
    )
    return ranked.selectExpr("position + 1L AS place", "entry.row.*")


def find_station_outliers(totals: DataFrame) -> DataFrame:
    """Return the rows of :func:`aggregate_station_totals` whose energy exceeds the upper IQR fence."""
    totals = materialize(totals)
    _, upper_fence = compute_iqr_fences(
        *exact_quantiles(totals, [LABEL], [0.25, 0.75])[LABEL]
    )
    totals_with_fence = totals.withColumn(
        "upper_fence", lit(upper_fence).cast("double")
    )
    return totals_with_fence.filter(col(LABEL) > col("upper_fence"))
