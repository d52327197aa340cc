"""Queries on demand by hour and by station."""

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import demand, profiles
from loadloom.operators.cleaning import clean_sessions
from loadloom.operators.occupancy import compute_hourly_occupancy
from loadloom.plans.incremental import hourly_table
from loadloom.queries.inputs import read_raw_sessions, session_location
from loadloom.schema import STATION
from loadloom.sources.layout import Layout
from loadloom.streaming.sessions import track_hourly_demand


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total energy, session count and mean energy per hour across all stations, ordered by hour."""
    return demand.aggregate_hourly_demand(read_raw_sessions(spark, data_dir)).orderBy(
        "hour"
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the demand stream over all available sessions and return the resulting hourly table."""
    layout = Layout.fresh(spark)
    track_hourly_demand(
        spark, session_location(data_dir), layout.hourly, layout.checkpoints
    ).awaitTermination()
    return hourly_table(spark, layout.hourly).read()


def station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total energy, session count and mean energy per station and hour."""
    return demand.aggregate_hourly_demand(read_raw_sessions(spark, data_dir), [STATION])


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean session energy for each of the 24 start hours."""
    return profiles.build_hour_of_day_profile(read_raw_sessions(spark, data_dir))


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy by start hour, with one column per weekday."""
    return profiles.build_weekday_hour_pivot(read_raw_sessions(spark, data_dir))


def month_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy by start hour, with one column per calendar month."""
    return profiles.build_month_hour_pivot(read_raw_sessions(spark, data_dir))


def weekend_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy by start hour, with separate columns for weekdays and weekends."""
    return profiles.build_weekend_hour_pivot(read_raw_sessions(spark, data_dir))


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total energy, session count and mean energy per station."""
    return demand.aggregate_station_totals(read_raw_sessions(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 stations by total energy delivered."""
    return demand.get_top_stations(station_totals(spark, data_dir))


def station_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose total energy is a high outlier under the interquartile range (IQR) rule."""
    return demand.find_station_outliers(station_totals(spark, data_dir))


def station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plug-in counts, plug-out counts and peak concurrent sessions per station and hour."""
    return compute_hourly_occupancy(clean_sessions(read_raw_sessions(spark, data_dir)))
