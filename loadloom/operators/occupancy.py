"""Concurrent sessions per station, which determine the bay and grid connection capacity it needs.

Each session becomes two events, regardless of duration. Events are sorted only within each station and hour,
and a running sum of the hourly totals links the hours, so a busy station's sessions never land in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, posexplode, when

from loadloom.functions.clock import floor_to_hour
from loadloom.schema import STATION


def compute_hourly_occupancy(cleaned_sessions: DataFrame) -> DataFrame:
    """Compute ``n_plugins``, ``n_plugouts``, ``peak_plugged_in`` and end-of-hour ``plugged_in_after`` per station and hour.

    A session covers the half-open interval [start, end). Hours without events have no row; occupancy carries over
    from the previous row. Sessions are deduplicated on ID, station, start and end.
    Only sessions with a station and an end after their start are counted.
    """
    valid_sessions = cleaned_sessions.filter(
        col(STATION).isNotNull() & (col("end_plugout") > col("start_plugin"))
    )
    event_counts = (
        valid_sessions.select("session_id", STATION, "start_plugin", "end_plugout")
        .distinct()
        .select(
            STATION,
            posexplode(array("start_plugin", "end_plugout")).alias("is_end", "time"),
        )
        .groupBy(STATION, floor_to_hour(col("time")).alias("hour"), "time")
        .agg(
            F.sum(1 - col("is_end")).alias("n_plugins"),
            F.sum("is_end").alias("n_plugouts"),
        )
    )
    net_change = col("n_plugins") - col("n_plugouts")
    # Carried-over occupancy is a candidate for the peak only if no event falls exactly on the start of the hour.
    max_increase = greatest(F.max("rise"), when(F.min("time") > col("hour"), 0))
    hourly = (
        event_counts.withColumn(
            "rise",
            F.sum(net_change).over(Window.partitionBy(STATION, "hour").orderBy("time")),
        )
        .groupBy(STATION, "hour")
        .agg(
            F.sum("n_plugins").alias("n_plugins"),
            F.sum("n_plugouts").alias("n_plugouts"),
            max_increase.alias("rise"),
        )
    )
    end_occupancy = F.sum(net_change).over(Window.partitionBy(STATION).orderBy("hour"))
    peak_occupancy = end_occupancy - net_change + col("rise")
    return hourly.withColumns(
        {"peak_plugged_in": peak_occupancy, "plugged_in_after": end_occupancy}
    ).drop("rise")
