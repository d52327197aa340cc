"""DuckDB SQL reference implementations of the demand queries."""

from collections.abc import Sequence

from loadloom.operators.profiles import MONTHS, WEEKDAYS
from loadloom.queries.cleaning_sql import CLEAN_SESSIONS, CONFORMED_SESSIONS

_DEMAND_AGGREGATES = "coalesce(sum(el_kwh), 0) AS total_kwh, count(session_id) AS n_sessions, avg(el_kwh) AS avg_kwh"


def hourly_demand_sql(sessions_sql: str) -> str:
    """Build SQL that aggregates hourly demand from ``sessions_sql``, which must not return NaN values."""
    return f"""
    SELECT date_trunc('hour', start_plugin) AS hour, {_DEMAND_AGGREGATES}
    FROM ({sessions_sql})
    WHERE start_plugin IS NOT NULL
    GROUP BY 1
    """


HOURLY_DEMAND = hourly_demand_sql(CONFORMED_SESSIONS)

STATION_HOURLY_DEMAND = f"""
SELECT garage_id, date_trunc('hour', start_plugin) AS hour, {_DEMAND_AGGREGATES}
FROM ({CONFORMED_SESSIONS})
WHERE garage_id IS NOT NULL AND start_plugin IS NOT NULL
GROUP BY ALL
"""

HOUR_OF_DAY_PROFILE = f"""
SELECT hour_of_day, CASE WHEN count(start_plugin) > 0 THEN coalesce(sum(el_kwh), 0) END AS total_kwh,
    avg(el_kwh) AS avg_kwh
FROM range(24) AS hours(hour_of_day) LEFT JOIN ({CONFORMED_SESSIONS}) ON hour(start_plugin) = hour_of_day
GROUP BY ALL
"""


def _label_pivot_sql(column: str, labels: Sequence[str]) -> str:
    pivot_columns = ", ".join(
        f"""coalesce(sum(el_kwh) FILTER ({column} = '{label}'),
                     (SELECT min(0) FROM charge_sessions WHERE {column} = '{label}')) AS {label.lower()}_kwh"""
        for label in labels
    )
    return f"""
    SELECT hour(start_plugin) AS hour_of_day, {pivot_columns}
    FROM ({CONFORMED_SESSIONS})
    WHERE start_plugin IS NOT NULL
    GROUP BY 1
    """


WEEKDAY_HOUR_PIVOT = _label_pivot_sql("weekdays_plugin", WEEKDAYS)

MONTH_HOUR_PIVOT = _label_pivot_sql("month_plugin", MONTHS)

WEEKEND_HOUR_PIVOT = f"""
SELECT hour(start_plugin) AS hour_of_day,
    sum(coalesce(el_kwh, 0)) FILTER (coalesce(weekdays_plugin, '') NOT IN ('Saturday', 'Sunday')) AS weekday_kwh,
    sum(coalesce(el_kwh, 0)) FILTER (weekdays_plugin IN ('Saturday', 'Sunday')) AS weekend_kwh
FROM ({CONFORMED_SESSIONS})
WHERE start_plugin IS NOT NULL
GROUP BY ALL
"""

STATION_TOTALS = f"SELECT garage_id, {_DEMAND_AGGREGATES} FROM ({CONFORMED_SESSIONS}) WHERE garage_id IS NOT NULL GROUP BY ALL"

TOP_STATIONS = f"""
SELECT row_number() OVER (ORDER BY total_kwh DESC, garage_id) AS place, *
FROM ({STATION_TOTALS})
QUALIFY place <= 15
"""

STATION_OUTLIERS = f"""
SELECT *, 2.5 * quantile_cont(total_kwh, 0.75) OVER () - 1.5 * quantile_cont(total_kwh, 0.25) OVER () AS upper_fence
FROM ({STATION_TOTALS})
QUALIFY total_kwh > upper_fence
"""

STATION_OCCUPANCY = f"""
WITH stays AS (
    SELECT DISTINCT session_id, garage_id, start_plugin, end_plugout FROM ({CLEAN_SESSIONS})
    WHERE garage_id IS NOT NULL AND end_plugout > start_plugin
), events AS (
    SELECT garage_id, start_plugin AS time, 1 AS change FROM stays
    UNION ALL SELECT garage_id, end_plugout, -1 FROM stays
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY garage_id ORDER BY time)::BIGINT AS plugged_in
    FROM (FROM events UNION ALL SELECT DISTINCT garage_id, date_trunc('hour', time), 0 FROM events)
)
SELECT garage_id, date_trunc('hour', time) AS hour,
    count(*) FILTER (change = 1) AS n_plugins, count(*) FILTER (change = -1) AS n_plugouts,
    max(plugged_in) AS peak_plugged_in, arg_max(plugged_in, time) AS plugged_in_after
FROM levels
GROUP BY ALL
"""
