"""DuckDB SQL equivalents of the feature queries."""

from loadloom.queries.demand_sql import HOURLY_DEMAND, STATION_HOURLY_DEMAND
from loadloom.schema import FEATURES

# These aggregates require a residual column e (total_kwh minus the prediction).
ERROR_METRICS = """
avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
CASE WHEN min(total_kwh) < max(total_kwh) THEN 1 - avg(e * e) / var_pop(total_kwh)
     WHEN max(abs(e)) = 0 THEN 1 ELSE 0 END AS r2
"""


def _rolling_aggregate_sql(agg_func: str, window_size: int) -> str:
    frame = f"(w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(*) OVER {frame} = {window_size} THEN {agg_func}(total_kwh) OVER {frame} END"


def series_features_sql(hourly_sql: str, partition_key: str | None = None) -> str:
    """Build SQL for the label and features of each hourly row, optionally partitioned by ``partition_key``."""
    return f"""
    SELECT {f"{partition_key}," if partition_key else ""} hour, total_kwh,
        (lag(n_sessions) OVER w)::DOUBLE AS n_sessions_lag1, lag(avg_kwh) OVER w AS avg_kwh_lag1,
        hour(hour) AS hour_of_day, isodow(hour) - 1 AS day_of_week, month(hour) AS month,
        (isodow(hour) >= 6)::BIGINT AS is_weekend,
        sin(2 * pi() * hour_of_day / 24) AS hour_sin, cos(2 * pi() * hour_of_day / 24) AS hour_cos,
        sin(2 * pi() * day_of_week / 7) AS dow_sin, cos(2 * pi() * day_of_week / 7) AS dow_cos,
        sin(2 * pi() * (month - 1) / 12) AS month_sin, cos(2 * pi() * (month - 1) / 12) AS month_cos,
        lag(total_kwh, 1) OVER w AS lag_1, lag(total_kwh, 24) OVER w AS lag_24, lag(total_kwh, 168) OVER w AS lag_168,
        lag(total_kwh, 1) OVER w - lag(total_kwh, 2) OVER w AS diff_lag1,
        {_rolling_aggregate_sql("avg", 3)} AS roll_mean_3h,
        {_rolling_aggregate_sql("avg", 6)} AS roll_mean_6h,
        {_rolling_aggregate_sql("avg", 24)} AS roll_mean_24h,
        {_rolling_aggregate_sql("stddev_samp", 24)} AS roll_std_24h,
        {_rolling_aggregate_sql("avg", 168)} AS roll_mean_168h,
        avg(total_kwh) OVER (PARTITION BY {partition_key or "1"}, hour(hour), isodow(hour) ORDER BY hour
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hour_dow_mean
    FROM ({hourly_sql})
    WINDOW w AS (PARTITION BY {partition_key or "1"} ORDER BY hour)
    """


def complete_features_sql(hourly_sql: str, partition_key: str | None = None) -> str:
    """Build SQL that filters :func:`series_features_sql` to rows with no null features."""
    return f"SELECT * FROM ({series_features_sql(hourly_sql, partition_key)}) WHERE {' + '.join(FEATURES)} IS NOT NULL"


HOURLY_FEATURES = complete_features_sql(HOURLY_DEMAND)

STATION_FEATURES = complete_features_sql(STATION_HOURLY_DEMAND, "garage_id")

HOLDOUT = f"SELECT * FROM ({HOURLY_FEATURES}) ORDER BY hour DESC LIMIT 720"

FRIDAY_SLOT_HISTORY = f"SELECT * FROM ({series_features_sql(HOURLY_DEMAND)}) WHERE hour_of_day = 10 AND day_of_week = 4"

_TAIL_SPLIT_LABEL = "if(row_number() OVER (ORDER BY hour DESC) <= 720, 'test', 'train')"

TIME_SPLITS = f"""
SELECT hour, total_kwh, {_TAIL_SPLIT_LABEL} AS tail_side,
    if(row_number() OVER (ORDER BY hour) <= 720, 'test', 'train') AS head_side
FROM ({HOURLY_FEATURES})
"""

_STANDARDIZED_COLUMNS = ", ".join(
    f"""({name} - avg({name}) FILTER (side = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (side = 'train') OVER (), 0), 1) AS {name}"""
    for name in FEATURES
)

STANDARDIZED_FEATURES = f"""
SELECT hour, side, total_kwh, {_STANDARDIZED_COLUMNS} FROM (SELECT *, {_TAIL_SPLIT_LABEL} AS side FROM ({HOURLY_FEATURES}))
"""

_STATION_FEATURES_WITH_RECENCY = f"""
SELECT *, row_number() OVER (PARTITION BY garage_id ORDER BY hour DESC) <= 720 AS is_recent,
    count(*) OVER (PARTITION BY garage_id) > 720 AS usable
FROM ({STATION_FEATURES})
"""

STATION_HOLDOUTS = f"""
SELECT garage_id, usable, count(*) AS n_rows,
    count(*) FILTER (usable AND NOT is_recent) AS n_train, count(*) FILTER (usable AND is_recent) AS n_test,
    min(hour) FILTER (usable AND is_recent) AS test_from,
    sum(total_kwh) FILTER (usable AND NOT is_recent) AS train_kwh,
    sum(total_kwh) FILTER (usable AND is_recent) AS test_kwh
FROM ({_STATION_FEATURES_WITH_RECENCY})
GROUP BY ALL
"""

STATION_BASELINE_ERRORS = f"""
SELECT * EXCLUDE (mse) FROM (
    SELECT garage_id, baseline, count(*) AS n_rows, {ERROR_METRICS}
    FROM (SELECT *, total_kwh - forecast AS e
          FROM ({_STATION_FEATURES_WITH_RECENCY}) UNPIVOT (forecast FOR baseline IN (lag_1, lag_24, lag_168, hour_dow_mean)))
    WHERE is_recent
    GROUP BY garage_id, baseline)
"""
