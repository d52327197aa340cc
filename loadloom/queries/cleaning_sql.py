"""DuckDB SQL reference implementations of the cleaning queries."""

from loadloom.schema import SESSION_TYPES

CONFORMED_SESSIONS = """
SELECT * REPLACE (
    CASE WHEN NOT isnan(el_kwh) THEN el_kwh END AS el_kwh,
    CASE WHEN NOT isnan(duration_hours) THEN duration_hours END AS duration_hours)
FROM charge_sessions
"""

CHARGING_RATES = f"""
SELECT rate FROM (
    SELECT CASE WHEN duration_hours <> 0 THEN el_kwh / duration_hours
                WHEN el_kwh <> 0 THEN sign(el_kwh) * 'inf'::DOUBLE END AS rate
    FROM ({CONFORMED_SESSIONS})
    WHERE end_plugout IS NOT NULL AND duration_hours IS NOT NULL)
WHERE rate IS NOT NULL
"""

MEDIAN_CHARGING_RATE = f"""
SELECT count(*) AS n_rates, count(*) FILTER (isinf(rate)) AS n_infinite, median(rate) AS median_rate
FROM ({CHARGING_RATES})
"""

_SESSIONS_WITH_REPAIRS = f"""
SELECT *,
    end_plugout IS NULL AND duration_hours IS NULL AS is_open,
    CASE WHEN is_open THEN el_kwh / rate ELSE duration_hours END AS filled_hours,
    CASE WHEN is_open THEN start_plugin + to_microseconds(round(filled_hours * 3.6e9)::BIGINT)
         ELSE end_plugout END AS filled_end,
    (epoch_us(filled_end) - epoch_us(start_plugin)) / 3.6e9 AS span,
    abs(filled_hours - span) > 0.1::DOUBLE AS is_contradicted
FROM (SELECT *, (SELECT nullif(median_rate, 0) FROM ({MEDIAN_CHARGING_RATE}) WHERE isfinite(median_rate)) AS rate
      FROM ({CONFORMED_SESSIONS}))
"""

CLEAN_SESSIONS = f"""
SELECT session_id, garage_id, user_type, shared_id, start_plugin,
    hour(start_plugin) AS start_plugin_hour,
    filled_end AS end_plugout,
    CASE WHEN is_open THEN hour(filled_end) ELSE end_plugout_hour END AS end_plugout_hour,
    el_kwh,
    CASE WHEN is_contradicted THEN span ELSE filled_hours END AS duration_hours,
    month_plugin, weekdays_plugin, plugin_category,
    CASE WHEN NOT is_open THEN duration_category
         WHEN filled_hours <= 3 THEN 'Less than 3 hours'
         WHEN filled_hours > 18 THEN 'More than 18 hours'
         ELSE 'Between ' || 3 * ceil(filled_hours / 3)::INT - 3
              || ' and ' || 3 * ceil(filled_hours / 3)::INT || ' hours'
    END AS duration_category,
    remark,
    date_trunc('hour', start_plugin) AS hour
FROM ({_SESSIONS_WITH_REPAIRS})
"""

PROCESSED_SESSIONS = f"SELECT DISTINCT * FROM ({CLEAN_SESSIONS})"

SESSIONS_BY_MONTH = f"""
SELECT year(start_plugin)::INT AS year, month(start_plugin)::INT AS month, count(*) AS n_rows,
    coalesce(sum(el_kwh), 0) AS total_kwh, min(start_plugin) AS first_start, max(start_plugin) AS last_start
FROM ({CONFORMED_SESSIONS})
GROUP BY ALL
"""

OPEN_SESSIONS = f"""
SELECT session_id, garage_id, start_plugin, el_kwh, duration_category, duration_category IS NULL AS unlabelled
FROM ({CONFORMED_SESSIONS})
WHERE end_plugout IS NULL AND duration_hours IS NULL
"""

LONG_SESSIONS = f"""
SELECT session_id, garage_id, user_type, start_plugin, end_plugout, el_kwh, duration_hours, duration_category
FROM ({CLEAN_SESSIONS})
WHERE duration_hours > 24
"""

REPAIR_AUDIT = f"""
SELECT count(*) AS n_rows,
    count(*) FILTER (is_open) AS n_open,
    count(*) FILTER (is_open AND duration_category IS NULL) AS n_open_unlabelled,
    count(filled_end) FILTER (is_open) AS n_end_estimated,
    count(*) FILTER (NOT is_open AND is_contradicted) AS n_duration_replaced,
    count(*) - count(*) FILTER (start_plugin_hour = hour(start_plugin)) AS n_start_hour_wrong,
    count(*) - (SELECT count(*) FROM ({PROCESSED_SESSIONS})) AS n_repeats
FROM ({_SESSIONS_WITH_REPAIRS})
"""


def _null_profile_sql(
    stage: str, sessions_sql: str, column_types: dict[str, str]
) -> str:
    columns = ", ".join(
        f"{{name: '{name}', kind: '{dtype}', filled: count({name})}}"
        for name, dtype in column_types.items()
    )
    return f"""
    SELECT '{stage}' AS stage, c.name AS column_name, c.kind AS data_type, n_rows,
        n_rows - c.filled AS n_missing, c.filled AS n_filled
    FROM (SELECT count(*) AS n_rows, unnest([{columns}]) AS c FROM ({sessions_sql}))
    """


NULL_PROFILE = f"""
{_null_profile_sql("raw", CONFORMED_SESSIONS, SESSION_TYPES)}
UNION ALL
{_null_profile_sql("clean", CLEAN_SESSIONS, SESSION_TYPES | {"hour": "timestamp_ntz"})}
"""
