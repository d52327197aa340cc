"""DuckDB SQL equivalents of the model lifecycle queries."""

from loadloom.queries.demand_sql import STATION_HOURLY_DEMAND
from loadloom.queries.evaluation_sql import (
    FAMILY_MODELS,
    REGISTRY_VERSIONS,
    model_errors_sql,
    with_predictions,
)
from loadloom.queries.serving_sql import EVENT_FILES
from loadloom.schema import FEATURES


def _served_predictions_sql(versions_sql: str) -> str:
    """Build SQL that scores each uploaded row once per event for its file, using the model active at event time."""
    return with_predictions(
        f"""FROM (FROM ({EVENT_FILES}) ASOF JOIN ({versions_sql}) ON event_time >= written_at)
            JOIN feature_uploads USING (object_key)"""
    )


PROMOTED_VERSIONS = f"""
WITH arrived AS MATERIALIZED (
    FROM ({model_errors_sql(FAMILY_MODELS)}) JOIN ({FAMILY_MODELS}) USING (file_name)
), versions AS MATERIALIZED (
    SELECT row_number() OVER in_time AS version_no, modified_at AS written_at,
        lead(modified_at) OVER in_time AS replaced_at, model_name, mae, file_name
    FROM arrived own
    WHERE NOT EXISTS (
        FROM arrived rival
        WHERE rival.modified_at <= own.modified_at AND (rival.mae, rival.model_name) < (own.mae, own.model_name))
    WINDOW in_time AS (ORDER BY modified_at)
)
SELECT versions.* EXCLUDE (file_name), count(DISTINCT event_id || object_key) AS n_files,
    count(row_no) AS predictions_written, coalesce(sum(predicted_total_kwh), 0) AS predicted_kwh
FROM versions LEFT JOIN ({_served_predictions_sql("FROM versions")}) USING (version_no)
GROUP BY ALL
"""

SERVED_FORECAST_ERRORS = f"""
WITH forecasts AS (
    SELECT garage_id, date_trunc('hour', target_hour) AS hour, model_name, predicted_total_kwh
    FROM ({_served_predictions_sql(REGISTRY_VERSIONS)})
    WHERE garage_id IS NOT NULL AND predicted_total_kwh IS NOT NULL AND event_time < hour
    QUALIFY 1 = row_number() OVER (
        PARTITION BY garage_id, hour ORDER BY event_time DESC, event_id DESC, object_key DESC, row_no DESC)
)
SELECT model_name, hour::DATE AS target_day, count(*) AS n_forecasts, count(e) AS n_matched,
    avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM (SELECT *, total_kwh - predicted_total_kwh AS e
      FROM forecasts LEFT JOIN ({STATION_HOURLY_DEMAND}) USING (garage_id, hour))
GROUP BY ALL
"""

_FEATURE_VALUES = (
    f"unnest({list(FEATURES)}) AS feature, unnest([{', '.join(FEATURES)}]) AS x"
)

WEEKLY_FEATURE_DRIFT = f"""
WITH uploaded AS (
    SELECT date_trunc('week', target_hour)::DATE AS week_start, {_FEATURE_VALUES} FROM feature_uploads
), sides AS (
    SELECT *, true AS is_upload FROM uploaded
    UNION ALL
    SELECT week_start, {_FEATURE_VALUES}, false FROM test_vectors, (SELECT DISTINCT week_start FROM uploaded)
), finite AS (
    SELECT *, if(isfinite(x) AND is_upload, x, NULL) AS own, if(isfinite(x) AND NOT is_upload, x, NULL) AS usual
    FROM sides
), gaps AS (
    SELECT *, abs(count(own) OVER up_to / nullif(count(own) OVER whole, 0)
                  - count(usual) OVER up_to / nullif(count(usual) OVER whole, 0)) AS gap
    FROM finite
    WINDOW whole AS (PARTITION BY week_start, feature), up_to AS (PARTITION BY week_start, feature ORDER BY x)
)
SELECT week_start, feature, count(own) AS n_values, count(*) FILTER (is_upload) - count(own) AS n_skipped,
    avg(own) AS upload_mean, avg(usual) AS baseline_mean, max(gap) AS ks_distance
FROM gaps
GROUP BY ALL
"""
