"""DuckDB SQL equivalents of the serving queries."""

from loadloom.queries.demand_sql import STATION_HOURLY_DEMAND
from loadloom.queries.evaluation_sql import (
    REGISTRY_VERSIONS,
    with_predictions,
    with_production_predictions,
)
from loadloom.queries.features_sql import series_features_sql
from loadloom.schema import FEATURE_TYPES, FEATURES, INTEGER_FEATURES

SCORED_UPLOADS = with_production_predictions("FROM feature_uploads")

ARRIVAL_PREDICTIONS = f"""
SELECT object_key, row_no, garage_id, target_hour, model_name, predicted_total_kwh FROM ({SCORED_UPLOADS})
"""

EVENT_FILES = """
SELECT DISTINCT event_id, event_time, record.s3.object.key AS object_key
FROM (SELECT *, unnest(records) AS record FROM upload_events)
WHERE starts_with(object_key, 'raw/')
"""

UPLOAD_EVENT_OUTCOMES = rf"""
WITH announced AS (
    SELECT *, CASE WHEN object_key NOT IN (SELECT object_key FROM feature_uploads) THEN 'missing_file'
                   WHEN file_name IN (SELECT file_name FROM saved_models) THEN 'scored' ELSE 'no_model' END AS status
    FROM ({EVENT_FILES})
    ASOF LEFT JOIN ({REGISTRY_VERSIONS}) ON event_time >= written_at
), results AS (
    SELECT event_id, object_key, model_name,
        'predictions/' || strftime(event_time, '%Y%m%d_%H%M') || '_'
            || regexp_replace(regexp_extract(object_key, '[^/]*$'), '\.[^.]+$', '') || '_pred.parquet' AS result_key,
        count(*) AS predictions_written, sum(predicted_total_kwh) AS predicted_kwh
    FROM ({with_predictions("FROM announced JOIN feature_uploads USING (object_key)")})
    GROUP BY ALL
)
SELECT * FROM (SELECT event_id, object_key, status FROM announced) LEFT JOIN results USING (event_id, object_key)
"""

_REQUEST_LISTS = """
SELECT request_id, received_at, try_cast(nullif(body, '') AS JSON) AS document,
    CASE WHEN json_type(document, '$.instances') = 'ARRAY' THEN json_extract(document, '$.instances[*]') END AS elements
FROM predict_requests
"""

_FEATURE_VALUES = ", ".join(
    f"""CASE WHEN json_type(element, '$.{name}') = 'BOOLEAN' THEN json_extract(element, '$.{name}')::BOOLEAN::DOUBLE
        ELSE try_cast(json_extract_string(element, '$.{name}') AS DOUBLE) END AS {name}"""
    for name in FEATURES
)

_REQUEST_ELEMENTS = f"""
SELECT *, coalesce({" AND ".join(f"isfinite({name})" for name in FEATURES)}
                   AND {" AND ".join(f"{name} % 1 = 0" for name in INTEGER_FEATURES)}, false) AS is_valid
FROM (SELECT request_id, received_at, instance_no, {_FEATURE_VALUES}
      FROM (SELECT request_id, received_at, generate_subscripts(elements, 1) - 1 AS instance_no,
                unnest(elements) AS element
            FROM ({_REQUEST_LISTS})))
"""

REQUEST_VALIDATION = f"""
SELECT request_id,
    CASE WHEN document IS NULL THEN 'bad_json' WHEN elements IS NULL THEN 'no_instances'
         WHEN len(elements) = 0 THEN 'empty' WHEN n > 0 THEN 'bad_instance' ELSE 'ok' END AS status,
    len(elements) AS n_instances, CASE WHEN elements IS NOT NULL THEN coalesce(n, 0) END AS n_invalid, first_invalid
FROM ({_REQUEST_LISTS})
LEFT JOIN (SELECT request_id, count(*) AS n, min(instance_no) AS first_invalid
           FROM ({_REQUEST_ELEMENTS}) WHERE NOT is_valid GROUP BY ALL) USING (request_id)
"""

REQUEST_INSTANCES = f"""
SELECT request_id, instance_no, received_at,
    {", ".join(f"{name}::{data_type} AS {name}" for name, data_type in FEATURE_TYPES.items())}
FROM (FROM ({_REQUEST_ELEMENTS}) QUALIFY bool_and(is_valid) OVER (PARTITION BY request_id))
"""

RESPONSES = f"""
SELECT request_id, received_at, model_name, list(predicted_total_kwh ORDER BY instance_no) AS predictions
FROM ({with_production_predictions(REQUEST_INSTANCES)})
GROUP BY ALL
"""

REQUEST_ANSWERS = f"""
SELECT request_id, predictions IS NOT NULL AS accepted, model_name, predictions
FROM predict_requests LEFT JOIN ({RESPONSES}) USING (request_id)
"""

_HOURLY_WITH_NEXT_HOUR = f"""
WITH hourly AS ({STATION_HOURLY_DEMAND})
SELECT * FROM hourly
UNION ALL BY NAME
SELECT DISTINCT garage_id, (SELECT max(hour) FROM hourly) + INTERVAL 1 HOUR AS hour FROM hourly
"""

_NEXT_HOUR_FEATURES = f"""
SELECT garage_id, hour AS target_hour, {", ".join(FEATURES[:-1])},
    coalesce(hour_dow_mean, roll_mean_168h) AS hour_dow_mean
FROM ({series_features_sql(_HOURLY_WITH_NEXT_HOUR, "garage_id")})
WHERE total_kwh IS NULL AND lag_168 IS NOT NULL AND avg_kwh_lag1 IS NOT NULL
"""

NEXT_HOUR_FORECAST = f"SELECT * EXCLUDE (model_name) FROM ({with_production_predictions(_NEXT_HOUR_FEATURES)})"
