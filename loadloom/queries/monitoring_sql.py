"""DuckDB SQL equivalents of the monitoring queries."""

_DISTINCT_CALLS = "SELECT DISTINCT * FROM call_log"
_SUCCESSFUL_PREDICTIONS = (
    f"SELECT * FROM ({_DISTINCT_CALLS}) WHERE route = '/predict' AND status_code = 200"
)

PREDICTIONS_WITH_LATENCY = (
    f"SELECT * FROM ({_SUCCESSFUL_PREDICTIONS}) WHERE NOT isnan(latency_seconds)"
)

PREDICTION_COUNTS = f"""
SELECT model_name, count(*) AS n_calls FROM ({_SUCCESSFUL_PREDICTIONS}) WHERE model_name IS NOT NULL GROUP BY ALL
"""

LATENCY_HISTOGRAM = f"""
WITH timed AS ({PREDICTIONS_WITH_LATENCY})
SELECT bucket_no, upper_bound,
    (SELECT count(*) FROM timed WHERE latency_seconds <= coalesce(upper_bound, 'inf')) AS n_calls,
    (SELECT count(*) FROM timed) AS total_calls,
    (SELECT coalesce(sum(latency_seconds), 0) FROM timed) AS total_seconds
FROM (SELECT unnest(range(1, 16)) AS bucket_no,
          unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, NULL])::DOUBLE
              AS upper_bound)
"""

REQUEST_RATES = f"""
SELECT time_bucket(INTERVAL 5 SECOND, called_at) + to_seconds(5 * step) AS window_end,
    coalesce(route, 'none') AS route, http_method, (status_code // 100) || 'xx' AS status_class,
    count(*) AS n_calls, count(*) / 60 AS per_second
FROM (SELECT *, unnest(range(1, 13)) AS step FROM ({_DISTINCT_CALLS}))
GROUP BY ALL
"""

ROUTE_TRAFFIC = f"""
SELECT coalesce(route, 'none') AS route, http_method, (status_code // 100) || 'xx' AS status_class,
    count(*) AS n_calls, count(latency) AS n_timed, count(*) FILTER (latency <= 0.1) AS n_within_100ms,
    count(*) FILTER (latency <= 0.5) AS n_within_500ms, count(*) FILTER (latency <= 1) AS n_within_1s,
    coalesce(sum(latency), 0) AS total_seconds
FROM (SELECT *, if(isnan(latency_seconds), NULL, latency_seconds) AS latency FROM ({_DISTINCT_CALLS}))
GROUP BY ALL
"""
