"""DuckDB SQL equivalents of the evaluation queries."""

from loadloom.queries.features_sql import ERROR_METRICS, STATION_FEATURES
from loadloom.schema import FEATURES

REGISTRY_VERSIONS = r"""
SELECT written_at, json_extract_string(body, '$.production.model_name') AS model_name,
    regexp_extract(json_extract_string(body, '$.production.model_path'), '[^/\\]*$') AS file_name
FROM (SELECT written_at, try_cast(body AS JSON) AS body FROM registry_versions)
"""

_PRODUCTION_VERSION = (
    f"SELECT * FROM ({REGISTRY_VERSIONS}) ORDER BY written_at DESC LIMIT 1"
)


def with_predictions(input_sql: str) -> str:
    """Build SQL that scores each row with the saved model named in ``file_name`` and drops that column."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT *, row_number() OVER () AS input_no, [{", ".join(FEATURES)}] AS x FROM ({input_sql})
    ), nodes AS MATERIALIZED (
        SELECT file_name, tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
        FROM (SELECT file_name, generate_subscripts(trees, 1) AS tree_no, unnest(trees) AS tree FROM saved_models)
    ), walk AS (
        SELECT input_no, nodes.* FROM inputs JOIN nodes USING (file_name) WHERE node_no = 0
        UNION ALL
        SELECT input_no, nodes.*
        FROM (SELECT input_no, walk.file_name, tree_no,
                  if(x[feature + 1] <= threshold, left_node, right_node) AS node_no
              FROM walk JOIN inputs USING (input_no) WHERE feature IS NOT NULL)
        JOIN nodes USING (file_name, tree_no, node_no)
    ), leaves AS (
        SELECT input_no, sum(leaf_value) AS leaf_sum FROM walk WHERE feature IS NULL GROUP BY ALL
    )
    SELECT inputs.* EXCLUDE (file_name, input_no, x),
        CASE WHEN isfinite({" + ".join(FEATURES)})
             THEN intercept + coalesce({" + ".join(f"weights[{i}] * {name}" for i, name in enumerate(FEATURES, 1))}, 0)
                  + coalesce(leaf_sum, 0) END AS predicted_total_kwh
    FROM inputs JOIN saved_models USING (file_name) LEFT JOIN leaves USING (input_no)
    """


def with_production_predictions(input_sql: str) -> str:
    """Build SQL that adds the production model's name and prediction to each row."""
    return with_predictions(
        f"""SELECT *, (SELECT model_name FROM ({_PRODUCTION_VERSION})) AS model_name,
                (SELECT file_name FROM ({_PRODUCTION_VERSION})) AS file_name
            FROM ({input_sql})"""
    )


def model_errors_sql(models_sql: str) -> str:
    """Build SQL for the error metrics on ``test_vectors`` of the saved model named in each row's ``file_name``."""
    cross_join_sql = f"SELECT test_vectors.*, file_name, file_name AS model_file FROM test_vectors, ({models_sql})"
    return f"""
    SELECT model_file AS file_name, count(*) AS n_rows, {ERROR_METRICS}
    FROM (SELECT *, total_kwh - predicted_total_kwh AS e FROM ({with_predictions(cross_join_sql)}))
    GROUP BY model_file
    """


_REGISTERED_MODEL_FILES = (
    f"SELECT DISTINCT file_name FROM ({REGISTRY_VERSIONS}) WHERE file_name IS NOT NULL"
)

REGISTERED_MODEL_ERRORS = rf"""
SELECT file_name, regexp_replace(file_name, '\.[^.]+$', '') AS model_name,
    file_name IS NOT DISTINCT FROM (SELECT file_name FROM ({_PRODUCTION_VERSION})) AS in_production,
    if(n_rows IS NULL, 'missing_model', 'evaluated') AS status, n_rows, mae, rmse, r2
FROM ({_REGISTERED_MODEL_FILES}) LEFT JOIN ({model_errors_sql(_REGISTERED_MODEL_FILES)}) USING (file_name)
"""

FAMILY_MODELS = r"""
SELECT split_part(file_name, '_', 1) AS family, file_name, file_name[:-5] AS model_name, modified_at
FROM saved_models
WHERE regexp_full_match(file_name, '(lr|dt|xgb|lgb)_model_.*\.bin')
"""

_LATEST_MODELS = f"""
FROM ({FAMILY_MODELS})
QUALIFY row_number() OVER (PARTITION BY family ORDER BY modified_at DESC, file_name DESC) = 1
"""

_LATEST_MODEL_PREDICTIONS = with_predictions(
    f"SELECT *, unnest((SELECT list(newest) FROM ({_LATEST_MODELS}) newest), recursive := true) FROM test_vectors"
)

LATEST_MODEL_ERRORS = f"""
SELECT family, model_name, count(*) AS n_rows, {ERROR_METRICS}
FROM (SELECT *, total_kwh - predicted_total_kwh AS e FROM ({_LATEST_MODEL_PREDICTIONS}))
GROUP BY family, model_name
"""

ALIGNED_PREDICTIONS = f"""
SELECT row_id, garage_id, target_hour, total_kwh,
    max(predicted_total_kwh) FILTER (family = 'lr') AS lr_kwh,
    max(predicted_total_kwh) FILTER (family = 'dt') AS dt_kwh,
    max(predicted_total_kwh) FILTER (family = 'xgb') AS xgb_kwh,
    max(predicted_total_kwh) FILTER (family = 'lgb') AS lgb_kwh
FROM ({_LATEST_MODEL_PREDICTIONS})
GROUP BY ALL
"""

FORECAST_TIMELINE = f"""
SELECT target_hour, count(*) AS n_rows, sum(total_kwh) AS total_kwh, sum(lr_kwh) AS lr_kwh, sum(dt_kwh) AS dt_kwh,
    sum(xgb_kwh) AS xgb_kwh, sum(lgb_kwh) AS lgb_kwh
FROM ({ALIGNED_PREDICTIONS})
GROUP BY ALL
"""

RESIDUAL_DENSITY = f"""
WITH points AS (
    SELECT family, predicted_total_kwh AS x, total_kwh - predicted_total_kwh AS y FROM ({_LATEST_MODEL_PREDICTIONS})
), spanned AS (
    SELECT *, min(x) OVER () AS x0, max(x) OVER () - x0 AS width, min(y) OVER () AS y0, max(y) OVER () - y0 AS height
    FROM points
), binned AS (
    SELECT *, least(floor(50 * (x - x0) / width), 49)::BIGINT AS predicted_bin,
        least(floor(50 * (y - y0) / height), 49)::BIGINT AS residual_bin
    FROM spanned
)
SELECT family, predicted_bin, residual_bin, x0 + predicted_bin * width / 50 AS predicted_low,
    y0 + residual_bin * height / 50 AS residual_low, count(*) AS n_rows
FROM binned
GROUP BY ALL
"""

MODEL_RESIDUALS = f"""
SELECT row_id, garage_id, target_hour, model_name, total_kwh, predicted_total_kwh,
    total_kwh - predicted_total_kwh AS residual
FROM ({with_production_predictions("FROM test_vectors")})
"""

STATION_MODEL_ERRORS = f"""
SELECT garage_id, date_trunc('month', hour)::DATE AS month_start, model_name, count(*) AS n_rows,
    sum(total_kwh) AS actual_kwh, sum(predicted_total_kwh) AS predicted_kwh,
    avg(abs(total_kwh - predicted_total_kwh)) AS mae, sqrt(avg((total_kwh - predicted_total_kwh) ** 2)) AS rmse
FROM ({with_production_predictions(STATION_FEATURES)})
GROUP BY ALL
"""

INTERVAL_COVERAGE = f"""
WITH errors AS (
    SELECT residual,
        2 * epoch_us(target_hour) <= min(epoch_us(target_hour)) OVER () + max(epoch_us(target_hour)) OVER () AS earlier
    FROM ({MODEL_RESIDUALS})
), ranges AS (
    SELECT unnest([0.5, 0.8, 0.95])::DOUBLE AS level,
        unnest(quantile_cont(residual, [0.25, 0.1, 0.025])) AS lower_offset,
        unnest(quantile_cont(residual, [0.75, 0.9, 0.975])) AS upper_offset
    FROM errors WHERE earlier
)
SELECT ranges.*, count(residual) AS n_tested, avg((residual BETWEEN lower_offset AND upper_offset)::INT) AS coverage
FROM ranges LEFT JOIN errors ON NOT earlier
GROUP BY ALL
"""
