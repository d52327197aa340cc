"""DuckDB SQL equivalents of the exploration queries."""

from itertools import combinations_with_replacement

from loadloom.queries.cleaning_sql import LONG_SESSIONS, PROCESSED_SESSIONS
from loadloom.queries.demand_sql import hourly_demand_sql
from loadloom.queries.exploration import PAIR_PLOT_BINS, SCATTER_PAIRS

HOURLY_SUMMARY = f"""
SELECT measure, count(x) AS n_hours, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT unnest(['total_kwh', 'n_sessions', 'avg_kwh']) AS measure, unnest([total_kwh, n_sessions, avg_kwh]) AS x
      FROM ({hourly_demand_sql(PROCESSED_SESSIONS)}))
GROUP BY ALL
"""

SESSION_HISTOGRAMS = f"""
WITH measured AS (
    SELECT unnest(['el_kwh', 'duration_hours', 'start_plugin_hour']) AS measure, unnest([50, 50, 24]) AS bins,
        unnest([el_kwh, duration_hours, start_plugin_hour]) AS x
    FROM ({PROCESSED_SESSIONS})
    UNION ALL
    SELECT 'long_duration_hours', 10, duration_hours FROM ({LONG_SESSIONS})
), ranges AS (
    SELECT measure, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM measured WHERE x IS NOT NULL GROUP BY ALL
), binned AS (
    SELECT measure, least(floor(bins * (x - lo) / (hi - lo)), bins - 1)::BIGINT AS bin, count(*) AS n
    FROM measured JOIN ranges USING (measure, bins) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT measure, bin, lo + bin * (hi - lo) / bins AS bin_low, lo + (bin + 1) * (hi - lo) / bins AS bin_high,
    coalesce(n, 0) AS n_sessions
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN binned USING (measure, bin)
"""

CATEGORY_COUNTS = f"""
SELECT dimension, category, count(*) AS n_sessions
FROM ({PROCESSED_SESSIONS}) UNPIVOT (category FOR dimension IN (plugin_category, duration_category))
GROUP BY ALL
"""

BOX_STATS = f"""
WITH measured AS (
    SELECT unnest(['el_kwh', 'duration_hours']) AS measure, unnest([el_kwh, duration_hours]) AS x
    FROM ({PROCESSED_SESSIONS})
), boxes AS (
    SELECT measure, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM measured GROUP BY ALL
)
SELECT measure, count(x) AS n_values, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
    max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
      FROM measured JOIN boxes USING (measure))
GROUP BY ALL
"""


def _bin_index_sql(column: str, n_bins: int) -> str:
    x = f"{column}::DOUBLE"
    lo, hi = f"min({x}) OVER ()", f"max({x}) OVER ()"
    return f"""CASE WHEN {x} IS NULL THEN NULL WHEN {lo} = {hi} THEN {n_bins // 2}
        ELSE least(floor({n_bins} * ({x} - {lo}) / ({hi} - {lo})), {n_bins - 1}) END::BIGINT AS {column}"""


_SCATTER_POINTS = " UNION ALL ".join(
    f"SELECT '{x}' AS x_name, '{y}' AS y_name, {x}::VARCHAR AS x_value, {y} AS y_bin FROM binned"
    for x, y in SCATTER_PAIRS
)

BIVARIATE_DENSITY = f"""
WITH binned AS (SELECT * REPLACE ({_bin_index_sql("el_kwh", 50)}, {_bin_index_sql("duration_hours", 50)}) FROM ({PROCESSED_SESSIONS}))
SELECT *, count(*) AS n_sessions FROM ({_SCATTER_POINTS}) WHERE x_value IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL
"""

_PAIR_POINTS = " UNION ALL ".join(
    f"SELECT '{x}' AS x_name, '{y}' AS y_name, {x} AS x_bin, {y} AS y_bin FROM binned"
    for x, y in combinations_with_replacement(PAIR_PLOT_BINS, 2)
)

PAIRWISE_DENSITY = f"""
WITH binned AS (SELECT {", ".join(_bin_index_sql(name, 20) for name in PAIR_PLOT_BINS)} FROM ({PROCESSED_SESSIONS}))
SELECT *, count(*) AS n_sessions FROM ({_PAIR_POINTS}) WHERE x_bin IS NOT NULL AND y_bin IS NOT NULL GROUP BY ALL
"""

LOG_ENERGY_SKEW = f"""
SELECT count(*) AS n_values, CASE WHEN count(*) < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END AS skew
FROM (SELECT ln(1 + coalesce(el_kwh, 0)) AS v FROM ({PROCESSED_SESSIONS}) WHERE coalesce(el_kwh, 0) > -1)
"""
