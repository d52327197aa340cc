"""DuckDB SQL equivalents of the ingestion queries."""

from loadloom.functions.csv_text import NULL_VALUES
from loadloom.schema import SESSION_TYPES

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^";][^;]*|);'
_TIME_FORMATS = [
    "%d.%m.%Y %H:%M",
    "%d.%m.%Y %H:%M:%S",
    "%d/%m/%Y %H:%M",
    "%d/%m/%Y %H:%M:%S",
]

_RAW_FIELD_COLUMNS = ", ".join(
    f"CASE WHEN fields[list_position(names, '{name}')] NOT IN {NULL_VALUES} "
    f"THEN fields[list_position(names, '{name}')] END AS {name}_text"
    for name in SESSION_TYPES
)

CLASSIFIED_LINES = f"""
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ';', '(?:{_FIELD_PATTERN})*')
        THEN list_transform(regexp_extract_all(line_text || ';', '{_FIELD_PATTERN}', 1),
                            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) END AS fields
    FROM session_lines
), headers AS (
    SELECT file_name, list_transform(fields, lambda f: replace(lower(f), ' ', '_')) AS names
    FROM split WHERE line_no = 1
)
SELECT file_name, line_no, len(fields) < len(names) AS is_short, {_RAW_FIELD_COLUMNS},
    CASE WHEN line_no = 1 THEN 'header'
         WHEN line_text = '' THEN 'empty'
         WHEN list_unique(names) = len(names) AND list_has_all(names, ['start_plugin', 'end_plugout'])
              AND len(fields) <= len(names) THEN 'loaded'
         ELSE 'rejected' END AS status
FROM split LEFT JOIN headers USING (file_name)
"""


def typed_field_sql(name: str) -> str:
    """Build a SQL expression that parses a session column from :data:`CLASSIFIED_LINES` to its schema type."""
    text_column = f"{name}_text"
    is_number = rf"regexp_full_match({text_column}, ' *[+-]?(\d+[.,]?\d*|[.,]\d+) *')"
    number_sql = f"CASE WHEN {is_number} THEN replace({text_column}, ',', '.') END"
    return {
        "string": text_column,
        "double": f"try_cast({number_sql} AS DOUBLE)",
        "bigint": f"CASE WHEN try_cast({number_sql} AS DECIMAL(38, 12)) % 1 = 0 THEN try_cast({number_sql} AS BIGINT) END",
        "timestamp_ntz": f"try_strptime({text_column}, {_TIME_FORMATS})",
    }[SESSION_TYPES[name]]


def _parse_failure_count_sql(*data_types: str) -> str:
    return " + ".join(
        f"count({name}_text) FILTER (status = 'loaded' AND {typed_field_sql(name)} IS NULL)"
        for name, data_type in SESSION_TYPES.items()
        if data_type in data_types
    )


FILE_AUDIT = f"""
SELECT file_name, count(*) FILTER (status <> 'header') AS n_lines, count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status = 'rejected') AS n_rejected, count(*) FILTER (status = 'loaded') AS n_loaded,
    count(*) FILTER (status = 'loaded' AND is_short) AS n_short,
    {_parse_failure_count_sql("bigint", "double")} AS n_bad_numbers, {_parse_failure_count_sql("timestamp_ntz")} AS n_bad_times
FROM ({CLASSIFIED_LINES})
GROUP BY file_name
"""
