"""Parse CSV fields, numbers and timestamps from operators' session exports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    when,
)

SEPARATOR = ";"

# Strings treated as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# Only a leading quote starts a quoted field; anywhere else it is a literal character.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_BALANCED_QUOTES_PATTERN = rf'^(?:[^"]++|(?<=[^;])"|{_QUOTED_PATTERN})*+\z'
_OPEN_QUOTE_PATTERN = r'"(?<![^;]")(?:[^";]++|"")*+(?!")'
_FIELD_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^;]*+);"

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:[.,]\d*)?|[.,]\d+) *\z"
_INTEGER_PATTERN = r"^ *[+-]?(?:\d+(?:[.,]0*)?|[.,]0+) *\z"
_DAY_FIRST_TIMESTAMP_PATTERN = r"^\d\d([./])\d\d\1(?!0000)\d{4} \d\d:\d\d(?::\d\d)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unterminated quote.

    Regex extraction is slow, so it is only used for the few lines with a separator inside quotes.
    """
    simple_fields = split(line, SEPARATOR)
    regex_fields = regexp_extract_all(
        concat(line, lit(SEPARATOR)), lit(_FIELD_PATTERN), 1
    )
    return (
        when(~line.contains('"'), simple_fields)
        .when(~line.rlike(_OPEN_QUOTE_PATTERN), transform(simple_fields, _unquote))
        .when(line.rlike(_BALANCED_QUOTES_PATTERN), transform(regex_fields, _unquote))
    )


def count_fields(line: Column) -> Column:
    """Count the fields :func:`split_fields` would return, without splitting the line."""
    simple_count = (
        octet_length(line) - octet_length(replace(line, lit(SEPARATOR), lit(""))) + 1
    )
    regex_count = regexp_count(concat(line, lit(SEPARATOR)), lit(_FIELD_PATTERN))
    is_simple = ~line.contains('"') | ~line.rlike(_OPEN_QUOTE_PATTERN)
    return when(is_simple, simple_count).when(
        line.rlike(_BALANCED_QUOTES_PATTERN), regex_count
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, f"^{_QUOTED_PATTERN}", 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, f"^{_QUOTED_PATTERN}", "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def column_name(field: Column) -> Column:
    """Convert a header field to a column name by lowercasing it and replacing spaces with underscores."""
    name = translate(field, ascii_uppercase + " ", ascii_lowercase + "_")
    # On its first use, lower() takes seconds to load Unicode tables that ASCII names do not need.
    return when(length(field) == octet_length(field), name).otherwise(lower(name))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return when(~text.isin(*NULL_VALUES), text)


def parse_decimal(text: Column) -> Column:
    """Parse a double with a decimal comma or point, or return null if it is invalid."""
    return _normalize_decimal_separator(text, _NUMBER_PATTERN).try_cast("double")


def parse_whole(text: Column) -> Column:
    """Parse an integer such as ``5`` or ``5,0`` with full 64-bit precision, or return null if it is invalid."""
    return (
        _normalize_decimal_separator(text, _INTEGER_PATTERN)
        .try_cast("decimal(19)")
        .try_cast("bigint")
    )


def _normalize_decimal_separator(text: Column, pattern: str) -> Column:
    """Replace the decimal comma with a point, or return null if ``text`` does not match ``pattern``.

    The regex check is much cheaper than a failed cast.
    """
    return when(text.rlike(pattern), replace(text, lit(","), lit(".")))


def parse_day_first_time(text: Column) -> Column:
    """Parse ``dd.MM.yyyy HH:mm[:ss]`` or its slash-separated form, or return null if it is invalid."""
    date = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN),
        concat(date, text.substr(11, 9)).try_cast("timestamp_ntz"),
    )
