"""Strict JSON parsing that distinguishes numbers from strings and rejects trailing content.

With a string schema, Spark returns the text of any JSON value and keeps the last of any duplicate keys. To preserve
types, every string is prefixed with ``STRING_MARKER`` before parsing. A *value* in this module is text in that form.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    when,
)

from loadloom.functions.binding import bind_once

STRING_MARKER = "~"

_END_SENTINEL = "end_of_document_5f0c9e7a"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _parse_single_value(
    text: Column, sentinel: str, element_type: str, extract_value: Callable[..., Column]
) -> Column:
    """Parse ``[text, sentinel]`` as an array to detect trailing content, which Spark would otherwise ignore."""
    wrapped = concat(lit('{"pair": ['), text, lit(f", {sentinel}]}}"))
    parsed = from_json(
        wrapped, f"pair array<{element_type}>, unreadable string", _STRICT_JSON_OPTIONS
    )

    def extract_if_valid(result: Column) -> Column:
        return when(
            result["unreadable"].isNull(),
            extract_value(get(result["pair"], 0), get(result["pair"], 1)),
        )

    return bind_once(parsed, extract_if_valid)


def parse_document(text: Column) -> Column:
    """Parse ``text`` into a value. Return null unless it is exactly one complete JSON value."""
    marked = regexp_replace(text, f'"({_STRING_PATTERN[1:]})', f'"{STRING_MARKER}$1')

    def extract_value(value: Column, sentinel: Column) -> Column:
        return when(sentinel == _END_SENTINEL, coalesce(value, lit("null")))

    return _parse_single_value(marked, f'"{_END_SENTINEL}"', "string", extract_value)


def parse_typed_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``. Return null unless it is exactly one object matching that schema.

    This is several times faster than parsing a document one value at a time.
    """

    def extract_value(value: Column, sentinel: Column) -> Column:
        return when(sentinel[_END_SENTINEL], value.dropFields(_END_SENTINEL))

    return _parse_single_value(
        text,
        f'{{"{_END_SENTINEL}": true}}',
        f"struct<{fields}, {_END_SENTINEL}: boolean>",
        extract_value,
    )


def normalize_non_finite(text: Column) -> Column:
    """Convert Python's non-finite float tokens to valid JSON: ``NaN`` to ``null`` and ``Infinity`` to ``1e999``."""
    for token, replacement in (("NaN", "null"), ("Infinity", "1e999")):
        unquoted_pattern = (
            rf'\G(?<before>(?:{_STRING_PATTERN}|[^"{token[0]}]++)*+){token}'
        )
        text = regexp_replace(text, unquoted_pattern, "${before}" + replacement)
    return text


def as_object(value: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from a JSON object into a struct, or return null for other types."""
    members = from_json(
        value, ", ".join(f"`{STRING_MARKER}{key}` string" for key in keys)
    )
    return when(
        value.startswith("{"),
        members.cast(f"struct<{', '.join(f'{key}: string' for key in keys)}>"),
    )


def as_list(value: Column) -> Column:
    """Return the elements of a JSON array, or null for other types."""
    return when(value.startswith("["), from_json(value, "array<string>"))


def as_string(value: Column) -> Column:
    """Return a JSON string without its marker, or null for other types."""
    return when(value.startswith(STRING_MARKER), substr(value, lit(2)))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for other types."""
    return value.try_cast("double")
