"""Detect direct personal identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from loadloom.functions.binding import bind_once
from loadloom.llm.spans import find_match_spans

SPAN_TYPE = "struct<start: bigint, rank: int, end: bigint, kind: string, value: string>"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return weighted - when(weighted > 9, 9).otherwise(0)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), compute_luhn_term)
        return length(digits).between(14, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return bind_once(_extract_digits(value), has_valid_length_and_checksum)


@dataclass(frozen=True)
class IdentifierType:
    """An identifier type: its regex ``pattern``, a match validator, and a function returning the canonical form.

    ``hint`` is a cheap prefilter regex that occurs in every valid match.
    """

    name: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and avoid stack overflow.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
        lower,
    ),
    IdentifierType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        _is_ip_address,
        lambda value: value,
    ),
    IdentifierType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"[0-9](?:[\x20-]?[0-9]){13}",
        _is_card_number,
        _extract_digits,
    ),
    IdentifierType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
)


def span(start: Column, rank: int, end: Column, kind: Column, value: Column) -> Column:
    """Build a :data:`SPAN_TYPE` struct. Spans sort by start offset, then by the ``rank`` of their kind."""
    return struct(start, lit(rank), end, kind, value).cast(SPAN_TYPE)


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(f"array<{SPAN_TYPE}>")


def find_identifier_spans(text: Column) -> Column:
    """Return the sorted identifier spans in ``text``, each with its canonical form as ``value``.

    Leftmost non-overlapping matches are found separately for each type, so spans of different types can overlap.
    Matches that fail validation are dropped, and their substrings are not retried.
    """

    def find_spans_of_type(rank: int, identifier_type: IdentifierType) -> Column:
        valid_matches = F.filter(
            find_match_spans(text, identifier_type.pattern),
            lambda match: identifier_type.is_valid(match["value"]),
        )
        spans = transform(
            valid_matches,
            lambda match: span(
                match["start"],
                rank,
                match["end"],
                lit(identifier_type.name),
                identifier_type.canonical(match["value"]),
            ),
        )
        return when(text.rlike(identifier_type.hint), spans).otherwise(empty_spans())

    sorted_spans = sort_array(
        concat(
            *(
                find_spans_of_type(rank, identifier_type)
                for rank, identifier_type in enumerate(IDENTIFIER_TYPES)
            )
        )
    )
    return when(text.rlike("[0-9@]"), sorted_spans).otherwise(empty_spans())
