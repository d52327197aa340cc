"""Column expressions for text spans: structs with a ``start`` and an exclusive ``end``.

All expressions operate on a single row, use only built-in functions, and run in near-linear time in the
text length and span count, so they scale to texts with hundreds of thousands of matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from loadloom.functions.binding import bind_once

_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bind_once(values.cast("array<bigint>"), scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` for the leftmost non-overlapping matches of ``pattern``.

    Offsets are in code points. The pattern must never produce an empty match.
    """

    def build_spans(matches: Column) -> Column:
        strides = zip_with(
            split(text, pattern),
            matches,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        ends = prefix_scan(
            F.slice(strides, 1, size(matches)), lambda stride, acc: stride + acc
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), build_spans)


def _prefix_max_ends(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(concat(F.array(lit(0)), spans["end"]), greatest)


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by ``start``."""

    def sum_lengths(bound_spans: Column) -> Column:
        added_lengths = zip_with(
            bound_spans,
            _prefix_max_ends(bound_spans),
            lambda span, max_end: greatest(
                span["end"] - greatest(span["start"], max_end), lit(0)
            ),
        )
        return aggregate(
            added_lengths, lit(0).cast("long"), lambda acc, length: acc + length
        )

    return bind_once(spans, sum_lengths)


def find_gaps(text: Column, spans: Column) -> Column:
    """Return ``start`` and ``value`` of the uncovered text before each of the sorted spans and after the last."""

    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(max_end: Column, span: Column) -> Column:
            start = max_end * _UTF32_BYTES
            stop = coalesce(span["start"] * _UTF32_BYTES, F.length(utf32_text))
            gap = substring(
                utf32_text,
                (start + 1).cast("int"),
                greatest(stop - start, lit(0)).cast("int"),
            )
            # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
            return struct(
                max_end.alias("start"),
                decode(concat(lit(_UTF32_BOM), gap), "UTF-32").alias("value"),
            )

        return zip_with(_prefix_max_ends(spans), spans, extract_gap)

    # UTF-32 allows constant-time indexing by code point, whereas UTF-8 requires a scan from the start.
    full_text_gap = F.array(
        struct(lit(0).cast("long").alias("start"), text.alias("value"))
    )
    return when(size(spans) == 0, full_text_gap).otherwise(
        bind_once(encode(text, "UTF-32"), extract_gaps)
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``. Spans must be sorted and may overlap."""

    def build_segment(gap: Column, span: Column) -> Column:
        return concat_ws("", gap["value"], when(span.isNotNull(), replacement(span)))

    return concat_ws("", zip_with(find_gaps(text, spans), spans, build_segment))
