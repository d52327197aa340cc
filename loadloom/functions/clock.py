"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``date_format`` convert through the session time zone, which
shifts timestamps in a daylight-saving gap. These functions are independent of the session time zone.
"""

import math
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    cos,
    date_sub,
    day,
    expr,
    format_string,
    lit,
    minute,
    sin,
    substring_index,
    timestamp_add,
    when,
    year,
)

MICROS_PER_HOUR = 3_600_000_000
_MAX_CALENDAR_HOURS = (datetime.max - datetime.min).days * 24


def timestamp_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def floor_to_hour(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return timestamp_add("HOUR", F.hour(ts), ts.cast("date").cast("timestamp_ntz"))


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in hours, negative if ``end`` precedes ``start``."""
    return (
        call_function("div", end - start, expr("INTERVAL 1 MICROSECOND")) / 1e6 / 3600
    )


def add_hours(ts: Column, hours: Column) -> Column:
    """Add fractional hours to ``ts``, rounded to the microsecond. Return null outside the years 1 to 9999."""
    micros = when(
        F.abs(hours) <= _MAX_CALENDAR_HOURS,
        F.round(hours * MICROS_PER_HOUR).cast("bigint"),
    )
    shifted = ts + expr("INTERVAL 1 MICROSECOND") * micros
    return when(year(shifted).between(datetime.min.year, datetime.max.year), shifted)


def format_minute(ts: Column) -> Column:
    """Format ``ts`` as ``yyyyMMdd_HHmm``."""
    parts = (year(ts), F.month(ts), day(ts), F.hour(ts), minute(ts))
    return when(ts.isNotNull(), format_string("%04d%02d%02d_%02d%02d", *parts))


def format_month(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM``, or return ``undated`` if it is null."""
    return coalesce(
        substring_index(ts.cast("date").cast("string"), "-", 2), lit("undated")
    )


def format_day(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd``, or return ``undated`` if it is null."""
    return coalesce(ts.cast("date").cast("string"), lit("undated"))


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before ``ts``."""
    return date_sub(ts.cast("date"), F.weekday(ts))


def hour_of_week(ts: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return F.weekday(ts) * 24 + F.hour(ts)


def calendar_features(ts: Column) -> dict[str, Column]:
    """Build hour, weekday (Monday is 0) and month features with cyclical encodings, plus a weekend flag.

    The sine/cosine encoding lets a model treat 23:00 and 00:00 as adjacent.
    """
    hour = F.hour(ts)
    weekday = F.weekday(ts)
    month = F.month(ts)
    parts = {
        "hour_of_day": hour,
        "day_of_week": weekday,
        "month": month,
        "is_weekend": weekday >= 5,
    }
    features = {name: value.cast("bigint") for name, value in parts.items()}
    for prefix, position, period in (
        ("hour", hour, 24),
        ("dow", weekday, 7),
        ("month", month - 1, 12),
    ):
        angle = position * math.tau / period
        features[f"{prefix}_sin"] = sin(angle)
        features[f"{prefix}_cos"] = cos(angle)
    return features
