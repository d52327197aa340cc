"""Repairs for raw charging sessions. Cleaning changes values but never adds or removes a row."""

import math
from collections import Counter
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    octet_length,
    rand,
    sha2,
    try_divide,
    unhex,
    when,
)

from loadloom.errors import SchemaError
from loadloom.functions.clock import add_hours, floor_to_hour, hours_between
from loadloom.functions.numbers import nan_to_null
from loadloom.operators.quantiles import approximate_quantiles, exact_quantiles
from loadloom.operators.repeats import deduplicate_rows
from loadloom.schema import REQUIRED_SESSION_TYPES, quoted, require_columns

# Inclusive upper bounds of the duration categories, in hours.
DURATION_BAND_EDGES = (3, 6, 9, 12, 15, 18)

# Maximum allowed difference between the recorded duration and the time from plug-in to plug-out.
DURATION_TOLERANCE_HOURS = 0.1

LONG_SESSION_HOURS = 24

_DIGEST_BYTES = 32
_NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names and replace spaces with underscores."""
    names = [name.lower().replace(" ", "_") for name in df.columns]
    collisions = [name for name, count in Counter(names).items() if count > 1]
    if collisions:
        raise SchemaError(f"Several columns would be named: {', '.join(collisions)}")
    return df.toDF(*names)


def conform_sessions(raw: DataFrame) -> DataFrame:
    """Normalize column names and cast to the session schema; extra columns pass through.

    NaN values and strings that cannot be parsed as the target type become null.
    """
    sessions = normalize_column_names(raw)
    require_columns(sessions, REQUIRED_SESSION_TYPES)
    source_types = dict(sessions.dtypes)
    conformed = {}
    for name, sql_type in REQUIRED_SESSION_TYPES.items():
        if sql_type == "double":
            value = col(name)
            castable = (
                when(value.rlike(_NUMERIC_PATTERN), value)
                if source_types[name] == "string"
                else value
            )
            conformed[name] = nan_to_null(castable.try_cast(sql_type))
        elif source_types[name] != sql_type:
            conformed[name] = col(name).try_cast(sql_type)
    return sessions.withColumns(conformed)


def is_open() -> Column:
    """Check whether a conformed session was never closed: both its end time and duration are null."""
    return col("end_plugout").isNull() & col("duration_hours").isNull()


def has_duration_mismatch() -> Column:
    """Check whether the recorded duration disagrees with the start and end times; null if any of them is null."""
    return F.abs(col("duration_hours") - _elapsed_hours()) > DURATION_TOLERANCE_HOURS


def _elapsed_hours() -> Column:
    return hours_between(col("start_plugin"), col("end_plugout"))


def categorize_duration(hours: Column) -> Column:
    """Map a duration in hours to its category label."""
    first = DURATION_BAND_EDGES[0]
    last = DURATION_BAND_EDGES[-1]
    category = when(hours <= first, f"Less than {first} hours")
    for lower, upper in pairwise(DURATION_BAND_EDGES):
        category = category.when(hours <= upper, f"Between {lower} and {upper} hours")
    return category.when(hours > last, f"More than {last} hours")


def compute_charging_rates(sessions: DataFrame) -> DataFrame:
    """Compute the ``rate`` in kWh per hour for each conformed session with both an end time and a duration.

    Nonzero energy with a zero duration gives an infinite rate, which still counts towards the median.
    """
    energy = col("el_kwh")
    hours = col("duration_hours")
    rate = when(hours == 0, energy * math.inf).otherwise(try_divide(energy, hours))
    closed_sessions = sessions.filter(
        col("end_plugout").isNotNull() & hours.isNotNull()
    )
    return closed_sessions.select(rate.alias("rate")).dropna()


def median_rate(sessions: DataFrame, approximate: bool = False) -> float | None:
    """Return the median of :func:`compute_charging_rates`, or None if empty. ``approximate`` saves one scan."""
    quantile_fn = approximate_quantiles if approximate else exact_quantiles
    return quantile_fn(compute_charging_rates(sessions), ["rate"], [0.5])["rate"][0]


def estimate_open_sessions(sessions: DataFrame, rate: float | None) -> DataFrame:
    """Impute the duration and end time of each open session from its energy and the charging ``rate``.

    If the rate is missing, zero or infinite, the imputed columns are null.
    """
    valid_rate = rate if rate and math.isfinite(rate) else None
    hours = col("el_kwh") / lit(valid_rate).cast("double")
    end = add_hours(col("start_plugin"), hours)
    estimates = {
        "duration_hours": hours,
        "end_plugout": end,
        "end_plugout_hour": hour(end),
        "duration_category": categorize_duration(hours),
    }
    needs_estimate = is_open()
    return sessions.withColumns(
        {
            name: when(needs_estimate, estimate).otherwise(col(name))
            for name, estimate in estimates.items()
        }
    )


def repair_sessions(sessions: DataFrame, rate: float | None) -> DataFrame:
    """Apply all repairs to conformed sessions and add ``hour``, the start time truncated to the hour."""
    start = col("start_plugin")
    return estimate_open_sessions(sessions, rate).withColumns(
        {
            "duration_hours": when(has_duration_mismatch(), _elapsed_hours()).otherwise(
                col("duration_hours")
            ),
            "start_plugin_hour": hour(start).cast("bigint"),
            "hour": floor_to_hour(start),
        }
    )


def clean_sessions(raw: DataFrame, approximate: bool = False) -> DataFrame:
    """Conform and repair raw sessions. The median rate uses the recorded durations, before repair."""
    sessions = conform_sessions(raw)
    return repair_sessions(sessions, median_rate(sessions, approximate))


def clean_and_deduplicate_sessions(raw: DataFrame) -> DataFrame:
    """Clean sessions and drop exact duplicates, including rows that become identical after repair."""
    return deduplicate_rows(clean_sessions(raw))


def hash_long_text_columns(sessions: DataFrame) -> DataFrame:
    """Replace long strings in extra columns with their SHA-256 digest to reduce shuffle size in duplicate detection."""
    text_columns = [
        name
        for name, sql_type in sessions.dtypes
        if sql_type == "string" and name not in REQUIRED_SESSION_TYPES
    ]

    def hash_if_long(text: Column) -> Column:
        return when(
            octet_length(text) > _DIGEST_BYTES, unhex(sha2(text, 256))
        ).otherwise(text.cast("binary"))

    return sessions.withColumns(
        {name: hash_if_long(col(quoted(name))) for name in text_columns}
    )


def filter_long_sessions(
    sessions: DataFrame, threshold_hours: float = LONG_SESSION_HOURS
) -> DataFrame:
    """Return cleaned sessions whose duration exceeds ``threshold_hours``."""
    return sessions.filter(col("duration_hours") > threshold_hours)


def sample_rows(df: DataFrame, n_rows: int = 5, seed: int | None = None) -> DataFrame:
    """Sample exactly ``n_rows`` rows uniformly. Each task keeps only its ``n_rows`` lowest random sort keys."""
    return df.withColumn("_lot", rand(seed)).orderBy("_lot").limit(n_rows).drop("_lot")
