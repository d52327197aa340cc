"""Incrementally update the session, hourly and feature tables as exports are delivered.

Sessions are partitioned by start day and hourly demand by month. A delivery rewrites only the days that it changes.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from loadloom.functions.clock import format_day, format_month
from loadloom.functions.naming import safe_dir_name
from loadloom.operators import exports
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.operators.features import build_complete_features
from loadloom.operators.joins import lookup_join
from loadloom.schema import HOURLY_TYPES, SESSION_TYPES
from loadloom.sources.exports import classify_export_lines, read_export_text
from loadloom.sources.layout import Layout
from loadloom.sources.period_table import PeriodTable
from loadloom.sources.scratch import cached, materialize
from loadloom.sources.tables import replace_partitions, write_table

ID_RANGES = 32

# Labels for the existing and incoming copies of a session during a merge.
_STORED, _DELIVERED = "stored", "delivered"


def session_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the session table, which holds the latest version of each session and its source lineage."""
    return PeriodTable(
        spark,
        location,
        SESSION_TYPES | exports.LINEAGE_TYPES,
        format_day(col("start_plugin")),
    )


def hourly_table(spark: SparkSession, location: str) -> PeriodTable:
    """Return the hourly demand table, partitioned by month."""
    return PeriodTable(spark, location, HOURLY_TYPES, format_month(col("hour")))


def merge_delivery(
    spark: SparkSession,
    export_folder: str,
    delivery: Sequence[str],
    table: str,
    quarantine: str,
) -> DataFrame:
    """Upsert one delivery of export files by session id, and return the session table.

    File names are paths relative to ``export_folder``. The version with the highest file name and line number
    is kept, so duplicate and out-of-order deliveries are safe.
    """
    target_table = session_table(spark, table)
    _upsert_sessions(export_folder, delivery, target_table, quarantine)
    return target_table.read()


def _upsert_sessions(
    export_folder: str,
    delivery: Sequence[str],
    target_table: PeriodTable,
    quarantine: str,
) -> None:
    lines = classify_export_lines(
        read_export_text(target_table.spark, export_folder, delivery), export_folder
    )
    with cached(exports.parse_lines_with_id_check(lines)) as parsed:
        rejected = exports.get_rejected_lines(parsed)
        replace_partitions(
            rejected.withColumn("export", safe_dir_name(col("file_name"))),
            quarantine,
            "export",
        )
        loaded = parsed.filter(col("status") == exports.LOADED).select(
            *target_table.types
        )
        updates = materialize(exports.get_latest_versions(loaded))
    comparison = materialize(_compare_with_stored(updates, target_table))
    changed_days = target_table.periods_of(
        comparison.select(explode("changed_starts").alias("start_plugin"))
    )
    existing = target_table.read(changed_days).withColumn("copy", lit(_STORED))
    incoming = updates.withColumn("copy", lit(_DELIVERED))
    outdated = comparison.select(
        "session_id", col("outdated_copy").alias("copy")
    ).dropna()
    target_table.replace(
        lookup_join(
            existing.unionByName(incoming),
            outdated,
            ["session_id", "copy"],
            how="left_anti",
        ),
        changed_days,
    )


def build_id_range_filter(updates: DataFrame) -> Column:
    """Build a predicate of a few ranges covering all incoming session ids, so a Parquet scan can skip most rows.

    An old, late-arriving id gets its own range instead of widening the scan to every id after it.
    """
    session_id = col("session_id")
    min_id, max_id = updates.agg(F.min(session_id), F.max(session_id)).first()
    if min_id is None:
        return lit(False)
    bucket = call_function("div", session_id, lit((max_id - min_id) // ID_RANGES + 1))
    ranges = updates.groupBy(bucket).agg(F.min(session_id), F.max(session_id)).collect()
    return reduce(
        or_, (session_id.between(low, high) for _, low, high in sorted(ranges))
    )


def _compare_with_stored(updates: DataFrame, target_table: PeriodTable) -> DataFrame:
    """Return the ``outdated_copy`` (null for new sessions) and ``changed_starts`` of each incoming session.

    Reads only four columns of the target table, and only from files with ids near the incoming ones.
    """
    version = struct(
        struct(*exports.LINEAGE_TYPES).alias("origin"),
        col("start_plugin").alias("start"),
    )
    candidates = (
        target_table.read()
        .filter(build_id_range_filter(updates))
        .select("session_id", version.alias("old"))
    )
    matched = lookup_join(candidates, updates.select("session_id"), ["session_id"])
    joined = updates.select("session_id", version.alias("new")).join(
        matched, "session_id", "left"
    )
    is_matched = isnotnull("old")
    is_newer = col("new.origin") > col("old.origin")
    # A correction can move a session to another day, so its previous partition must be rewritten too.
    changed_starts = when(is_newer, array("old.start", "new.start")).when(
        ~is_matched, array("new.start")
    )
    return joined.select(
        "session_id",
        when(is_newer, _STORED).when(is_matched, _DELIVERED).alias("outdated_copy"),
        changed_starts.alias("changed_starts"),
    )


def refresh_features(
    spark: SparkSession, export_folder: str, delivery: Sequence[str], layout: Layout
) -> DataFrame:
    """Merge one delivery of export files, then refresh the hourly and feature tables.

    Hourly demand is recomputed for every day whose sessions changed since the last refresh, which also recovers
    from a run that failed between the two table writes. A late-arriving session affects all later features,
    so the features are fully rebuilt, from the hourly table rather than from the sessions.
    """
    sessions = session_table(spark, layout.sessions)
    hourly = hourly_table(spark, layout.hourly)
    _upsert_sessions(export_folder, delivery, sessions, layout.quarantine)
    _refresh_hourly_demand(sessions, hourly)
    return write_table(build_complete_features(hourly.read()), layout.features)


def _refresh_hourly_demand(sessions: PeriodTable, hourly: PeriodTable) -> None:
    """Recompute stale days, detected from the session partition versions that each monthly partition records."""
    current_versions = defaultdict(dict)
    processed_versions = hourly.versions()
    stale_days = set()
    stale_months = set()
    for day, version in sessions.versions().items():
        month = day.rpartition("-")[0] or day
        current_versions[month][day] = version
        if processed_versions.get(month, {}).get(day) != version:
            stale_days.add(day)
            stale_months.add(month)
    unchanged = hourly.read(stale_months).filter(
        ~format_day(col("hour")).isin(stale_days)
    )
    hourly.replace(
        unchanged.unionByName(aggregate_hourly_demand(sessions.read(stale_days))),
        stale_months,
        versions=current_versions,
    )
