"""Data-quality reports on missing values in raw sessions and the repairs applied by cleaning."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hour,
    inline,
    lit,
    split,
    struct,
)

from loadloom.functions.numbers import nan_to_null
from loadloom.operators import cleaning, repeats
from loadloom.schema import quoted


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and missing-value count (null or NaN), using a single scan."""
    profiles = []
    for name, sql_type in df.dtypes:
        n_non_null = count(
            nan_to_null(col(quoted(name)))
            if sql_type in ("float", "double")
            else quoted(name)
        )
        profiles.append(struct(lit(name), lit(sql_type), n_non_null))
    totals = df.agg(count("*").alias("n_rows"), array(*profiles).alias("profiles"))
    counts = totals.select(
        "n_rows", inline("profiles").alias("column_name", "data_type", "n_filled")
    )
    return counts.selectExpr(
        "column_name",
        "data_type",
        "n_rows",
        "n_rows - n_filled AS n_missing",
        "n_filled",
    )


def null_profile_by_stage(raw: DataFrame) -> DataFrame:
    """Compute the :func:`null_profile` of the ``raw`` and ``clean`` session stages in one aggregation."""
    cleaned = cleaning.clean_sessions(raw.withColumn("_raw", struct("*")))
    names = [
        *(f"raw:{name}" for name in raw.columns),
        *(f"clean:{name}" for name in cleaned.drop("_raw").columns),
    ]
    profile = null_profile(cleaned.select("_raw.*", "*").drop("_raw").toDF(*names))
    parts = split("column_name", ":", 2)
    return profile.select(parts[0].alias("stage"), "*").withColumn(
        "column_name", parts[1]
    )


def find_open_sessions(sessions: DataFrame) -> DataFrame:
    """Return conformed sessions that were never closed; ``unlabelled`` flags a null duration category."""
    return sessions.filter(cleaning.is_open()).withColumn(
        "unlabelled", col("duration_category").isNull()
    )


def rate_summary(sessions: DataFrame) -> DataFrame:
    """Summarise charging rates in one row: total count, infinite count and exact median."""
    return cleaning.compute_charging_rates(sessions).agg(
        count("*").alias("n_rates"),
        count_if(F.abs("rate") == math.inf).alias("n_infinite"),
        lit(cleaning.median_rate(sessions)).cast("double").alias("median_rate"),
    )


def repair_audit(sessions: DataFrame) -> DataFrame:
    """Return one row counting each defect type in conformed sessions and the duplicates after cleaning."""
    start_hour_matches = col("start_plugin_hour") == hour("start_plugin")
    defects = struct(
        cleaning.is_open().alias("open"),
        col("duration_category").isNull().alias("unlabelled"),
        cleaning.has_duration_mismatch().alias("duration"),
        (~coalesce(start_hour_matches, lit(False))).alias("start_hour"),
    )
    cleaned = cleaning.repair_sessions(
        sessions.withColumn("_defects", defects), cleaning.median_rate(sessions)
    )
    cleaned = cleaning.hash_long_text_columns(cleaned)
    defect_flags = col("_defects")
    conditions = {
        "n_rows": lit(True),
        "n_open": defect_flags["open"],
        "n_open_unlabelled": defect_flags["open"] & defect_flags["unlabelled"],
        "n_end_estimated": defect_flags["open"] & col("end_plugout").isNotNull(),
        "n_duration_replaced": defect_flags["duration"],
        "n_start_hour_wrong": defect_flags["start_hour"],
    }
    counts_per_distinct_row = repeats.aggregate_by_columns(
        cleaned,
        cleaned.drop("_defects").columns,
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    totals = {name: coalesce(F.sum(name), lit(0)) for name in conditions}
    totals["n_repeats"] = totals["n_rows"] - count("*")
    return counts_per_distinct_row.agg(
        *(total.alias(name) for name, total in totals.items())
    )
