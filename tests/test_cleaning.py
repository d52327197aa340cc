import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from loadloom.errors import SchemaError
from loadloom.operators import audit, cleaning
from loadloom.sources.tables import from_records
from tests.support import at_hour, collect_dicts, make_sessions_df, collect_tuples


def make_session(session_id, start, end, duration, energy, **extra_fields):
    timestamps = {
        "start_plugin": None if start is None else at_hour(start),
        "end_plugout": None if end is None else at_hour(end),
    }
    return {
        "session_id": session_id,
        **timestamps,
        "duration_hours": duration,
        "el_kwh": energy,
        **extra_fields,
    }


# The charging rates are 1, 2, 1, infinity, null and 4, so the median is 2.
CLOSED_SESSIONS = [
    make_session(1, 10, 12, 2.0, 2.0, start_plugin_hour=10),
    make_session(2, 10.5, 12.5, 2.0, 4.0, start_plugin_hour=9),
    make_session(3, 11, 13, 5.0, 5.0, duration_category="as recorded"),
    make_session(4, 13, 13, 0.0, 3.0),
    make_session(5, 13, 13, 0.0, 0.0),
    make_session(6, 13.5, 15.5, 2.05, 8.2),
]


def clean_sessions_by_id(spark, sessions):
    return {
        row["session_id"]: row
        for row in collect_dicts(
            cleaning.clean_sessions(make_sessions_df(spark, sessions))
        )
    }


def get_imputed_fields(row):
    return (
        row["duration_hours"],
        row["end_plugout"],
        row["end_plugout_hour"],
        row["duration_category"],
    )


def test_median_rate_includes_infinite_rates_and_uses_recorded_durations(spark):
    summary_df = audit.rate_summary(make_sessions_df(spark, CLOSED_SESSIONS))
    assert collect_dicts(summary_df) == [
        {"n_rates": 5, "n_infinite": 1, "median_rate": 2.0}
    ]


def test_infinite_rate_has_same_sign_as_energy(spark):
    sessions_df = make_sessions_df(
        spark, [make_session(1, 0, 0, -0.0, 1.0), make_session(2, 0, 0, 0.0, -1.0)]
    )
    assert collect_tuples(cleaning.compute_charging_rates(sessions_df), "rate") == [
        (-math.inf,),
        (math.inf,),
    ]


def test_imputes_open_sessions_from_available_values(spark):
    open_sessions = [
        make_session(7, 23, None, None, 6.0),
        make_session(8, 23.5, None, math.nan, 37.0),
        make_session(9, None, None, None, 8.0, end_plugout_hour=4),
        make_session(10, 5, None, None, math.nan, duration_category="stale"),
        make_session(11, 5, None, None, -2.0),
        make_session(12, 5, None, None, 1e18),
    ]
    rows = clean_sessions_by_id(spark, CLOSED_SESSIONS + open_sessions)
    assert get_imputed_fields(rows[7]) == (3, at_hour(26), 2, "Less than 3 hours")
    assert get_imputed_fields(rows[8]) == (18.5, at_hour(42), 18, "More than 18 hours")
    assert get_imputed_fields(rows[9]) == (4, None, None, "Between 3 and 6 hours")
    assert get_imputed_fields(rows[10]) == (None, None, None, None)
    assert get_imputed_fields(rows[11]) == (-1, at_hour(4), 4, "Less than 3 hours")
    assert get_imputed_fields(rows[12]) == (5e17, None, None, "More than 18 hours")


@pytest.mark.parametrize(
    "closed", [[], [make_session(1, 0, 1, 1.0, 0.0)], [make_session(1, 0, 0, 0.0, 1.0)]]
)
def test_skips_imputation_when_median_rate_is_null_zero_or_infinite(spark, closed):
    assert (
        get_imputed_fields(
            clean_sessions_by_id(spark, [*closed, make_session(2, 0, None, None, 6.0)])[
                2
            ]
        )
        == (None,) * 4
    )


def test_corrects_durations_and_start_hours_from_timestamps(spark):
    extra_sessions = [
        make_session(7, 15, 16, None, 1.0),
        make_session(8, 15, None, 7.0, 1.0),
        make_session(9, 15, 14, 1.0, None),
    ]
    rows = clean_sessions_by_id(spark, CLOSED_SESSIONS + extra_sessions)
    assert [rows[session_id]["duration_hours"] for session_id in (3, 6, 7, 8, 9)] == [
        2,
        2.05,
        None,
        7,
        -1,
    ]
    assert rows[3]["duration_category"] == "as recorded"
    assert (rows[2]["start_plugin_hour"], rows[2]["hour"]) == (10, at_hour(10))


def test_duration_category_upper_bound_is_inclusive(spark):
    hours_df = from_records(
        spark, [{"h": h} for h in (3.0, 3.01, 15.0, 18.0, 18.01)], {"h": "double"}
    )
    assert [
        band
        for _, band in collect_tuples(
            hours_df.withColumn("band", cleaning.categorize_duration(col("h"))),
            "h",
            "band",
        )
    ] == [
        "Less than 3 hours",
        "Between 3 and 6 hours",
        "Between 12 and 15 hours",
        "Between 15 and 18 hours",
        "More than 18 hours",
    ]


def test_normalizes_column_names_casts_numeric_strings_and_keeps_extra_columns(spark):
    records = [
        {"session_id": n, "remark": text}
        for n, text in enumerate([" 1.5", "2e1", "3d", "high", "NaN"])
    ]
    raw_df = (
        make_sessions_df(spark, records)
        .drop("el_kwh")
        .withColumns({"El kWh": col("remark"), "Tariff No.": lit(7)})
    )
    rows = collect_dicts(cleaning.clean_sessions(raw_df), "session_id")
    assert [row["el_kwh"] for row in rows] == [1.5, 20, None, None, None]
    assert rows[0]["tariff_no."] == 7


def test_colliding_or_missing_columns_raise_schema_error(spark):
    sessions_df = make_sessions_df(spark, CLOSED_SESSIONS)
    with pytest.raises(SchemaError, match="el_kwh"):
        cleaning.clean_sessions(sessions_df.withColumn("El Kwh", lit(1)))
    with pytest.raises(SchemaError, match="end_plugout"):
        cleaning.clean_sessions(sessions_df.drop("end_plugout"))


def test_rows_identical_after_cleaning_count_as_duplicates(spark):
    duplicates = [
        make_session(7, 8, None, None, 4.0, start_plugin_hour=hour) for hour in (8, 9)
    ]
    case_variants = [
        make_session(8, 8, 9, 1.0, 2.0, remark=remark) for remark in ("ok", "OK")
    ]
    sessions_df = make_sessions_df(spark, CLOSED_SESSIONS + duplicates + case_variants)
    assert cleaning.clean_and_deduplicate_sessions(sessions_df).count() == 9
    assert collect_dicts(audit.repair_audit(sessions_df)) == [
        {
            "n_rows": 10,
            "n_open": 2,
            "n_open_unlabelled": 2,
            "n_end_estimated": 2,
            "n_duration_replaced": 1,
            "n_start_hour_wrong": 8,
            "n_repeats": 1,
        }
    ]


def test_audits_report_zero_counts_for_empty_input(spark):
    empty_df = make_sessions_df(spark, [])
    assert set(collect_dicts(audit.repair_audit(empty_df))[0].values()) == {0}
    assert collect_dicts(audit.rate_summary(empty_df)) == [
        {"n_rates": 0, "n_infinite": 0, "median_rate": None}
    ]
    assert set(collect_tuples(audit.null_profile(empty_df), "n_rows", "n_missing")) == {
        (0, 0)
    }


def test_null_profile_counts_nan_but_not_empty_strings(spark):
    df = from_records(
        spark,
        [{"x": math.nan, "t": ""}, {"x": 1.0, "t": "NaN"}, {}],
        {"x": "double", "t": "string"},
    )
    assert collect_tuples(
        audit.null_profile(df), "column_name", "n_missing", "n_filled"
    ) == [("t", 1, 2), ("x", 2, 1)]


def test_long_sessions_must_exceed_24_hours(spark):
    sessions = [
        make_session(1, 0, 24, 24.0, 1.0),
        make_session(2, 0, 25, 3.0, 1.0),
        make_session(3, 0, 2, 30.0, 1.0),
    ]
    cleaned_df = cleaning.clean_sessions(make_sessions_df(spark, sessions))
    assert collect_tuples(cleaning.filter_long_sessions(cleaned_df), "session_id") == [
        (2,)
    ]


def test_sample_has_exact_size_and_is_uniform_across_skewed_partitions(spark):
    df = spark.range(0, 1000, numPartitions=1).union(
        spark.range(1000, 4000, numPartitions=30)
    )
    sampled_ids = [
        row["id"] for row in collect_dicts(cleaning.sample_rows(df, 1000, seed=3))
    ]
    assert len(set(sampled_ids)) == 1000
    assert all(
        200 < count < 300
        for count in Counter(value // 1000 for value in sampled_ids).values()
    )
    assert cleaning.sample_rows(spark.range(3)).count() == 3
