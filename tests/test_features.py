import math

import pyarrow as pa
import pytest

from loadloom.errors import NotEnoughHistoryError
from loadloom.operators import features, splits
from loadloom.operators.scaling import standardize
from loadloom.schema import FEATURES, HOURLY_TYPES
from loadloom.sources.tables import from_records
from tests import brute_force
from tests.support import (
    assert_same_rows,
    at_hour,
    random_sessions,
    collect_dicts,
    make_sessions_df,
    collect_tuples,
)

SERIES_WITH_GAPS = {
    "dense across a quarter's end": range(2000, 2500),
    "a few rows per quarter": range(0, 400 * 97, 97),
    "a thin quarter between full ones": [
        *range(300),
        3000,
        3001,
        *range(30_000, 30_300),
    ],
    "shorter than a week": range(30),
}


def make_hourly_rows(hours):
    return [
        {
            "hour": at_hour(h),
            "total_kwh": h % 17 + 0.1,
            "n_sessions": h % 5,
            "avg_kwh": h % 11 or None,
        }
        for h in hours
    ]


@pytest.mark.parametrize("hours", SERIES_WITH_GAPS.values(), ids=SERIES_WITH_GAPS)
def test_features_match_brute_force(spark, hours):
    rows = make_hourly_rows(hours)
    expected = [
        {
            "hour": row["hour"],
            "total_kwh": row["total_kwh"],
            **brute_force.compute_features(row["hour"], rows[:index]),
        }
        for index, row in enumerate(rows)
    ]
    actual_df = features.build_series_features(
        from_records(spark, rows[::-1], HOURLY_TYPES).repartition(3)
    )
    assert_same_rows(actual_df.toArrow(), pa.Table.from_pylist(expected))


def test_linear_series_has_expected_features(spark):
    sessions = [
        {"session_id": i, "start_plugin": at_hour(i), "el_kwh": float(i)}
        for i in range(200)
    ]
    rows = collect_dicts(
        features.build_features(make_sessions_df(spark, sessions)), "hour"
    )
    assert [row["total_kwh"] for row in rows] == list(range(168, 200))
    expected = {
        "lag_24": 175,
        "diff_lag1": 1,
        "roll_mean_168h": 114.5,
        "roll_std_24h": math.sqrt(50),
        "hour_dow_mean": 31,
    }
    assert {name: rows[-1][name] for name in expected} == pytest.approx(expected)


def test_features_do_not_leak_current_or_future_sessions(spark):
    sessions = random_sessions(400)
    modified_sessions = [
        row | {"el_kwh": 999.0} if row["start_plugin"] >= at_hour(350) else row
        for row in sessions
    ]
    before_df, after_df = (
        features.build_features(make_sessions_df(spark, rows))
        .filter(f"hour <= '{at_hour(350)}'")
        .select("hour", *FEATURES)
        for rows in (sessions, modified_sessions)
    )
    assert_same_rows(before_df.toArrow(), after_df.toArrow())


def test_features_are_computed_independently_per_key(spark):
    north = random_sessions(400, 1, "North")
    south = random_sessions(300, 2, "north", first_hour=50)
    null_key_sessions = random_sessions(400, 3, None)
    keyed_df = features.build_features(
        make_sessions_df(spark, north + south + null_key_sessions), ["garage_id"]
    )
    assert collect_tuples(keyed_df.select("garage_id").distinct(), "garage_id") == [
        ("North",),
        ("north",),
    ]
    single_series_df = features.build_features(make_sessions_df(spark, south))
    assert_same_rows(
        keyed_df.filter("garage_id = 'north'").drop("garage_id").toArrow(),
        single_series_df.toArrow(),
    )


def test_empty_sessions_produce_no_features(spark):
    assert features.build_features(make_sessions_df(spark, [])).isEmpty()


def test_holdout_size_counts_rows_not_hours(spark):
    series_df = from_records(
        spark, make_hourly_rows([0, 1, 50, 900, 901]), HOURLY_TYPES
    )
    split_df = splits.split_series(
        splits.split_series(series_df, 3, "tail", "tail"), 3, "head", "head"
    )
    assert [row[1:] for row in collect_tuples(split_df, "hour", "tail", "head")] == [
        ("train", "test"),
        ("train", "test"),
        ("test", "test"),
        ("test", "train"),
        ("test", "train"),
    ]


@pytest.mark.parametrize("size", [0, 3, 4])
def test_split_raises_on_empty_train_or_test_set(spark, size):
    with pytest.raises(NotEnoughHistoryError):
        splits.split_series(
            from_records(spark, make_hourly_rows(range(3)), HOURLY_TYPES), size
        )


def test_keyed_splits(spark):
    rows = [
        row | {"key": key}
        for key, hours in {"a": [0, 1, 7], "b": [8, 10]}.items()
        for row in make_hourly_rows(hours)
    ]
    df = from_records(spark, rows, HOURLY_TYPES | {"key": "string"})
    summary_df = splits.summarize_split(
        splits.split_each_series(df, ["key"], 2), ["key"]
    )
    assert collect_tuples(
        summary_df, "key", "usable", "n_train", "n_test", "test_from"
    ) == [
        ("a", True, 1, 2, at_hour(1)),
        ("b", False, 0, 0, None),
    ]
    assert collect_tuples(
        splits.get_holdout_rows(splits.split_at_shared_cutoff(df, 3)), "hour"
    ) == [(at_hour(8),), (at_hour(10),)]
    assert splits.get_train_rows(splits.split_at_shared_cutoff(df, 10)).count() == 1
    with pytest.raises(NotEnoughHistoryError):
        splits.split_at_shared_cutoff(df, 11)


def test_standardize_uses_training_statistics_and_only_centres_constant_columns(spark):
    rows = [
        {"side": "train", "x": 1.0, "flat": math.sin(math.pi / 3)},
        {"side": "train", "x": 5.0, "flat": math.sin(2 * math.pi / 3)},
        {"side": "test", "x": 103.0, "flat": math.sin(math.pi / 3) + 2},
    ]
    scaled_df = standardize(
        from_records(spark, rows, {"side": "string", "x": "double", "flat": "double"}),
        ["x", "flat"],
    )
    assert sum(collect_tuples(scaled_df, "x", "flat"), ()) == pytest.approx(
        (-1, 0, 1, 0, 50, 2)
    )
