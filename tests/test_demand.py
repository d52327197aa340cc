import math

import numpy as np
import pandas as pd
import pytest

from loadloom.operators import demand, distributions, profiles
from loadloom.sources.tables import from_records
from tests.support import at_hour, collect_dicts, make_sessions_df, collect_tuples


def make_values_df(spark, values):
    return from_records(spark, [{"x": value} for value in values], {"x": "double"})


def test_hourly_demand_skips_missing_values_but_keeps_their_hours(spark):
    sessions = [
        {"session_id": 1, "start_plugin": at_hour(10.2), "el_kwh": 5.0},
        {"session_id": None, "start_plugin": at_hour(10.9), "el_kwh": -1.0},
        {"session_id": 1, "start_plugin": at_hour(10.5), "el_kwh": math.nan},
        {"session_id": 2, "start_plugin": at_hour(12), "el_kwh": None},
        {"session_id": 3, "start_plugin": None, "el_kwh": 9.0},
    ]
    hourly_df = demand.aggregate_hourly_demand(make_sessions_df(spark, sessions))
    assert collect_tuples(hourly_df, *hourly_df.columns) == [
        (at_hour(10), 4, 2, 2),
        (at_hour(12), 0, 1, None),
    ]


def test_station_ranking_and_outliers(spark):
    kwh_by_station = {"b": 2.0, "B": 2.0, "b ": 1.0, "c": 3.0, "hub": 50.0, None: 99.0}
    totals_df = demand.aggregate_station_totals(
        make_sessions_df(
            spark, [{"garage_id": k, "el_kwh": v} for k, v in kwh_by_station.items()]
        )
    )
    assert collect_tuples(
        demand.get_top_stations(totals_df, 3), "place", "garage_id"
    ) == [(1, "hub"), (2, "c"), (3, "B")]
    assert collect_tuples(
        demand.find_station_outliers(totals_df), "garage_id", "upper_fence"
    ) == [("hub", 4.5)]
    assert demand.find_station_outliers(totals_df.limit(0)).isEmpty()


def test_profiles_distinguish_no_sessions_from_missing_energy(spark):
    sessions_df = make_sessions_df(
        spark,
        [
            {"start_plugin": at_hour(1), "weekdays_plugin": "Friday", "el_kwh": 2.0},
            {"start_plugin": at_hour(1), "weekdays_plugin": "sunday", "el_kwh": 4.0},
            {
                "start_plugin": at_hour(2),
                "weekdays_plugin": "Saturday",
                "el_kwh": math.nan,
            },
            {"start_plugin": None, "weekdays_plugin": "Monday", "el_kwh": 8.0},
        ],
    )
    by_hour = collect_tuples(
        profiles.build_hour_of_day_profile(sessions_df),
        "hour_of_day",
        "total_kwh",
        "avg_kwh",
    )
    assert len(by_hour) == 24
    assert by_hour[:3] == [(0, None, None), (1, 6, 3), (2, 0, None)]
    weekday_pivot_df = profiles.build_weekday_hour_pivot(sessions_df)
    assert collect_tuples(
        weekday_pivot_df, "hour_of_day", "friday_kwh", "monday_kwh", "sunday_kwh"
    ) == [(1, 2, 0, None), (2, 0, 0, None)]
    weekend_pivot_df = profiles.build_weekend_hour_pivot(sessions_df)
    assert collect_tuples(weekend_pivot_df, *weekend_pivot_df.columns) == [
        (1, 6, None),
        (2, None, 0),
    ]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    (stats,) = collect_dicts(
        distributions.box_stats(
            make_values_df(spark, [-1.5, 2.0, 3.0, 4.0, 7.0, None, math.nan]), ["x"]
        )
    )
    assert list(stats.values()) == ["x", 5, 2, 3, 4, 2, 7, 1]


@pytest.mark.parametrize("approximate", [False, True])
def test_box_stats_report_zero_counts_for_all_null_column(spark, approximate):
    (stats,) = collect_dicts(
        distributions.box_stats(make_values_df(spark, [None]), ["x"], approximate)
    )
    assert list(stats.values()) == ["x", 0, None, None, None, None, None, 0]


def test_stddev_of_single_value_is_null(spark):
    (summary,) = collect_dicts(
        distributions.describe(make_values_df(spark, [2.0, None]), ["x"])
    )
    assert list(summary.values()) == ["x", 1, 2, None, 2, 2, 2, 2, 2]


@pytest.mark.parametrize("values", [[0.0, 0.5, 4.0, 10.0, 10.0], [3.0, 3.0]])
def test_histograms_match_numpy(spark, values):
    df = make_values_df(spark, [*values, None, math.inf])
    bins = collect_dicts(
        distributions.histograms(
            df, ["x"], distributions.compute_equal_width_bins(df, {"x": 4})
        ),
        "bin",
    )
    counts, edges = np.histogram(values, 4)
    assert [
        (row["bin_low"], row["bin_high"], row["n_sessions"]) for row in bins
    ] == list(zip(edges, edges[1:], counts))


def test_all_null_column_is_excluded_from_histograms_and_pairwise_density(spark):
    df = from_records(spark, [{"y": 1.0}], {"x": "double", "y": "double"})
    bins = distributions.compute_equal_width_bins(df, {"x": 20, "y": 20})
    assert distributions.histograms(df, ["x"], bins).isEmpty()
    density_df = distributions.pairwise_density(df, ["x", "y"], bins)
    assert collect_tuples(density_df, *density_df.columns) == [("y", "y", 10, 10, 1)]


@pytest.mark.parametrize(
    ("values", "count", "skew"),
    [
        (
            [1.0, 2.0, 30.0, None, -1.0, -4.0],
            4,
            pd.Series(np.log1p([1, 2, 30, 0])).skew(),
        ),
        ([0.1, 0.1, 0.1], 3, 0),
        ([1.0, 2.0], 2, None),
    ],
)
def test_log_skewness(spark, values, count, skew):
    actual = collect_dicts(
        distributions.log_skewness(make_values_df(spark, values), "x")
    )
    assert actual == [{"n_values": count, "skew": pytest.approx(skew)}]
