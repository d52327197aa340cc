"""Tests for station occupancy and prediction intervals against hand-computed values."""

from loadloom.operators.intervals import compute_interval_coverage
from loadloom.operators.occupancy import compute_hourly_occupancy
from loadloom.sources.tables import from_records
from tests.support import at_hour, make_sessions_df, collect_tuples


def test_occupancy_carries_across_hours_and_back_to_back_sessions_do_not_overlap(spark):
    sessions = [
        *(
            (1, "a", at_hour(0.5), at_hour(5)),
            (2, "a", at_hour(0.75), at_hour(1.5)),
            (2, "a", at_hour(0.75), at_hour(1.5)),
        ),
        *((3, "a", at_hour(1.5), at_hour(5.5)), (4, "b", at_hour(0), at_hour(0.25))),
        *(
            (5, "a", at_hour(3), at_hour(2)),
            (6, "a", at_hour(3), None),
            (7, None, at_hour(0), at_hour(1)),
        ),
    ]
    columns = ("session_id", "garage_id", "start_plugin", "end_plugout")
    occupancy_df = compute_hourly_occupancy(
        make_sessions_df(spark, [dict(zip(columns, session)) for session in sessions])
    )
    assert collect_tuples(occupancy_df, *occupancy_df.columns) == [
        ("a", at_hour(0), 2, 0, 2, 2),
        ("a", at_hour(1), 1, 1, 2, 2),
        ("a", at_hour(5), 0, 2, 1, 0),
        ("b", at_hour(0), 1, 1, 1, 0),
    ]


def test_intervals_are_calibrated_on_earlier_residuals_and_evaluated_on_later_ones(
    spark,
):
    errors = {
        at_hour(0): (-4, -2, 0),
        at_hour(5): (2, 4),
        at_hour(10): (-2, 1, 3, 9),
        None: (100,),
    }
    rows = [
        {"hour": hour, "residual": error}
        for hour, values in errors.items()
        for error in values
    ]
    residuals_df = from_records(
        spark, rows, {"hour": "timestamp_ntz", "residual": "double"}
    )
    coverage_df = compute_interval_coverage(residuals_df, "hour", [0.5, 1.0])
    assert collect_tuples(coverage_df, *coverage_df.columns) == [
        (0.5, -2, 2, 4, 0.5),
        (1, -4, 4, 4, 0.75),
    ]
    assert collect_tuples(
        compute_interval_coverage(residuals_df.limit(0), "hour", [0.5]),
        *coverage_df.columns
    ) == [(0.5, None, None, 0, None)]
