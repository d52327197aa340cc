"""Test non-SQL queries against brute-force references, error bounds and holdout accuracy."""

import math
import re
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadloom.operators.features import SAME_HOUR_FEATURES
from loadloom.operators.monitoring import LATENCY_BOUNDS
from loadloom.queries import cleaning, exploration, lifecycle, monitoring, training
from loadloom.queries.cleaning_sql import (
    CHARGING_RATES,
    CLEAN_SESSIONS,
    OPEN_SESSIONS,
    PROCESSED_SESSIONS,
)
from loadloom.queries.demand_sql import STATION_HOURLY_DEMAND, hourly_demand_sql
from loadloom.queries.features_sql import HOURLY_FEATURES, STATION_FEATURES
from loadloom.queries.inputs import get_production_model
from loadloom.queries.monitoring_sql import PREDICTIONS_WITH_LATENCY
from loadloom.schema import FEATURES
from tests import brute_force
from tests.support import collect_dicts, run_sql


@pytest.fixture(scope="module")
def hourly(data_dir):
    return run_sql(data_dir, f"{HOURLY_FEATURES} ORDER BY hour").to_pandas()


@pytest.fixture(scope="module")
def by_station(data_dir):
    return run_sql(data_dir, f"{STATION_FEATURES} ORDER BY garage_id, hour").to_pandas()


@pytest.fixture(scope="module")
def linear(hourly):
    return brute_force.fit_least_squares(hourly[:-720])[1]


@pytest.fixture
def result_of(spark, data_dir):
    def run_query(query, *sort_columns):
        return (
            query(spark, data_dir)
            .toArrow()
            .to_pandas()
            .sort_values(list(sort_columns), ignore_index=True)
        )

    return run_query


def rmse(df, predicted):
    return brute_force.regression_metrics(df.total_kwh, predicted)["rmse"]


def split_train_test(df, split):
    return (df[:-720], df[-720:]) if split == "tail" else (df[720:], df[:720])


def assert_near_rank(value, sorted_values, p):
    n = len(sorted_values)
    assert (
        sorted_values[math.floor((p - 0.001) * n) - 1]
        <= value
        <= sorted_values[math.ceil((p + 0.001) * n)]
    )


def test_manifest_files_cover_all_sessions(data_dir, result_of):
    manifest = result_of(cleaning.dataset_file_manifest, "path")
    paths = [Path(urlparse(uri).path) for uri in manifest.path]
    assert [path.stat().st_size for path in paths] == list(manifest.size_bytes)
    assert (
        sum(pq.read_metadata(path).num_rows for path in paths)
        == run_sql(data_dir, "FROM charge_sessions").num_rows
    )


def test_sample_is_subset_of_cleaned_sessions(spark, data_dir):
    sample_counts = Counter(
        tuple(row.values())
        for row in collect_dicts(cleaning.sample_sessions(spark, data_dir))
    )
    assert sample_counts.total() == 5
    assert sample_counts <= Counter(
        tuple(row.values()) for row in run_sql(data_dir, CLEAN_SESSIONS).to_pylist()
    )


def test_open_sessions_are_imputed_with_approx_median_rate(data_dir, result_of):
    result = result_of(cleaning.approx_impute_open_sessions, "session_id")
    (rate,) = set(result.rate_used)
    assert_near_rank(rate, np.sort(run_sql(data_dir, CHARGING_RATES)["rate"]), 0.5)
    assert len(result) == run_sql(data_dir, OPEN_SESSIONS).num_rows
    np.testing.assert_array_equal(result.duration_hours, result.el_kwh / rate)
    elapsed = (result.end_plugout - result.start_plugin).dt.total_seconds()
    estimated = result.duration_hours.where(result.start_plugin.notna()) * 3600
    np.testing.assert_allclose(elapsed, estimated, atol=1e-6, rtol=0)


def test_box_whiskers_and_outliers_match_approx_quartiles(data_dir, result_of):
    sessions = run_sql(data_dir, PROCESSED_SESSIONS).to_pandas()
    box_stats = result_of(exploration.approx_box_stats, "measure")
    assert list(box_stats.measure) == ["duration_hours", "el_kwh"]
    for box in box_stats.itertuples():
        values = np.sort(sessions[box.measure].dropna())
        for quartile, p in ((box.q1, 0.25), (box.median, 0.5), (box.q3, 0.75)):
            assert_near_rank(quartile, values, p)
        iqr_margin = 1.5 * (box.q3 - box.q1) + 1e-9
        inliers = values[
            (values >= box.q1 - iqr_margin) & (values <= box.q3 + iqr_margin)
        ]
        assert (box.whisker_low, box.whisker_high) == (inliers[0], inliers[-1])
        assert (box.n_values, box.n_outliers) == (
            len(values),
            len(values) - len(inliers),
        )


def test_latency_estimates_fall_in_exact_quantile_bucket(data_dir, result_of):
    calls = run_sql(data_dir, PREDICTIONS_WITH_LATENCY).to_pandas()
    latencies = {
        hour: np.sort(group.latency_seconds)
        for hour, group in calls.groupby(calls.called_at.dt.floor("h"))
    }
    result = result_of(monitoring.approx_latency_quantiles, "hour")
    assert dict(zip(result.hour, result.n_calls)) == {
        hour: len(values) for hour, values in latencies.items()
    }
    edges = [-math.inf, *LATENCY_BOUNDS, math.inf]
    for row in result.itertuples():
        for percentile in (50, 95, 99):
            bucket = np.searchsorted(
                edges,
                latencies[row.hour][math.ceil(percentile * row.n_calls / 100) - 1],
            )
            assert (
                edges[bucket - 1]
                <= getattr(row, f"p{percentile}_seconds")
                <= edges[bucket]
            )


def test_linear_predictions_match_least_squares(hourly, linear, result_of):
    result = result_of(training.train_linear, "hour")
    assert list(result.side) == ["train"] * (len(hourly) - 720) + ["test"] * 720
    np.testing.assert_allclose(result.predicted_total_kwh, linear(hourly), atol=1e-8)


def test_scaled_weights_match_least_squares(hourly, result_of):
    train = hourly[:-720]
    terms = result_of(training.train_scaled_linear, "term").set_index("term")
    features = train[list(FEATURES)]
    expected = np.c_[
        brute_force.fit_least_squares(train)[0], features.mean(), features.std(ddof=0)
    ]
    np.testing.assert_allclose(terms.loc[list(FEATURES)], expected, atol=1e-8)
    np.testing.assert_allclose(
        terms.loc["intercept"], [train.total_kwh.mean(), np.nan, np.nan]
    )


def test_uploads_are_scored_by_retrained_model(data_dir, linear, result_of):
    uploads = run_sql(
        data_dir, "FROM feature_uploads ORDER BY object_key, row_no"
    ).to_pandas()
    result = result_of(training.retrain_and_score, "object_key", "row_no")
    (model_name,) = set(result.model_name)
    assert re.fullmatch(r"lr_model_\d{8}_\d{4}", model_name)
    np.testing.assert_allclose(result.predicted_total_kwh, linear(uploads), atol=1e-8)


def test_run_log_records_training_and_evaluation_per_model(hourly, linear, result_of):
    runs = result_of(training.training_runs, "run_name").set_index("run_name")
    assert list(runs.index) == [
        "evaluation-dt",
        "evaluation-lr",
        "training-dt",
        "training-lr",
    ]
    assert all(tuple(features) == FEATURES for features in runs.features)
    test = hourly[-720:]
    assert list(runs.rmse[["training-lr", "evaluation-lr"]]) == pytest.approx(
        [rmse(test, linear(test))] * 2
    )
    assert runs.mae["training-dt"] == pytest.approx(runs.mae["evaluation-dt"])


def test_backtest_folds_are_fitted_independently(hourly, result_of):
    expected = []
    for fold, end in enumerate(range(len(hourly), 720, -720), 1):
        train = hourly[: end - 720]
        test = hourly[end - 720 : end]
        if len(train) >= 168 and train.month.nunique() >= 4:
            metrics = brute_force.regression_metrics(
                test.total_kwh, brute_force.fit_least_squares(train)[1](test)
            )
            test_range = [test.hour.min(), test.hour.max()]
            expected.append(
                [fold, *test_range, len(train), *map(pytest.approx, metrics.values())]
            )
    assert result_of(training.rolling_backtest, "fold").values.tolist() == expected


def test_retraining_matches_weekly_reference_loop(hourly, result_of):
    week_starts = hourly.hour.dt.to_period("W").dt.start_time.dt.date
    expected, train, version_no = [], None, 0
    for week_start, week in hourly.groupby(week_starts):
        history = hourly[week_starts < week_start]
        if len(history) >= 168 and history.month.nunique() >= 4:
            if not expected or expected[-1][-1]:
                train, version_no = history, version_no + 1
            predict = brute_force.fit_least_squares(train)[1]
            train_mae, mae = (
                brute_force.regression_metrics(df.total_kwh, predict(df))["mae"]
                for df in (train, week)
            )
            metrics = [
                len(train),
                pytest.approx(train_mae),
                len(week),
                pytest.approx(mae),
            ]
            expected.append([week_start, version_no, *metrics, mae > 1.25 * train_mae])
    assert (
        result_of(lifecycle.retrain_on_degradation, "week_start").values.tolist()
        == expected
    )


def test_station_models_are_fitted_independently(by_station, result_of):
    result = result_of(training.train_station_linear, "garage_id").set_index(
        "garage_id"
    )
    assert dict(result.n_rows) == dict(by_station.garage_id.value_counts())
    assert list(result.fitted) == list(result.n_rows >= 888)
    for station, station_df in by_station.groupby("garage_id"):
        expected = [np.nan] * 4
        if len(station_df) >= 888:
            train, test = split_train_test(station_df, "tail")
            predict = brute_force.fit_least_squares(train)[1]
            expected = [
                rmse(train, predict(train)),
                *brute_force.regression_metrics(test.total_kwh, predict(test)).values(),
            ]
        np.testing.assert_allclose(
            list(result.loc[station, ["train_rmse", "mae", "rmse", "r2"]]),
            expected,
            rtol=1e-7,
        )


def split_pooled_train_test(by_station):
    is_test = by_station.hour > by_station.hour.max() - np.timedelta64(720, "h")
    return by_station[~is_test], by_station[is_test]


def test_pooled_linear_forecasts_match_least_squares(by_station, result_of):
    train, test = split_pooled_train_test(by_station)
    result = result_of(training.train_pooled_linear, "garage_id", "hour")
    np.testing.assert_allclose(
        result.predicted_total_kwh,
        brute_force.fit_least_squares(train)[1](test),
        atol=1e-8,
    )


def test_tree_rmse_is_close_to_exact_greedy_tree(hourly, linear, result_of):
    train, test = split_train_test(result_of(training.train_tree, "hour"), "tail")
    leaf_means = train.groupby("predicted_total_kwh").total_kwh.mean()
    assert len(leaf_means) <= 32
    assert set(test.predicted_total_kwh) <= set(leaf_means.index)
    np.testing.assert_allclose(leaf_means, leaf_means.index, rtol=1e-9)
    feature_matrix = hourly[list(FEATURES)][:-720].to_numpy()
    greedy_sse = brute_force.greedy_tree_squared_error(
        feature_matrix, train.total_kwh.to_numpy(), 5
    )
    assert rmse(train, train.predicted_total_kwh) <= 1.05 * math.sqrt(
        greedy_sse / len(train)
    )
    assert rmse(test, test.predicted_total_kwh) <= 1.5 * rmse(
        test, linear(hourly[-720:])
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "train_share"),
    [(training.train_boosted, 0.75), (training.train_boosted_slow, 0.7)],
)
def test_boosting_beats_linear_train_rmse_with_bounded_test_rmse(
    hourly, linear, result_of, query, train_share
):
    train, test = split_train_test(result_of(query, "hour"), "tail")
    assert rmse(train, train.predicted_total_kwh) <= train_share * rmse(
        train, linear(hourly[:-720])
    )
    assert rmse(test, test.predicted_total_kwh) <= 1.5 * rmse(
        test, linear(hourly[-720:])
    )


@pytest.mark.slow
def test_training_loss_is_non_increasing(hourly, linear, result_of):
    curve = result_of(training.validation_curve, "round_no")
    assert list(curve.round_no) == list(range(1, 2001))
    assert (np.diff(curve.train_mse) <= 0).all()
    train, test = split_train_test(hourly, "tail")
    assert curve.train_mse.iloc[-1] <= 0.49 * rmse(train, linear(train)) ** 2
    assert curve.test_mse.iloc[-1] <= 2.25 * rmse(test, linear(test)) ** 2


@pytest.mark.slow
def test_training_job_promotes_model_with_lowest_mae(hourly, linear, result_of):
    result = result_of(training.train_and_promote, "mae").set_index("family")
    test = hourly[-720:]
    assert list(result.promoted) == [True, False, False, False]
    assert (set(result.n_train), set(result.n_test)) == ({len(hourly) - 720}, {720})
    linear_metrics = brute_force.regression_metrics(test.total_kwh, linear(test))
    assert dict(result.loc["lr", ["mae", "rmse", "r2"]]) == pytest.approx(
        linear_metrics
    )
    np.testing.assert_allclose(
        result.r2, 1 - result.rmse**2 / test.total_kwh.var(ddof=0)
    )
    assert (result.rmse <= 1.5 * result.rmse["lr"]).all()


@pytest.mark.slow
def test_model_families_are_compared_per_split(hourly, result_of):
    result = result_of(training.compare_models, "split").set_index(["split", "family"])
    assert len(result) == 8
    for split in ("tail", "head"):
        train, test = split_train_test(hourly, split)
        linear_rmse = rmse(test, brute_force.fit_least_squares(train)[1](test))
        linear_row = result.loc[split, "lr"]
        assert list(linear_row[["n_train", "n_test", "rmse"]]) == pytest.approx(
            [len(train), 720, linear_rmse]
        )
        assert (result.loc[split].rmse <= 2 * linear_rmse).all()


@pytest.mark.slow
def test_holdout_week_forecasts_align_by_hour(hourly, result_of):
    result = result_of(training.holdout_week_comparison, "hour")
    for split, week in (("tail", hourly[-168:]), ("head", hourly[:168])):
        df = result[result.split == split]
        assert list(df.hour) == list(week.hour)
        np.testing.assert_allclose(
            df.lr_kwh,
            brute_force.fit_least_squares(split_train_test(hourly, split)[0])[1](week),
            atol=1e-8,
        )
        assert all(
            rmse(week, df[f"{family}_kwh"]) <= 3 * rmse(week, df.lr_kwh)
            for family in ("dt", "xgb", "lgb")
        )


@pytest.mark.slow
def test_leaky_models_beat_training_mean_baseline(data_dir, result_of):
    demand = (
        run_sql(data_dir, f"{hourly_demand_sql(PROCESSED_SESSIONS)} ORDER BY 1")
        .to_pandas()
        .dropna()
    )
    demand = demand.assign(
        hour_of_day=demand.hour.dt.hour,
        day_of_week=demand.hour.dt.weekday,
        month=demand.hour.dt.month,
    )
    train, test = split_train_test(demand, "tail")
    result = result_of(training.leaky_baseline, "family").set_index("family")
    assert list(result.index) == ["dt", "lr", "xgb"]
    assert result.rmse["lr"] == pytest.approx(
        rmse(test, brute_force.fit_least_squares(train, SAME_HOUR_FEATURES)[1](test))
    )
    assert (result.rmse < rmse(test, train.total_kwh.mean())).all()


@pytest.mark.slow
def test_pooled_boosting_beats_persistence_baseline(by_station, result_of):
    _, test = split_pooled_train_test(by_station)
    result = result_of(training.train_pooled_boosted, "garage_id", "hour")
    assert list(result.hour) == list(test.hour)
    assert rmse(test, result.predicted_total_kwh) < rmse(test, test.lag_1)
