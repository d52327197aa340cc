import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql.functions import array, col, lit, struct

from loadloom.errors import IncompleteDataError, NotEnoughHistoryError, SchemaError
from loadloom.models import blocks, boosting, families, least_squares, mllib, studies
from loadloom.models.cohort import NUM_BINS, Cohort
from loadloom.models.model import DemandModel
from loadloom.models.training_set import TrainingSet
from loadloom.models.tree import predict_ensemble
from loadloom.operators import forecast, metrics
from loadloom.operators.demand import aggregate_hourly_demand
from loadloom.operators.features import build_features
from loadloom.schema import FEATURES
from loadloom.sources.scratch import materialize
from loadloom.sources.tables import from_records
from tests import brute_force
from tests.support import (
    at_hour,
    make_feature_vector,
    make_linear_model,
    random_sessions,
    collect_dicts,
    make_sessions_df,
    setting,
    make_stump,
    collect_tuples,
)

XYZ_FEATURES = ("x", "y", "z")


def random_rows(count, seed=0):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(count, 3)).round(3), columns=XYZ_FEATURES)
    label = 3 * pdf.x + np.where(pdf.y > 0, 5, 0) * pdf.z + rng.normal(size=count)
    return pdf.assign(total_kwh=label.round(3))


def test_prediction_sums_linear_terms_and_leaf_values(spark, either_scorer):
    model = make_linear_model(
        10,
        [make_stump("lag_24", 5, 100, 200), make_stump("month", 6.5, 0.5, -0.5)],
        lag_1=-2,
    )
    cases = [
        (make_feature_vector(lag_1=3, lag_24=5), 104.5),
        (make_feature_vector(lag_24=5.01, month=7), 207.5),
        *(
            (make_feature_vector(dow_sin=invalid_value), None)
            for invalid_value in (None, math.nan, math.inf)
        ),
    ]
    df = from_records(
        spark, [row for row, _ in cases], dict.fromkeys(reversed(FEATURES), "double")
    )
    assert [
        row["p"] for row in collect_dicts(df.select(model.prediction().alias("p")))
    ] == [value for _, value in cases]


def test_arrays_of_instances_are_scored_in_order(spark, either_scorer):
    instance_arrays = [[{"x": 3.0}, {"x": 1.0}, {"x": 3.0}], None, [], [{"x": None}]]
    df = from_records(
        spark,
        [{"instances": value} for value in instance_arrays],
        {"instances": "array<struct<x: double>>"},
    )
    predictions_df = df.coalesce(1).select(
        DemandModel(1, [2], features=["x"]).predictions(col("instances")).alias("p")
    )
    assert [row["p"] for row in collect_dicts(predictions_df)] == [
        [7, 3, 7],
        None,
        [],
        [None],
    ]


def test_large_stump_ensemble_runs_as_sql(spark):
    model = DemandModel(trees=[make_stump("lag_1", n, 0, 1) for n in range(2500)])
    df = from_records(
        spark, [make_feature_vector(lag_1=99.5)], dict.fromkeys(FEATURES, "double")
    ).repartition(1)
    assert model.runs_as_sql
    array_predictions = model.predictions(array(struct(*FEATURES)))
    assert tuple(
        df.select(model.prediction().alias("p"), array_predictions.alias("q")).first()
    ) == (100, [100])


@pytest.mark.parametrize("count", [1, 2, 5, 3000])
def test_least_squares_returns_minimum_norm_solution(spark, count):
    pdf = random_rows(count)
    pdf = pdf.assign(twice_x=2 * pdf.x + 7, flat=0.1, far=pdf.y**2 + 1e3)
    feature_cols = (*XYZ_FEATURES, "twice_x", "flat", "far")
    weights, predict = brute_force.fit_least_squares(pdf, feature_cols)
    (fit,) = collect_dicts(
        least_squares.fit_groups(
            spark.createDataFrame(pdf).repartition(7), [], feature_cols
        )
    )
    assert fit["n_train"] == count
    assert fit["scaled_weights"] == pytest.approx(weights, abs=1e-8)
    assert fit["intercept"] + pdf[list(feature_cols)].to_numpy() @ fit[
        "weights"
    ] == pytest.approx(predict(pdf), abs=1e-8)
    assert fit["train_rmse"] == pytest.approx(
        np.sqrt(np.mean((pdf.total_kwh - predict(pdf)) ** 2)), abs=1e-8
    )


def test_least_squares_fits_each_group_independently(spark):
    groups = {
        "large": random_rows(25_000, 1),
        "small": random_rows(9, 2),
        None: random_rows(40, 3),
    }
    df = spark.createDataFrame(
        pd.concat(pdf.assign(key=key) for key, pdf in groups.items())
    ).repartition(2)
    weights_by_key = {
        row["key"]: row["scaled_weights"]
        for row in collect_dicts(least_squares.fit_groups(df, ["key"], XYZ_FEATURES))
    }
    assert weights_by_key == {
        key: pytest.approx(list(brute_force.fit_least_squares(pdf, XYZ_FEATURES)[0]))
        for key, pdf in groups.items()
    }


def assemble_features(spark, pdf):
    return VectorAssembler(
        inputCols=list(XYZ_FEATURES), outputCol="features"
    ).transform(spark.createDataFrame(pdf))


def test_parsed_tree_matches_mllib_predictions(spark):
    pdf = random_rows(500).assign(
        x=lambda frame: frame.x * 1e-7, total_kwh=lambda frame: frame.total_kwh * 1e9
    )
    mllib_model = DecisionTreeRegressor(labelCol="total_kwh").fit(
        assemble_features(spark, pdf)
    )
    scored_rows = mllib_model.transform(assemble_features(spark, pdf)).collect()
    matrix = np.array([row.features.toArray() for row in scored_rows])
    assert predict_ensemble([mllib.parse_tree(mllib_model)], matrix) == pytest.approx(
        [row.prediction for row in scored_rows]
    )


def test_decision_tree_fits_step_function(spark):
    pdf = random_rows(300).assign(
        total_kwh=lambda frame: np.where(frame.y > 0.3, 9.0, 0.0)
    )
    model = mllib.fit_tree(spark.createDataFrame(pdf), XYZ_FEATURES)
    assert [brute_force.predict(model, row) for row in pdf.to_dict("records")] == list(
        pdf.total_kwh
    )


def assert_leaves_are_shrunk_mean_residuals(
    trees, pdf, residuals, learning_rate, min_rows
):
    matrix = pdf[list(XYZ_FEATURES)].to_numpy()
    for tree in trees:
        leaf_ids = tree.leaf_of(matrix)
        assert 1 <= len(tree.leaves) <= 32
        assert min((leaf_ids == node).sum() for node in tree.leaves) >= min_rows
        means = [residuals[leaf_ids == node].mean() for node in tree.leaves]
        assert tree.value[tree.leaves] == pytest.approx(
            learning_rate * np.array(means), abs=1e-9
        )
        residuals = residuals - tree.value[leaf_ids]


@pytest.mark.parametrize(
    ("trees", "learning_rate", "min_rows"), [(4, 0.3, 1), (25, 0.05, 20)]
)
def test_each_boosted_tree_fits_residuals_of_previous_trees(
    spark, trees, learning_rate, min_rows
):
    pdf = random_rows(900)
    model = boosting.fit(
        spark.createDataFrame(pdf),
        XYZ_FEATURES,
        trees=trees,
        learning_rate=learning_rate,
        min_leaf_rows=min_rows,
    )
    assert (len(model.trees), model.intercept) == (
        trees,
        pytest.approx(pdf.total_kwh.mean()),
    )
    residuals = pdf.total_kwh.to_numpy() - model.intercept
    assert_leaves_are_shrunk_mean_residuals(
        model.trees, pdf, residuals, learning_rate, min_rows
    )


def test_boosting_without_look_ahead_matches_reference_splits(spark):
    pdf = random_rows(1500)
    model = boosting.fit(
        spark.createDataFrame(pdf),
        XYZ_FEATURES,
        trees=4,
        learning_rate=0.3,
        min_leaf_rows=10,
        look_ahead=0,
    )
    reference_trees, _ = brute_force.fit_boosted_trees(
        pdf[list(XYZ_FEATURES)].to_numpy(), pdf.total_kwh.to_numpy(), 4, 0.3, 10
    )
    for tree, expected_splits in zip(model.trees, reference_trees, strict=True):
        actual_splits = [
            (node["feature"], node["threshold"])
            for node in tree.to_nodes()
            if "feature" in node
        ]
        assert actual_splits == [
            (feature, pytest.approx(threshold, abs=1e-5))
            for feature, threshold in expected_splits
        ]


def test_boosting_with_look_ahead_grows_distinct_trees_with_comparable_training_error(
    spark,
):
    pdf = random_rows(1500)
    matrix = pdf[list(XYZ_FEATURES)].to_numpy()
    labels = pdf.total_kwh.to_numpy()
    model = boosting.fit(
        spark.createDataFrame(pdf),
        XYZ_FEATURES,
        trees=160,
        learning_rate=0.05,
        min_leaf_rows=20,
    )
    assert (
        len(
            {(tree.feature.tobytes(), tree.threshold.tobytes()) for tree in model.trees}
        )
        == 160
    )
    _, reference_residuals = brute_force.fit_boosted_trees(
        matrix, labels, 160, 0.05, 20
    )
    assert (
        labels - predict_ensemble(model.trees, matrix)
    ).std() <= 1.05 * reference_residuals.std()


def test_boosting_does_not_depend_on_row_order_partitioning_or_batch_size(
    spark, monkeypatch
):
    pdf = random_rows(6000)
    first_model = boosting.fit(
        spark.createDataFrame(pdf), XYZ_FEATURES, trees=20, learning_rate=0.05
    )
    monkeypatch.setattr("loadloom.models.training_set.MIN_TASK_ROWS", 200)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "333"):
        second_model = boosting.fit(
            spark.createDataFrame(pdf[::-1]).repartition(5),
            XYZ_FEATURES,
            trees=20,
            learning_rate=0.05,
        )
    assert [tree.to_nodes() for tree in first_model.trees] == [
        tree.to_nodes() for tree in second_model.trees
    ]


@pytest.mark.parametrize("count", [1, 50])
def test_boosting_fits_constant_label(spark, count):
    pdf = random_rows(count).assign(total_kwh=0.1, z=1.0)
    model = boosting.fit(
        spark.createDataFrame(pdf), XYZ_FEATURES, trees=3, learning_rate=0.3
    )
    assert [
        brute_force.predict(model, row) for row in pdf.to_dict("records")
    ] == pytest.approx([0.1] * count)


@pytest.mark.slow
def test_boosting_rmse_is_comparable_to_mllib_gbt(spark):
    train_pdf = random_rows(4000, 1)
    test_pdf = random_rows(4000, 2)
    model = boosting.fit(
        spark.createDataFrame(train_pdf), XYZ_FEATURES, trees=20, learning_rate=0.3
    )
    predictions = [
        brute_force.predict(model, row) for row in test_pdf.to_dict("records")
    ]
    # MLlib fits each tree to twice the residual, so halve stepSize to get the same effective learning rate.
    gbt = GBTRegressor(labelCol="total_kwh", maxIter=20, stepSize=0.15, maxBins=64)
    mllib_rows = (
        gbt.fit(assemble_features(spark, train_pdf).coalesce(1))
        .transform(assemble_features(spark, test_pdf))
        .collect()
    )
    mllib_metrics = brute_force.regression_metrics(
        [row.total_kwh for row in mllib_rows], [row.prediction for row in mllib_rows]
    )
    assert (
        brute_force.regression_metrics(test_pdf.total_kwh, predictions)["rmse"]
        <= 1.1 * mllib_metrics["rmse"]
    )


def test_block_sum_uses_tree_aggregation_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    row_blocks = blocks.Blocks.of(
        spark.range(100, numPartitions=10).where("id >= 30"), tasks=10
    )
    count, total = row_blocks.map(lambda matrix: [2 * matrix]).sum(
        lambda matrix: [len(matrix), matrix.sum(axis=0)]
    )
    assert (count, list(total)) == (70, [2 * sum(range(30, 100))])


def test_small_batches_are_merged_into_large_blocks(spark):
    row_blocks = blocks.Blocks.of(spark.range(130_000, numPartitions=1), tasks=1)
    assert row_blocks.sum(lambda matrix: [1, len(matrix), matrix.sum()]) == [
        3,
        130_000,
        sum(range(130_000)),
    ]


def test_lightweight_passes_use_one_task_per_core_up_to_task_size_limit(spark):
    num_cores = spark.sparkContext.defaultParallelism
    training_set = TrainingSet(
        spark.range(1000, numPartitions=5 * num_cores), 5 * num_cores
    )
    for row_count, num_tasks in {
        1000: num_cores,
        num_cores * 2_500_000: 3 * num_cores,
    }.items():
        coalesced = training_set.in_few_tasks(row_count)
        assert (
            coalesced.tasks,
            coalesced.rows.rdd.getNumPartitions(),
            coalesced.rows.count(),
        ) == (num_tasks, num_tasks, 1000)


@pytest.mark.parametrize("count", [100, 5000])
def test_per_tree_histograms_are_correct_with_or_without_shared_histogram(count):
    rng = np.random.default_rng(0)
    bins = rng.integers(NUM_BINS, size=(4, count), dtype=np.uint8)
    residuals = rng.integers(-9, 9, count) / 4
    cohort = Cohort(
        3, np.zeros(6), ((np.array([2, 0, 1]), np.array([10, 30, 50], np.uint8)),)
    )
    counts, sums = cohort.histograms(cohort.nodes_of(bins), bins, residuals)
    node_masks = [
        (bins[feature] > threshold) == is_right
        for feature, threshold in zip(*cohort.levels[0])
        for is_right in (False, True)
    ]
    for node, mask in enumerate(node_masks):
        assert np.array_equal(
            counts[node],
            [
                np.bincount(feature_bins[mask], minlength=NUM_BINS)
                for feature_bins in bins
            ],
        )
        assert np.array_equal(
            sums[node],
            [
                np.bincount(feature_bins[mask], residuals[mask], NUM_BINS)
                for feature_bins in bins
            ],
        )


def test_loss_curve_matches_mse_at_each_boosting_round(spark):
    pdf = random_rows(300).assign(side=["train"] * 200 + ["test"] * 100)
    model = boosting.fit(
        spark.createDataFrame(pdf[:200]), XYZ_FEATURES, trees=6, learning_rate=0.05
    )
    curve = collect_dicts(
        boosting.loss_curve(model, spark.createDataFrame(pdf).repartition(9, "side")),
        "round_no",
    )
    assert [point["round_no"] for point in curve] == [1, 2, 3, 4, 5, 6]
    for point in curve:
        truncated_model = replace(model, trees=model.trees[: point["round_no"]])
        squared_errors = (
            pdf.total_kwh
            - [
                brute_force.predict(truncated_model, row)
                for row in pdf.to_dict("records")
            ]
        ) ** 2
        assert (point["train_mse"], point["test_mse"]) == pytest.approx(
            (squared_errors[:200].mean(), squared_errors[200:].mean())
        )


@pytest.mark.parametrize("family", families.FAMILIES)
def test_fit_rejects_invalid_training_data(spark, family):
    df = spark.createDataFrame(random_rows(10))
    with pytest.raises(NotEnoughHistoryError):
        families.fit(family, df.limit(0), XYZ_FEATURES)
    with pytest.raises(SchemaError):
        families.fit(family, df.drop("z"), XYZ_FEATURES)
    with pytest.raises(Exception, match="finite"):
        families.fit(family, df.withColumn("z", lit(math.nan)), XYZ_FEATURES)


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3, 4], [2, 2, 2, 6], [4, 1, 1.5, math.sqrt(1.5), -0.2]),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1], [3, 0, 0, 0, 1]),
        ([5], [3], [1, 2, 4, 2, 0]),
    ],
)
def test_regression_metrics(spark, actual, predicted, expected):
    scored_df = spark.createDataFrame(
        pd.DataFrame(
            {"total_kwh": actual, "predicted_total_kwh": predicted}, dtype=float
        )
    )
    assert list(metrics.compute_regression_metrics(scored_df).first()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "row", [{"total_kwh": math.nan, "x": 1.0}, {"total_kwh": 1.0, "x": None}]
)
def test_incomplete_test_rows_are_rejected(spark, row):
    with pytest.raises(IncompleteDataError):
        metrics.require_complete(
            from_records(spark, [row], {"total_kwh": "double", "x": "double"}), ["x"]
        )


def test_backtest_skips_folds_with_too_few_months(spark):
    features_df = materialize(
        build_features(make_sessions_df(spark, random_sessions(1000)))
    )
    folds = collect_dicts(
        studies.rolling_backtest(
            features_df, block_rows=100, min_train_rows=50, min_months=2
        ),
        "fold",
    )
    pdf = features_df.toPandas().sort_values("hour")
    assert [fold["fold"] for fold in folds] == [
        n for n in range(1, 8) if pdf[: -100 * n].month.nunique() >= 2
    ]
    assert 0 < len(folds) < 5


def test_recursive_forecast_matches_brute_force(spark, either_scorer):
    trailing_null_sessions = random_sessions(250, 4, "Dark") + [
        {"garage_id": "Dark", "start_plugin": at_hour(260)}
    ]
    sessions_by_station = {
        "North": random_sessions(400, 1, "North"),
        "Closed": random_sessions(200, 2, "Closed"),
    }
    sessions_df = make_sessions_df(
        spark,
        [
            *sum(sessions_by_station.values(), []),
            *random_sessions(90, 3, "New"),
            *trailing_null_sessions,
        ],
    )
    model = make_linear_model(
        1, [make_stump("lag_1", 20, 3, -3)], **dict.fromkeys(FEATURES, 0.04)
    )
    horizon = 30

    forecast_df = forecast.forecast_hours_ahead(
        sessions_df, ["garage_id"], model, horizon
    )

    hourly_rows = collect_dicts(
        aggregate_hourly_demand(sessions_df, ["garage_id"]), "hour"
    )
    expected = [
        (station, step, pytest.approx(value))
        for station in sorted(sessions_by_station)
        for history in [[row for row in hourly_rows if row["garage_id"] == station]]
        for step, value in enumerate(
            brute_force.forecast(model, history, hourly_rows[-1]["hour"], horizon), 1
        )
    ]
    assert (
        collect_tuples(forecast_df, "garage_id", "step", "predicted_total_kwh")
        == expected
    )
    expected_next_hour = [
        (station, value) for station, step, value in expected if step == 1
    ]
    assert (
        collect_tuples(
            forecast.forecast_next_hour(sessions_df, ["garage_id"], model),
            "garage_id",
            "predicted_total_kwh",
        )
        == expected_next_hour
    )
