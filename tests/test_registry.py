"""Test saving, evaluating and promoting models. The malformed reports are synthetic test data."""

import json
import math
from pathlib import Path

import pytest

from loadloom.errors import IncompleteDataError, ModelNotFoundError
from loadloom.models.model import DemandModel
from loadloom.operators import reports
from loadloom.plans import evaluate
from loadloom.schema import FEATURE_TYPES
from loadloom.sources import model_folder, registry
from loadloom.sources.report_folder import read_reports
from loadloom.sources.run_log import read_runs
from tests.support import (
    MONDAY,
    at_hour,
    make_feature_vector,
    make_linear_model,
    register_production_model,
    make_stump,
    collect_tuples,
    write_parquet_file,
)


def write_reports(layout, bodies):
    for name, body in bodies.items():
        path = Path(layout.reports, name if "." in name else f"{name}/metrics.json")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            body if isinstance(body, str) else json.dumps(body, indent=2),
            encoding="utf-8",
        )


def write_test_set(spark, tmp_path, labels):
    rows = [
        make_feature_vector(lag_1=index, total_kwh=label)
        for index, label in enumerate(labels)
    ]
    return write_parquet_file(
        spark, tmp_path / "test.parquet", rows, FEATURE_TYPES | {"total_kwh": "double"}
    )


def test_model_save_load_round_trip(spark, layout):
    model = DemandModel(
        0.1 + 0.2,
        [1 / 3, -2.0],
        [make_stump("avg_kwh_lag1", 1e-300, 0.0, math.pi)],
        ["b", "a"],
    )
    name = register_production_model(spark, layout, model, at_hour(9.5))
    loaded = registry.load_production_model(spark, layout.registry, layout.models)
    assert loaded.name == name == "lr_model_20240101_0930"
    assert (loaded.model.intercept, loaded.model.weights, loaded.model.features) == (
        0.1 + 0.2,
        [1 / 3, -2],
        ["b", "a"],
    )
    assert loaded.model.trees[0].to_nodes() == model.trees[0].to_nodes()


def test_saving_in_same_minute_does_not_overwrite_production_model(spark, layout):
    name = register_production_model(spark, layout, make_linear_model(1))
    assert (
        model_folder.save_model(
            spark, make_linear_model(2), "lr", layout.models, MONDAY
        ).name
        == f"{name}_2"
    )
    assert (
        registry.load_production_model(
            spark, layout.registry, layout.models
        ).model.intercept
        == 1
    )


def test_loading_fails_when_registry_or_model_is_missing(spark, layout):
    with pytest.raises(ModelNotFoundError):
        registry.load_production_model(spark, layout.registry, layout.models)
    register_production_model(spark, layout, make_linear_model())
    registry.write_registry(
        spark,
        layout.registry,
        dict.fromkeys(registry.ENTRY_COLUMNS) | {"model_path": "gone.bin"},
    )
    with pytest.raises(ModelNotFoundError, match="gone.bin"):
        registry.load_production_model(spark, layout.registry, layout.models)


def test_latest_model_is_selected_by_modification_time(spark, tmp_path, caplog):
    saved_at = {"lr_model_9.bin": 1, "lr_model_1.bin": 2, "lr_model_2.bin": 2}
    saved_at |= {"lr_model_3.bin.bak": 3, "DT_model_1.bin": 3}
    rows = [
        {
            "file_name": name,
            "modified_at": at_hour(hour),
            "intercept": 0.0,
            "weights": [],
            "trees": [],
        }
        for name, hour in saved_at.items()
    ]
    models_path = write_parquet_file(
        spark, tmp_path / "models.parquet", rows, model_folder.MODEL_TYPES
    )
    latest_models = model_folder.load_latest_models(spark, models_path, ["lr", "dt"])
    assert {family: model.name for family, model in latest_models.items()} == {
        "lr": "lr_model_2"
    }
    assert "no model of family dt" in caplog.text
    assert model_folder.load_latest_models(spark, models_path, ["xgb"]) == {}


def test_promotion_considers_only_valid_reports(spark, layout):
    invalid_reports = {
        "empty": "",
        "cut off at 12:30": '{"model_path": "m.bin", "mae": 0.1, "r',
        "list": [{"model_path": "m.bin", "mae": 0.1}],
        "nan": {"model_path": "m.bin", "mae": math.nan},
        "infinite": {"model_path": "m.bin", "mae": -math.inf},
        "text": {"model_path": "m.bin", "mae": "0.1"},
        "numbered": {"model_path": 7, "mae": 0.1},
    }
    ignored_files = dict.fromkeys(
        ["a/b/metrics.json", "c/metrics.json.tmp", "metrics.json"],
        {"model_path": "m", "mae": 0},
    )
    valid_reports = {
        "z å+%": {
            "model_path": r"D:\v1.4\NaN.bin",
            "mae": 2,
            "rmse": 3.5,
            "r2": math.nan,
            "note": "extra",
        },
        "y": {"model_path": "/srv/b.bin", "mae": 2.0, "test_data": "old"},
        "_x": {"model_path": "/srv/c.bin", "mae": 2.5},
    }
    write_reports(layout, invalid_reports | ignored_files | valid_reports)

    promotion = evaluate.promote_best_model(spark, layout.reports, layout.registry)

    assert json.loads(Path(layout.registry).read_text()) == {
        "production": {
            "model_name": "NaN",
            "model_path": r"D:\v1.4\NaN.bin",
            "metrics": {"mae": 2, "rmse": 3.5, "r2": None},
            "test_data": None,
            "metrics_path": "reports/z å+%/metrics.json",
        }
    }
    invalid_paths = collect_tuples(promotion.unusable, "metrics_path")
    assert invalid_paths == [
        (f"reports/{name}/metrics.json",) for name in sorted(invalid_reports)
    ]
    leaderboard = reports.build_leaderboard(read_reports(spark, layout.reports))
    assert collect_tuples(leaderboard, "place", "model_name", "place_in_test") == [
        (1, "NaN", 1),
        (2, "b", 1),
        (3, "c", 2),
    ]
    old_data_promotion = evaluate.promote_best_model(
        spark, layout.reports, layout.registry, test_data="old"
    )
    assert collect_tuples(old_data_promotion.entry, "model_name") == [("b",)]


@pytest.mark.parametrize(
    "bodies", [{}, {"only": ""}], ids=["no report", "no usable report"]
)
def test_failed_promotion_leaves_registry_unchanged(spark, layout, bodies):
    register_production_model(spark, layout, make_linear_model())
    registry_before = Path(layout.registry).read_text()
    write_reports(layout, bodies)
    with pytest.raises(ModelNotFoundError):
        evaluate.promote_best_model(spark, layout.reports, layout.registry)
    assert Path(layout.registry).read_text() == registry_before


def test_evaluation_overwrites_only_reports_of_evaluated_models(
    spark, tmp_path, layout
):
    test_set = write_test_set(spark, tmp_path, [1.0, 2.0, 3.0, 4.0])
    linear = model_folder.save_model(
        spark, make_linear_model(0.5, lag_1=1), "lr", layout.models, MONDAY
    )
    tree = model_folder.save_model(
        spark,
        DemandModel(trees=[make_stump("lag_1", 2, 2, 6)]),
        "dt",
        layout.models,
        MONDAY,
    )
    write_reports(
        layout,
        {
            tree.name: {"model_path": tree.path, "mae": 0.01},
            "old": {"model_path": "old", "mae": 0.7},
        },
    )

    history = evaluate.evaluate_and_promote(spark, test_set, layout)

    assert collect_tuples(history, "model_name", "origin", "mae", "promoted") == [
        (tree.name, "replaced", 1, False),
        (linear.name, "added", 0.5, True),
        ("old", "kept", 0.7, False),
    ]
    report_text = Path(layout.reports, tree.name, "evaluation_report.txt").read_text()
    assert report_text.endswith("MAE  1.0000\nRMSE 1.2247\nR2   -0.2000\n")
    assert collect_tuples(read_runs(spark, layout.run_log), "run_name", "mae") == [
        ("evaluation-dt", 1),
        ("evaluation-lr", 0.5),
    ]

    def read_outputs():
        return {
            path: path.read_text()
            for path in [*Path(layout.reports).glob("*/[!.]*"), Path(layout.registry)]
        }

    first_run_outputs = read_outputs()
    evaluate.evaluate_and_promote(spark, test_set, layout)
    assert read_outputs() == first_run_outputs


def test_evaluating_selected_models_writes_reports_plot_data_and_named_run(
    spark, tmp_path, layout
):
    test_set = write_test_set(spark, tmp_path, [1.0, 2.0, 3.0, 4.0])
    older_name = register_production_model(
        spark, layout, DemandModel(trees=[make_stump("lag_1", 2, 2, 6)]), at_hour(0)
    )
    model_folder.save_model(spark, make_linear_model(), "lr", layout.models, at_hour(1))
    registry_before = Path(layout.registry).read_text()

    model_paths = [
        f"C:\\models\\{older_name}.bin",
        f"{older_name}.bin",
        "/srv/gone.bin",
    ]
    results = evaluate.evaluate_models(
        spark,
        model_paths,
        layout.models,
        test_set,
        layout.reports,
        layout.run_log,
        "e",
        "r",
    )

    assert collect_tuples(
        results, "model_name", "status", "n_rows", "mae", "mse", "r2"
    ) == [
        ("gone", "missing_model", None, None, None, None),
        (older_name, "evaluated", 4, 1, 1.5, pytest.approx(-0.2)),
    ]
    assert collect_tuples(
        read_runs(spark, layout.run_log), "experiment", "run_name", "model_name"
    ) == [("e", "r", older_name)]
    assert [path.name for path in Path(layout.reports).iterdir()] == [older_name]
    plots = {
        path.stem: path.read_text().split()[1:]
        for path in Path(layout.reports, older_name).glob("*.csv")
    }
    assert plots == {
        "predictions_against_actuals": ["1,2,1", "1.96,2,1", "2.98,2,1", "3.94,5.92,1"],
        "residuals_against_predictions": [
            "2,-1.04,1",
            "2,-0.02,1",
            "2,0.94,1",
            "5.92,-2,1",
        ],
    }
    assert Path(layout.registry).read_text() == registry_before


@pytest.mark.parametrize("labels", [[1.0, math.nan], [1.0, None], []])
def test_invalid_test_set_fails_without_writing_reports(
    spark, tmp_path, layout, labels
):
    register_production_model(spark, layout, make_linear_model())
    with pytest.raises(IncompleteDataError):
        evaluate.evaluate_and_promote(
            spark, write_test_set(spark, tmp_path, labels), layout
        )
    assert not Path(layout.reports).exists()


def test_plot_tables_aggregate_by_hour_and_share_bins_across_families(
    spark, tmp_path, layout
):
    model_folder.save_model(
        spark, make_linear_model(lag_1=1), "lr", layout.models, MONDAY
    )
    model_folder.save_model(spark, DemandModel(25), "dt", layout.models, MONDAY)
    samples = [(at_hour(0), 0, 0.0), (at_hour(0), 0, 0.0), (None, 50, 100.0)]
    rows = [
        make_feature_vector(hour=hour, lag_1=lag, total_kwh=label)
        for hour, lag, label in samples
    ]
    column_types = FEATURE_TYPES | {"total_kwh": "double", "hour": "timestamp_ntz"}
    test_set = write_parquet_file(spark, tmp_path / "test.parquet", rows, column_types)

    timeline, residuals = evaluate.write_plot_tables(
        spark, layout.models, test_set, layout.published
    )

    assert collect_tuples(timeline, *timeline.columns) == [
        (None, 1, 100, 50, 25, None, None),
        (at_hour(0), 2, 0, 0, 50, None, None),
    ]
    assert collect_tuples(
        residuals, "family", "predicted_low", "residual_low", "n_rows"
    ) == [
        ("dt", 25, -25, 2),
        ("dt", 25, 73, 1),
        ("lr", 0, -1, 2),
        ("lr", 49, 49, 1),
    ]


def test_scoring_incomplete_test_row_fails_lazily(spark, tmp_path, layout):
    register_production_model(spark, layout, make_linear_model())
    forecasts = evaluate.score_with_latest_models(
        spark, layout.models, write_test_set(spark, tmp_path, [1.0, None])
    )
    with pytest.raises(Exception, match="lacks a finite label"):
        forecasts.count()
