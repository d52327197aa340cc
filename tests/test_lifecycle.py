"""Tests for the model lifecycle: registry history, promotion replay, retraining, served forecasts and drift."""

import json
import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from loadloom.operators import drift, joins
from loadloom.plans import lifecycle, prepare, upload_events
from loadloom.schema import SESSION_TYPES, UPLOAD_TYPES
from loadloom.sources import files, registry
from loadloom.sources.model_folder import save_model
from loadloom.sources.run_log import current_time
from loadloom.sources.tables import from_records
from tests.support import (
    at_hour,
    make_feature_vector,
    make_linear_model,
    register_production_model,
    random_sessions,
    collect_dicts,
    setting,
    collect_tuples,
    write_parquet_file,
)
from tests.test_jobs import EVENT_TYPES, make_s3_event, write_upload
from tests.test_registry import write_test_set


def test_event_processed_after_promotion_uses_model_as_of_event_time(
    spark, tmp_path, layout
):
    write_upload(spark, tmp_path / "raw/a.parquet", 1)
    first_model_name = register_production_model(
        spark, layout, make_linear_model(lag_1=2), at_hour(1)
    )
    events = [make_s3_event(1, 0, "raw/a.parquet") | {"event_time": current_time()}]
    events_path = write_parquet_file(
        spark, tmp_path / "events.parquet", events, EVENT_TYPES
    )
    register_production_model(spark, layout, make_linear_model(lag_1=3), at_hour(2))
    paths = f"{tmp_path}/raw", layout.registry, layout.models, layout.published
    index_df = upload_events.score_upload_events(spark, events_path, *paths)
    assert collect_tuples(index_df, "model_name", "predicted_kwh") == [
        (first_model_name, 2)
    ]


def test_registry_adds_version_only_on_production_change_even_after_failed_write(
    spark, layout, monkeypatch
):
    def promote(name):
        entry = dict.fromkeys(registry.ENTRY_COLUMNS) | {
            "model_name": name,
            "model_path": f"{name}.bin",
        }
        registry.write_registry(spark, layout.registry, entry)

    files.write_text(
        spark,
        layout.registry,
        json.dumps({"production": {"model_path": "by hand.bin"}}),
    )
    for name in ("a", "a", "b"):
        promote(name)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        promote("a")
    promote("a")
    versions = collect_tuples(
        registry.read_numbered_versions(spark, layout.registry),
        "version_no",
        "file_name",
    )
    assert versions == [(1, "by hand.bin"), (2, "a.bin"), (3, "b.bin"), (4, "a.bin")]
    assert collect_tuples(
        registry.read_current_entry(spark, layout.registry), "model_name"
    ) == [("a",)]


def test_replay_promotions_selects_lowest_error_and_is_idempotent(
    spark, tmp_path, layout
):
    for family, hour, intercept in (
        ("lr", 1, 5),
        ("lr", 2, 9),
        ("xgb", 3, 2),
        ("dt", 3, 0),
        ("dt", 5, 1),
    ):
        save_model(
            spark, make_linear_model(intercept), family, layout.models, at_hour(hour)
        )
    write_upload(spark, tmp_path / "raw/a.parquet", 1, 2)
    events = [
        make_s3_event(event_id, hour, "raw/a.parquet")
        for event_id, hour in enumerate((0, 1, 2.5, 6))
    ]
    events_path = write_parquet_file(
        spark, tmp_path / "events.parquet", events, EVENT_TYPES
    )
    test_set = write_test_set(spark, tmp_path, [1.0, 1.0])
    for _ in range(2):
        versions_df = lifecycle.replay_promotions(
            spark, test_set, events_path, f"{tmp_path}/raw", layout
        )
        assert collect_tuples(versions_df, *versions_df.columns) == [
            (1, at_hour(1), at_hour(3), "lr_model_20240101_0100", 4, 2, 4, 20),
            (2, at_hour(3), at_hour(5), "dt_model_20240101_0300", 1, 0, 0, 0),
            (3, at_hour(5), None, "dt_model_20240101_0500", 0, 1, 2, 2),
        ]
    assert len(list(Path(layout.reports).glob("*/metrics.json"))) == 5
    assert spark.read.parquet(f"{layout.published}/predictions/event_rows").count() == 4


def test_retrained_versions_are_loadable_and_latest_is_in_production(
    spark, tmp_path, layout
):
    sessions_path = write_parquet_file(
        spark, tmp_path / "sessions.parquet", random_sessions(16 * 168), SESSION_TYPES
    )
    prepare.feature_table(spark, sessions_path, layout.features)
    weeks = collect_dicts(
        lifecycle.retrain_on_degradation(
            spark, layout.features, layout.models, layout.registry, factor=0
        )
    )
    assert [(week["version_no"], week["retrained"]) for week in weeks] == [
        (1, True),
        (2, True),
    ]
    assert weeks[1]["n_train"] == weeks[0]["n_train"] + weeks[0]["n_rows"]
    first_model, latest_model = (
        registry.load_model_version(spark, layout.registry, layout.models, version)
        for version in (1, 3)
    )
    assert first_model.name.endswith(f"{weeks[0]['week_start']:%Y%m%d}_0000")
    assert (
        registry.load_production_model(spark, layout.registry, layout.models).name
        == latest_model.name
    )


def test_forecast_errors_use_latest_prior_forecast_and_leave_hours_without_demand_unmatched(
    spark, tmp_path, layout
):
    saved = save_model(
        spark, make_linear_model(lag_1=1), "lr", layout.models, at_hour(0)
    )
    entry = dict.fromkeys(registry.ENTRY_COLUMNS) | {
        "model_name": saved.name,
        "model_path": saved.path,
    }
    registry.write_registry(spark, layout.registry, entry, at_hour(0))
    forecasts = [
        ("raw/a", 5.5, 1),
        ("raw/b", 5, 2),
        ("raw/b", 5.2, 3),
        ("raw/b", 5, None),
    ]
    forecasts += [("raw/c", 5, 4), ("raw/c", 6, 9)]
    rows = [
        make_feature_vector(
            object_key=key,
            row_no=row_no,
            garage_id="North",
            target_hour=at_hour(hour),
            lag_1=value,
        )
        for row_no, (key, hour, value) in enumerate(forecasts)
    ]
    uploads_path = write_parquet_file(
        spark, tmp_path / "uploads.parquet", rows, UPLOAD_TYPES
    )
    events = [
        make_s3_event(3, 1, "raw/a"),
        make_s3_event(2, 4.9, "raw/b"),
        make_s3_event(1, 5, "raw/c"),
        make_s3_event(4, 8, "raw/a", "raw/b"),
    ]
    events_path = write_parquet_file(
        spark, tmp_path / "events.parquet", events, EVENT_TYPES
    )
    sessions = [{"garage_id": "North", "start_plugin": at_hour(5.7), "el_kwh": 10.0}]
    sessions_path = write_parquet_file(
        spark, tmp_path / "sessions.parquet", sessions, SESSION_TYPES
    )
    upload_events.score_upload_events(
        spark,
        events_path,
        uploads_path,
        layout.registry,
        layout.models,
        layout.published,
    )
    errors_df = lifecycle.served_forecast_errors(spark, layout.published, sessions_path)
    assert collect_tuples(errors_df, *errors_df.columns) == [
        (saved.name, at_hour(5).date(), 2, 1, 7, 7, 7)
    ]


def test_drift_is_exact_across_range_partitions_with_ties_and_non_finite_values(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    rng = np.random.default_rng(0)
    baseline = rng.normal(size=700).round(1)
    samples = {
        1: rng.normal(0.3, size=300).round(1),
        2: np.array([-0.0]),
        None: rng.normal(size=200) * 3,
    }
    rows = [{"week": week, "x": x} for week, values in samples.items() for x in values]
    rows += [
        {"week": week, "x": x} for week in (2, 3) for x in (None, math.nan, math.inf)
    ]
    observed_df = from_records(spark, rows, {"week": "int", "x": "double"})
    baseline_df = from_records(spark, [{"x": x} for x in baseline], {"x": "double"})
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = {
            row["period"]: row
            for row in collect_dicts(
                drift.compute_feature_drift(
                    observed_df, col("week"), baseline_df, ["x"]
                )
            )
        }
    for week, values in samples.items():
        ks_distance = max(
            abs((values <= x).mean() - (baseline <= x).mean())
            for x in [*values, *baseline]
        )
        expected = [
            len(values),
            3 * (week == 2),
            values.mean(),
            baseline.mean(),
            ks_distance,
        ]
        assert list(actual[week].values())[2:] == pytest.approx(expected)
    assert (actual[3]["n_values"], actual[3]["mean"], actual[3]["ks_distance"]) == (
        0,
        None,
        None,
    )
