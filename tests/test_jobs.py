"""Tests for batch job outputs, failure recovery and idempotency."""

import json
import math
from pathlib import Path

import pytest

from loadloom.errors import ModelNotFoundError, NotEnoughHistoryError, SchemaError
from loadloom.models import families
from loadloom.operators import scoring
from loadloom.plans import prepare, train, upload_events
from loadloom.schema import (
    FEATURE_TYPES,
    FEATURES,
    REQUIRED_SESSION_TYPES,
    SESSION_TYPES,
)
from loadloom.sources.model_folder import load_latest_models, save_model
from loadloom.sources.period_table import PeriodTable
from loadloom.sources.registry import load_production_model
from loadloom.sources.run_log import read_runs
from tests import brute_force
from tests.support import (
    at_hour,
    make_feature_vector,
    make_linear_model,
    physical_plan,
    register_production_model,
    random_sessions,
    collect_dicts,
    collect_tuples,
    write_parquet_file,
)

VERSION_TYPES = {"written_at": "timestamp_ntz", "body": "string"}
EVENT_TYPES = {
    "event_id": "bigint",
    "event_time": "timestamp_ntz",
    "records": "array<struct<s3: struct<object: struct<key: string>>>>",
}


@pytest.fixture
def raw_table(spark, tmp_path):
    sessions = random_sessions(520, 1, "North") + random_sessions(230, 2, "South")
    return write_parquet_file(
        spark, tmp_path / "sessions.parquet", sessions, SESSION_TYPES
    )


def write_upload(spark, path, *lags):
    return write_parquet_file(
        spark, path, [make_feature_vector(lag_1=lag) for lag in lags], FEATURE_TYPES
    )


def make_s3_event(event_id, hour, *keys):
    return {
        "event_id": event_id,
        "event_time": at_hour(hour),
        "records": [{"s3": {"object": {"key": key}}} for key in keys],
    }


def test_publish_reads_parquet_files_recursively(spark, tmp_path, layout):
    raw_dir = tmp_path / "raw"
    write_parquet_file(
        spark,
        raw_dir / "a.parquet",
        [{"session_id": 1}, {"session_id": 2}],
        REQUIRED_SESSION_TYPES,
    )
    write_parquet_file(
        spark,
        raw_dir / "x/y/b.parquet",
        [{"session_id": 1}, {"session_id": 1, "remark": "r"}],
        SESSION_TYPES,
    )
    (raw_dir / "notes.txt").write_text("not a table")
    for _ in range(2):
        published = prepare.publish_processed(spark, str(raw_dir), layout.published)
        assert collect_tuples(published.rows, "session_id", "remark") == [
            (1, None),
            (1, "r"),
            (2, None),
        ]
    part_files = Path(layout.published, "processed").rglob("part-*.snappy.parquet")
    assert collect_tuples(published.files, "path", "size_bytes") == sorted(
        (f"file:{p}", p.stat().st_size) for p in part_files
    )


def test_publish_by_month_overwrites_all_partitions_and_supports_pruning(
    spark, tmp_path, layout
):
    for start_times in (
        [at_hour(0), at_hour(9000)],
        [at_hour(0), at_hour(0), at_hour(800), None],
    ):
        raw_path = write_parquet_file(
            spark,
            tmp_path / "raw.parquet",
            [{"start_plugin": start} for start in start_times],
            SESSION_TYPES,
        )
        published = prepare.publish_by_month(spark, raw_path, layout.published)
    assert collect_tuples(published.rows, "year", "month") == [
        (None, None),
        (2024, 1),
        (2024, 1),
        (2024, 2),
    ]
    assert published.files.count() == 3
    assert "PartitionFilters: [isnotnull(month" in physical_plan(
        published.rows.where("month = 2")
    )


def test_export_holdout_writes_nothing_with_insufficient_history(
    spark, raw_table, layout
):
    prepare.feature_table(spark, raw_table, layout.features)
    with pytest.raises(NotEnoughHistoryError):
        prepare.export_holdout(spark, layout.features, layout.published)
    assert not Path(layout.published).exists()


@pytest.mark.parametrize("family", ["lr", "dt"])
def test_trained_model_is_saved_and_logged(spark, raw_table, layout, family):
    prepare.feature_table(spark, raw_table, layout.features)
    scored_df = train.train_model(
        spark,
        layout.features,
        family,
        layout.models,
        layout.run_log,
        "trial",
        holdout_size=50,
    )
    scored_pdf = scored_df.toPandas()
    saved = load_latest_models(spark, layout.models, [family])[family]
    reloaded_predictions = [
        brute_force.predict(saved.model, row) for row in scored_pdf.to_dict("records")
    ]
    assert list(scored_pdf.predicted_total_kwh) == pytest.approx(reloaded_predictions)
    holdout_pdf = scored_pdf[scored_pdf.side == "test"]
    expected_metrics = brute_force.regression_metrics(
        holdout_pdf.total_kwh, holdout_pdf.predicted_total_kwh
    )
    (run,) = collect_dicts(read_runs(spark, layout.run_log))
    assert (run["experiment"], run["family"], run["model_name"], run["n_rows"]) == (
        "trial",
        family,
        saved.name,
        50,
    )
    assert {name: run[name] for name in expected_metrics} == pytest.approx(
        expected_metrics
    )


def test_train_model_infers_features_from_table_columns(spark, raw_table, layout):
    features_df = prepare.feature_table(
        spark, raw_table, layout.features, with_context=True
    )
    train.train_model(
        spark, layout.features, "lr", layout.models, layout.run_log, holdout_size=50
    )
    saved = load_latest_models(spark, layout.models, ["lr"])["lr"]
    assert saved.model.features == [*FEATURES, "n_resident_lag1", "n_stations_lag1"]
    with pytest.raises(SchemaError, match="n_stations_lag1"):
        scoring.score(features_df.drop("n_stations_lag1"), saved)


def test_pooled_model_is_saved_under_separate_family(spark, raw_table, layout):
    prepare.feature_table(spark, raw_table, layout.features, ["garage_id"])
    train_args = layout.features, "lr", layout.models, layout.run_log
    train.train_pooled_model(spark, *train_args, holdout_hours=50, features=["lag_1"])
    latest_models = load_latest_models(spark, layout.models, ["lr", "pooled_lr"])
    assert {
        family: saved.model.features for family, saved in latest_models.items()
    } == {"pooled_lr": ["lag_1"]}


def test_failed_fit_saves_nothing_and_rerun_succeeds(
    spark, raw_table, layout, monkeypatch
):
    def run_job():
        return train.train_and_promote(
            spark, raw_table, layout, ["lr", "dt"], holdout_size=50
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(families._LEARNERS, "dt", lambda *_: 1 / 0)
        run_job()
    assert not any(
        Path(path).exists() for path in (layout.models, layout.reports, layout.registry)
    )

    best, runner_up = collect_dicts(run_job(), "mae")
    assert (best["promoted"], runner_up["promoted"], best["n_test"]) == (
        True,
        False,
        50,
    )
    assert (
        load_production_model(spark, layout.registry, layout.models).name
        == best["model_name"]
    )
    assert (
        json.loads(Path(layout.registry).read_text())["production"]["metrics"]["mae"]
        == best["mae"]
    )
    assert spark.read.parquet(layout.features).columns == [
        "hour",
        "total_kwh",
        *FEATURES,
    ]
    assert (
        spark.read.parquet(layout.clean).count()
        == spark.read.parquet(raw_table).count()
    )
    assert read_runs(spark, layout.run_log).count() == 4


def test_station_models_can_be_loaded_by_station(spark, raw_table, layout):
    features_df = prepare.feature_table(
        spark, raw_table, layout.features, ["garage_id"]
    )
    report_df = train.train_station_models(
        spark, layout.features, layout.models, holdout_size=50, min_train_rows=100
    )
    north, south = collect_dicts(report_df, "garage_id")
    assert (north["fitted"], south["fitted"], south["mae"]) == (True, False, None)
    holdout_rows = collect_dicts(features_df.where("garage_id = 'North'"), "hour")[-50:]
    model = train.load_station_model(spark, layout.models, "North")
    absolute_errors = [
        abs(row["total_kwh"] - brute_force.predict(model, row)) for row in holdout_rows
    ]
    assert north["mae"] == pytest.approx(sum(absolute_errors) / 50)
    with pytest.raises(ModelNotFoundError):
        train.load_station_model(spark, layout.models, "South")


@pytest.mark.parametrize("per_scan", [1, upload_events.MODELS_PER_SCAN])
def test_event_scoring_uses_model_as_of_event_time_and_is_idempotent(
    spark, tmp_path, layout, monkeypatch, per_scan
):
    monkeypatch.setattr(upload_events, "MODELS_PER_SCAN", per_scan)
    model_2x, model_3x = (
        save_model(spark, make_linear_model(lag_1=n), "lr", layout.models, at_hour(n))
        for n in (2, 3)
    )
    model_paths_by_hour = {10: model_2x.path, 12: "C:\\gone.bin", 13: model_3x.path}
    versions = [
        {
            "written_at": at_hour(hour),
            "body": json.dumps(
                {"production": {"model_name": f"v{hour}", "model_path": path}}
            ),
        }
        for hour, path in model_paths_by_hour.items()
    ]
    history_path = write_parquet_file(
        spark, tmp_path / "history.parquet", versions, VERSION_TYPES
    )
    write_upload(spark, tmp_path / "raw/a.parquet", 1, 2, math.nan)
    write_upload(spark, tmp_path / "raw/b/a.parquet", math.nan)

    def process_events(*events):
        events_path = write_parquet_file(
            spark, tmp_path / "events.parquet", events, EVENT_TYPES
        )
        index_df = upload_events.score_upload_events(
            spark,
            events_path,
            str(tmp_path / "raw"),
            history_path,
            layout.models,
            layout.published,
        )
        return collect_tuples(
            index_df,
            "event_id",
            "object_key",
            "status",
            "model_name",
            "predictions_written",
            "predicted_kwh",
        )

    events = [
        make_s3_event(1, 9, "raw/a.parquet", "raw/gone.parquet"),
        *[
            make_s3_event(
                2,
                10,
                "raw/a.parquet",
                "raw/a.parquet",
                "raw/b/a.parquet",
                "RAW/a.parquet",
                None,
            )
        ]
        * 2,
        make_s3_event(3, 12.5, "raw/a.parquet"),
        make_s3_event(4, 500, "raw/a.parquet"),
        {"event_id": 5, "event_time": at_hour(11), "records": None},
    ]
    expected = [
        (1, "raw/a.parquet", "no_model", None, None, None),
        (1, "raw/gone.parquet", "missing_file", None, None, None),
        (2, "raw/a.parquet", "scored", "v10", 3, 6),
        (2, "raw/b/a.parquet", "scored", "v10", 1, None),
        (3, "raw/a.parquet", "no_model", None, None, None),
        (4, "raw/a.parquet", "scored", "v13", 3, 9),
    ]
    assert process_events(*events) == expected
    output_files = set(Path(layout.published).rglob("*.parquet"))
    assert process_events(*events) == expected
    assert set(Path(layout.published).rglob("*.parquet")) == output_files

    write_upload(spark, tmp_path / "raw/a.parquet", 10)
    assert process_events(*events, make_s3_event(6, 501, "raw/a.parquet")) == [
        *expected,
        (6, "raw/a.parquet", "scored", "v13", 1, 30),
    ]
    assert (
        upload_events.read_result(
            spark, layout.published, "predictions/20240121_2000_a_pred.parquet"
        ).count()
        == 3
    )
    shared_key_df = upload_events.read_result(
        spark, layout.published, "predictions/20240101_1000_a_pred.parquet"
    )
    assert collect_tuples(
        shared_key_df, "object_key", "row_no", "predicted_total_kwh"
    ) == [
        ("raw/a.parquet", 1, 2),
        ("raw/a.parquet", 2, 4),
        ("raw/a.parquet", 3, None),
        ("raw/b/a.parquet", 1, None),
    ]


@pytest.fixture
def handle_one_event(spark, tmp_path, layout):
    """Return a function that processes one event, dated a century ahead, for a two-row upload."""
    write_upload(spark, tmp_path / "raw/a.parquet", 1, 2)
    events_path = write_parquet_file(
        spark,
        tmp_path / "events.parquet",
        [make_s3_event(1, 900_000, "raw/a.parquet")],
        EVENT_TYPES,
    )
    return lambda registry_path: upload_events.score_upload_events(
        spark,
        events_path,
        str(tmp_path / "raw"),
        registry_path,
        layout.models,
        layout.published,
    )


def test_event_job_retry_after_partial_failure_writes_no_duplicates(
    spark, layout, handle_one_event, monkeypatch
):
    register_production_model(spark, layout, make_linear_model(lag_1=2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PeriodTable, "upsert", lambda *_: 1 / 0)
        handle_one_event(layout.registry)
    assert collect_tuples(
        handle_one_event(layout.registry), "status", "predicted_kwh"
    ) == [("scored", 6)]
    assert spark.read.parquet(f"{layout.published}/predictions/event_rows").count() == 2


def test_event_status_is_no_model_before_first_promotion(
    spark, tmp_path, layout, handle_one_event
):
    save_model(spark, make_linear_model(), "lr", layout.models, at_hour(0))
    empty_history_path = write_parquet_file(
        spark, tmp_path / "history.parquet", [], VERSION_TYPES
    )
    assert collect_tuples(
        handle_one_event(empty_history_path), "status", "result_key"
    ) == [("no_model", None)]
