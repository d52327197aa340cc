"""Tests for external files with unusual names, numeric types and directory layouts. The corrupt files are synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from loadloom.plans import incremental, prepare, upload_events
from loadloom.schema import FEATURE_TYPES, SESSION_TYPES
from loadloom.sources.folders import read_parquet_files
from loadloom.streaming import sessions
from tests.support import (
    make_feature_vector,
    make_linear_model,
    physical_plan,
    register_production_model,
    collect_tuples,
    write_parquet_file,
)
from tests.test_jobs import EVENT_TYPES, make_s3_event

NARROW_TYPES = {
    name: {"bigint": "int", "double": "float"}[sql_type]
    for name, sql_type in reversed(FEATURE_TYPES.items())
}
VALID_FILES = {
    "a.parquet": FEATURE_TYPES,
    "_b.parquet": NARROW_TYPES,
    "c.PARQUET": NARROW_TYPES,
    "north side/d [1].pq": dict.fromkeys(FEATURE_TYPES, "double"),
    "e": dict.fromkeys(FEATURE_TYPES, "tinyint"),
}
EXPECTED_SCORED = [(f"raw/{name}", "scored", 2, 10) for name in VALID_FILES]
EXPECTED_REJECTED = [
    ("raw/halved.parquet", "unreadable", None, None),
    ("raw/rotten.parquet", "unreadable", None, None),
    ("raw/short.parquet", "missing_feature", None, None),
]


@pytest.fixture
def inbox(spark, tmp_path, layout):
    register_production_model(spark, layout, make_linear_model(lag_1=2, month=1))
    for name, types in VALID_FILES.items():
        write_parquet_file(
            spark,
            tmp_path / "raw" / name,
            [make_feature_vector(lag_1=1), make_feature_vector(lag_1=3)],
            types,
        )
    return tmp_path / "raw"


def add_bad_files(spark, input_dir):
    content = (input_dir / "a.parquet").read_bytes()
    (input_dir / "halved.parquet").write_bytes(content[: len(content) // 2])
    (input_dir / "rotten.parquet").write_bytes(
        content[:4] + b"\xff" * 200 + content[204:]
    )
    types_without_month = {
        name: sql_type for name, sql_type in NARROW_TYPES.items() if name != "month"
    }
    write_parquet_file(
        spark, input_dir / "short.parquet", [make_feature_vector()], types_without_month
    )


def collect_outcomes(report_df):
    return collect_tuples(
        report_df, "object_key", "status", "predictions_written", "predicted_kwh"
    )


def test_event_job_reads_only_files_referenced_by_events(
    spark, tmp_path, inbox, layout
):
    def process_event(event_id, keys):
        events_path = write_parquet_file(
            spark,
            tmp_path / "events.parquet",
            [make_s3_event(event_id, 900_000, *keys)],
            EVENT_TYPES,
        )
        paths = str(inbox), layout.registry, layout.models, layout.published
        return collect_outcomes(
            upload_events.score_upload_events(spark, events_path, *paths).filter(
                f"event_id = {event_id}"
            )
        )

    add_bad_files(spark, inbox)
    assert process_event(1, [key for key, *_ in EXPECTED_SCORED]) == sorted(
        EXPECTED_SCORED
    )
    expected = [
        *EXPECTED_REJECTED,
        EXPECTED_SCORED[0],
        *(
            (key, "missing_file", None, None)
            for key in ("raw/../events.parquet", "raw/")
        ),
    ]
    assert process_event(2, [key for key, *_ in expected]) == sorted(expected)


def test_session_stream_reads_any_extension_and_logs_skipped_hidden_files(
    spark, tmp_path, layout, caplog
):
    session = {"session_id": 1, "start_plugin": datetime(2024, 1, 1), "el_kwh": 1.5}
    for name, sql_type in {
        "a.PARQUET": "float",
        "b": "double",
        "_c.parquet": "double",
    }.items():
        write_parquet_file(
            spark,
            tmp_path / "raw" / name,
            [session],
            SESSION_TYPES | {"el_kwh": sql_type, "session_id": "int"},
        )
    sessions.track_hourly_demand(
        spark, str(tmp_path / "raw"), layout.hourly, layout.checkpoints
    ).awaitTermination()
    assert collect_tuples(
        incremental.hourly_table(spark, layout.hourly).read(), "total_kwh"
    ) == [(3,)]
    assert "_c.parquet is not read" in caplog.text


def test_raw_directory_read_includes_all_parquet_files_and_partition_columns(
    spark, tmp_path, layout, caplog
):
    paths = [
        "user_type=resident/garage_id=007/year=2023/a.parquet",
        "user_type=a%3Ab/garage_id=008/year=2024/deeper/b.PARQUET",
        "old/user_type=__HIVE_DEFAULT_PARTITION__/c",
        "_kept/user_type=guest/_d.parquet",
        "year=2022/batch/user_type=guest/e [1].pq",
        "f.parquet",
    ]
    stored_types = {
        name: sql_type
        for name, sql_type in SESSION_TYPES.items()
        if name not in ("user_type", "garage_id")
    }
    for session_id, path in enumerate(paths):
        write_parquet_file(
            spark, tmp_path / "raw" / path, [{"session_id": session_id}], stored_types
        )
    (tmp_path / "raw/notes.txt").write_text("not a table")
    published = prepare.publish_processed(
        spark, str(tmp_path / "raw"), layout.published
    )
    assert collect_tuples(
        published.rows, "session_id", "user_type", "garage_id", "year"
    ) == [
        (0, "resident", "007", 2023),
        (1, "a:b", "008", 2024),
        (2, None, None, None),
        (3, "guest", None, None),
        (4, "guest", None, 2022),
        (5, None, None, None),
    ]
    assert "notes.txt" in caplog.text
    filtered_df = read_parquet_files(spark, str(tmp_path / "raw")).filter("year = 2024")
    assert "PartitionFilters: [isnotnull(year" in physical_plan(filtered_df)
